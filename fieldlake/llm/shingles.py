"""Word shingling and exact verification of near-duplicate pairs."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.words import (
    RollingHash,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
    tokenize_whitespace,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and minimum Jaccard similarity for two texts to count as near duplicates.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. A text with fewer than
    ``shingle_words`` words has one shingle, and a text with no words has none.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie above 0, up to 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, to avoid rounding in comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def hash_shingle_sets(
    texts: pa.Array, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct 64-bit shingle hashes, and per-text offsets."""
    words = tokenize_whitespace(pc.ascii_lower(texts))
    width = similarity.shingle_words
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(words.counts, width), counts)
    hashes = RollingHash(words.hashes())(starts, ends)
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    distinct_indices = find_run_starts(
        hashes, np.repeat(np.arange(len(counts)), counts)
    )
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``pairs`` whose ``source`` and ``target`` meet the Jaccard threshold.

    Similarity is computed exactly, on words rather than hashes. ``texts`` has ``node`` and ``text``
    columns. It must be materialized so that the skewed partition of a hot node can be split.
    """
    numerator, denominator = similarity.ratio

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(4)
        def get_shingles(text: str) -> set[tuple[bytes, ...]]:
            words = text.encode().lower().split()
            width = min(similarity.shingle_words, len(words))
            return set(zip(*(words[shift:] for shift in range(width))))

        def is_near_duplicate(source: str, target: str) -> bool:
            left = get_shingles(source)
            right = get_shingles(target)
            overlap = len(left & right)
            return (
                denominator * overlap
                >= numerator * (len(left) + len(right) - overlap)
                > 0
            )

        for batch in batches:
            text_columns = ["source_text", "target_text"]
            mask = map(
                is_near_duplicate,
                *(batch[column].to_pylist() for column in text_columns),
            )
            yield batch.drop_columns(text_columns).filter(pa.array(mask, pa.bool_()))

    pairs_with_text = pairs
    for side in ("source", "target"):
        side_texts = texts.select(
            F.col("node").alias(side), F.col("text").alias(f"{side}_text")
        )
        pairs_with_text = pairs_with_text.join(side_texts, side)
    pairs_with_text = pairs_with_text.select(
        *pairs.columns, "source_text", "target_text"
    )
    return pairs_with_text.mapInArrow(verify_pairs, pairs.schema)
