"""Fuzzy matching against a large dictionary by edit distance.

Two edits leave at least one of an entry's three segments intact, so a word only needs comparing
with entries that share a segment (Pass-Join; Li, Deng, Wang and Feng, 2011). With that segment
removed, the remainders are again within two edits. Spark therefore shuffles once, using segments as
blocking keys. When many strings share a segment, as the species of a large genus do, the receiving
task splits the block recursively on the segments of the remainders.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.operators.keyed import keep_first
from fieldlake.session import materialize, task_count

MAX_EDITS = 2
_NUM_SEGMENTS = MAX_EDITS + 1

# Maximum word-entry pairs per signature to compare directly; larger blocks are split further.
_CROWD = 64
_CUTS_PER_TASK = 400_000
_PAIRS_PER_BATCH = 50_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Tuples of (index of the entry's intact segment, its shift in the word, word minus entry length).
# Every match has an intact segment with no more edits on either side than segments on that side.
_ENTRY_SEGMENTS = [(segment_idx, 0, 0) for segment_idx in range(_NUM_SEGMENTS)]
_WORD_SEGMENTS = [
    (segment_idx, shift, length_diff)
    for segment_idx in range(_NUM_SEGMENTS)
    for shift, length_diff in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    if abs(shift) <= segment_idx and abs(length_diff - shift) <= MAX_EDITS - segment_idx
]

_ENTRY_LENGTH_SQL = "(length(text) - gain)"
_START, _STOP = (
    f"({bound} * {_ENTRY_LENGTH_SQL} div {_NUM_SEGMENTS} + shift)"
    for bound in ("part", "(part + 1)")
)
_SIGNATURE_SQL = f"xxhash64({_ENTRY_LENGTH_SQL}, part, substring(text, {_START} + 1, {_STOP} - {_START}))"
_REMAINDER_SQL = f"left(text, {_START}) || substring(text, {_STOP} + 1)"


@dataclass(frozen=True)
class _Rests:
    """A task's rows, each with a hash of its removed segments and its remaining code points."""

    rows: np.ndarray
    gains: np.ndarray
    signatures: np.ndarray
    letters: np.ndarray

    @classmethod
    def of(cls, segments: pa.Table, row_indices: np.ndarray, width: int) -> "_Rests":
        """Build from the given rows of ``segments``, padding each remainder to ``width``."""
        length_diffs, signatures, remainders = (
            segments[name].take(row_indices).to_numpy()
            for name in ("gain", "signature", "rest")
        )
        code_points = remainders.astype(f"U{width}").view(np.uint32).reshape(-1, width)
        return cls(row_indices, length_diffs, signatures.view(np.uint64), code_points)

    def where(self, mask: np.ndarray) -> "_Rests":
        """Filter the rows by a boolean mask."""
        return _Rests(*(field[mask] for field in vars(self).values()))

    def without(
        self, segment_idx: int, start: int, stop: int, shifts: range
    ) -> "_Rests":
        """Remove a segment and hash it into the signature, emitting each row once per valid shift."""
        chunks = []
        for shift in shifts:
            eligible = self.where(abs(self.gains - shift) <= MAX_EDITS - segment_idx)
            span = slice(start + shift, stop + shift)
            hashes = eligible.signatures
            for code_point in eligible.letters[:, span].T:
                hashes = (
                    hashes ^ (hashes >> np.uint64(29)) ^ code_point
                ) * _HASH_MULTIPLIER
            remainders = np.delete(eligible.letters, span, axis=1)
            chunks.append((eligible.rows, eligible.gains, hashes, remainders))
        return _Rests(*map(np.concatenate, zip(*chunks)))


def _iter_candidate_indices(
    words: _Rests, entries: _Rests, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of word and entry row indices to compare, for entry remainders of ``length``."""
    encoded = pa.array(
        np.concatenate([words.signatures, entries.signatures])
    ).dictionary_encode()
    word_blocks, entry_blocks = block_ids = np.split(
        encoded.indices.to_numpy(), [len(words.rows)]
    )
    n_words, n_entries = (
        np.bincount(ids, minlength=len(encoded.dictionary)) for ids in block_ids
    )
    is_oversized = (n_words * n_entries > _CROWD) & (length >= _NUM_SEGMENTS)
    sorted_entries = entries.rows[np.argsort(entry_blocks)]
    block_ends = np.cumsum(n_entries)[word_blocks]
    pair_counts = np.where(is_oversized, 0, n_entries)[word_blocks]
    pair_ends = np.cumsum(pair_counts)
    n_pairs = pair_counts.sum()
    for offset in range(0, n_pairs, _PAIRS_PER_BATCH):
        pair_idx = np.arange(offset, min(offset + _PAIRS_PER_BATCH, n_pairs))
        word_idx = np.searchsorted(pair_ends, pair_idx, "right")
        yield words.rows[word_idx], sorted_entries[
            block_ends[word_idx] - pair_ends[word_idx] + pair_idx
        ]
    if is_oversized.any():
        words = words.where(is_oversized[word_blocks])
        entries = entries.where(is_oversized[entry_blocks])
        for segment_idx in range(_NUM_SEGMENTS):
            start = segment_idx * length // _NUM_SEGMENTS
            stop = (segment_idx + 1) * length // _NUM_SEGMENTS
            yield from _iter_candidate_indices(
                words.without(
                    segment_idx, start, stop, range(-segment_idx, segment_idx + 1)
                ),
                entries.without(segment_idx, start, stop, range(1)),
                length - stop + start,
            )


def _generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield candidate ``(word, entry)`` pairs from one partition of segments."""
    if not (batches := list(batches)):
        return
    segments = pa.Table.from_batches(batches)
    for side_filter in (pc.field("is_word"), ~pc.field("is_word")):
        signatures = segments.select(["is_word", "signature"]).filter(side_filter)[
            "signature"
        ]
        segments = segments.filter(pc.is_in(segments["signature"], signatures))
    segments = segments.combine_chunks()
    lengths = segments["size"].to_numpy()
    is_word = segments["is_word"].to_numpy()
    for length in np.unique(lengths).tolist():
        words, entries = (
            _Rests.of(
                segments,
                np.flatnonzero(side_mask & (lengths == length)),
                length + MAX_EDITS,
            )
            for side_mask in (is_word, ~is_word)
        )
        for candidate_indices in _iter_candidate_indices(words, entries, length):
            texts = [
                segments["text"].take(row_indices) for row_indices in candidate_indices
            ]
            yield from pa.table(texts, ["word", "entry"]).to_batches()


def _explode_segments(df: DataFrame, text_col: str, is_word: bool) -> DataFrame:
    segments_sql = ", ".join(map(str, _WORD_SEGMENTS if is_word else _ENTRY_SEGMENTS))
    segment_cols = F.inline(F.expr(f"array({segments_sql})")).alias(
        "part", "shift", "gain"
    )
    segments_df = df.select(
        F.col(text_col).alias("text"), F.lit(is_word).alias("is_word"), segment_cols
    )
    return segments_df.where(
        f"{_ENTRY_LENGTH_SQL} >= 0 AND {_START} >= 0 AND {_STOP} <= length(text)"
    )


def _repartition_segments(segments_df: DataFrame, estimated_rows: int) -> DataFrame:
    """Repartition segments, scaling with ``estimated_rows`` to keep partition sizes bounded.

    Skewed signature buckets are salted: their words and entries are each split into groups, and
    every ``cell`` of the resulting grid is partitioned independently. Signatures would double the
    row size, so they are recomputed after the shuffle.
    """
    n_partitions = max(task_count(segments_df), estimated_rows // _CUTS_PER_TASK + 1)
    bucketed_df = segments_df.withColumn(
        "range", F.expr(f"pmod({_SIGNATURE_SQL}, {32 * n_partitions})")
    )
    salt_counts = (
        F.expr(f"int(count_if({side_filter}) div {_CUTS_PER_TASK // 8}) + 1 AS {name}")
        for name, side_filter in (("across", "is_word"), ("down", "NOT is_word"))
    )
    skewed_buckets_df = materialize(
        bucketed_df.groupBy("range").agg(*salt_counts).where("across * down > 1")
    )
    salts_sql = """CASE
        WHEN across IS NULL THEN array(0)
        WHEN is_word THEN sequence(pmod(hash(text), across), across * down - 1, across)
        ELSE sequence(pmod(hash(text), down) * across, (pmod(hash(text), down) + 1) * across - 1)
    END"""
    return (
        bucketed_df.join(F.broadcast(skewed_buckets_df), "range", "left")
        .select(*segments_df.columns, F.explode(F.expr(salts_sql)).alias("cell"))
        .repartition(n_partitions, F.expr(_SIGNATURE_SQL), "cell")
    )


def candidate_pairs(words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return all ``(word, entry)`` pairs within two edits, plus a few false positives.

    Both inputs are scanned three times, so materialize them if they are expensive to compute.
    """
    segments_df = _explode_segments(words, "word", True).union(
        _explode_segments(dictionary, "entry", False)
    )
    estimated_rows = words.count() * len(_WORD_SEGMENTS) + dictionary.count() * len(
        _ENTRY_SEGMENTS
    )
    signatures_df = _repartition_segments(segments_df, estimated_rows).selectExpr(
        "text",
        "is_word",
        "gain",
        f"xxhash64({_SIGNATURE_SQL}, cell) AS signature",
        f"{_REMAINDER_SQL} AS rest",
        f"int({_ENTRY_LENGTH_SQL} - {_STOP} + {_START}) AS size",
    )
    return signatures_df.mapInArrow(_generate_pairs, "word string, entry string")


def nearest_spellings(words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``(word, entry, distance)`` for each word's nearest entry within two edits, if any.

    ``words`` must have distinct ``word`` values and ``dictionary`` distinct ``entry`` values. There
    are no false negatives, and ties resolve to the first entry in code-point order.
    """
    distance = F.levenshtein("word", "entry", MAX_EDITS).alias("distance")
    scored_df = candidate_pairs(words, dictionary).select("word", "entry", distance)
    return keep_first(scored_df.where("distance >= 0"), ["word"], ["distance", "entry"])
