"""Toxicity scoring with a factorization machine over hashed terms.

Terms are words and word prefixes, so inflected forms share features. Each term has a linear weight
and a latent vector that models pairwise interactions: an insult combined with the mention of a
group can score higher than the two separately. Spark counts terms in a bounded sample of labelled
texts, and terms found in at least two texts form the vocabulary. Scoring takes a single scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from tempfile import TemporaryFile
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.corpus import select_texts
from fieldlake.llm.factorization import (
    ENTRY_DTYPE,
    FactorizationMachine,
    TrainingConfig,
    SparseRows,
    DiskBackedSparseRows,
)
from fieldlake.llm.words import (
    RollingHash,
    tokenize_letters,
    counts_to_offsets,
    find_run_starts,
    split_batches,
)
from fieldlake.session import materialize_with_counts

THRESHOLD = 0.3

_PREFIX_LENGTHS = range(3, 8)
# Term frequency saturates at one occurrence per this many words and is square-root scaled below.
_REFERENCE_WORD_COUNT = 100
_EXAMPLES_PER_FETCH = 200


@dataclass(frozen=True)
class Training:
    """Training settings. At most ``sample_rows`` labelled rows are sampled by a hash of their id.

    A term whose G statistic against the label is below ``min_evidence`` gets a narrow prior on its
    linear weight. Its latent vector is trained as usual, since it may matter in interactions.
    """

    sample_rows: int = 20_000
    min_evidence: float = 8.0
    fitting: TrainingConfig = TrainingConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and its sorted term hashes, which index its feature columns."""

    terms: np.ndarray
    machine: FactorizationMachine


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and 32-bit hash of each term occurrence, and each text's word count."""
    words = tokenize_letters(texts)
    hasher = RollingHash(words.units)
    text_indices = words.owners()
    lengths = words.ends - words.starts
    occurrences = [(text_indices, hasher(words.starts, words.ends) >> np.uint64(32))]
    for prefix_length in _PREFIX_LENGTHS:
        longer_words = np.flatnonzero(lengths > prefix_length)
        starts = words.starts[longer_words]
        occurrences.append(
            (
                text_indices[longer_words],
                hasher(starts, starts + prefix_length) & np.uint64(0xFFFFFFFF),
            )
        )
    text_indices, terms = map(np.concatenate, zip(*occurrences))
    return text_indices, terms.view(np.int64), words.counts


def _count_pairs(
    text_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text index, 32-bit value) pairs and their counts."""
    pairs = np.sort(text_indices << 32 | values)
    run_starts = find_run_starts(pairs)
    return (
        pairs[run_starts] >> 32,
        pairs[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(pairs)),
    )


def _normalize_term_frequency(
    term_counts: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    return np.sqrt(np.minimum(term_counts * _REFERENCE_WORD_COUNT / n_words, 1))


def _extract_features(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    text_indices, hashes, n_words = _hash_terms(texts)
    encoded = pa.array(hashes).dictionary_encode()
    unique_hashes = encoded.dictionary.to_numpy()
    start, end = (
        np.searchsorted(terms, unique_hashes, side) for side in ("left", "right")
    )
    columns = np.where(start < end, start, -1)[encoded.indices.to_numpy()]
    text_indices, columns, term_counts = _count_pairs(
        text_indices[columns >= 0], columns[columns >= 0]
    )
    values = _normalize_term_frequency(term_counts, n_words[text_indices])
    offsets = counts_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    return SparseRows(offsets, columns.astype(np.int32), values.astype(np.float32))


def _compute_term_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document count (``texts``) and ``toxic`` and ``clean`` weights per batch.

    Long texts contain rare terms by chance, so a single occurrence is weighted less than repeated
    ones. Weights are stored as integer thousandths so that sums do not depend on row order.
    """
    for batch in split_batches(batches, 1 << 20):
        text_indices, terms, n_words = _hash_terms(batch["text"])
        text_indices, terms, term_counts = _count_pairs(text_indices, terms)
        weights = np.round(
            1000
            * np.log2(1 + term_counts)
            * _normalize_term_frequency(term_counts, n_words[text_indices])
        )
        encoded, labels = (
            pa.array(terms).dictionary_encode(),
            batch["label"].to_numpy()[text_indices],
        )
        stat_weights = {
            "texts": None,
            "toxic": weights * labels,
            "clean": weights * (1 - labels),
        }
        sums = {
            name: np.bincount(encoded.indices, stat_weights[name]).astype(np.int64)
            for name in stat_weights
        }
        yield pa.record_batch({"term": encoded.dictionary} | sums)


def _build_vocabulary(
    sample: DataFrame, toxic_fraction: float, training: Training
) -> pa.Table:
    """Return each ``term`` and its weight's prior scale (``spread``), from its smoothed log odds ratio."""
    partial_stats = sample.mapInArrow(
        _compute_term_stats, "term long, texts long, toxic long, clean long"
    )
    totals = (
        partial_stats.groupBy("term")
        .sum("texts", "toxic", "clean")
        .toDF(*partial_stats.columns)
    )
    terms = totals.where("texts > 1")
    class_stats = (F.col("toxic") / 1000, toxic_fraction), (
        F.col("clean") / 1000,
        1 - toxic_fraction,
    )
    total_weight = sum(observed for observed, _ in class_stats)
    g_statistic = 2 * sum(
        observed * F.zeroifnull(F.ln(F.try_divide(observed, total_weight * p)))
        for observed, p in class_stats
    )
    toxic_rate, clean_rate = (observed / p + 2 for observed, p in class_stats)
    effect_size = F.when(
        g_statistic >= training.min_evidence, F.abs(F.ln(toxic_rate / clean_rate)) / 3
    )
    spread = F.greatest(F.least(effect_size.otherwise(0), F.lit(1)), F.lit(0.05))
    return terms.select("term", spread.alias("spread")).toArrow().sort_by("term")


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("long")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.expr("bigint(bool_or(toxic = 1)) AS label")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    labelled_docs = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    return labelled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def _store_examples(
    sample: DataFrame, n_rows: int, terms: np.ndarray, file: BinaryIO
) -> tuple[DiskBackedSparseRows, np.ndarray]:
    """Write the sample's features to ``file`` and return them with the labels, ordered by id.

    Features are several times the size of their texts, so they are fetched a few rows at a time.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = _extract_features(batch["text"], terms)
            entries = np.empty(len(features.columns), ENTRY_DTYPE)
            entries["column"], entries["value"] = features.columns, features.values
            packed = [
                row.tobytes() for row in np.split(entries, features.offsets[1:-1])
            ]
            yield batch.drop_columns("text").append_column(
                "entries", pa.array(packed, pa.binary())
            )

    examples = sample.mapInArrow(
        featurize_batches, "doc_id long, label long, entries binary"
    )
    example_iter = examples.repartition(
        n_rows // _EXAMPLES_PER_FETCH + 1, "doc_id"
    ).toLocalIterator()
    row_metadata = [
        (doc_id, label, file.write(entries)) for doc_id, label, entries in example_iter
    ]
    ids, labels, sizes = np.array(row_metadata, np.int64).reshape(-1, 3).T
    order = np.argsort(ids)
    return (
        DiskBackedSparseRows(file, counts_to_offsets(sizes)[order], sizes[order]),
        labels[order],
    )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, training: Training = Training()
) -> ToxicityModel:
    """Train a model on the documents labelled 1 or 0 in ``labels`` (``doc_id, toxic``).

    Label rows containing a null are ignored. Examples are deduplicated by id: an id is toxic if any
    of its labels is, and its first text in code point order is used. Unless both classes are present,
    the model returns a constant score: close to the only label, or 0.1 if there are no examples.
    """
    sample, counts = materialize_with_counts(
        _sample_labelled_docs(docs, labels, training.sample_rows),
        all=F.lit(True),
        toxic=F.col("label") == 1,
    )
    vocabulary = pa.table({"term": np.empty(0, np.int64), "spread": np.empty(0)})
    if 0 < counts["toxic"] < counts["all"]:
        vocabulary = _build_vocabulary(
            sample, counts["toxic"] / counts["all"], training
        )
    terms = vocabulary["term"].to_numpy()
    with TemporaryFile() as file:
        features, targets = _store_examples(sample, counts["all"], terms, file)
        spreads = vocabulary["spread"].to_numpy()
        machine = FactorizationMachine.fit(features, targets, spreads, training.fitting)
    return ToxicityModel(terms, machine)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic. Null counts as empty; text is never truncated."""

    @F.arrow_udf("double")
    def toxicity_score(texts: pa.Array) -> pa.Array:
        chunks = split_batches([pa.record_batch({"text": texts})])
        features = (_extract_features(chunk["text"], model.terms) for chunk in chunks)
        return pa.array(
            np.concatenate([[], *map(model.machine.probabilities, features)])
        )

    return toxicity_score(F.coalesce(text.cast("string"), F.lit("")))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id, score, predicted`` per row; ``predicted`` is 1 at or above the threshold.

    Ids are passed through, so they may be null or duplicated. Empty input returns no rows.
    """
    scored = select_texts(docs).select(
        "doc_id", toxicity(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold. Each row is scored independently."""
    return docs.where(toxicity(F.col("text"), model) < threshold)
