"""Weighted source mixing with exact word budgets.

Each source gets a word budget and contributes all its documents once per full epoch in that budget.
To fill the remainder, its documents are ordered by hash, and a distributed prefix sum of their word
counts locates the document and word where the budget ends. This cutoff is one row per source, so
the texts themselves are never sorted. Only built-in Spark functions are used.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    select_texts,
    row_as_struct,
)
from fieldlake.operators.keyed import broadcast_if_small, skew_join
from fieldlake.operators.ordered import number_rows, sum_before
from fieldlake.session import materialize

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
type Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Source mixing parameters.

    The total budget is ``share`` times the corpus word count. Each source is capped at
    ``max_epochs`` epochs.
    """

    weighting: Weighting
    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0


def weights_by_source(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    weight = F.lit(0.0)
    for name, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(name), float(value)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources in code point order, with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = number_rows(sources, [], [F.col("source").asc_nulls_last()], "rank")
        index = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit(list(map(float, weights)))[index]
        ).drop("rank")

    return assign_weights


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``source, source_size, target``, redistributing capped sources' excess by weight."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(config.weighting(totals))
    weight = F.col("weight")
    max_words = F.col("source_size") * float(config.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        remaining_words = F.sum("source_size") * config.share - F.sum(
            max_words * is_capped.cast("int")
        )
        (next_ratio,) = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_ratio is None or next_ratio <= words_per_weight:
            target = F.least(max_words, weight * words_per_weight)
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = next_ratio


def _compute_epoch_cutoffs(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's full ``epochs`` and its partial epoch's ``cut_key, cut_words``."""
    budgets = _compute_source_targets(doc_sizes, config).selectExpr(
        "*",
        "bigint(round(target)) div greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS remainder",
    )
    key_totals = doc_sizes.groupBy("source", "key").agg(
        F.sum("size").alias("words"), F.count("*").alias("repeats")
    )
    prefix_sums = sum_before(key_totals, ["source"], ["key"], F.col("words"), "before")
    cutoffs = (
        skew_join(prefix_sums, broadcast_if_small(budgets), ["source"])
        .where("before <= remainder AND remainder < before + words")
        .selectExpr(
            "source", "key AS cut_key", "(remainder - before) div repeats AS cut_words"
        )
    )
    return broadcast_if_small(
        materialize(skew_join(budgets, cutoffs, ["source"], "left"))
    )


def _with_shuffle_key(
    docs: DataFrame, config: MixConfig, *extra_cols: Column
) -> DataFrame:
    rows = select_texts(
        docs, F.col("source").cast("string").alias("source"), *extra_cols
    )
    return rows.withColumn("key", F.xxhash64(F.lit(config.seed), "doc_id", "text"))


def _compute_document_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long")
    return materialize(
        _with_shuffle_key(docs, config).select(
            "doc_id", "source", "key", word_count.alias("size")
        )
    )


def allocate_words(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate each source's word budget to its documents.

    Returns ``doc_id, size, source_size, target, taken, source`` for each row, where ``taken`` is the
    number of words sampled across all epochs.

    Each source contributes exactly its target, rounded to a whole word. Sampling order depends only
    on the seed, id and text, so results are deterministic regardless of partitioning. Null texts
    have no words, a null source is treated as a separate source, and null ids are sampled normally.
    Duplicate rows are all counted and sampled together; at the cutoff they split the remaining
    words equally, rounded down. Empty input returns no rows.
    """
    doc_sizes = _compute_document_sizes(docs, config)
    last_epoch_words = (
        "CASE WHEN key < cut_key THEN size WHEN key = cut_key THEN cut_words ELSE 0 END"
    )
    return skew_join(
        doc_sizes, _compute_epoch_cutoffs(doc_sizes, config), ["source"]
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        f"epochs * size + least(size, {last_epoch_words}) AS taken",
        "source",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix defined by :func:`allocate_words`, emitting a row once per epoch that uses it.

    The copy at a source's cutoff is truncated after its last allocated word, and ``n_chars`` is
    updated if that column exists. Rows without words are always excluded.
    """
    rows = _with_shuffle_key(docs, config, row_as_struct()).where(
        F.col("text").rlike(WORD_PATTERN)
    )
    cutoffs = _compute_epoch_cutoffs(_compute_document_sizes(docs, config), config)
    copies = skew_join(
        rows.select("source", "key", "row"), cutoffs, ["source"]
    ).selectExpr(
        "row",
        "cut_words",
        """explode(concat(
            array_repeat(false, int(epochs) + int(key < cut_key)),
            array_repeat(true, int(key = cut_key AND cut_words > 0)))) AS is_cut""",
    )
    tokens = F.regexp_extract_all(
        "row.text", F.lit(rf"\G{WHITESPACE_PATTERN}*+{WORD_PATTERN}"), 0
    )
    truncated_text = F.array_join(
        F.slice(tokens, 1, F.col("cut_words").cast("int")), ""
    )
    truncated_row = F.col("row").withField("text", truncated_text)
    if "n_chars" in docs.columns:
        truncated_row = truncated_row.withField("n_chars", F.length(truncated_text))
    output_row = F.when(F.col("is_cut"), truncated_row).otherwise(F.col("row"))
    return copies.select(output_row.alias("row")).select("row.*")
