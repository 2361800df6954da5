"""Exact candidate generation for dense clusters of texts, without enumerating all similar pairs.

Shingles are ordered by ascending frequency. The overlap of two sets is bounded by the shorter of
their suffixes from the first common shingle (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008). So only a prefix of each set is indexed, and texts that only share
boilerplate are never compared. A large cluster of true near duplicates would still produce all its
pairs, so each text is first compared with the most central text of each of its shingles. After
that, only texts outside a shingle's largest component are joined with the rest. The join compares
parity bitmaps (Sandes et al., "Bitmap Filter", 2017) and emits only the pairs they cannot prune.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.llm.shingles import SimilarityConfig, hash_shingle_sets
from fieldlake.llm.words import to_list_array, split_batches
from fieldlake.operators.keyed import skew_join
from fieldlake.session import materialize

# Plain non-null columns keep the join's generated code small enough for the JVM to compile.
_PARITY_COLUMNS = [f"parity{word}" for word in range(32)]


def build_prefix_index(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index the shared shingles in each text's prefix as ``shingle, node, size, rest``.

    ``size`` is the size of the shingle set, and ``rest`` is the suffix length from that shingle.
    """

    def compute_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, offsets = hash_shingle_sets(batch["text"], similarity)
            shingles = to_list_array(offsets, hashes.view(np.int64))
            yield pa.record_batch({"node": batch["node"], "shingles": shingles})

    entries = (
        texts.select("node", "text")
        .mapInArrow(compute_shingle_sets, "node binary, shingles array<long>")
        .selectExpr("node", "bigint(size(shingles)) AS size", "shingles")
        .selectExpr("node", "size", "explode(shingles) AS shingle")
    )
    shared_shingles = entries.groupBy("shingle").count().where("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    suffix_length = F.row_number().over(frequency_window).cast("long")
    numerator, denominator = similarity.ratio
    return (
        skew_join(entries, shared_shingles, ["shingle"])
        .select("shingle", "node", "size", suffix_length.alias("rest"))
        .where(denominator * F.col("rest") >= numerator * F.col("size"))
    )


def _can_meet_threshold(
    similarity: SimilarityConfig, overlap: Column, other_size: Column
) -> Column:
    numerator, denominator = similarity.ratio
    return (numerator + denominator) * overlap >= numerator * (
        F.col("size") + other_size
    )


def _passes_positional_filter(similarity: SimilarityConfig) -> Column:
    return _can_meet_threshold(
        similarity, F.least("rest", "other.rest"), F.col("other.size")
    )


def generate_star_pairs(index: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each index entry with its shingle's most central node, as ``source, target``.

    The most central node is the one with the smallest fraction of rarer shingles.
    """
    centrality = F.expr("struct(rest / size, node)")
    centres = index.groupBy("shingle").agg(
        F.max_by(F.struct("node", "size", "rest"), centrality).alias("other")
    )
    return (
        skew_join(index, centres, ["shingle"])
        .where(F.expr("node <> other.node") & _passes_positional_filter(similarity))
        .selectExpr("node AS source", "other.node AS target")
    )


def _build_parity_bitmaps(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build a parity bitmap for each text by flipping one bit per shingle.

    The Hamming distance of two bitmaps is at most the size of their sets' symmetric difference.
    """

    def compute_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, offsets = hash_shingle_sets(batch["text"], similarity)
            word_indices, bit_indices = np.divmod(
                hashes.view(np.int64) % (64 * len(_PARITY_COLUMNS)), 64
            )
            row_indices = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            bitmaps = np.zeros((len(_PARITY_COLUMNS), batch.num_rows), np.int64)
            np.bitwise_xor.at(bitmaps, (word_indices, row_indices), 1 << bit_indices)
            yield pa.record_batch([batch["node"], *bitmaps], ["node", *_PARITY_COLUMNS])

    schema = ", ".join(
        ["node binary", *(f"{column} long" for column in _PARITY_COLUMNS)]
    )
    return texts.select("node", "text").mapInArrow(compute_bitmaps, schema).fillna(0)


def _passes_bitmap_filter(similarity: SimilarityConfig) -> Column:
    numerator, denominator = similarity.ratio
    bit_counts = (f"bit_count({column} ^ other.{column})" for column in _PARITY_COLUMNS)
    hamming_distance = F.expr(f"bigint({' + '.join(bit_counts)})")
    total_size = F.expr("size + other.size")
    return (denominator + numerator) * hamming_distance <= (
        denominator - numerator
    ) * total_size


def generate_cross_component_pairs(
    index: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all candidate pairs that could connect two components.

    ``index`` must include each node's ``component``.
    """
    component_stats = index.groupBy("shingle", "component").agg(
        F.count("*").alias("members"), F.min("size").alias("size")
    )
    shingle_stats = (
        component_stats.groupBy("shingle")
        .agg(
            F.max_by("component", F.struct("members", "component")).alias("main"),
            F.min("size").alias("least_size"),
            F.count("*").alias("components"),
        )
        .where("components > 1")
    )
    is_candidate = _can_meet_threshold(similarity, F.col("rest"), F.col("least_size"))
    candidates = skew_join(index, shingle_stats, ["shingle"]).where(is_candidate)
    candidates = materialize(
        candidates.join(_build_parity_bitmaps(texts, similarity), "node")
    )
    other = F.struct("node", "size", "rest", "component", *_PARITY_COLUMNS).alias(
        "other"
    )
    is_canonical_pair = F.expr("other.component = main OR other.component < component")
    return (
        candidates.where("component <> main")
        .join(candidates.select("shingle", other), "shingle")
        .where(
            is_canonical_pair
            & _passes_positional_filter(similarity)
            & _passes_bitmap_filter(similarity)
        )
        .selectExpr("node AS source", "other.node AS target")
    )
