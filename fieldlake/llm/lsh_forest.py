"""A sort-based implementation of LSH Forest (Bawa, Condie and Ganesan, 2005).

Each tree labels a text with a sequence of MinHash values, and two texts share the first d values
with probability similarity ** d. Sorting by label makes every subtree a contiguous run of rows, so
a short lookahead finds the neighbours with the longest common prefix. Depth is adaptive: each
region uses the smallest depth at which it contains at most ``capacity`` texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.shingles import SimilarityConfig, hash_shingle_sets
from fieldlake.llm.words import to_list_array, counts_to_offsets, mix64, split_batches

# A label is two integers: head hashes the first ``min_depth`` values, and tail packs one byte for
# each remaining value.
_TAIL_DEPTH = 8


@dataclass(frozen=True)
class LSHForestConfig:
    """LSH forest parameters.

    ``miss_rate`` is the probability that a pair exactly at the similarity threshold does not share
    a region in any tree.
    """

    min_depth: int = 5
    capacity: int = 8
    miss_rate: float = 1e-6
    seed: int = 0

    def trees(self, similarity: SimilarityConfig) -> int:
        """Return the number of trees needed to stay within ``miss_rate``."""
        miss_prob = 1 - similarity.threshold**self.min_depth
        return (
            math.ceil(math.log(self.miss_rate) / math.log(miss_prob))
            if miss_prob
            else 1
        )


def _compute_labels(
    hashes: np.ndarray, offsets: np.ndarray, forest: LSHForestConfig, num_trees: int
) -> pa.Array:
    """Compute each shingle set's ``(head, tail)`` label per tree. Empty sets get no labels."""
    is_nonempty = np.diff(offsets) > 0
    depth = forest.min_depth + _TAIL_DEPTH
    starts = offsets[:-1][is_nonempty]
    values = hashes.astype(np.uint32) | 1
    salts = np.random.default_rng(forest.seed).integers(
        0, 1 << 64, num_trees * depth, np.uint64
    )
    minhashes = np.empty((len(salts), len(starts)), np.uint64)
    permuted = np.empty_like(values)
    for row, multiplier in enumerate(salts.astype(np.uint32) | 1):
        minhashes[row] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    signatures = mix64(minhashes.T + salts).reshape(len(starts) * num_trees, depth)
    heads = signatures[:, : forest.min_depth].sum(axis=1).view(np.int64)
    tails = (
        signatures[:, forest.min_depth :]
        .astype(np.uint8, order="C")
        .ravel()
        .view(">i8")
    )
    labels = pa.record_batch({"head": heads, "tail": tails.astype(np.int64)})
    return to_list_array(
        counts_to_offsets(is_nonempty * num_trees), labels.to_struct_array()
    )


def label_texts(
    df: DataFrame, similarity: SimilarityConfig, forest: LSHForestConfig
) -> DataFrame:
    """Replace ``text`` with its shingle set ``size`` and its LSH ``labels``."""
    num_trees = forest.trees(similarity)

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, offsets = hash_shingle_sets(batch["text"], similarity)
            with_size = batch.drop_columns("text").append_column(
                "size", pa.array(np.diff(offsets))
            )
            yield with_size.append_column(
                "labels", _compute_labels(hashes, offsets, forest, num_trees)
            )

    passthrough_ddl = df.drop("text").schema.toDDL()
    schema = (
        f"{passthrough_ddl}, size long, labels array<struct<head: long, tail: long>>"
    )
    return df.mapInArrow(label_partition, schema)


def _common_prefix_lengths(
    leaves: pa.RecordBatch, forest: LSHForestConfig
) -> np.ndarray:
    """Return a matrix where ``[i, d]`` is the common prefix length of rows i and i + d + 1."""
    heads = leaves["head"].to_numpy()
    tails = leaves["tail"].to_numpy()
    byte_matches = (tails[1:] ^ tails[:-1]).astype(">i8").view(np.uint8).reshape(
        -1, _TAIL_DEPTH
    ) == 0
    tail_lengths = byte_matches.cumprod(axis=1).sum(axis=1)
    adjacent_lengths = np.where(
        heads[1:] == heads[:-1], forest.min_depth + tail_lengths, 0
    )
    padded = np.append(adjacent_lengths, np.zeros(forest.capacity, np.int64))
    windows = np.lib.stride_tricks.sliding_window_view(padded, forest.capacity)
    return np.minimum.accumulate(windows, axis=1)


def _compute_regions(
    leaves: pa.RecordBatch,
    boundary_heads: list[int],
    similarity: SimilarityConfig,
    forest: LSHForestConfig,
) -> pa.RecordBatch:
    """Find each leaf's region depth and the later leaves in that region passing the size filter."""
    prefix_lengths = _common_prefix_lengths(leaves, forest)
    # If capacity + 1 rows share a prefix, each row's region must be deeper than that prefix.
    overflow_depths = np.append(
        np.zeros(forest.capacity, np.int64), prefix_lengths[:, -1]
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        overflow_depths, forest.capacity + 1
    )
    depths = np.maximum(windows.max(axis=1) + 1, forest.min_depth)
    rows, distances = np.nonzero(prefix_lengths >= depths[:, None])
    neighbour_rows = rows + distances + 1
    sizes, (numerator, denominator) = leaves["size"].to_numpy(), similarity.ratio
    smaller, larger = np.sort([sizes[rows], sizes[neighbour_rows]], axis=0)
    size_mask = denominator * smaller >= numerator * larger
    counts = np.bincount(rows[size_mask], minlength=len(depths))
    is_crowded = (depths > forest.min_depth) | np.isin(
        leaves["head"].to_numpy(), boundary_heads
    )
    columns = {
        "node": leaves["node"],
        "depth": depths,
        "is_crowded": is_crowded,
        "neighbours": to_list_array(
            counts_to_offsets(counts), leaves["node"].take(neighbour_rows[size_mask])
        ),
    }
    return pa.record_batch(columns).filter(is_crowded | (counts > 0))


def _scan_sorted_partition(
    similarity: SimilarityConfig,
    forest: LSHForestConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the regions of one sorted partition.

    Boundary regions may continue in an adjacent partition, so they are flagged ``is_crowded``.
    """
    overlap, boundary_heads = [], []
    for batch in batches:
        leaves = pa.concat_batches([*overlap, batch])
        boundary_heads = boundary_heads or [leaves["head"][0].as_py()]
        yield _compute_regions(leaves, boundary_heads, similarity, forest)
        overlap = [leaves[-forest.capacity :]]
    for leaves in overlap:
        yield _compute_regions(leaves, [leaves["head"][-1].as_py()], similarity, forest)


def find_candidate_neighbours(
    labelled: DataFrame, similarity: SimilarityConfig, forest: LSHForestConfig
) -> DataFrame:
    """Return ``node, is_crowded, neighbours`` for distinct nodes with a collision in any tree.

    Each pair is listed under one of its nodes. Among regions deeper than ``min_depth``, a node keeps
    only the deepest. It is then flagged ``is_crowded``, because some nodes that share its first
    ``min_depth`` values are omitted. Labels are range-partitioned, so a large region can span
    multiple tasks.
    """
    sort_cols = "head", "tail", "node"
    leaves = labelled.select("node", "size", F.inline("labels"))
    sorted_leaves = leaves.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    regions = sorted_leaves.mapInArrow(
        partial(_scan_sorted_partition, similarity, forest),
        "node binary, depth long, is_crowded boolean, neighbours array<binary>",
    )
    min_depth_neighbours = F.collect_set(
        F.when(F.col("depth") == forest.min_depth, F.col("neighbours"))
    )
    deepest_neighbours = F.max(F.struct("depth", "neighbours")).neighbours
    return regions.groupBy("node").agg(
        F.bool_or("is_crowded").alias("is_crowded"),
        F.array_union(F.flatten(min_depth_neighbours), deepest_neighbours).alias(
            "neighbours"
        ),
    )
