"""Connected components and reachability over edge lists with ``source`` and ``target``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.operators.keyed import skew_join
from fieldlake.session import materialize, materialize_with_counts


def _label_components(
    sources: np.ndarray, targets: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each zero-indexed node with the minimum index in its connected component."""
    labels = np.arange(n_nodes)
    while not np.array_equal(
        source_labels := labels[sources], target_labels := labels[targets]
    ):
        np.minimum.at(
            labels,
            np.maximum(source_labels, target_labels),
            np.minimum(source_labels, target_labels),
        )
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
    return labels


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch's edges with star graphs that have the same connected components."""
    for batch in batches:
        nodes = pa.concat_arrays(batch.columns).unique().sort()
        sources, targets = (
            pc.index_in(column, nodes).to_numpy() for column in batch.columns
        )
        labels = _label_components(sources, targets, len(nodes))
        leaves = np.flatnonzero(labels != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(leaves), nodes.take(labels[leaves])], batch.schema.names
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("source").alias("target")).agg(
        F.min("target").alias("least")
    )
    joined = skew_join(edges, min_neighbours, ["target"], "left")
    return joined.select("source", F.coalesce("least", "target").alias("target"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("source").agg(F.min("target").alias("least"))
    joined = skew_join(edges, min_neighbours, ["source"])
    return joined.selectExpr(
        "if(target = least, source, target) AS source", "least AS target"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node is either only a target, or the source of its only edge."""
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (node, is_source)"
    )
    node_checks = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_source) AND count(*) > 1 AS tangled")
    )
    return node_checks.where("tangled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for linked nodes, where the component id is its minimum node.

    The minimum node itself has no row in the result.

    Uses the alternating star algorithm (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014): the edge list never grows and no task has to collect a whole neighbourhood. Tasks
    contract their edges locally before each iteration, which eliminates most of the iterations.
    """
    edges = edges.where("source <> target").selectExpr(
        "greatest(source, target) AS source", "least(source, target) AS target"
    )
    while True:
        edges = materialize(
            edges.distinct().mapInArrow(_contract_batches, edges.schema)
        )
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = _small_star(_large_star(edges))


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return ``(source, target, hops)`` with the shortest path length for every reachable pair.

    Once all distances up to n are known, a longer shortest path is a path of exactly n hops followed
    by a known one. On chains, each iteration therefore doubles n. With high fan-out, long strides
    would produce many duplicate paths to the same node, so the stride shrinks, down to a single hop.
    Cycles add no extra rows, and self-pairs are excluded.
    """
    distinct_edges = (
        edges.where("source <> target").select("source", "target").distinct()
    )
    paths, counts = materialize_with_counts(
        distinct_edges.withColumn("hops", F.lit(1)), longest=F.lit(True)
    )
    depth, edge_count = 1, counts["longest"]
    while counts["longest"]:
        fan_out = counts["longest"] / edge_count
        stride = max(1, min(depth, int(2 * depth / fan_out)))
        frontier = paths.where(F.col("hops") == depth).selectExpr(
            "source", "target AS via"
        )
        suffix_paths = paths.where(F.col("hops") <= stride).withColumnRenamed(
            "source", "via"
        )
        extended_paths = (
            skew_join(frontier, suffix_paths, ["via"])
            .where("source <> target")
            .select("source", "target", (F.col("hops") + depth).alias("hops"))
        )
        depth += stride
        paths_by_pair = paths.unionByName(extended_paths).groupBy("source", "target")
        paths, counts = materialize_with_counts(
            paths_by_pair.agg(F.min("hops").alias("hops")),
            longest=F.col("hops") == depth,
        )
    return paths
