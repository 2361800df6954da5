"""Near-duplicate detection: generate MinHash candidates, verify on full shingle sets, then cluster.

Identical texts map to one node, so exact duplicates add no comparisons. An LSH forest generates each
node's candidate neighbours by longest common prefix. It omits some pairs in regions that exceed its
capacity, and :mod:`fieldlake.llm.prefix_filter` recovers the relevant ones exactly. The false
negative rate is therefore bounded by the forest's ``miss_rate`` regardless of cluster size, and
there are no false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.corpus import keep_canonical_rows, select_texts, row_as_struct
from fieldlake.llm.lsh_forest import (
    LSHForestConfig,
    label_texts,
    find_candidate_neighbours,
)
from fieldlake.llm.prefix_filter import (
    generate_star_pairs,
    build_prefix_index,
    generate_cross_component_pairs,
)
from fieldlake.llm.shingles import SimilarityConfig, confirmed
from fieldlake.operators.graphs import connected_components
from fieldlake.operators.keyed import broadcast_if_small, skew_join
from fieldlake.session import materialize


def _node_id() -> Column:
    """Return the content hash used as the node id: the first 128 bits of the text's SHA-256."""
    return F.unhex(F.left(F.sha2("text", 256), F.lit(32))).alias("node")


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    ordered_exprs = (
        "least(source, target) AS source",
        "greatest(source, target) AS target",
    )
    return pairs.selectExpr(*ordered_exprs).distinct()


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _get_candidate_texts(docs: DataFrame, lsh_candidates: DataFrame) -> DataFrame:
    """Return ``node, is_crowded, text`` for each distinct node in the LSH candidates."""
    neighbours = lsh_candidates.select(F.explode("neighbours"), F.lit(False))
    all_nodes = lsh_candidates.select("node", "is_crowded").union(neighbours)
    distinct_nodes = materialize(
        all_nodes.groupBy("node").agg(F.bool_or("is_crowded").alias("is_crowded"))
    )
    rows = (
        select_texts(docs)
        .select(_node_id(), "text")
        .join(broadcast_if_small(distinct_nodes), "node")
    )
    return materialize(rows.dropDuplicates(["node"]))


def _cluster_rows(
    docs: DataFrame, similarity: SimilarityConfig, forest: LSHForestConfig
) -> DataFrame:
    """Return each row's ``doc_id, node, size`` and its cluster's ``first`` row and ``group_size``."""
    hashed_docs = select_texts(docs).select("doc_id", _node_id(), "text")
    rows = materialize(label_texts(hashed_docs, similarity, forest))
    nodes = rows.drop("doc_id").dropDuplicates(["node"])
    lsh_candidates = materialize(find_candidate_neighbours(nodes, similarity, forest))
    texts = _get_candidate_texts(docs, lsh_candidates)
    overflow_texts = texts.where("is_crowded")
    prefix_index = materialize(build_prefix_index(overflow_texts, similarity))

    lsh_pairs = lsh_candidates.selectExpr(
        "node AS source", "explode(neighbours) AS target"
    )
    candidate_pairs = _deduplicate_pairs(
        lsh_pairs.union(generate_star_pairs(prefix_index, similarity))
    )
    components = connected_components(confirmed(candidate_pairs, texts, similarity))
    cross_pairs = generate_cross_component_pairs(
        _with_components(prefix_index, components), overflow_texts, similarity
    )
    cross_edges = materialize(
        confirmed(_deduplicate_pairs(cross_pairs), texts, similarity)
    )
    if not cross_edges.isEmpty():
        components = connected_components(cross_edges.union(components))

    members = _with_components(rows.drop("labels"), components)
    canonical_row = F.min(F.expr("struct(doc_id IS NULL AS is_unnamed, doc_id, node)"))
    clusters = members.where("size > 0").groupBy("component")
    cluster_stats = clusters.agg(
        canonical_row.alias("first"), F.count("*").alias("group_size")
    )
    return skew_join(
        members, cluster_stats.where("group_size > 1"), ["component"], "left"
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept, group_size`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and is null only if all its
    ids are null. Null texts and texts without words match nothing. Texts are never truncated. Rows
    are matched on text only, even if they share an id, and duplicate rows get the same result.
    Empty input returns no rows.
    """
    component_id = F.expr("if(group_size IS NULL, doc_id, first.doc_id)")
    return _cluster_rows(docs, similarity, forest).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per :func:`find_near_duplicates` component."""
    duplicates = _cluster_rows(docs, similarity, forest).where("group_size > 1")
    duplicate_groups = duplicates.groupBy(
        F.col("node").alias("digest"),
        F.expr("node = first.node AS stays"),
        F.col("first.doc_id").alias("keep_id"),
    ).agg(F.expr("count_if(doc_id <=> first.doc_id) > 1 AS tied"))
    rows = select_texts(docs, row_as_struct()).select(
        "doc_id", _node_id().alias("digest"), "row"
    )
    return keep_canonical_rows(rows, materialize(duplicate_groups))
