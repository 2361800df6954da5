"""Detect duplicate publication records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.evaluation import compute_once
from fieldlake.functions.json_values import read_json
from fieldlake.operators.graphs import connected_components
from fieldlake.operators.keyed import skew_join
from fieldlake.session import materialize

_MATCH_KEY_COLUMNS = ["kind", "source_name", "value"]


def _build_match_keys(
    publications: DataFrame, identifiers: DataFrame | None
) -> DataFrame:
    """Return the match keys for each row: its ID, DOI and source identifiers."""
    doi = read_json(
        F.col("entity_description__reference"), "struct<doi: string>", True
    )["doi"]
    match_keys = (
        compute_once(publications, doi=F.lower(F.trim(doi)))
        .selectExpr(
            "row_id",
            "'' AS source_name",
            "stack(2, 'id', id, 'doi', doi) AS (kind, value)",
        )
        .where("kind = 'id' OR value <> ''")
    )
    if identifiers is None:
        return match_keys
    source_keys = (
        identifiers.where("source_name <> '' AND value <> ''")
        .selectExpr(
            "parent_row_id AS row_id", "source_name", "'source' AS kind", "value"
        )
        .join(publications, "row_id", "left_semi")
    )
    return match_keys.unionByName(source_keys)


def cluster_duplicates(
    publications: DataFrame, identifiers: DataFrame | None
) -> DataFrame:
    """Assign each row a duplicate cluster ID (the cluster's minimum row ID) and cluster size.

    Rows that share a match key are connected to the one with the minimum row ID rather than
    pairwise, so the number of edges never exceeds the number of match key rows.
    """
    match_keys = materialize(_build_match_keys(publications, identifiers))
    duplicate_keys = (
        match_keys.groupBy(*_MATCH_KEY_COLUMNS)
        .agg(F.min("row_id").alias("target"), F.count("*").alias("bearers"))
        .where("bearers > 1")
    )
    edges = skew_join(match_keys, duplicate_keys, _MATCH_KEY_COLUMNS).selectExpr(
        "row_id AS source", "target"
    )
    components = connected_components(edges).toDF("row_id", "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    labelled_df = (
        publications.select("row_id")
        .join(components, "row_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "row_id"))
    )
    return skew_join(labelled_df, cluster_sizes, ["cluster_id"], "left").fillna(
        {"cluster_size": 1}
    )
