"""Enrich the catalog's raster and tabular resources with dataset metadata."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.arrays import coalesce_to_empty
from fieldlake.functions.geometry import BOUNDS, hex_wkb_bounds
from fieldlake.functions.json_values import record
from fieldlake.functions.text import concat, contains_pattern
from fieldlake.jobs.catalog.datasets import (
    abstracts_by_language,
    all_keywords,
    parse_dataset_metadata,
    rights_by_language,
    sections_by_language,
)
from fieldlake.operators.keyed import skew_join

DATA_KINDS = ("raster", "tabular")

# National bounding box (west, south, east, north), used for resources without a valid extent.
DEFAULT_BBOX = (4.99207807783, 58.0788841824, 31.29341841, 80.6571442736)


def join_datasets(
    resources: DataFrame,
    datasets: DataFrame,
    details: DataFrame | None = None,
    **derived: Column
) -> DataFrame:
    """Join data resources to dataset metadata, computing ``derived`` columns once per dataset.

    ``details`` adds columns through an inner join on ``dataset_id``, dropping unmatched datasets.
    It is joined first to avoid reshuffling a dataset's text fields with each of its resources.
    """
    metadata = parse_dataset_metadata(datasets).withColumns(derived).drop("about")
    data_resources = resources.where(F.col("kind").isin(*DATA_KINDS))
    if details is None:
        return data_resources.join(metadata, "dataset_id")
    return skew_join(
        data_resources, metadata.join(details, "dataset_id"), ["dataset_id"]
    )


def with_extent(resources: DataFrame) -> DataFrame:
    """Add ``extent_status`` (ok, missing or invalid), ``geometry_type`` and the bounds."""
    decoded = F.col("_decoded")
    status = (
        F.when(F.col("extent").isNull(), "missing")
        .when(decoded.isNull(), "invalid")
        .otherwise("ok")
    )
    bounds = {
        name: F.coalesce(decoded[name], F.lit(bound))
        for name, bound in zip(BOUNDS, DEFAULT_BBOX)
    }
    return (
        resources.withColumn("_decoded", hex_wkb_bounds(F.col("extent")))
        .withColumns(
            {
                "extent_status": status,
                "geometry_type": decoded["geometry_type"],
                **bounds,
            }
        )
        .drop("_decoded")
    )


def build_extent_table(resources: DataFrame) -> DataFrame:
    """Return each data resource's bounding box, or the default for a missing or invalid extent."""
    extents = with_extent(resources.where(F.col("kind").isin(*DATA_KINDS)))
    return extents.selectExpr(
        "id AS resource_id", "extent_status", "geometry_type", *BOUNDS
    )


def full_abstract(dataset_abstract: Column) -> Column:
    """Concatenate the dataset abstract and resource description; null if either is null."""
    return concat(dataset_abstract, "\n", F.col("description"))


def build_abstract_table(resources: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return one row per resource, abstract language and licence language."""
    joined = join_datasets(
        resources,
        datasets,
        abstracts=abstracts_by_language(),
        licences=rights_by_language(),
    )
    return (
        joined.select("*", F.inline_outer("abstracts"))
        .select(
            F.col("id").alias("resource_id"),
            "abstract_lang",
            full_abstract(F.col("abstract_text")).alias("abstract"),
            F.inline_outer("licences"),
        )
        .select(
            "resource_id",
            "abstract_lang",
            "rights_lang",
            "abstract",
            "rights",
            "rights_url",
        )
    )


def full_description(sections: Column) -> Column:
    """Concatenate the resource and dataset descriptions; an empty string if either is null."""
    return F.coalesce(concat(F.col("description"), "\n", sections), F.lit(""))


def build_description_table(resources: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return the collection description and keywords per resource and dataset language."""
    joined = join_datasets(
        resources, datasets, texts=sections_by_language(), keywords=all_keywords()
    )
    return joined.select("*", F.inline_outer("texts")).select(
        F.col("id").alias("resource_id"),
        "lang",
        full_description(F.col("sections")).alias("description"),
        "keywords",
    )


def title_match_source(term: str) -> Column:
    """Return which title matches: ``resource``, ``dataset``, ``both``, or null for neither."""
    in_resource, in_dataset = (
        contains_pattern(F.col(c), term) for c in ("title", "dataset_title")
    )
    return (
        F.when(in_resource & in_dataset, "both")
        .when(in_resource, "resource")
        .when(in_dataset, "dataset")
    )


def search_titles(
    resources: DataFrame, datasets: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Return one row per search term and matching resource, with its layers, in a single scan."""
    matches = F.array(
        *(record(term=term, matched_on=title_match_source(term)) for term in terms)
    )
    return (
        join_datasets(resources, datasets)
        .select("*", F.inline(matches))
        .where("matched_on IS NOT NULL")
        .select(
            "term",
            F.col("id").alias("resource_id"),
            "kind",
            "matched_on",
            coalesce_to_empty("datatables.name").alias("layers"),
        )
    )
