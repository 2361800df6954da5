"""Map-server collections for the catalog's rasters and the spatial layers of its tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.geometry import BOUNDS, hex_wkb_bounds
from fieldlake.functions.json_values import read_json, record
from fieldlake.functions.sql import media_type
from fieldlake.jobs.catalog.datasets import all_keywords, sections_by_language
from fieldlake.jobs.catalog.resources import (
    full_description,
    title_match_source,
    join_datasets,
)
from fieldlake.jobs.discovery.collections import (
    build_collection_config,
    build_feature_provider,
    publish_collections,
    gdal_http_path,
)
from fieldlake.jobs.discovery.outbox import COLLECTIONS
from fieldlake.sinks.releases import Release

DEFAULT_ID_FIELD = "fid"


def _candidates(
    resources: DataFrame,
    datasets: DataFrame,
    search: str | None,
    describe_in: str | None,
) -> DataFrame:
    """Filter resources by ``search`` and add the collection title, description, keywords and format."""
    sections = F.lit(None).cast("string")
    keywords = F.array().cast("array<string>")
    if describe_in:
        descriptions = sections_by_language()
        preferred = F.filter(descriptions, lambda item: item["lang"] == describe_in)
        sections = F.get(F.concat(preferred, descriptions), 0)["sections"]
        keywords = all_keywords()
    joined = join_datasets(resources, datasets, sections=sections, keywords=keywords)
    if search:
        joined = joined.where(title_match_source(search).isNotNull())
    file_metadata = read_json(F.col("metadata"), "struct<driverShortName: string>")
    return joined.withColumns(
        {
            "title": F.expr("dataset_title || ' - ' || title"),
            "description": full_description(F.col("sections")),
            "format_name": file_metadata["driverShortName"],
        }
    )


def _decode_bounds(extent: Column) -> list[Column]:
    bounds = hex_wkb_bounds(extent)
    return [bounds[name].alias(name) for name in BOUNDS]


def build_raster_collections(
    resources: DataFrame,
    datasets: DataFrame,
    search: str | None = None,
    describe_in: str | None = None,
) -> DataFrame:
    """Build a collection for each raster that has an extent and metadata.

    Bounds are null if the extent cannot be decoded. ``search`` filters on the resource or dataset
    title. Description and keywords stay empty unless ``describe_in`` specifies the preferred
    language for the dataset's descriptions.
    """
    rasters = resources.where(
        "kind = 'raster' AND extent IS NOT NULL AND metadata IS NOT NULL"
    )
    provider = record(
        type="coverage",
        name="rasterio",
        default=True,
        data=F.col("data"),
        format=record(name=F.col("format_name"), mimetype=F.col("mimetype")),
    )
    collections = _candidates(rasters, datasets, search, describe_in).select(
        "id",
        "title",
        *_decode_bounds(F.col("extent")),
        gdal_http_path(F.col("uri")).alias("data"),
        "format_name",
        media_type("format_name").alias("mimetype"),
        "description",
        "keywords",
        "extent",
    )
    return collections.withColumn("config", build_collection_config(provider))


def build_vector_collections(
    resources: DataFrame,
    datasets: DataFrame,
    search: str | None = None,
    describe_in: str | None = None,
) -> DataFrame:
    """Build a collection for each table layer that has an extent and metadata.

    See :func:`build_raster_collections` for parameters and bounds handling.
    """
    fields = read_json(F.col("datatable.fields"), "array<struct<name: string>>")
    collections = (
        _candidates(resources.where("kind = 'tabular'"), datasets, search, describe_in)
        .select("*", F.posexplode("datatables").alias("position", "datatable"))
        .where("datatable.extent IS NOT NULL AND datatable.metadata IS NOT NULL")
        .select(
            F.col("id").alias("resource_id"),
            "position",
            F.expr("id || '__' || datatable.name AS id"),
            F.col("datatable.name").alias("layer"),
            "title",
            gdal_http_path(F.col("uri")).alias("source"),
            F.col("format_name").alias("source_type"),
            F.coalesce(F.get(fields, 0)["name"], F.lit(DEFAULT_ID_FIELD)).alias(
                "id_field"
            ),
            *_decode_bounds(F.col("datatable.extent")),
            "description",
            "keywords",
            "datatable.extent",
        )
    )
    provider = build_feature_provider(F.col("id_field"), F.col("source_type"))
    return collections.withColumn("config", build_collection_config(provider))


def publish_raster_collections(
    resources: DataFrame,
    datasets: DataFrame,
    files: DataFrame,
    output: str,
    search: str | None = None,
    describe_in: str | None = None,
) -> Release:
    """Write the raster configurations and publish plan, flagging those already on the map server."""
    live_ids = COLLECTIONS.live(files).selectExpr("id", "true AS exists_live")
    collections = build_raster_collections(resources, datasets, search, describe_in)
    flagged = collections.join(live_ids, "id", "left").fillna({"exists_live": False})
    return publish_collections(flagged, files, output)


def publish_vector_collections(
    resources: DataFrame,
    datasets: DataFrame,
    files: DataFrame,
    output: str,
    search: str | None = None,
    describe_in: str | None = None,
) -> Release:
    """Write the layer configurations and publish plan."""
    collections = build_vector_collections(resources, datasets, search, describe_in)
    return publish_collections(collections, files, output)
