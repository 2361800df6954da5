"""Collection configurations for the map server."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.geometry import BOUNDS
from fieldlake.functions.json_values import record, struct_to_json
from fieldlake.functions.text import concat
from fieldlake.jobs.discovery.outbox import COLLECTIONS
from fieldlake.plans.documents import plan_collections
from fieldlake.session import materialize
from fieldlake.sinks.releases import Release, publish


def gdal_http_path(url: Column) -> Column:
    """Build the GDAL virtual file system path the map server uses to read a file over HTTP."""
    return concat("/vsicurl/", url)


def build_feature_provider(
    id_field: Column | str, source_type: Column | str, **extra_fields: Column
) -> Column:
    """Build a read-only OGR feature provider from the ``layer`` and ``source`` columns."""
    return record(
        type="feature",
        name="OGR",
        default=True,
        editable=False,
        id_field=id_field,
        layer=F.col("layer"),
        data=record(source=F.col("source"), source_type=source_type),
        **extra_fields,
    )


def build_collection_config(provider: Column) -> Column:
    """Build the JSON config from ``id``, ``title``, ``description``, ``keywords`` and bounds."""
    config = record(
        id=F.col("id"),
        type="collection",
        visibility="default",
        title=F.col("title"),
        description=F.col("description"),
        keywords=F.col("keywords"),
        extents=record(spatial=record(bbox=F.array(*BOUNDS), crs="4326")),
        providers=F.array(provider),
    )
    return struct_to_json(config)


def publish_collections(
    collections: DataFrame, files: DataFrame, output_dir: str
) -> Release:
    """Overwrite the ``configurations`` table and the ``plan`` for syncing the map server.

    Collections without bounds cannot be served and are written to ``rejected``.
    """
    collections = materialize(collections)
    has_bounds = F.col("xmin").isNotNull()
    accepted = collections.where(has_bounds)
    desired_configs = accepted.selectExpr("id", "config AS document")
    tables = {
        "configurations": accepted,
        "rejected": collections.where(~has_bounds).drop("config", *BOUNDS),
        "plan": plan_collections(desired_configs, COLLECTIONS.live(files)),
    }
    return publish(output_dir, tables)
