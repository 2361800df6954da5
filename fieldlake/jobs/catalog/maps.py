"""Export the list of in-house maps as a single JSON document for the map viewer."""

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.json_values import struct_to_json
from fieldlake.operators.ordered import number_rows
from fieldlake.sinks.documents import write_ordered_lines

MAP_SCHEMA = "id string, title string, description string, url string"


def select_internal_maps(resources: DataFrame, condition: str = "true") -> DataFrame:
    """Return the in-house maps that match a SQL condition on the resource columns."""
    try:
        maps = resources.where("kind = 'map' AND map_type = 'inhouse'").where(condition)
    except AnalysisException as error:
        raise ValueError(f"Invalid condition {condition!r}") from error
    return maps.selectExpr(
        "id", "title", "coalesce(description, '') AS description", "uri AS url"
    )


def export_maps_document(
    resources: DataFrame, icon_url: str, path: str, condition: str = "true"
) -> None:
    """Overwrite ``path`` with ``{"maps": [...], "icon": ...}``, sorting the maps by title.

    Each map is written on its own line so the document can be read back in parallel.
    """
    maps = select_internal_maps(resources, condition)
    sort_keys = [F.col("title").isNull(), "title", "id"]
    first_id = maps.agg(F.min_by("id", F.struct(*sort_keys))).scalar()
    separator = F.when(F.col("id") == first_id, " ").otherwise(",")
    lines = maps.withColumn("line", F.concat(separator, struct_to_json(F.struct("*"))))
    write_ordered_lines(
        lines, sort_keys, path, '{"maps": [\n', f'], "icon": {json.dumps(icon_url)}}}\n'
    )


def read_maps_document(spark: SparkSession, path: str) -> DataFrame:
    """Read the maps from an exported document, with each map's 1-based ``position``."""
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("order_in_block"),
    )
    entries = number_rows(
        lines.where(F.col("value").rlike("^[ ,]")),
        [],
        ["block", "order_in_block"],
        "position",
    )
    parsed = entries.withColumn(
        "map", F.from_json(F.expr("substr(value, 2)"), MAP_SCHEMA)
    )
    return parsed.select(
        "map.id", "position", "map.title", "map.description", "map.url"
    )
