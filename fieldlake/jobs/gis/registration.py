"""Upsert a catalog dataset for each mapset of a GIS database, and a resource for each layer.

The scan lists files as ``{base folder}/{location}/{mapset}/{type}/{name}``.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.evaluation import compute_once
from fieldlake.functions.json_values import parse_json
from fieldlake.functions.text import concat
from fieldlake.jobs.catalog.entries import (
    DATASET_UPSERT,
    new_dataset_defaults,
    new_resource_defaults,
)
from fieldlake.jobs.gis.color_tables import remove_color_entries
from fieldlake.operators.keyed import keep_last
from fieldlake.plans.upserts import UpsertSpec
from fieldlake.session import materialize
from fieldlake.sinks.releases import Release, publish

PATH_LEVELS = ("location", "mapset", "type", "title")
DATASET_PREFIX = "grass-"
LAYER_UPSERT = UpsertSpec(
    fields=("dataset_id", "title", "uri", "metadata", "is_metadata_manual"),
    json_fields=("metadata",),
)


def parse_layer_paths(scan: DataFrame, base_folder: str) -> DataFrame:
    """Add each file's path components and dataset id. Missing components are empty strings."""
    unquoted_path = F.btrim("file", F.lit('"'))
    relative_path = F.btrim(F.replace(unquoted_path, F.lit(base_folder)), F.lit("/"))
    path_columns = {
        name: F.expr(f"split_part(relative_path, '/', {position})")
        for position, name in enumerate(PATH_LEVELS, start=1)
    }
    parsed = scan.withColumn("relative_path", relative_path).withColumns(path_columns)
    return parsed.withColumn("dataset_id", concat(DATASET_PREFIX, F.col("mapset")))


def build_desired_datasets(
    scan: DataFrame, base_folder: str, run_date: date
) -> DataFrame:
    """Return one dataset per mapset, versioned by run date, with its count of scanned files."""
    return (
        parse_layer_paths(scan.where("file IS NOT NULL"), base_folder)
        .groupBy(F.col("dataset_id").alias("id"), F.col("mapset").alias("title"))
        .agg(F.count("*").alias("layers"))
        .withColumn("version", F.lit(f"{run_date:%Y%m%d}"))
    )


def validate_layers(scan: DataFrame) -> DataFrame:
    """Add the ``trimmed`` metadata and a ``rejection`` reason for rows that cannot be registered."""
    document = parse_json(F.col("metadata"), exact_numbers=True)
    rejection = """CASE WHEN file IS NULL THEN 'no path'
                        WHEN trimmed IS NULL THEN 'metadata is not a JSON object' END"""
    trimmed = compute_once(scan, trimmed=remove_color_entries(document))
    return trimmed.withColumn("rejection", F.expr(rejection))


def build_desired_resources(layers: DataFrame, base_folder: str) -> DataFrame:
    """Return one resource per valid layer, deduplicated by id, keeping the path that sorts last.

    The id includes the type because a raster and a vector layer may share a name.
    """
    uri = F.format_string(
        "grass://%s@%s/%s/%s?type=%s",
        "title",
        F.lit(base_folder),
        "location",
        "mapset",
        "type",
    )
    resources = parse_layer_paths(
        layers.where("rejection IS NULL"), base_folder
    ).select(
        F.concat_ws("-", "dataset_id", "title", "type").alias("id"),
        "dataset_id",
        F.expr("if(type = 'vector', 'tabular', 'raster') AS kind"),
        "title",
        uri.alias("uri"),
        F.col("trimmed").alias("metadata"),
        F.lit(True).alias("is_metadata_manual"),
        F.struct("relative_path", "metadata").alias("scanned"),
    )
    return keep_last(resources, ["id"], ["scanned"]).drop("scanned")


def _build_dataset_tables(
    scan: DataFrame,
    datasets: DataFrame,
    project_number: str,
    base_folder: str,
    run_date: date,
) -> dict[str, DataFrame]:
    plan = materialize(
        DATASET_UPSERT.plan(
            build_desired_datasets(scan, base_folder, run_date), datasets
        )
    )
    merged = DATASET_UPSERT.apply(plan, datasets, new_dataset_defaults(project_number))
    return {"dataset_plan": plan, "datasets": merged}


def register_datasets(
    scan: DataFrame,
    datasets: DataFrame,
    project_number: str,
    base_folder: str,
    run_date: date,
    output_dir: str,
) -> Release:
    """Write the ``dataset_plan`` and the merged ``datasets``. The upsert is idempotent."""
    tables = _build_dataset_tables(
        scan, datasets, project_number, base_folder, run_date
    )
    rejected = scan.where("file IS NULL").withColumn("rejection", F.lit("no path"))
    return publish(output_dir, tables | {"rejected_layers": rejected}, keep_others=True)


def register_layers(
    scan: DataFrame,
    datasets: DataFrame,
    resources: DataFrame,
    project_number: str,
    base_folder: str,
    run_date: date,
    output_dir: str,
) -> Release:
    """Register the datasets, then write the ``resource_plan`` and the merged ``resources``.

    The tables are published atomically, so no reader sees a resource without its dataset.
    """
    tables = _build_dataset_tables(
        scan, datasets, project_number, base_folder, run_date
    )
    layers = materialize(validate_layers(scan))
    existing = resources.where(F.col("id").startswith(DATASET_PREFIX))
    plan = materialize(
        LAYER_UPSERT.plan(build_desired_resources(layers, base_folder), existing)
    )
    tables |= {
        "resource_plan": plan,
        "resources": LAYER_UPSERT.apply(
            plan, resources, new_resource_defaults("permission_required", run_date)
        ),
        "rejected_layers": layers.where("rejection IS NOT NULL").drop("trimmed"),
    }
    return publish(output_dir, tables)
