"""Entry points that run the GIS jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from fieldlake.jobs.gis.color_tables import trim_color_tables
from fieldlake.jobs.gis.registration import register_datasets, register_layers
from fieldlake.session import scratch_folder
from fieldlake.settings import REPORTING_DATE
from fieldlake.sources.tables import read_table, read_tables

PROJECT_NUMBER = "500300"
BASE_FOLDER = "/srv/gisdata"


def color_table_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scanned layer's metadata with its colour table entries removed."""
    return trim_color_tables(read_table(spark, data_dir, "gis_layers"))


def gis_datasets_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the mapsets and return each one's upsert action and resulting catalog values."""
    inputs = read_tables(spark, data_dir, "gis_layers", "catalog_datasets")
    output_dir = scratch_folder(spark, "gis")
    release = register_datasets(
        *inputs, PROJECT_NUMBER, BASE_FOLDER, REPORTING_DATE, output_dir
    )
    plan = release["dataset_plan"].selectExpr(
        "id", "title AS mapset", "layers", "action"
    )
    registered = plan.join(
        release["datasets"].select("id", "version", "project_id"), "id"
    )
    return registered.withColumnRenamed("id", "dataset_id")


def gis_layers_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the layers and return each one's catalog entry and upsert action."""
    inputs = read_tables(
        spark, data_dir, "gis_layers", "catalog_datasets", "catalog_resources"
    )
    output_dir = scratch_folder(spark, "gis")
    release = register_layers(
        *inputs, PROJECT_NUMBER, BASE_FOLDER, REPORTING_DATE, output_dir
    )
    return release["resource_plan"].selectExpr(
        "id AS resource_id", "dataset_id", "kind", "title", "uri", "action", "metadata"
    )
