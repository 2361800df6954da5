"""Entry points that run the service jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from fieldlake.jobs.services import tables
from fieldlake.jobs.services.dashboards import publish_dashboards, read_base_config
from fieldlake.jobs.services.descriptions import read_descriptions, readable
from fieldlake.session import scratch_folder
from fieldlake.sources.tables import read_table


def _read_services(spark: SparkSession, data_dir: str) -> DataFrame:
    return readable(read_descriptions(read_table(spark, data_dir, "stored_files")))


def service_tables_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six service tables and return each service with its child table row counts."""
    files = read_table(spark, data_dir, "stored_files")
    release = tables.export_service_tables(files, scratch_folder(spark, "services"))
    return tables.build_service_overview(release)


def service_dashboards_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``curated`` and ``all`` dashboards and return their items."""
    files = read_table(spark, data_dir, "stored_files")
    prefix = scratch_folder(spark, "dashboards")
    return publish_dashboards(files, read_base_config(files), prefix)["items"]


def service_resources_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per service resource, with a stable ID."""
    return tables.build_resource_table(_read_services(spark, data_dir))


def service_link_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's projects, contributors and related services as link rows."""
    return tables.build_link_table(_read_services(spark, data_dir))


def service_dependency_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive dependencies of each service."""
    return tables.compute_dependency_closure(_read_services(spark, data_dir))
