"""Entry points that run the discovery document jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.jobs.archives.feeds import read_feed_datasets
from fieldlake.jobs.archives.metadata import (
    archive_records,
    publish_archive_records,
    read_metadata,
)
from fieldlake.jobs.catalog.records import (
    build_metadata_records,
    publish_metadata_records,
)
from fieldlake.jobs.discovery.checks import validate_records
from fieldlake.jobs.discovery.outbox import COLLECTIONS, RECORDS, reconcile_outbox
from fieldlake.session import run_concurrently, scratch_folder
from fieldlake.sources.tables import read_table, read_tables

_CATALOG_TABLES = ("catalog_resources", "catalog_datasets", "catalog_contributions")


def collection_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan and apply pending map server configurations; return the action for each."""
    files = read_table(spark, data_dir, "stored_files")
    release = reconcile_outbox(files, COLLECTIONS, scratch_folder(spark, "outbox"))
    return release["plan"].drop("document")


def record_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan and apply pending metadata records; return the steps for each."""
    files = read_table(spark, data_dir, "stored_files")
    release = reconcile_outbox(files, RECORDS, scratch_folder(spark, "outbox"))
    return release["plan"].drop("document")


def iso_record_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write catalog and archive records as ISO 19139 files and return their XML."""
    output_dir = scratch_folder(spark, "iso-records")
    files = read_table(spark, data_dir, "stored_files")
    catalog_tables = read_tables(spark, data_dir, *_CATALOG_TABLES)
    jobs = {
        "catalog": lambda: publish_metadata_records(*catalog_tables, output_dir),
        "archive": lambda: publish_archive_records(
            read_metadata(read_feed_datasets(files), files), output_dir
        ),
    }
    catalog_xml, archive_xml = (
        release["records"].select(
            F.lit(origin).alias("origin"), "identifier", "path", "xml"
        )
        for origin, release in zip(jobs, run_concurrently(spark, jobs.values()))
    )
    return catalog_xml.unionByName(archive_xml)


def metadata_record_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate catalog and archive records against portal requirements and return the errors."""
    files = read_table(spark, data_dir, "stored_files")
    records_by_origin = {
        "catalog": build_metadata_records(
            *read_tables(spark, data_dir, *_CATALOG_TABLES)
        ),
        "archive": archive_records(read_metadata(read_feed_datasets(files), files)),
    }
    catalog_errors, archive_errors = (
        validate_records(records).select(F.lit(origin).alias("origin"), "*")
        for origin, records in records_by_origin.items()
    )
    return catalog_errors.unionByName(archive_errors)
