"""Entry points that run the portal jobs on a directory of input tables."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.jobs.portal.analytics import sync_analytics
from fieldlake.jobs.portal.packages import (
    COMMA_SEPARATED_FIELDS,
    DATE_FIELDS,
    RESOURCE_FIELD_ALIASES,
    sync_packages,
)
from fieldlake.jobs.portal.refresh import PUBLIC_TABLES, refresh_public_tables
from fieldlake.jobs.portal.traffic import (
    compute_daily_traffic,
    compute_traffic_breakdown,
)
from fieldlake.session import materialize, scratch_folder
from fieldlake.sinks.releases import address
from fieldlake.sources.tables import read_table

# The first of the two refreshes reads only the pages and files that landed before these cutoffs.
INITIAL_PAGES_CUTOFF = datetime(2025, 6, 29, 0, 30, tzinfo=UTC)
INITIAL_FILES_CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)


def package_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the package pages and return the normalised packages from the published table."""
    pages = read_table(spark, data_dir, "api_pages")
    release = sync_packages(pages, scratch_folder(spark, "portal"))
    return release["packages"].select(
        "id",
        "name",
        "title",
        *COMMA_SEPARATED_FIELDS,
        *DATE_FIELDS,
        "organization_name",
        "organization_title",
        "extras_base_name",
        "tags",
        "resources_ids",
        "url",
    )


def package_resources_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the package pages and return the resources from the published table."""
    pages = read_table(spark, data_dir, "api_pages")
    resources = sync_packages(pages, scratch_folder(spark, "portal"))["resources"]
    return resources.select(
        "package_id", "position", "package_name", "id", "name", *RESOURCE_FIELD_ALIASES
    )


def analytics_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the analytics pages and return the union of the time series and breakdown tables."""
    pages = read_table(spark, data_dir, "api_pages")
    release = sync_analytics(pages, scratch_folder(spark, "analytics"))
    return release["timeseries"].unionByName(release["breakdown"])


def published_tables_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the public tables twice, counting rows with a direct Parquet read after each run."""
    pages, files = (
        read_table(spark, data_dir, name) for name in ("api_pages", "stored_files")
    )
    output_dir = scratch_folder(spark, "public")

    def refresh_and_count(run_no: int, *inputs: DataFrame) -> DataFrame:
        refresh_public_tables(*inputs, output_dir)
        counts = (
            spark.read.parquet(f"{output_dir}/{address(name)}").select(
                F.lit(run_no).alias("run_no"),
                F.lit(name).alias("table_name"),
                F.lit(address(name)).alias("address"),
                F.count("*").alias("table_rows"),
            )
            for name in PUBLIC_TABLES
        )
        return materialize(reduce(DataFrame.union, counts))

    initial_pages = pages.where(F.col("fetched_at") < INITIAL_PAGES_CUTOFF)
    initial_files = files.where(F.col("modified_at") < INITIAL_FILES_CUTOFF)
    return refresh_and_count(1, initial_pages, initial_files).union(
        refresh_and_count(2, pages, files)
    )


def web_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily visitors, visits, page views, bounce rate and visit duration."""
    return compute_daily_traffic(read_table(spark, data_dir, "events"))


def web_traffic_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five traffic metrics by event type, page and hour of day."""
    return compute_traffic_breakdown(read_table(spark, data_dir, "events"))
