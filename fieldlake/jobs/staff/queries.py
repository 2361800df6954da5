"""Entry points that run the staff jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from fieldlake.jobs.staff import business_system, portraits
from fieldlake.jobs.staff.budgets import build_budget_overview
from fieldlake.session import scratch_folder
from fieldlake.sources.pages import check_pages, filter_by_endpoints
from fieldlake.sources.tables import read_table, read_tables


def erp_snapshot_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the business system's five exports and return a profile of the written columns."""
    pages = read_table(spark, data_dir, "api_pages")
    snapshot = business_system.sync_snapshots(
        pages, scratch_folder(spark, "business-system")
    )
    return business_system.profile_columns(snapshot)


def project_budget_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's budget, hours, headcount, leader and responsible unit."""
    exports = business_system.check_exports(read_table(spark, data_dir, "api_pages"))
    return build_budget_overview(business_system.parse_export_rows(exports))


def portraits_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the latest portraits and return the action for each employee."""
    inputs = read_tables(spark, data_dir, "employees", "api_pages", "stored_files")
    return portraits.sync_portraits(
        *inputs, scratch_folder(spark, "portraits")
    ).reports["actions"]


def employees_without_portrait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with no matching photo in the media library, without copying files."""
    employees, pages = read_tables(spark, data_dir, "employees", "api_pages")
    photos = portraits.get_latest_photos(
        check_pages(filter_by_endpoints(pages, "assets"))
    )
    return portraits.without_portrait(portraits.match_photos(employees, photos))
