"""Entry points that run the crawl audits on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from fieldlake.jobs.crawls.audits import audit_completeness, audit_link_chains
from fieldlake.jobs.crawls.gaps import find_failed_requests, audit_year_coverage
from fieldlake.settings import REPORTING_DATE
from fieldlake.sources.tables import read_table


def page_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each offset-paginated crawl's record count with the total declared by the API."""
    return audit_completeness(read_table(spark, data_dir, "api_pages"))


def link_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each link-paginated crawl as complete, broken, looping or missing its first page."""
    return audit_link_chains(read_table(spark, data_dir, "api_pages"))


def requests_to_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests with no valid response and whether each should be retried."""
    return find_failed_requests(read_table(spark, data_dir, "api_pages"))


def publication_year_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count publication requests, records and cross-year duplicates per tenant and year."""
    return audit_year_coverage(
        read_table(spark, data_dir, "api_pages"), REPORTING_DATE.year
    )
