"""Detect gaps in a crawl: requests that never succeeded and years that were never ingested."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.json_values import as_text, member
from fieldlake.jobs.crawls.audits import CRAWL_KEYS
from fieldlake.jobs.publications.loading import FIRST_YEAR, filter_pages_by_year
from fieldlake.sources.pages import HTTP_OK, check_pages, is_valid_page

MAX_ATTEMPTS = 5

# Transient client errors: Request Timeout and Too Many Requests.
RETRYABLE_CLIENT_ERRORS = (408, 429)


def find_failed_requests(api_pages: DataFrame) -> DataFrame:
    """Return one row per crawl and URL with no valid response, with a recommended action.

    ``action`` is ``skip`` if the last status was a non-retryable 4xx, ``give_up`` after five
    attempts, and otherwise ``retry``. Response bodies are reduced to a flag before the shuffle.
    """
    status = F.col("last_status")
    is_non_retryable = status.between(400, 499) & ~status.isin(*RETRYABLE_CLIENT_ERRORS)
    action = F.when(is_non_retryable, "skip").when(
        F.col("tries") >= MAX_ATTEMPTS, "give_up"
    )
    return (
        api_pages.groupBy(*CRAWL_KEYS, "url")
        .agg(
            F.count_if(is_valid_page()).alias("answers"),
            F.count("*").alias("tries"),
            F.max_by("http_status", "page_id").alias("last_status"),
            F.max("fetched_at").alias("last_tried_at"),
        )
        .where("answers = 0")
        .drop("answers")
        .withColumn(
            "problem", F.when(status == HTTP_OK, "unreadable").otherwise("failed")
        )
        .withColumn("action", action.otherwise("retry"))
    )


def audit_year_coverage(api_pages: DataFrame, current_year: int) -> DataFrame:
    """Count publication requests and ingested records for each tenant and expected year.

    ``requests`` is 0 for a year that was never requested. ``records`` counts the year's distinct
    ids, and ``shared_records`` counts those that also appear in another year for the same tenant.
    """
    pages = filter_pages_by_year(api_pages, current_year)
    year = F.col("segment").cast("int").alias("year")
    request_counts = pages.groupBy("tenant", year).agg(F.count("*").alias("requests"))
    # Each set is bounded by the number of crawled years, however often a record was ingested.
    record_counts = (
        check_pages(pages)
        .records("$.hits", exact_numbers=True)
        .groupBy("tenant", as_text(member("record", "$.id")).alias("id"))
        .agg(F.collect_set(year).alias("years"))
        .selectExpr(
            "tenant", "id", "size(years) > 1 AS is_shared", "explode(years) AS year"
        )
        .groupBy("tenant", "year")
        .agg(
            F.count("id").alias("records"),
            F.expr("count(id) FILTER (WHERE is_shared) AS shared_records"),
        )
    )
    expected_years = F.explode(F.sequence(F.lit(FIRST_YEAR), F.lit(current_year)))
    expected = pages.select("tenant").distinct().withColumn("year", expected_years)
    join_keys = ["tenant", "year"]
    return (
        expected.join(request_counts, join_keys, "left")
        .join(record_counts, join_keys, "left")
        .fillna(0)
    )
