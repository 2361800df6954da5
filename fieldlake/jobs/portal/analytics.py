"""Load landed reports from the web analytics service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.text import lookup
from fieldlake.operators.keyed import keep_last
from fieldlake.session import materialize
from fieldlake.sinks.releases import Release, publish
from fieldlake.sources.pages import (
    LANDING_ORDER,
    Crawl,
    check_pages,
    filter_by_endpoints,
)

# DIMENSIONS maps API dimension names to output names. METRICS follows the API's metric order.
DIMENSIONS = {
    "time:day": "date",
    "event:page": "page",
    "visit:source": "source",
    "visit:country_name": "country",
    "visit:device": "device",
    "visit:browser": "browser",
    "visit:os": "os",
}
METRICS = {
    "visitors": "bigint",
    "visits": "bigint",
    "pageviews": "bigint",
    "bounce_rate": "double",
    "visit_duration": "double",
}
RESULT_SCHEMA = "struct<dimensions: array<string>, metrics: array<variant>>"


def parse_results(crawl: Crawl) -> DataFrame:
    """Parse results, marking as ``accepted`` those with exactly one dimension and all metrics."""
    valid_condition = (
        f"size(record.dimensions) = 1 AND size(record.metrics) = {len(METRICS)}"
    )
    # Filter out unsupported reports only here, as their pages still supersede earlier responses.
    return (
        crawl.of("analytics")
        .records("$.results", RESULT_SCHEMA)
        .withColumn("dimension", lookup(DIMENSIONS, F.col("segment")))
        .where("dimension IS NOT NULL")
        .withColumn("accepted", F.expr(f"coalesce({valid_condition}, false)"))
    )


def get_latest_metrics(results: DataFrame) -> DataFrame:
    """Return the latest metrics for each site, dimension and value, without summing them."""
    metrics = results.where("accepted").selectExpr(
        "tenant",
        "dimension",
        "get(record.dimensions, 0) AS value",
        *(
            f"try_cast(get(record.metrics, {index}) AS {data_type}) AS {name}"
            for index, (name, data_type) in enumerate(METRICS.items())
        ),
        *LANDING_ORDER,
    )
    return keep_last(metrics, ["tenant", "dimension", "value"], LANDING_ORDER).drop(
        *LANDING_ORDER
    )


def build_analytics_tables(crawl: Crawl) -> dict[str, DataFrame]:
    """Build the daily ``timeseries``, the ``breakdown`` by other dimensions and rejected results."""
    results = materialize(parse_results(crawl))
    is_daily = F.col("dimension") == "date"
    rejected = results.where("NOT accepted").select(
        "tenant", "segment", *LANDING_ORDER, F.to_json("record").alias("record")
    )
    return {
        "timeseries": get_latest_metrics(results.where(is_daily)),
        "breakdown": get_latest_metrics(results.where(~is_daily)),
        "rejected_results": rejected,
    }


def sync_analytics(api_pages: DataFrame, output_dir: str) -> Release:
    """Atomically overwrite the analytics tables."""
    crawl = check_pages(filter_by_endpoints(api_pages, "analytics"))
    return publish(
        output_dir, build_analytics_tables(crawl) | {"page_problems": crawl.problems}
    )
