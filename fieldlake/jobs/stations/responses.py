"""Load landed station API responses, which were requested per site and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.json_values import ARRAY, member
from fieldlake.functions.sql import decimal_tag
from fieldlake.operators.keyed import keep_last
from fieldlake.session import materialize
from fieldlake.sinks.releases import Release, publish
from fieldlake.sources.pages import (
    HTTP_FORBIDDEN,
    HTTP_OK,
    filter_by_endpoints,
    parse_pages,
)

RECORD_SCHEMA = "struct<tag: string, detected_at: timestamp>"


def read_requests(api_pages: DataFrame) -> DataFrame:
    """Return one row per request: its last successful attempt's ``records`` or a skip ``reason``."""
    attempts = parse_pages(
        filter_by_endpoints(api_pages, "station_tags"), {"$": ARRAY}
    ).select(
        F.col("tenant").alias("site_code"),
        F.col("segment").alias("day"),
        "url",
        "page_id",
        "http_status",
        F.transform("document", lambda item: member(item, "$", RECORD_SCHEMA)).alias(
            "records"
        ),
    )
    skip_reason = f"""CASE WHEN records IS NOT NULL THEN NULL
                      WHEN http_status = {HTTP_FORBIDDEN} THEN 'forbidden'
                      WHEN http_status = {HTTP_OK} THEN 'unreadable'
                      ELSE 'status ' || http_status END"""
    deduplicated = keep_last(
        attempts, ["site_code", "day", "url"], [F.col("records").isNotNull(), "page_id"]
    )
    return deduplicated.withColumn("reason", F.expr(skip_reason))


def load_site_responses(api_pages: DataFrame, output_dir: str) -> Release:
    """Overwrite ``records``, ``skipped_requests`` and ``outcomes`` (counts per site and day).

    Forbidden or failed site requests are skipped and reported; all others are loaded.
    """
    requests = materialize(read_requests(api_pages))
    records = requests.select("site_code", "day", F.inline("records"))
    outcomes = requests.groupBy("site_code", "day").agg(
        F.count("records").alias("loaded"),
        F.expr("count_if(reason = 'forbidden') AS forbidden"),
        F.expr("count_if(reason <> 'forbidden') AS failed"),
        F.zeroifnull(F.sum(F.array_size("records"))).alias("records"),
    )
    tables = {
        "records": records.withColumn("tag_decimal", decimal_tag("tag")),
        "skipped_requests": requests.where("reason IS NOT NULL").drop("records"),
        "outcomes": outcomes,
    }
    return publish(output_dir, tables)
