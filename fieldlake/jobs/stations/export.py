"""Incrementally export the feeds to ``tables/{feed}/location=/year=/month=/day=`` partitions."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.dates import utc_date
from fieldlake.jobs.stations.feeds import (
    DELIVERY_ORDER,
    FEEDS,
    TAGS,
    get_event_time_column,
)
from fieldlake.jobs.stations.loading import LOAD_NO, quarantine
from fieldlake.session import run_concurrently
from fieldlake.sinks.partitioned import Folder, FolderTable, has_rows
from fieldlake.storage import StateLog

PARTITION_COLUMNS = ["location", "year", "month", "day"]


def with_partition_columns(df: DataFrame, event_time: Column) -> DataFrame:
    """Add partition columns derived from the site code and the UTC event date."""
    event_date = utc_date(event_time)
    partition_values = (
        F.col("site_code"),
        F.year(event_date),
        F.month(event_date),
        F.day(event_date),
    )
    return df.withColumns(dict(zip(PARTITION_COLUMNS, partition_values)))


def group_by_partition(records: DataFrame) -> GroupedData:
    """Group records by feed and partition, restoring empty partition values read back as null."""
    return records.fillna("", ["feed", "location"]).groupBy("feed", *PARTITION_COLUMNS)


def _export_feed(feed: str, source: DataFrame, output: str) -> FolderTable:
    event_time_column = get_event_time_column(feed)
    with_partitions = with_partition_columns(source, F.col(event_time_column))
    table = Folder(f"{output}/tables").table(
        feed, with_partitions.drop(LOAD_NO), PARTITION_COLUMNS
    )
    checkpoint = StateLog(table.location / "_progress")
    new_rows = with_partitions.where(
        F.col(LOAD_NO) > checkpoint.latest().get(LOAD_NO, 0)
    )
    (max_load_no,) = new_rows.agg(F.max(LOAD_NO)).first()
    if max_load_no is None:
        return table
    rows = new_rows.drop(LOAD_NO)
    merge_key = ["site_code", event_time_column, *(["tag"] if feed == TAGS else [])]
    has_event_time = F.col(event_time_column).isNotNull()
    writes = [
        lambda: table.merge(rows.where(has_event_time), merge_key, DELIVERY_ORDER),
        lambda: quarantine(
            rows.where(~has_event_time).drop(*PARTITION_COLUMNS), feed, Folder(output)
        ),
    ]
    run_concurrently(source.sparkSession, writes)
    checkpoint.save({LOAD_NO: max_load_no})
    return table


def export_feeds(
    sources: Mapping[str, DataFrame], output: str
) -> dict[str, FolderTable]:
    """Export each feed's rows whose ``load_no`` exceeds the checkpoint stored in ``output``.

    Records are upserted, keeping the latest delivery per key. Only partitions with new deliveries
    are updated, and a source without new deliveries is skipped.
    """
    if not sources:
        return {}
    spark = next(iter(sources.values())).sparkSession
    exports = [partial(_export_feed, *source, output) for source in sources.items()]
    return dict(zip(sources, run_concurrently(spark, exports)))


def export_database(
    spark: SparkSession, database: str, output: str
) -> dict[str, FolderTable]:
    """Export the managed feed tables of a database, skipping those that are missing or empty.

    Must not run concurrently with a load.
    """
    names = {feed: f"{database}.{feed}" for feed in FEEDS}
    sources = {
        feed: spark.table(name) for feed, name in names.items() if has_rows(spark, name)
    }
    return export_feeds(sources, output)


def summarize_partitions(tables: Mapping[str, FolderTable]) -> DataFrame:
    """Return the record count, event time range and latest arrival ID per exported partition."""
    feed_dfs = (
        table.read().selectExpr(
            f"'{feed}' AS feed",
            *PARTITION_COLUMNS,
            f"{get_event_time_column(feed)} AS time",
            "arrival_id",
        )
        for feed, table in tables.items()
    )
    return group_by_partition(reduce(DataFrame.unionByName, feed_dfs)).agg(
        F.count("*").alias("records"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.max("arrival_id").alias("last_arrival_id"),
    )
