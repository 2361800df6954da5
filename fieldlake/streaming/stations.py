"""Streaming jobs over station deliveries. Each job returns its output table on completion.

Deliveries can arrive days late and must still be processed, so no watermark can safely expire
state. To avoid unbounded streaming state, jobs that need to deduplicate look up existing records
in the affected partitions of their target table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.dates import HOUR, time_bucket, utc_date
from fieldlake.jobs.stations.export import (
    PARTITION_COLUMNS,
    group_by_partition,
    with_partition_columns,
)
from fieldlake.jobs.stations.feeds import (
    DELIVERY_ORDER,
    DETECTION_KEY,
    ENVIRONMENT,
    ENVIRONMENT_KEY,
    TEST_TAG,
    VOLTAGE,
    extract_detections,
    event_time,
)
from fieldlake.jobs.stations.loading import (
    LOAD_NO,
    as_next_load,
    dated_rows,
    feed_table,
    merge_voltages,
)
from fieldlake.operators.keyed import keep_first, keep_last, skew_join
from fieldlake.session import materialize, task_count
from fieldlake.sinks.partitioned import Folder, bucket_of
from fieldlake.storage import Location, StateLog
from fieldlake.streaming.running import StreamJob


def upsert_voltages(deliveries: DataFrame, job: StreamJob) -> DataFrame:
    """Upsert the last delivered voltage per site and timestamp, regardless of batch order."""
    target = Folder(job.output)
    voltages_df = deliveries.where(F.col("feed") == VOLTAGE)
    job.for_each_batch(
        VOLTAGE, voltages_df, lambda batch_df: merge_voltages(batch_df, target)
    )
    job.wait()
    return feed_table(deliveries, VOLTAGE, target).read().drop(LOAD_NO)


def append_water_readings(deliveries: DataFrame, job: StreamJob) -> DataFrame:
    """Append the first delivered reading per site and timestamp, including late-arriving data."""
    readings_df = dated_rows(deliveries, ENVIRONMENT)
    table = feed_table(deliveries, ENVIRONMENT, Folder(job.output))

    def append_batch(batch_df: DataFrame) -> None:
        deduplicated_df = keep_first(batch_df, ENVIRONMENT_KEY, DELIVERY_ORDER)
        table.append_new(as_next_load(deduplicated_df, table), ENVIRONMENT_KEY)

    job.for_each_batch(
        ENVIRONMENT, readings_df.where("read_at IS NOT NULL"), append_batch
    )
    job.append(f"{ENVIRONMENT}_rejected", readings_df.where("read_at IS NULL"))
    job.wait()
    return table.read().drop(LOAD_NO)


def archive_deliveries(deliveries: DataFrame, job: StreamJob) -> DataFrame:
    """Archive all deliveries, including duplicates, partitioned by feed, site and event date."""
    has_event_time = event_time().isNotNull()
    valid_df = with_partition_columns(deliveries.where(has_event_time), event_time())
    read_archive = job.append("archive", valid_df, ["feed", *PARTITION_COLUMNS])
    job.append("archive_rejected", deliveries.where(~has_event_time))
    job.wait()
    return read_archive()


def archive_summary(archive_df: DataFrame) -> DataFrame:
    """Count the rows, distinct arrivals and distinct fetch runs in each archive partition."""
    return group_by_partition(archive_df).agg(
        F.count("*").alias("records"),
        F.count_distinct("arrival_id").alias("arrivals"),
        F.count_distinct("fetched_at").alias("runs"),
    )


def _hourly_counts(detections_df: DataFrame) -> DataFrame:
    hour_start = F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start")
    is_test = F.col("tag_decimal") == TEST_TAG
    counts_df = detections_df.groupBy("site_code", hour_start).agg(
        F.count_if(~is_test).alias("fish_detections"),
        F.count_if(is_test).alias("test_detections"),
    )
    return counts_df.withColumn("day", utc_date("hour_start"))


def count_hourly_detections(deliveries: DataFrame, job: StreamJob) -> DataFrame:
    """Maintain counts of distinct fish and test-tag detections per site and hour.

    Each micro-batch appends its new detections to a table partitioned by epoch hour and recomputes
    the affected sites and hours. Counts are never incremented, so a replay cannot double-count.
    """
    target = Folder(job.output)
    detections_df = extract_detections(deliveries).withColumn(
        "hour", time_bucket("detected_at", HOUR)
    )
    detections_table = target.table("detections", detections_df, ["hour"])
    counts_table = target.table(
        "hourly_detections", _hourly_counts(detections_df), ["day"]
    )

    def recompute_counts(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df.distinct())
        detections_table.append_new(batch_df, DETECTION_KEY)
        keys_df = batch_df.select("site_code", "hour").distinct()
        affected_df = skew_join(
            detections_table.read_partitions_of(batch_df),
            keys_df,
            keys_df.columns,
            "left_semi",
        )
        # Counts never decrease, so the row with the highest counts is the latest.
        order_by = ["fish_detections", "test_detections"]
        counts_table.merge(
            _hourly_counts(affected_df), ["site_code", "hour_start"], order_by
        )

    job.for_each_batch("hourly_detections", detections_df, recompute_counts)
    job.wait()
    return counts_table.read().drop("day")


def track_tags(
    deliveries: DataFrame, job: StreamJob, buckets: int | None = None
) -> DataFrame:
    """Track the site and time of each tag's first and last detection, and its distinct site count.

    The streaming state holds one row per tag, using aggregates insensitive to duplicates and order.
    Each micro-batch appends its updated tags to a table with ``buckets`` partitions, by default one
    per task of the first run. A tag's latest row is the one with the highest ``deliveries`` count.
    The table is compacted whenever it doubles, so the amortized cost is linear in the batch size.
    """
    table_dir = Location(deliveries.sparkSession, job.output) / "tags_seen"
    bucket = bucket_of("tag_decimal", table_dir, buckets or task_count(deliveries))
    detection = F.struct("detected_at", "site_code")
    tags_df = (
        extract_detections(deliveries)
        .groupBy("tag_decimal")
        .agg(
            F.min(detection).alias("first"),
            F.max(detection).alias("last"),
            F.collect_set("site_code").alias("site_codes"),
            F.count("*").alias("deliveries"),
        )
        .selectExpr(
            "tag_decimal",
            "first.detected_at AS first_seen",
            "first.site_code AS first_site",
            "last.detected_at AS last_seen",
            "last.site_code AS last_site",
            "size(site_codes) AS sites",
            "deliveries",
        )
        .withColumn("tag_bucket", bucket)
    )

    table = Folder(job.output).table("tags_seen", tags_df, ["tag_bucket"])
    size_log = StateLog(table_dir / "_sizes")

    def read_latest_rows() -> DataFrame:
        return keep_last(table.read(), ["tag_decimal"], ["deliveries"])

    def append_and_compact(batch_df: DataFrame) -> None:
        updates_df = materialize(batch_df)
        table.append(updates_df)
        previous_sizes = size_log.latest()
        row_count = previous_sizes.get("rows", 0) + updates_df.count()
        compacted_count = previous_sizes.get("compacted") or row_count
        if row_count > 2 * compacted_count:
            latest_df = materialize(read_latest_rows())
            table.replace_partitions(latest_df)
            row_count = compacted_count = latest_df.count()
        size_log.save({"rows": row_count, "compacted": compacted_count})

    job.for_each_batch("tags_seen", tags_df, append_and_compact, mode="update")
    job.wait()
    return read_latest_rows().drop("deliveries", "tag_bucket")
