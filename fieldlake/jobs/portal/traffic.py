"""Compute the analytics service's five traffic metrics from the site's raw hits.

A visit is a user session with at most 30 minutes between consecutive hits. A user's hits in the
same 30-minute bucket always belong to one visit, so they are pre-aggregated before sorting. This
limits skew: even a crawler that generates most of the traffic is reduced to 48 rows a day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.dates import MINUTE, seconds_between, time_bucket, utc_date
from fieldlake.functions.json_values import read_json
from fieldlake.operators.keyed import skew_join

VISIT_GAP = 30 * MINUTE
NO_VALUE = "(none)"


def _deduplicate_hits(events: DataFrame) -> DataFrame:
    hits = events.where("ts IS NOT NULL AND user_id IS NOT NULL").distinct()
    return hits.withColumn("period", time_bucket("ts", VISIT_GAP))


def _sessionize_hits(hits: DataFrame) -> DataFrame:
    """Aggregate hits by user and 30-minute bucket, and assign each bucket a ``visit`` number."""
    user_window = Window.partitionBy("user_id").orderBy("period")
    gap_seconds = seconds_between(F.lag("last_hit").over(user_window), "first_hit")
    return (
        hits.groupBy("user_id", "period")
        .agg(
            F.min("ts").alias("first_hit"),
            F.max("ts").alias("last_hit"),
            F.count("*").alias("hits"),
            F.expr("count_if(event_type = 'view') AS pageviews"),
        )
        .withColumn("opens_visit", gap_seconds > VISIT_GAP)
        .withColumn("visit", F.count_if("opens_visit").over(user_window))
    )


def _aggregate_metrics(visits: DataFrame, *keys: str) -> DataFrame:
    return visits.groupBy(*keys).agg(
        F.count_distinct("user_id").alias("visitors"),
        F.count("*").alias("visits"),
        F.sum("pageviews").alias("pageviews"),
        F.expr("100D * count_if(visit_hits = 1) / count(*) AS bounce_rate"),
        F.avg("seconds").alias("visit_duration"),
    )


def compute_daily_traffic(events: DataFrame) -> DataFrame:
    """Compute the metrics per UTC day, attributing each visit entirely to its start date."""
    visits = (
        _sessionize_hits(_deduplicate_hits(events))
        .groupBy("user_id", "visit")
        .agg(
            utc_date(F.min("first_hit")).alias("day"),
            F.sum("hits").alias("visit_hits"),
            F.sum("pageviews").alias("pageviews"),
            seconds_between(F.min("first_hit"), F.max("last_hit")).alias("seconds"),
        )
    )
    return _aggregate_metrics(visits, "day")


def compute_traffic_breakdown(events: DataFrame) -> DataFrame:
    """Compute the metrics by event type, page and hour, over the visits with a matching hit."""
    hits = _deduplicate_hits(events)
    visit_window = Window.partitionBy("user_id", "visit")
    visits_by_period = _sessionize_hits(hits).select(
        "user_id",
        "period",
        "visit",
        F.sum("hits").over(visit_window).alias("visit_hits"),
        seconds_between(
            F.min("first_hit").over(visit_window), F.max("last_hit").over(visit_window)
        ).alias("seconds"),
    )
    dimensions = {
        "event_type": F.col("event_type"),
        "page": read_json(F.col("props"), "struct<k: string>", exact_numbers=True)["k"],
        "hour": F.date_format("ts", "HH"),
    }
    enriched_hits = hits.withColumns(
        dimensions | {"is_view": F.col("event_type") == "view"}
    )
    id_columns = ["user_id", "visit", "visit_hits", "seconds", "is_view"]
    visits = (
        skew_join(enriched_hits, visits_by_period, ["user_id", "period"])
        .unpivot(id_columns, list(dimensions), "dimension", "value")
        .fillna({"value": NO_VALUE})
        .groupBy("dimension", "value", "user_id", "visit", "visit_hits", "seconds")
        .agg(F.count_if("is_view").alias("pageviews"))
    )
    return _aggregate_metrics(visits, "dimension", "value")
