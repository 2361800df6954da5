"""Fish analytics derived from tag detections. A detection is a distinct (tag, site, timestamp)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.dates import HOUR, MINUTE, seconds_between, utc_date
from fieldlake.jobs.stations.feeds import (
    ENVIRONMENT,
    ENVIRONMENT_KEY,
    TEST_TAG,
    extract_detections,
    select_feed_rows,
)
from fieldlake.operators.keyed import keep_first
from fieldlake.operators.ordered import exact_median
from fieldlake.operators.timelines import as_of_join, condense_visits, with_previous
from fieldlake.session import materialize

VISIT_GAP = 30 * MINUTE
WATER_READING_MAX_AGE = 6 * HOUR

# A sketch retains 2**14 hashes: exact up to that many tags, with about 0.8% error above that.
SKETCH_BITS = 14


def visits(readings: DataFrame) -> DataFrame:
    """Sessionize each tag's detections into numbered site visits, split at gaps over 30 minutes."""
    detections = extract_detections(readings).distinct()
    sessions = condense_visits(
        detections, "tag_decimal", "detected_at", "site_code", VISIT_GAP
    )
    return sessions.withColumnsRenamed(
        {"first_time": "arrived_at", "last_time": "left_at", "events": "detections"}
    )


def summarize_movements(readings: DataFrame) -> DataFrame:
    """Aggregate move count, distinct fish, and minimum and median travel time per route."""
    route_keys = ["from_site", "to_site"]
    detections = (
        extract_detections(readings).distinct().where(F.col("tag_decimal") != TEST_TAG)
    )
    moves = materialize(
        with_previous(detections, "tag_decimal", "detected_at", ["site_code"])
        .where("previous.site_code <> site_code")
        .select(
            F.col("previous.site_code").alias("from_site"),
            F.col("site_code").alias("to_site"),
            "tag_decimal",
            seconds_between("previous.detected_at", "detected_at").alias("seconds"),
        )
    )
    totals = moves.groupBy(*route_keys).agg(
        F.count("*").alias("moves"),
        F.count_distinct("tag_decimal").alias("fish"),
        F.min("seconds").alias("min_seconds"),
    )
    return totals.join(
        exact_median(moves, route_keys, "seconds", "median_seconds"), route_keys
    )


def with_water_readings(readings: DataFrame) -> DataFrame:
    """As-of join each detection to its site's latest water reading in the preceding six hours."""
    raw_water = (
        select_feed_rows(readings, ENVIRONMENT)
        .where("read_at IS NOT NULL")
        .drop("fetched_at")
    )
    water = keep_first(raw_water, ENVIRONMENT_KEY, ["arrival_id"]).drop("arrival_id")
    detections = extract_detections(readings).distinct()
    return as_of_join(
        detections, water, "site_code", "detected_at", "read_at", WATER_READING_MAX_AGE
    )


def tag_sketches(readings: DataFrame) -> DataFrame:
    """Build a theta sketch of the tags detected per site and day.

    Sketches can be merged across sites and days, or intersected to count the fish seen at both of
    two sites. Estimates are unaffected by delivery order or duplicates.
    """
    grouped = extract_detections(readings).groupBy(
        "site_code", utc_date("detected_at").alias("day")
    )
    return grouped.agg(F.theta_sketch_agg("tag_decimal", SKETCH_BITS).alias("sketch"))


def estimate_distinct_fish(sketches: DataFrame) -> DataFrame:
    """Estimate distinct tag counts per site and day, per site, and overall."""
    level = "CASE grouping_id() WHEN 0 THEN 'site_day' WHEN 1 THEN 'site' ELSE 'all' END AS level"
    fish_count = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", SKETCH_BITS)
    ).alias("fish")
    rolled_up = sketches.rollup("site_code", "day").agg(F.expr(level), fish_count)
    return rolled_up.select("level", "site_code", "day", "fish")
