"""Extract the three feeds from landed deliveries. All functions support batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.sql import TAG_PATTERN, decimal_tag

TAGS, VOLTAGE, ENVIRONMENT = FEEDS = ("tags", "readers_voltage", "environment_data")

# Heartbeat tag that every reader emits periodically to confirm that it is working.
TEST_TAG = "992.000000659918"

DELIVERY_ORDER = ("fetched_at", "arrival_id")
DETECTION_KEY = ["tag_decimal", "site_code", "detected_at"]
VOLTAGE_KEY = ["reader__site__slug", "read_at"]
ENVIRONMENT_KEY = ["site_code", "read_at"]

_DELIVERY_COLUMNS = ("arrival_id", "fetched_at", "site_code")
_READER_COLUMNS = (
    "reader.serial AS reader__serial",
    "reader.site.slug AS reader__site__slug",
)
_FEED_COLUMNS = {
    TAGS: (*_DELIVERY_COLUMNS, *_READER_COLUMNS, "antenna", "tag", "detected_at"),
    VOLTAGE: (*_DELIVERY_COLUMNS, *_READER_COLUMNS, "read_at", "voltage"),
    ENVIRONMENT: (*_DELIVERY_COLUMNS, "read_at", "water_temp", "water_level"),
}


def get_event_time_column(feed: str) -> str:
    """Return the name of the feed's event time column."""
    return "detected_at" if feed == TAGS else "read_at"


def event_time() -> Column:
    """Return an expression for the event time of a record from any feed."""
    return F.expr(f"if(feed = '{TAGS}', detected_at, read_at)")


def select_feed_rows(readings: DataFrame, feed: str) -> DataFrame:
    """Select one feed's rows and columns, adding ``tag_decimal`` for the tags feed."""
    rows = readings.where(F.col("feed") == feed).selectExpr(*_FEED_COLUMNS[feed])
    return rows.withColumn("tag_decimal", decimal_tag("tag")) if feed == TAGS else rows


def extract_detections(readings: DataFrame) -> DataFrame:
    """Return the tag, site and time of detections with a valid tag and time, keeping duplicates."""
    detections = readings.where(
        (F.col("feed") == TAGS) & F.col("detected_at").isNotNull()
    )
    return select_feed_rows(
        detections.where(F.col("tag").rlike(TAG_PATTERN)), TAGS
    ).select(*DETECTION_KEY)


def any_null(columns: list[str]) -> Column:
    """Return a predicate that is true if any of the columns is null."""
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))
