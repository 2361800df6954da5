"""Entry points that run the station jobs on a directory of input tables."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.jobs.stations import export, fish, responses, sensors
from fieldlake.jobs.stations.feeds import (
    ENVIRONMENT,
    FEEDS,
    TAGS,
    VOLTAGE,
    select_feed_rows,
)
from fieldlake.session import scratch_database, scratch_folder
from fieldlake.sinks.releases import publish
from fieldlake.sources.tables import read_table

# Incremental jobs load rows fetched before this cutoff first, and the rest in a second batch.
SECOND_LOAD_START = datetime(2025, 6, 1, tzinfo=UTC)


def _read_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_readings")


def tag_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site visits for each tag."""
    return fish.visits(_read_station_readings(spark, data_dir))


def fish_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fish movements and travel times between sites."""
    return fish.summarize_movements(_read_station_readings(spark, data_dir))


def detections_with_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each detection with its site's latest water reading."""
    return fish.with_water_readings(_read_station_readings(spark, data_dir))


def approx_distinct_fish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tag sketches per site and day, and use them to estimate distinct fish counts."""
    sketches = fish.tag_sketches(_read_station_readings(spark, data_dir))
    release = publish(scratch_folder(spark, "tag-sketches"), {"sketches": sketches})
    return fish.estimate_distinct_fish(release["sketches"])


def reader_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a site's readers reported no voltage."""
    return sensors.detect_outages(_read_station_readings(spark, data_dir))


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate voltage, water temperature and water level quantiles per site."""
    return sensors.estimate_sensor_quantiles(_read_station_readings(spark, data_dir))


def site_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the site responses and return loaded and skipped counts per site and day."""
    pages = read_table(spark, data_dir, "api_pages")
    return responses.load_site_responses(
        pages, scratch_folder(spark, "site-responses")
    )["outcomes"]
