"""Entry points that run the streaming jobs over the data available in a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from fieldlake.jobs.genetics.plates import summarize_reports
from fieldlake.session import scratch_folder
from fieldlake.sources.tables import stream_table
from fieldlake.streaming import stations
from fieldlake.streaming.plates import convert_landing_reports
from fieldlake.streaming.running import StreamJob


def _create_stream_job(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, StreamJob]:
    return stream_table(spark, data_dir, table), StreamJob(
        scratch_folder(spark, "stream")
    )


def stream_plate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert incoming instrument reports and return a quality summary per report."""
    return summarize_reports(
        convert_landing_reports(*_create_stream_job(spark, data_dir, "stored_files"))
    )


def stream_voltage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming voltage readings and return the final table."""
    voltages_df = stations.upsert_voltages(
        *_create_stream_job(spark, data_dir, "station_readings")
    )
    return voltages_df.select(
        "reader__site__slug", "read_at", "arrival_id", "fetched_at", "voltage"
    )


def stream_environment_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deduplicated water readings and return the final table."""
    readings_df = stations.append_water_readings(
        *_create_stream_job(spark, data_dir, "station_readings")
    )
    return readings_df.select(
        "site_code", "read_at", "arrival_id", "water_temp", "water_level"
    )


def stream_partitioned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all readings partitioned by feed, site and day, and return a summary per partition."""
    archive = stations.archive_deliveries(
        *_create_stream_job(spark, data_dir, "station_readings")
    )
    return stations.archive_summary(archive)


def stream_hourly_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming detections per site and hour, and return the final counts."""
    return stations.count_hourly_detections(
        *_create_stream_job(spark, data_dir, "station_readings")
    )


def stream_tag_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track detected tags and return where each was first and last seen."""
    return stations.track_tags(*_create_stream_job(spark, data_dir, "station_readings"))
