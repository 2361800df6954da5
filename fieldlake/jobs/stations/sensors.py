"""Station health metrics: reader outages and sensor quantiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.dates import HOUR, seconds_between
from fieldlake.jobs.stations.feeds import (
    DELIVERY_ORDER,
    ENVIRONMENT,
    VOLTAGE,
    VOLTAGE_KEY,
    select_feed_rows,
    any_null,
)
from fieldlake.operators.keyed import keep_last
from fieldlake.operators.timelines import with_previous

OUTAGE_THRESHOLD = 6 * HOUR

# A reader's clock resets to the year 2000 after a power loss.
VALID_TIMESTAMP_FILTER = "read_at >= timestamp '2001-01-01T00:00:00Z'"

MEASURE_FEEDS = {
    "voltage": VOLTAGE,
    "water_temp": ENVIRONMENT,
    "water_level": ENVIRONMENT,
}
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def detect_outages(readings: DataFrame) -> DataFrame:
    """Find gaps of over six hours in a site's voltage reports, when fish may go undetected."""
    valid_rows = (
        select_feed_rows(readings, VOLTAGE)
        .where(~any_null(VOLTAGE_KEY))
        .where(VALID_TIMESTAMP_FILTER)
    )
    reports = keep_last(
        valid_rows.select(*VOLTAGE_KEY, *DELIVERY_ORDER, "voltage"),
        VOLTAGE_KEY,
        DELIVERY_ORDER,
    )
    gap_seconds = seconds_between("previous.read_at", "read_at")
    return (
        with_previous(reports, "reader__site__slug", "read_at", ["voltage"])
        .where(gap_seconds > OUTAGE_THRESHOLD)
        .select(
            "reader__site__slug",
            F.col("previous.read_at").alias("silent_from"),
            F.col("read_at").alias("silent_until"),
            (gap_seconds / HOUR).alias("hours"),
            F.col("previous.voltage").alias("voltage_before"),
            F.col("voltage").alias("voltage_after"),
        )
    )


def estimate_sensor_quantiles(readings: DataFrame) -> DataFrame:
    """Compute the value count and approximate p05, p50 and p95 per site and measure."""
    measure_exprs = [
        f"if(feed = '{feed}', {name}, NULL) AS {name}"
        for name, feed in MEASURE_FEEDS.items()
    ]
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        readings.where(F.col("feed").isin(VOLTAGE, ENVIRONMENT))
        .selectExpr("arrival_id", "site_code", *measure_exprs)
        .distinct()
        .unpivot("site_code", list(MEASURE_FEEDS), "measure", "value")
        .where("value IS NOT NULL AND NOT isnan(value)")
        .groupBy("site_code", "measure")
        .agg(F.count("*").alias("n"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )
