"""Skew-resistant lag, sessionization and as-of joins over per-key timelines.

Timelines are partitioned into fixed-duration slices that are sorted independently, so a hot key
with a third of all events is spread over as many tasks as it has slices. Dependencies across slices
are resolved using one summary row per slice, within spans of 4,096 slices, and those across spans
using one row per span. Unless ``slice_seconds`` is given, a day has at least as many slices as
there are shuffle partitions. Keys and timestamps must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fieldlake.functions.dates import DAY, HOUR, seconds_between, time_bucket
from fieldlake.session import task_count

_SPAN_BITS = 12


def _slice_width(events: DataFrame, slice_seconds: int | None) -> int:
    return slice_seconds or max(1, min(HOUR, DAY // task_count(events)))


def _slice_of(time: str, slice_seconds: int) -> Column:
    # Make the join key non-nullable. Otherwise Spark adds a null filter to the events but not to
    # their summary, and then scans and shuffles the input once per branch.
    return F.coalesce(time_bucket(time, slice_seconds), F.lit(0))


def _span() -> Column:
    return F.shiftright("_slice", _SPAN_BITS)


def with_previous(
    events: DataFrame,
    key: str,
    time: str,
    lag_cols: Sequence[str],
    slice_seconds: int | None = None,
) -> DataFrame:
    """Add a ``previous`` struct with the time and ``lag_cols`` of the key's preceding event.

    It is null for a key's first event. Timestamp ties are broken by ``lag_cols``.
    """
    event = F.struct(time, *lag_cols)
    sliced_df = events.withColumn(
        "_slice", _slice_of(time, _slice_width(events, slice_seconds))
    )
    slice_window = Window.partitionBy(key, "_slice").orderBy(time, *lag_cols)
    span_window = Window.partitionBy(key, "_span").orderBy("_slice")
    key_window = Window.partitionBy(key).orderBy("_span")

    def get_last_events(df: DataFrame, window: WindowSpec) -> DataFrame:
        # Using the same window as the lag lets both branches share one shuffle.
        with_next_df = df.withColumn("_following", F.lead(time).over(window))
        return with_next_df.where("_following IS NULL").drop("_following")

    slice_summary_df = get_last_events(sliced_df, slice_window).withColumn(
        "_span", _span()
    )
    span_summary_df = get_last_events(slice_summary_df, span_window).select(
        key, "_span", F.lag(event).over(key_window).alias("_before_span")
    )
    carryover_df = (
        slice_summary_df.withColumn("_in_span", F.lag(event).over(span_window))
        .join(span_summary_df, [key, "_span"])
        .select(key, "_slice", F.coalesce("_in_span", "_before_span").alias("_last"))
    )
    return (
        sliced_df.withColumn("previous", F.lag(event).over(slice_window))
        .join(carryover_df, [key, "_slice"])
        .withColumn("previous", F.coalesce("previous", "_last"))
        .drop("_slice", "_last")
    )


def condense_visits(
    events: DataFrame,
    key: str,
    time: str,
    location: str,
    gap_seconds: int,
    slice_seconds: int | None = None,
) -> DataFrame:
    """Sessionize events into visits that end at a location change or a gap above ``gap_seconds``.

    Returns key, ``visit_no`` (1-based), location, ``first_time``, ``last_time`` and ``events``.
    """

    def continues_visit(previous: Column, current: Column) -> Column:
        within_gap = seconds_between(previous[time], current[time]) <= gap_seconds
        return F.when(
            within_gap & (previous[location] == current[location]), 1
        ).otherwise(0)

    def add_offsets(
        df: DataFrame, partition_cols: Sequence[str], order_col: str, offset_col: str
    ) -> DataFrame:
        """Add each summary row's new visit count (``_opened``) and the count before its first visit."""
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        new_visits = F.col("_stretches") - continues_visit(
            F.lag("_last").over(window), F.col("_first")
        )
        prior_visits = F.sum("_opened").over(window) - F.col("_stretches")
        return df.withColumn("_opened", new_visits).withColumn(offset_col, prior_visits)

    event = F.struct(time, location)
    slice_window = Window.partitionBy(key, "_slice").orderBy(time, location)
    partial_visits_df = (
        events.withColumn(
            "_slice", _slice_of(time, _slice_width(events, slice_seconds))
        )
        .withColumn(
            "_opens", 1 - continues_visit(F.lag(event).over(slice_window), event)
        )
        .withColumn("_stretch", F.sum("_opens").over(slice_window))
        .groupBy(key, "_slice", "_stretch", location)
        .agg(
            F.min(time).alias("_from"),
            F.max(time).alias("_until"),
            F.count("*").alias("events"),
        )
    )
    slice_summary_df = partial_visits_df.groupBy(key, "_slice").agg(
        F.min(F.struct(F.col("_from").alias(time), location)).alias("_first"),
        F.max(F.struct(F.col("_until").alias(time), location)).alias("_last"),
        F.count("*").alias("_stretches"),
    )
    slice_summary_df = add_offsets(
        slice_summary_df.withColumn("_span", _span()),
        [key, "_span"],
        "_slice",
        "_in_span",
    )
    span_summary_df = slice_summary_df.groupBy(key, "_span").agg(
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.sum("_opened").alias("_stretches"),
    )
    span_summary_df = add_offsets(
        span_summary_df, [key], "_span", "_before_span"
    ).select(key, "_span", "_before_span")
    offsets_df = slice_summary_df.join(span_summary_df, [key, "_span"]).select(
        key, "_slice", F.expr("_before_span + _in_span AS _base")
    )
    return (
        partial_visits_df.join(offsets_df, [key, "_slice"])
        .groupBy(key, F.expr("_base + _stretch AS visit_no"), location)
        .agg(
            F.min("_from").alias("first_time"),
            F.max("_until").alias("last_time"),
            F.sum("events").alias("events"),
        )
    )


def as_of_join(
    events: DataFrame,
    readings: DataFrame,
    key: str,
    event_time: str,
    reading_time: str,
    tolerance_seconds: int,
    slice_seconds: int | None = None,
) -> DataFrame:
    """Left-join each event to its key's latest reading in the preceding ``tolerance_seconds``.

    Both bounds are inclusive, and readings must be unique per key and timestamp. Events and readings
    are merged with one sort per slice; an event is never paired with more than one reading.
    """
    slice_seconds = _slice_width(events, slice_seconds)
    value_cols = [name for name in readings.columns if name != key]
    sliced_df = readings.select(
        key,
        _slice_of(reading_time, slice_seconds).alias("_slice"),
        F.col(reading_time).alias("_time"),
        F.struct(*value_cols).alias("_reading"),
    )
    # Forward-fill each slice's last reading through the next slice that has its own. A span's last
    # reading fills every slice within the tolerance, where any later reading supersedes it.
    next_slice = F.lead("_slice").over(
        Window.partitionBy(key, _span()).orderBy("_slice")
    )
    max_slice = F.col("_slice") + tolerance_seconds // slice_seconds + 1
    carryover_df = (
        sliced_df.groupBy(key, "_slice")
        .agg(
            F.max("_time").alias("_time"),
            F.max_by("_reading", "_time").alias("_reading"),
        )
        .withColumn("_until", F.least(next_slice, max_slice))
        .withColumn("_slice", F.explode(F.sequence(F.col("_slice") + 1, "_until")))
        .drop("_until")
    )
    timeline_df = events.withColumns(
        {"_slice": _slice_of(event_time, slice_seconds), "_time": F.col(event_time)}
    ).unionByName(sliced_df.unionByName(carryover_df), allowMissingColumns=True)
    is_event = F.col("_reading").isNull()
    running_window = (
        Window.partitionBy(key, "_slice")
        .orderBy("_time", is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = F.col("_latest")
    in_tolerance = seconds_between(latest[reading_time], "_time") <= tolerance_seconds
    return (
        timeline_df.withColumn(
            "_latest", F.last("_reading", ignorenulls=True).over(running_window)
        )
        .where(is_event)
        .select(
            *events.columns,
            *(F.when(in_tolerance, latest[name]).alias(name) for name in value_cols)
        )
    )
