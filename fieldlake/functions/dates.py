"""Date and timestamp expressions. Invalid input returns null, and day boundaries are always UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def parse_date(text: Column) -> Column:
    """Parse a year-month-day date with a four-digit year. Month and day need no zero padding."""
    is_well_formed = text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z")
    return F.when(is_well_formed, text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, using the session time zone (UTC) if it has no offset."""
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("timestamp")
    )


def time_bucket(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the Unix epoch."""
    micros = F.unix_micros(instant)
    bucket_micros = F.lit(bucket_seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, bucket_micros), bucket_micros)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(time_bucket(instant, DAY).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
