"""Column expressions for UTC dates, hours and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.numbers import zero_if_null, integer_divide

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return integer_divide(
        F.pmod(F.unix_seconds(instant), SECONDS_PER_DAY), SECONDS_PER_HOUR
    ).cast("int")


def hour_number(instant: Column | str) -> Column:
    """Return whole hours since the Unix epoch. Non-nullable, so joins push down no null filter."""
    return zero_if_null(integer_divide(F.unix_micros(instant), MICROS_PER_HOUR))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Return the minutes elapsed from ``start`` to ``end``, truncated toward zero."""
    return integer_divide(elapsed_micros(start, end), MICROS_PER_MINUTE)


def in_lookback(
    instant: Column | str, delivery_day: Column | str, lookback_days: int
) -> Column:
    """Check whether an event occurred on its delivery day or up to ``lookback_days`` earlier."""
    return F.datediff(delivery_day, utc_day(instant)).between(0, lookback_days)


def date_sequence(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` through ``end``, or null if the range is empty."""
    return F.when(start <= end, F.sequence(start, end))


def parse_partition_date(partition_id: str) -> Column:
    """Parse a ``YYYYMMDD`` partition id as a date, returning null for any other id."""
    date_pattern = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"
    iso_date = F.regexp_replace(partition_id, date_pattern, "$1-$2-$3")
    return F.when(F.col(partition_id).rlike(date_pattern), iso_date.try_cast("date"))
