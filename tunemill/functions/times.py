"""Date and time expressions evaluated in UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000


def to_time_bucket(moment: Column | str, bucket_seconds: int) -> Column:
    """Return the number of whole `bucket_seconds` intervals since the Unix epoch."""
    return F.floor(F.unix_seconds(moment) / bucket_seconds)


def day_of(moment: Column | str) -> Column:
    return F.date_from_unix_date(to_time_bucket(moment, SECONDS_PER_DAY).cast("int"))


def week_of(moment: Column | str) -> Column:
    """Return the first day (Monday) of the timestamp's week."""
    return F.trunc(day_of(moment), "week")


def month_of(moment: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(moment), "month")


def hour_of(moment: Column | str) -> Column:
    return F.pmod(to_time_bucket(moment, SECONDS_PER_HOUR), 24).cast("int")


def weekday_of(moment: Column | str) -> Column:
    """Return the day of the week, where Monday is 0."""
    return F.weekday(day_of(moment))


def start_of_day(day: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def to_date_key(day: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def to_month_index(day: Column | str) -> Column:
    """Return a sequential index that increments by one per calendar month."""
    return F.year(day) * 12 + F.month(day)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def add_seconds(moment: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp, ignoring daylight saving. Return null on overflow."""
    micros = F.try_multiply(F.lit(seconds).cast("long"), F.lit(MICROS_PER_SECOND))
    return F.timestamp_micros(F.try_add(F.unix_micros(moment), micros))
