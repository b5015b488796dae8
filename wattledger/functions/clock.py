"""Arithmetic on TIMESTAMP_NTZ values, which represent UTC throughout the library.

Spark's `date_trunc`, `timestamp_diff` and `lit` convert these values through a time zone, which
shifts timestamps that fall in a DST gap. These functions avoid that conversion.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def naive_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def timestamp(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, converting a timezone-aware `value` to UTC."""
    value = naive_utc(value)
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def literal(value: object) -> Column:
    """Return a literal column like `lit`, but use TIMESTAMP_NTZ for a `datetime`."""
    return timestamp(value) if isinstance(value, datetime) else F.lit(value)


def hours(count: int) -> Column:
    """Return an interval literal of `count` whole hours."""
    return F.expr(f"INTERVAL '{count:d}' HOUR")


def at_hour(day: Column, hour: Column | int) -> Column:
    """Return the timestamp at the start of the given hour of `day`."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(hour))


def truncate_to_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return at_hour(F.to_date(ts), F.hour(ts))


def truncate_to_month(ts: Column | str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(F.to_date(ts), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` as a double, negative if `end` is earlier."""
    return (end - start).cast("decimal(18,6)").cast("double")
