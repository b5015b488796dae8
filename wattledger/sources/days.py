"""Helpers for sets of UTC days, the granularity at which tables are partitioned and rewritten.

Days are ISO date strings. The size of a set depends on the date range, not the data volume.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.clock import timestamp

Days = frozenset[str]

# Spark's partition name for null values.
NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

NO_DAYS: Days = frozenset()
ALL_DAYS: Days = frozenset({"all"})


def day_range(first: date, last: date) -> Days:
    """Return the days from `first` to `last`, inclusive."""
    if last < first:
        raise ValueError(f"the range ends on {last}, before it starts on {first}")
    return frozenset(
        str(first + timedelta(offset)) for offset in range((last - first).days + 1)
    )


def collect_distinct_days(df: DataFrame, column: str) -> Days:
    """Collect a timestamp or date column's distinct days, mapping null to `NULL_DAY_PARTITION`."""
    days_df = (
        df.select(F.to_date(column).alias("day")).distinct().selectExpr("string(day)")
    )
    return frozenset(day or NULL_DAY_PARTITION for (day,) in days_df.collect())


def sum_by_day(df: DataFrame, date_column: str, count_column: str) -> dict[str, int]:
    """Sum `count_column` per day of `date_column`, mapping null days to `NULL_DAY_PARTITION`."""
    totals_df = df.groupBy(F.to_date(date_column).alias("day")).agg(
        F.sum(count_column).alias("total")
    )
    formatted_df = totals_df.selectExpr("string(day)", "total")
    return {day or NULL_DAY_PARTITION: total for day, total in formatted_df.collect()}


def is_in_days(dates: Column, days: Days) -> Column:
    """Return a predicate matching dates in `days`, where `NULL_DAY_PARTITION` matches null."""
    is_listed = dates.isin(
        [date.fromisoformat(day) for day in sorted(days - {NULL_DAY_PARTITION})]
    )
    return is_listed | dates.isNull() if NULL_DAY_PARTITION in days else is_listed


def is_on_day(column: str, day: date) -> Column:
    """Match timestamps on `day` with a range filter that supports Parquet predicate pushdown."""
    start = datetime.combine(day, time.min)
    return (F.col(column) >= timestamp(start)) & (
        F.col(column) < timestamp(start + timedelta(1))
    )
