"""Completeness and freshness monitors for missing or late data that row checks cannot detect."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.catalog import Table
from wattledger.functions.clock import (
    at_hour,
    truncate_to_hour,
    hours,
    seconds_between,
    timestamp,
)


def missing_days(
    expected: DataFrame, readings: DataFrame, asset: str, first: date, last: date
) -> DataFrame:
    """Return each expected asset's UTC dates with no readings, from `first` through `last`."""
    if last < first:
        raise ValueError(f"the period ends on {last}, before it starts on {first}")
    date_spine = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date_utc")
    reported_days = (
        readings.select(asset, F.to_date("hour_utc").alias("date_utc"))
        .filter(F.col("date_utc").between(first, last))
        .distinct()
    )
    return expected.select(asset, date_spine).join(
        reported_days, [asset, "date_utc"], "left_anti"
    )


def find_meter_gaps(load: DataFrame) -> DataFrame:
    """Return each gap of one or more whole hours between a facility's consecutive readings.

    The log is first aggregated to one hour bitmask per facility and day, so the window only
    sorts ranges of consecutive hours, about one row per facility-day.
    """
    daily_masks = (
        load.dropna(subset=["facility_id", "hour_utc"])
        .groupBy("facility_id", F.to_date("hour_utc").alias("day"))
        .agg(F.expr("bit_or(shiftleft(1, hour(hour_utc))) AS present"))
    )
    hour_ranges = F.arrays_zip(
        _decode_hour_mask(F.expr("present & ~shiftleft(present, 1)")).alias(
            "first_hour"
        ),
        _decode_hour_mask(F.expr("present & ~shiftright(present, 1)")).alias(
            "last_hour"
        ),
    )
    range_start = at_hour(F.col("day"), F.col("first_hour"))
    range_end = at_hour(F.col("day"), F.col("last_hour") + 1)
    facility_window = Window.partitionBy("facility_id").orderBy("day", "first_hour")
    gaps = daily_masks.select("facility_id", "day", F.inline(hour_ranges)).select(
        "facility_id",
        F.lag(range_end).over(facility_window).alias("gap_start_utc"),
        range_start.alias("gap_end_utc"),
    )
    gap_hours = seconds_between(F.col("gap_start_utc"), F.col("gap_end_utc")) / 3600
    return gaps.withColumn("missing_hours", gap_hours.cast("long")).filter(
        "missing_hours > 0"
    )


def freshness(
    expected: DataFrame,
    readings: DataFrame,
    asset: str,
    as_of: datetime,
    limit_hours: float,
) -> DataFrame:
    """Return the time since each expected asset's last ingestion, measured at `as_of`.

    `status` is 'never' if nothing was ingested, 'stale' beyond `limit_hours`, otherwise 'fresh'.
    """
    as_of_ts = timestamp(as_of)
    last_ingestions = (
        readings.filter(F.col("ingested_at") <= as_of_ts)
        .groupBy(asset)
        .agg(F.max("ingested_at").alias("last_ingested_at"))
    )
    age = seconds_between(F.col("last_ingested_at"), as_of_ts) / 3600
    status = (
        F.when(age.isNull(), "never")
        .when(age > limit_hours, "stale")
        .otherwise("fresh")
    )
    latest_per_asset = expected.select(asset).join(last_ingestions, asset, "left")
    return latest_per_asset.withColumns({"age_hours": age, "status": status})


def compute_arrival_quality(
    load: DataFrame, facilities: DataFrame, late_hours: int = 24
) -> DataFrame:
    """Count the invalid and late rows of a raw meter log per ingestion hour.

    The counts are additive, so results for separate parts of a log can be summed. Aggregating
    per facility before joining to `facilities` avoids join skew from high-volume meters.
    """
    facility_counts = load.groupBy(
        truncate_to_hour("ingested_at").alias("arrival_hour_utc"), "facility_id"
    ).agg(
        F.count("*").alias("readings"),
        F.expr(
            "count_if(facility_id IS NULL OR hour_utc IS NULL OR load_kwh IS NULL) AS nulls"
        ),
        F.count_if(F.col("load_kwh") < 0).alias("negatives"),
        F.count_if(F.col("ingested_at") > F.col("hour_utc") + hours(late_hours)).alias(
            "late"
        ),
    )
    facility_lookup = facilities.selectExpr("facility_id", "true AS is_registered")
    unmatched_count = F.expr(
        "if(facility_id IS NOT NULL AND is_registered IS NULL, readings, 0)"
    )
    return (
        facility_counts.join(facility_lookup, "facility_id", "left")
        .groupBy("arrival_hour_utc")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("nulls").alias("null_readings"),
            F.sum("negatives").alias("negative_readings"),
            F.sum(unmatched_count).alias("unknown_facility_readings"),
            F.sum("late").alias("late_readings"),
        )
    )


def profile_table(df: DataFrame, table: Table) -> DataFrame:
    """Return one row with the row count, exact distinct key count and last ingestion or update."""
    timestamp_column = "ingested_at" if "ingested_at" in table.columns else "updated_at"
    return df.agg(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct(*table.key).alias("distinct_keys"),
        F.max(timestamp_column).alias("latest_time"),
    )


def _decode_hour_mask(mask: Column) -> Column:
    return F.filter(F.expr("sequence(0, 23)"), lambda hour: F.getbit(mask, hour) == 1)
