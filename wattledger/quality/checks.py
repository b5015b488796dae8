"""Aggregation and join checks. Each returns its violations; an empty result is a pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.operators.facility import CO2, INTENSITY_COLUMN
from wattledger.operators.joins import sparse_semi_join
from wattledger.runtime.scratch import materialize

HOURS_PER_DAY = 24
TOLERANCE_KG = 1e-6


def find_null_values(
    df: DataFrame, key: str, required_columns: Sequence[str]
) -> DataFrame:
    """Return the `row_key` and `column_name` of each null in a required column."""
    null_columns = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in required_columns))
    )
    return df.filter(
        " OR ".join(f"`{name}` IS NULL" for name in required_columns)
    ).select(F.col(key).alias("row_key"), F.explode(null_columns).alias("column_name"))


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `occurrences`. Nulls are treated as equal."""
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )


def find_duplicate_readings(deliveries: DataFrame) -> DataFrame:
    """Return reading IDs that were delivered more than once.

    `distinct_contents` is 1 for exact duplicates and greater than 1 for conflicting records.
    """
    content_columns = [name for name in deliveries.columns if name != "batch_id"]
    return (
        deliveries.groupBy(*content_columns)
        .count()
        .groupBy("reading_id")
        .agg(
            F.sum("count").alias("occurrences"), F.count("*").alias("distinct_contents")
        )
        .filter("occurrences > 1")
    )


def find_unmatched_keys(df: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Return the non-null values of `column` missing from `parent_df`, with their row `count`.

    Aggregating before the join means that a heavily skewed key is looked up only once.
    """
    key_counts = df.filter(F.isnotnull(column)).groupBy(column).count()
    return key_counts.join(parent_df.select(column), column, "left_anti")


def find_orphan_rows(df: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Return rows whose non-null `column` has no match in the same column of `parent_df`."""
    return sparse_semi_join(
        df, materialize(find_unmatched_keys(df, column, parent_df)), [column]
    )


def incomplete_grid_days(grid: DataFrame, hours: int = HOURS_PER_DAY) -> DataFrame:
    """Return the region-days in `grid` that do not have exactly `hours` distinct hours."""
    return (
        grid.groupBy("region", F.to_date("hour_utc").alias("date_utc"))
        .agg(F.count_distinct("hour_utc").alias("distinct_hours"))
        .filter(F.col("distinct_hours") != hours)
    )


def find_readings_without_intensity(
    readings: DataFrame, facilities: DataFrame, grid: DataFrame
) -> DataFrame:
    """Return current meter readings with no grid intensity, and the first applicable `reason`."""
    region_lookup = facilities.selectExpr(
        "facility_id", "region", "true AS is_registered"
    )
    intensity_lookup = grid.selectExpr(
        "region", "hour_utc", INTENSITY_COLUMN, "true AS is_reported"
    )
    reason = (
        F.when(F.isnull("is_registered"), "unknown_facility")
        .when(F.isnull("region"), "no_region")
        .when(F.isnull("is_reported"), "no_grid_hour")
        .otherwise("null_intensity")
    )
    return (
        readings.join(region_lookup, "facility_id", "left")
        .join(intensity_lookup, ["region", "hour_utc"], "left")
        .filter(F.isnull(INTENSITY_COLUMN))
        .select("facility_id", "hour_utc", "region", "load_mwh", reason.alias("reason"))
    )


def unreconciled_days(
    daily: DataFrame, hourly: DataFrame, tolerance: float = TOLERANCE_KG
) -> DataFrame:
    """Return facility-days whose CO2 differs from the hourly sum by more than `tolerance`.

    Only days present in both inputs are compared. Nulls pass.
    """
    hourly_totals = hourly.groupBy(
        "facility_id", F.to_date("hour_utc").alias("date_utc")
    ).agg(F.sum(CO2).alias("hourly_co2_kg"))
    return (
        daily.selectExpr("facility_id", "date_utc", f"{CO2} AS daily_co2_kg")
        .join(hourly_totals, ["facility_id", "date_utc"])
        .filter(F.expr("abs(daily_co2_kg - hourly_co2_kg)") > tolerance)
    )


def without_one_open_version(
    history: DataFrame, allow_closed: bool = False
) -> DataFrame:
    """Return facilities that do not have exactly one open version.

    Facilities removed from the register are included unless `allow_closed` is set.
    """
    version_counts = history.groupBy("facility_id").agg(
        F.count_if(F.isnull("valid_to")).alias("open_versions"),
        F.count("*").alias("versions"),
        F.max("valid_to").alias("last_closed_at"),
    )
    return version_counts.filter(
        "open_versions > 1" if allow_closed else "open_versions <> 1"
    )
