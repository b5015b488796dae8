"""Rounded, sorted reports built from the marts. Incomplete totals remain null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.clock import literal
from wattledger.functions.measures import round_half_up
from wattledger.operators.facility import CO2


def build_facility_report(facility_daily: DataFrame) -> DataFrame:
    """Return daily MWh, CO2 and intensity rounded to two decimals, sorted by date and facility."""
    report = facility_daily.select(
        "facility_id",
        "date_utc",
        round_half_up(F.col("load_mwh")).alias("mwh"),
        round_half_up(F.col(CO2)).alias("estimated_co2_kg"),
        round_half_up(F.col("load_weighted_co2_kg_per_mwh")).alias("kg_per_mwh"),
    )
    return _sort_report(report, "date_utc", "facility_id")


def build_window_report(windows: DataFrame) -> DataFrame:
    """Return each day's best start and CO2 difference from 18:00 UTC, sorted by date and region."""
    report = windows.select(
        "region",
        "date_utc",
        "best_start_hour_utc",
        round_half_up(F.col("illustrative_co2_difference_kg")).alias(
            "difference_vs_18utc_kg"
        ),
    )
    return _sort_report(report, "date_utc", "region")


def build_named_facility_report(
    facility_daily: DataFrame, facilities: DataFrame
) -> DataFrame:
    """List registered facilities' daily emissions by date and name, keeping duplicate names."""
    joined = facility_daily.join(
        facilities.select("facility_id", "facility_name"), "facility_id"
    )
    report = joined.select(
        "facility_name",
        "date_utc",
        "load_mwh",
        round_half_up(F.col(CO2)).alias("estimated_co2_kg"),
        round_half_up(F.col("load_weighted_co2_kg_per_mwh")).alias(
            "weighted_intensity"
        ),
    )
    return _sort_report(report, "date_utc", "facility_name", "load_mwh")


def filter_by_values(df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Return the rows that match every column-value pair in `filters`. `None` matches null."""
    for name, value in filters.items():
        df = df.filter(F.col(name).eqNullSafe(literal(value)))
    return df


def _sort_report(report: DataFrame, *columns: str) -> DataFrame:
    return report.orderBy(*(F.asc_nulls_last(name) for name in columns))
