"""Queries that monitor source feeds for missing, late, invalid or anomalous data."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattledger import catalog
from wattledger.operators import sketches
from wattledger.plans.load import BATCH_TABLES, SOURCE_TABLES
from wattledger.plans.quarantine import quarantine_readings
from wattledger.quality import coverage, faults
from wattledger.queries.inputs import Inputs
from wattledger.runtime.frames import union_all, union_with_labels

PERIOD_FIRST = date(2025, 3, 24)
PERIOD_LAST = date(2025, 4, 6)
FRESHNESS_AS_OF = datetime(2025, 4, 7, 1)


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return row count, distinct key count and last arrival time per source and batch table."""
    inputs = Inputs(spark, folder)
    tables = (*BATCH_TABLES, *BATCH_TABLES.values())
    return union_all(
        coverage.profile_table(inputs.read(table), table) for table in tables
    )


def missing_days(
    spark: SparkSession,
    folder: str,
    first: date = PERIOD_FIRST,
    last: date = PERIOD_LAST,
) -> DataFrame:
    """Find the days in a date range with no readings for an expected region or facility."""
    return _run_monitor_per_asset(
        Inputs(spark, folder), partial(coverage.missing_days, first=first, last=last)
    )


def source_freshness(
    spark: SparkSession,
    folder: str,
    as_of: datetime = FRESHNESS_AS_OF,
    limit_hours: float = 24.0,
) -> DataFrame:
    """Check data freshness for each expected region and facility."""
    monitor = partial(coverage.freshness, as_of=as_of, limit_hours=limit_hours)
    return _run_monitor_per_asset(Inputs(spark, folder), monitor)


def meter_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of missing hours per meter so that a backfill can be requested."""
    return coverage.find_meter_gaps(Inputs(spark, folder).read(catalog.FACILITY_LOAD))


def meter_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find current readings above five times the facility's typical load for that hour of day."""
    return faults.detect_meter_spikes(Inputs(spark, folder).latest_load())


def quarantine_bad_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid and invalid readings separately and return the invalid ones with reasons."""
    return quarantine_readings(
        Inputs(spark, folder).warehouse(*SOURCE_TABLES, catalog.FUEL_FACTORS)
    )


def approx_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate revision arrival lag percentiles per region to help set freshness thresholds."""
    return sketches.estimate_arrival_lag(Inputs(spark, folder).staged_generation())


def approx_emission_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate hourly facility CO2 percentiles per region for benchmarking facilities."""
    return sketches.estimate_emission_quantiles(Inputs(spark, folder).hourly())


def approx_daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct facilities and facility-hours reported per day without deduplicating."""
    return sketches.estimate_daily_coverage(
        Inputs(spark, folder).read(catalog.FACILITY_LOAD)
    )


def approx_busiest_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Find meters that account for at least 2% of the rows ingested in a day."""
    return sketches.find_heavy_hitter_meters(
        Inputs(spark, folder).read(catalog.FACILITY_LOAD)
    )


def _run_monitor_per_asset(
    inputs: Inputs, monitor: Callable[[DataFrame, DataFrame, str], DataFrame]
) -> DataFrame:
    asset_specs = (
        ("region", catalog.GRID_REGIONS, inputs.staged_generation(), "region"),
        ("facility", catalog.FACILITIES, inputs.staged_load(), "facility_id"),
    )
    results = {
        kind: monitor(
            inputs.read(reference_table), readings, key_column
        ).withColumnRenamed(key_column, "asset")
        for kind, reference_table, readings, key_column in asset_specs
    }
    return union_with_labels("kind", results)
