"""Refresh each stored table from its upstream tables.

The facility history is extended and the grid fact is refreshed incrementally by watermark.
Everything downstream is recomputed from the stored tables: for all days in a build, or only for
the days that a job has changed. Within a transaction, run each step after the writes to its sources.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.catalog import (
    AUDITED_GRID_FACT,
    CLEANER_WINDOWS,
    DIM_FACILITIES,
    FACILITIES,
    FACILITY_DAILY,
    FACILITY_FACT,
    FACILITY_HISTORY,
    FACILITY_LOAD,
    GRID_FACT,
    GRID_GENERATION,
    LATEST_GENERATION,
    REGION_DAILY,
)
from wattledger.functions.clock import naive_utc, timestamp
from wattledger.operators.facility import (
    aggregate_facility_daily,
    build_facility_hourly,
    restate_facility_hourly,
)
from wattledger.operators.grid import compute_grid_intensity, region_daily
from wattledger.operators.history import extend_history
from wattledger.operators.landing import tally
from wattledger.operators.revisions import latest_by_day, latest_generation
from wattledger.operators.staging import stage_generation, stage_load
from wattledger.operators.windows import cleaner_windows
from wattledger.plans.load import stored_tally
from wattledger.plans.relations import with_stored_factors
from wattledger.plans.scope import RefreshScope, scope_of
from wattledger.quality.rules import with_failed_checks
from wattledger.quality.suites import REGION_SUITE
from wattledger.runtime.threads import run_concurrently
from wattledger.sources.days import ALL_DAYS, Days
from wattledger.sources.warehouse import Snapshot, Transaction

_EARLIEST_WATERMARK = datetime(1900, 1, 1)
_OBSERVED_THROUGH_KEY = "register_observed_through"
_IS_RECORDED_KEY = "is_recorded"
_WATERMARK_KEY = "watermark"


# Facility history


def record_register_snapshots(
    tx: Transaction, snapshots_df: DataFrame, snapshot_times: Sequence[datetime]
) -> None:
    """Extend the facility history with the register snapshots taken at `snapshot_times`.

    Snapshots taken at or before the last recorded one are ignored.
    """
    if _OBSERVED_THROUGH_KEY in tx.marks:
        last_observed_at = datetime.fromisoformat(tx.marks[_OBSERVED_THROUGH_KEY])
        snapshot_times = [time for time in snapshot_times if time > last_observed_at]
    if snapshot_times or not tx.has(FACILITY_HISTORY):
        tx.replace(
            FACILITY_HISTORY,
            extend_history(tx.read(FACILITY_HISTORY), snapshots_df, snapshot_times),
        )
    if snapshot_times:
        tx.marks[_OBSERVED_THROUGH_KEY] = snapshot_times[-1].isoformat()


def snapshot_register(tx: Transaction, observed_at: datetime) -> None:
    """Snapshot the facility register into the history if it was written since the last snapshot.

    An empty register closes every open version, but a missing one leaves the history unchanged.
    """
    if not tx.has(FACILITIES) or _IS_RECORDED_KEY in tx.entry(FACILITIES).notes:
        return
    observed_at = naive_utc(observed_at)
    last_observed_at = tx.marks.get(_OBSERVED_THROUGH_KEY)
    if last_observed_at and observed_at <= datetime.fromisoformat(last_observed_at):
        raise ValueError(
            f"the history already reaches {last_observed_at}; observe the register later"
        )
    snapshot_df = tx.read(FACILITIES).withColumn("observed_at", timestamp(observed_at))
    record_register_snapshots(tx, snapshot_df, [observed_at])
    tx.entry(FACILITIES).notes[_IS_RECORDED_KEY] = True


# Grid fact


def compute_grid_hours(snapshot: Snapshot, days: Days = ALL_DAYS) -> DataFrame:
    """Compute the grid fact for the given days from the stored generation log."""
    readings = latest_generation(snapshot.read(GRID_GENERATION, days), by_day=True)
    return compute_grid_intensity(with_stored_factors(snapshot, readings))


def compute_watermark(fact_df: DataFrame) -> datetime:
    """Return the latest ingestion time in a fact table, or 1900-01-01 if it has none."""
    return tally(fact_df).last_arrival or _EARLIEST_WATERMARK


def get_stored_watermark(snapshot: Snapshot) -> datetime:
    """Return the grid fact's watermark, scanning the table only if it is not cached in metadata."""
    cached_watermark = snapshot.entry(GRID_FACT).notes.get(_WATERMARK_KEY)
    return (
        datetime.fromisoformat(cached_watermark)
        if cached_watermark
        else compute_watermark(snapshot.read(GRID_FACT))
    )


def arrived_since(watermark: datetime) -> Column:
    """Match rows ingested at or after the watermark. Predicate pushdown skips older Parquet files."""
    return F.col("ingested_at") >= timestamp(watermark)


def refresh_grid(tx: Transaction, full: bool = False) -> Days:
    """Recompute the hours with readings ingested at or after the watermark, and return their days.

    An affected hour is recomputed from all its fuels, however old it is. Readings with a backdated
    or null ingestion time need a `full` refresh, which also runs if the fact table does not exist.
    """
    if full or not tx.has(GRID_FACT):
        tx.replace(GRID_FACT, compute_grid_hours(tx), gather=False)
        return ALL_DAYS
    watermark = get_stored_watermark(tx)
    new_readings = tx.read(GRID_GENERATION).filter(arrived_since(watermark))
    with scope_of(stage_generation(new_readings), GRID_FACT.key) as scope:
        scope.replace(tx, GRID_FACT, recompute_affected_hours(tx, scope))
    if last_ingested_at := tally(new_readings).last_arrival:
        tx.entry(GRID_FACT).notes[_WATERMARK_KEY] = last_ingested_at.isoformat()
    return scope.days


def refresh_audited_grid(
    tx: Transaction, appended_df: DataFrame, batch_id: int | None
) -> None:
    """Recompute every hour affected by newly appended readings, and tag it with their batch ID."""
    batch_id_col = F.lit(batch_id).cast("long").alias("refreshed_by_batch")
    with scope_of(stage_generation(appended_df), GRID_FACT.key) as scope:
        scope.replace(
            tx,
            AUDITED_GRID_FACT,
            recompute_affected_hours(tx, scope).select("*", batch_id_col),
        )


def recompute_affected_hours(snapshot: Snapshot, scope: RefreshScope) -> DataFrame:
    """Compute grid fact rows for the region-hours in scope, reading only their day partitions."""

    def compute_hourly_intensity(revisions: DataFrame) -> DataFrame:
        readings = latest_by_day(revisions, LATEST_GENERATION.key)
        return compute_grid_intensity(with_stored_factors(snapshot, readings))

    revisions = stage_generation(snapshot.read(GRID_GENERATION, scope.days))
    return scope.recompute(revisions, compute_hourly_intensity)


# Facility fact and marts


def refresh_facility_fact(
    tx: Transaction, readings: DataFrame | None = None, days: Days = ALL_DAYS
) -> None:
    """Rebuild the facility fact for `days` by joining current `readings` to regions and grid hours.

    If `readings` is omitted, the latest revisions are selected from the stored meter log.
    """
    if deduplicate := readings is None:
        readings = stage_load(tx.read(FACILITY_LOAD, days))
    hourly_df = build_facility_hourly(
        readings, tx.read(DIM_FACILITIES), tx.read(GRID_FACT, days), deduplicate
    )
    tx.replace(FACILITY_FACT, hourly_df, days, gather=False)


def refresh_daily_mart(tx: Transaction, days: Days = ALL_DAYS) -> None:
    """Aggregate the stored facility fact into the daily mart for the given days."""
    tx.replace(
        FACILITY_DAILY, aggregate_facility_daily(tx.read(FACILITY_FACT, days)), days
    )


def refresh_windows(tx: Transaction, days: Days = ALL_DAYS) -> None:
    """Recompute the cleaner windows from the stored grid fact for the given days."""
    tx.replace(CLEANER_WINDOWS, cleaner_windows(tx.read(GRID_FACT, days)), days)


def build_regional_mart(grid: DataFrame) -> DataFrame:
    """Aggregate a grid fact by region and day, adding each row's count of failed checks."""
    return with_failed_checks(region_daily(grid), REGION_SUITE[REGION_DAILY])


def refresh_regions(tx: Transaction, days: Days = ALL_DAYS) -> None:
    """Aggregate the stored grid fact into the regional mart for the given days."""
    tx.replace(REGION_DAILY, build_regional_mart(tx.read(GRID_FACT, days)), days)


# Partial restatement


def restate_facilities(tx: Transaction, days: Days) -> None:
    """Recompute the facility fact and daily mart for the given days from the stored meter log."""
    tx.require(FACILITY_DAILY)
    refresh_facility_fact(tx, days=days)
    refresh_daily_mart(tx, days)


def restate_days(tx: Transaction, grid_days: Days, meter_days: Days) -> None:
    """Recompute the stored facts and marts for the days whose readings have changed."""
    tx.replace(GRID_FACT, compute_grid_hours(tx, grid_days), grid_days, gather=False)
    _restate_marts(
        tx, grid_days, partial(restate_facilities, tx, grid_days | meter_days)
    )


def restate_hours(tx: Transaction, grid: RefreshScope, meters: RefreshScope) -> None:
    """Recompute facts for the given region-hours and facility-hours, and marts for their days."""
    if grid.days:
        grid.replace(tx, GRID_FACT, recompute_affected_hours(tx, grid))
    _restate_marts(tx, grid.days, partial(_restate_facility_hours, tx, grid, meters))


def _restate_facility_hours(
    tx: Transaction, grid: RefreshScope, meters: RefreshScope
) -> None:
    days = grid.days | meters.days
    restated_df, unchanged_df = restate_facility_hourly(
        tx.read(FACILITY_FACT, days),
        stage_load(tx.read(FACILITY_LOAD, days)),
        tx.read(DIM_FACILITIES),
        tx.read(GRID_FACT, days),
        meter_hours=meters.keys,
        grid_hours=grid.keys,
    )
    tx.replace(FACILITY_FACT, restated_df, days, carried=unchanged_df, gather=False)
    refresh_daily_mart(tx, days)


def _restate_marts(
    tx: Transaction, grid_days: Days, facility_step: Callable[[], None]
) -> None:
    steps = {
        FACILITY_DAILY: facility_step,
        CLEANER_WINDOWS: partial(refresh_windows, tx, grid_days),
        REGION_DAILY: partial(refresh_regions, tx, grid_days),
    }
    run_concurrently(tx.spark, *(step for mart, step in steps.items() if tx.has(mart)))


def require_grid_up_to_date(tx: Transaction) -> None:
    """Raise unless the grid fact is up to date with the generation log.

    Otherwise, a partial restatement would advance the watermark past other days' new readings.
    """
    tx.require(GRID_FACT)
    last_ingested_at = stored_tally(tx, GRID_GENERATION).last_arrival
    if last_ingested_at and last_ingested_at > get_stored_watermark(tx):
        raise ValueError("build the warehouse first: it has unprocessed readings")
