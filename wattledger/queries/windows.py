"""Queries for the daily time windows with the lowest carbon intensity for flexible jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger import catalog
from wattledger.operators import windows
from wattledger.operators.facility import with_current_region
from wattledger.queries.inputs import Inputs


def window_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return every candidate three-hour window with the data available for its hours."""
    return windows.build_window_candidates(Inputs(spark, folder).grid()).drop(
        "window_hours"
    )


def complete_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean intensity of every gap-free three-hour window, for use by schedulers."""
    return windows.get_complete_windows(Inputs(spark, folder).grid()).drop(
        "window_hours"
    )


def baseline_window(
    spark: SparkSession, folder: str, start_hour: int = windows.BASELINE_START_HOUR
) -> DataFrame:
    """Return each region-day's baseline window, which begins at the job's usual start hour."""
    return complete_windows(spark, folder).filter(windows.starts_at(start_hour))


def cleaner_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each region-day's best three-hour window, compared with the 18:00 UTC baseline."""
    inputs = Inputs(spark, folder)
    mart = windows.cleaner_windows(inputs.grid())
    return inputs.warehouse().publish_table(catalog.CLEANER_WINDOWS, mart)


def cleaner_windows_by_duration(
    spark: SparkSession, folder: str, max_hours: int = 6
) -> DataFrame:
    """Return each region-day's best window for 1 MW jobs lasting 1 to `max_hours` hours."""
    grid = Inputs(spark, folder).grid()
    return windows.select_best_windows(
        windows.get_complete_windows(grid, range(1, max_hours + 1))
    )


def facility_shift_potential(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the impact of shifting each facility's evening load to the day's best window."""
    inputs = Inputs(spark, folder)
    load_with_region = with_current_region(
        inputs.latest_load(), inputs.staged_facilities()
    )
    return windows.compute_load_shift_potential(
        load_with_region, windows.cleaner_windows(inputs.grid())
    )
