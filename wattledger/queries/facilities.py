"""Queries for facility history, emissions and ownership attribution."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattledger import catalog
from wattledger.operators import attribution, facility, history, tracing, transfers
from wattledger.operators.diff import find_restated_days
from wattledger.operators.revisions import filter_as_of
from wattledger.plans.load import SOURCE_TABLES
from wattledger.plans.refresh import record_register_snapshots
from wattledger.queries.inputs import Inputs
from wattledger.runtime.scratch import materialize

DEFAULT_AS_OF_TIME = datetime(2025, 4, 1, 12)


def facility_history_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the version history of each facility, including deletions and reinstatements.

    Earlier register snapshots are backfilled in one pass. The latest snapshot is then applied
    incrementally, as any future snapshot would be.
    """
    inputs = Inputs(spark, folder)
    snapshots = inputs.read(catalog.FACILITY_STATES)
    warehouse = inputs.warehouse()
    snapshot_times = history.get_snapshot_times(snapshots)
    for batch_times in (snapshot_times[:-1], snapshot_times[-1:]):
        with warehouse.transaction() as tx:
            record_register_snapshots(tx, snapshots, batch_times)
    return warehouse.read(catalog.FACILITY_HISTORY)


def current_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the facility dimension from the current versions in the facility history."""
    inputs = Inputs(spark, folder)
    dimension = history.get_current_facilities(inputs.history())
    return inputs.warehouse().publish_table(catalog.DIM_FACILITIES, dimension)


def facility_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return facility registrations, owner and region changes, deletions and reinstatements."""
    return history.detect_facility_changes(
        Inputs(spark, folder).read(catalog.FACILITY_STATES)
    )


def join_facility_region(spark: SparkSession, folder: str) -> DataFrame:
    """Join the latest meter readings to their facility's current region, keeping unmatched rows."""
    inputs = Inputs(spark, folder)
    load_with_region = facility.with_current_region(
        inputs.latest_load(), inputs.staged_facilities()
    )
    return load_with_region.select(*catalog.LATEST_LOAD.columns, "region")


def facility_emissions_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the facility fact table: hourly load multiplied by regional carbon intensity."""
    inputs = Inputs(spark, folder)
    return inputs.warehouse().publish_table(
        catalog.FACILITY_FACT, inputs.hourly(), gather=False
    )


def facility_emissions_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the daily mart of load, CO2, weighted intensity and coverage per facility."""
    inputs = Inputs(spark, folder)
    return inputs.warehouse().publish_table(catalog.FACILITY_DAILY, inputs.daily())


def facility_local_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate facility emissions by local date instead of UTC date."""
    inputs = Inputs(spark, folder)
    return facility.aggregate_facility_local_daily(
        inputs.hourly(), inputs.read(catalog.GRID_REGIONS)
    )


def facility_consumption_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily consumption-based facility CO2 with the estimate that ignores imports."""
    inputs = Inputs(spark, folder)
    grid = materialize(inputs.grid().drop("grid_hour_id"))
    flows = transfers.get_current_flows(inputs.read(catalog.GRID_TRANSFERS))
    return transfers.aggregate_facility_consumption_daily(
        facility.build_facility_hourly(
            inputs.latest_load(), inputs.staged_facilities(), grid
        ),
        tracing.compute_consumption_intensity(grid, flows),
    )


def facility_emissions_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute hourly emissions to each facility's point-in-time owner and region."""
    inputs = Inputs(spark, folder)
    return attribution.attribute_emissions_as_of(
        inputs.latest_load(), inputs.history(), inputs.grid()
    )


def owner_emissions_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly load and CO2 per owner, using point-in-time facility ownership."""
    return attribution.aggregate_owner_monthly(facility_emissions_as_of(spark, folder))


def emissions_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up emissions and coverage by owner, region and month, including a grand total."""
    inputs = Inputs(spark, folder)
    return attribution.build_emissions_rollup(
        inputs.hourly(), inputs.staged_facilities()
    )


def top_emitters(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return the top `count` facilities by CO2 for each region and day."""
    return attribution.get_top_emitters(Inputs(spark, folder).daily(), count)


def emissions_as_known_at(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Rebuild the daily mart from data received by `as_of` to reproduce an earlier report."""
    inputs = Inputs(spark, folder)
    snapshots = filter_as_of(inputs.read(catalog.FACILITY_STATES), as_of, "observed_at")
    hourly = facility.build_facility_fact(
        filter_as_of(inputs.read(catalog.GRID_GENERATION), as_of),
        filter_as_of(inputs.read(catalog.FACILITY_LOAD), as_of),
        history.get_current_facilities(history.facility_history(snapshots)),
        inputs.read(catalog.FUEL_FACTORS),
    )
    return facility.aggregate_facility_daily(hourly)


def restated_facility_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return old and new values for published facility-days restated by pending deliveries."""
    inputs = Inputs(spark, folder)
    hourly = facility.build_facility_fact(
        *map(inputs.landed, SOURCE_TABLES), inputs.read(catalog.FUEL_FACTORS)
    )
    return find_restated_days(inputs.daily(), facility.aggregate_facility_daily(hourly))
