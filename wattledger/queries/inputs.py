"""Access to input tables and the derived DataFrames shared across queries."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wattledger import catalog
from wattledger.catalog import Table
from wattledger.operators.facility import (
    aggregate_facility_daily,
    build_facility_hourly,
)
from wattledger.operators.grid import build_grid_fact
from wattledger.operators.history import facility_history
from wattledger.operators.landing import with_facilities_upserted, with_readings_landed
from wattledger.operators.revisions import latest_generation, latest_load
from wattledger.operators.staging import stage_facilities, stage_generation, stage_load
from wattledger.plans.build import TABLES_ONLY, build
from wattledger.plans.load import (
    BATCH_TABLES,
    SOURCE_TABLES,
    Delivery,
    get_batch_ids,
    copy_inputs,
    read_deliveries,
)
from wattledger.runtime.scratch import create_temp_folder
from wattledger.sources.parquet import read_table
from wattledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Inputs:
    """Reader for the Parquet tables stored in `folder` under their catalog names."""

    spark: SparkSession
    folder: str

    def read(self, table: Table) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.folder, table)

    def warehouse(self, *tables: Table, named: bool = False) -> Warehouse:
        """Create a warehouse with copies of the given inputs, deleted on application exit.

        If `named` is true, also register it in the Spark catalog under a unique prefix.
        """
        location = create_temp_folder(self.spark, "warehouse").location
        name = f"energy_{uuid4().hex[:12]}" if named else None
        return copy_inputs(
            Warehouse(self.spark, location, name=name), self.folder, *tables
        )

    def built_warehouse(self, *extra_tables: Table) -> Warehouse:
        """Create a warehouse from the sources and factors, and build it without quality checks."""
        warehouse = self.warehouse(*SOURCE_TABLES, catalog.FUEL_FACTORS, *extra_tables)
        build(warehouse, TABLES_ONLY)
        return warehouse

    def deliveries(self) -> list[Delivery]:
        """Return the pending deliveries for the three source tables, in order."""
        return read_deliveries(self.spark, self.folder)

    def batches(self, source: Table) -> dict[int, DataFrame]:
        """Return a source table's pending batches, keyed and ordered by batch ID."""
        backlog = self.read(BATCH_TABLES[source])
        return {
            batch_id: backlog.filter(f"batch_id = {batch_id:d}")
            for batch_id in get_batch_ids(backlog)
        }

    def landed(self, source: Table) -> DataFrame:
        """Return a source table with all pending deliveries merged in and none rejected."""
        merge_fn = (
            with_facilities_upserted
            if source == catalog.FACILITIES
            else with_readings_landed
        )
        return merge_fn(self.read(source), self.read(BATCH_TABLES[source]))

    def staged_generation(self) -> DataFrame:
        """Return all staged generation revisions."""
        return stage_generation(self.read(catalog.GRID_GENERATION))

    def staged_load(self) -> DataFrame:
        """Return all staged meter revisions."""
        return stage_load(self.read(catalog.FACILITY_LOAD))

    def staged_facilities(self) -> DataFrame:
        """Return the staged facility register."""
        return stage_facilities(self.read(catalog.FACILITIES))

    def latest_generation(self) -> DataFrame:
        """Return the latest revision of each generation reading."""
        return latest_generation(self.read(catalog.GRID_GENERATION))

    def latest_load(self) -> DataFrame:
        """Return the latest revision of each meter reading."""
        return latest_load(self.read(catalog.FACILITY_LOAD))

    def history(self) -> DataFrame:
        """Build the facility history from all register snapshots."""
        return facility_history(self.read(catalog.FACILITY_STATES))

    def grid(self) -> DataFrame:
        """Build the grid fact table."""
        return build_grid_fact(
            self.read(catalog.GRID_GENERATION), self.read(catalog.FUEL_FACTORS)
        )

    def hourly(self) -> DataFrame:
        """Build the hourly facility fact table."""
        revisions = self.staged_load()
        facilities = self.staged_facilities()
        return build_facility_hourly(revisions, facilities, self.grid(), resolve=True)

    def daily(self) -> DataFrame:
        """Build the daily facility mart."""
        return aggregate_facility_daily(self.hourly())
