"""Queries for warehouse ingestion, export and migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger import catalog
from wattledger.catalog import Table
from wattledger.plans.deletion import delete_where
from wattledger.plans.load import SOURCE_TABLES, land, load_delivery
from wattledger.plans.migrate import migrate
from wattledger.plans.uploads import import_uploads
from wattledger.queries.inputs import Inputs
from wattledger.runtime.frames import create_small_dataframe
from wattledger.runtime.scratch import new_scratch_path
from wattledger.sources import meter_uploads
from wattledger.sources.csv_files import export_table, read_csv

_LOAD_RESULTS_SCHEMA = (
    "batch_id bigint, table_name string, status string, offered_rows bigint,"
    " inserted_rows bigint, updated_rows bigint, rows_after bigint"
)


def load_source_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Load deliveries into the three source tables, rejecting stale ones, and return row counts."""
    inputs = Inputs(spark, folder)
    warehouse = inputs.warehouse(*SOURCE_TABLES)
    results = [load_delivery(warehouse, delivery) for delivery in inputs.deliveries()]
    return create_small_dataframe(
        spark, (row for result in results for row in result.lines), _LOAD_RESULTS_SCHEMA
    )


def land_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Load pending batches and return the generation log, deduplicated by reading ID."""
    return _land_batches(Inputs(spark, folder), catalog.GRID_GENERATION)


def land_facility_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load pending batches and return the meter log, deduplicated by reading ID."""
    return _land_batches(Inputs(spark, folder), catalog.FACILITY_LOAD)


def upsert_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert pending batches into the register; only newer records overwrite existing ones."""
    return _land_batches(Inputs(spark, folder), catalog.FACILITIES)


def delete_negative_readings(
    spark: SparkSession, folder: str, condition: str = "load_kwh < 0"
) -> DataFrame:
    """Delete revisions matching `condition` from a stored meter log and return the rest."""
    warehouse = Inputs(spark, folder).warehouse(catalog.FACILITY_LOAD)
    delete_where(warehouse, catalog.FACILITY_LOAD, condition)
    return warehouse.read(catalog.FACILITY_LOAD)


def export_facilities_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the facility register as sorted CSV and read it back."""
    facilities = Inputs(spark, folder).read(catalog.FACILITIES)
    export_path = new_scratch_path(spark, "export")
    export_table(facilities, catalog.FACILITIES, export_path)
    return read_csv(spark, export_path, catalog.FACILITIES)


def migrate_sources_via_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the sources to a second warehouse via CSV and return its reconciled daily mart."""
    inputs = Inputs(spark, folder)
    source = inputs.warehouse(*SOURCE_TABLES, catalog.FUEL_FACTORS)
    target = inputs.warehouse()
    migrate(source, target, new_scratch_path(spark, "export"))
    return target.read(catalog.FACILITY_DAILY)


def import_meter_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Import meter uploads and return each parsed line with its file's validation status."""
    inputs = Inputs(spark, folder)
    return import_uploads(inputs.warehouse(), inputs.read(catalog.METER_CSV_LINES))


def local_meter_hours_to_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Convert accepted uploads to UTC, flagging local hours in DST gaps or overlaps."""
    parsed = meter_uploads.parse_lines(
        Inputs(spark, folder).read(catalog.METER_CSV_LINES)
    )
    accepted = meter_uploads.get_accepted_readings(
        meter_uploads.with_file_accepted_flag(parsed)
    )
    return meter_uploads.with_utc_hours(accepted).drop("load_kwh", "ingested_at")


def _land_batches(inputs: Inputs, source: Table) -> DataFrame:
    warehouse = inputs.warehouse(source)
    for batch in inputs.batches(source).values():
        with warehouse.transaction() as tx:
            land(tx, source, batch)
    return warehouse.read(source)
