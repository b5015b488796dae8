"""Migrate the source tables to another warehouse via CSV, and reconcile the result."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from wattledger.catalog import (
    BACKFILLED_FACTORS,
    DATASETS,
    FACILITY_DAILY,
    FUEL_FACTORS,
    GRID_REGIONS,
    LATEST_LOAD,
    STAGE_FACILITIES,
    Table,
)
from wattledger.operators.diff import diff_tables
from wattledger.operators.facility import (
    aggregate_facility_daily,
    build_facility_hourly,
)
from wattledger.plans.build import TABLES_ONLY, build
from wattledger.plans.load import SOURCE_TABLES, land
from wattledger.plans.refresh import compute_grid_hours
from wattledger.plans.relations import RelationResolver
from wattledger.quality.coverage import profile_table
from wattledger.runtime.scratch import COMPRESSION_OPTIONS, materialize, materialized
from wattledger.runtime.threads import run_concurrently
from wattledger.sources.csv_files import read_csv, write_csv
from wattledger.sources.warehouse import Warehouse

_LOOKUP_TABLES = (FUEL_FACTORS, BACKFILLED_FACTORS, GRID_REGIONS, DATASETS)


class MigrationError(RuntimeError):
    """Raised when the target warehouse does not match the source."""


def migrate(source: Warehouse, target: Warehouse, folder: str) -> None:
    """Copy the source tables via CSV files in `folder`, build `target` and reconcile the two.

    Lookup tables are copied directly. The facility history is not copied: `target` starts its own.
    """

    def copy_and_build() -> None:
        export_sources(source, folder)
        import_sources(target, folder)
        run_concurrently(
            target.spark,
            *(partial(_compare_counts, source, target, t) for t in SOURCE_TABLES),
        )
        with target.transaction() as tx:
            for table in filter(source.latest().has, _LOOKUP_TABLES):
                tx.replace(table, source.read(table))
        build(target, TABLES_ONLY)

    def compute_expected_daily() -> DataFrame:
        # The source's stored mart may not include backdated readings yet, so recompute it.
        snapshot = source.latest()
        readings, facilities = map(
            RelationResolver(snapshot), (LATEST_LOAD, STAGE_FACILITIES)
        )
        hourly_df = build_facility_hourly(
            readings, facilities, compute_grid_hours(snapshot)
        )
        return materialize(aggregate_facility_daily(hourly_df))

    _, expected_df = run_concurrently(
        target.spark, copy_and_build, compute_expected_daily
    )
    differences = diff_tables(
        expected_df,
        target.read(FACILITY_DAILY),
        FACILITY_DAILY.key,
        labels=("source", "target"),
    )
    if mismatch := differences.first():
        raise MigrationError(f"the daily marts differ, for example in {mismatch}")


def export_sources(warehouse: Warehouse, folder: str) -> None:
    """Export each source table, with all revisions, as gzipped CSV in a new subfolder of `folder`."""
    snapshot = warehouse.latest()

    def export_table(table: Table) -> None:
        path = f"{folder}/{table.name}"
        write_csv(snapshot.read(table), path, keep_empty_text=True, compression="gzip")

    run_concurrently(
        warehouse.spark, *(partial(export_table, table) for table in SOURCE_TABLES)
    )


def import_sources(warehouse: Warehouse, folder: str) -> None:
    """Atomically load the files from `export_sources` by key. Reloading them adds no rows."""
    with warehouse.transaction() as tx:

        def import_table(table: Table) -> None:
            parsed_df = read_csv(
                tx.spark, f"{folder}/{table.name}", table, keep_empty_text=True
            )
            with materialized(parsed_df, **COMPRESSION_OPTIONS) as materialized_df:
                land(tx, table, materialized_df, bulk=True)

        run_concurrently(
            tx.spark, *(partial(import_table, table) for table in SOURCE_TABLES)
        )


def _compare_counts(source: Warehouse, target: Warehouse, table: Table) -> None:
    source_profile, target_profile = (
        profile_table(warehouse.read(table), table).first()
        for warehouse in (source, target)
    )
    if source_profile != target_profile:
        raise MigrationError(
            f"{table.name} was {source_profile} and arrived as {target_profile}"
        )
