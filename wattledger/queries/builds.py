"""Queries that build a warehouse and refresh it with new deliveries and corrections."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger import catalog
from wattledger.catalog import Table
from wattledger.functions.clock import timestamp
from wattledger.operators.diff import diff_tables
from wattledger.operators.grid import build_grid_fact
from wattledger.operators.history import get_snapshot_times
from wattledger.plans import refresh
from wattledger.plans.backfill import backfill
from wattledger.plans.build import TABLES_ONLY, BuildOptions, build, run_deliveries
from wattledger.plans.deletion import withdraw
from wattledger.plans.drills import restart_drill
from wattledger.plans.load import BATCH_TABLES, SOURCE_TABLES, land, read_deliveries
from wattledger.plans.relations import (
    CORE_RELATIONS,
    UPSTREAM,
    VIEWS,
    RelationResolver,
    control_totals,
)
from wattledger.plans.uploads import apply_uploads
from wattledger.quality.suites import CORE_SUITE, REGION_SUITE
from wattledger.queries.inputs import Inputs
from wattledger.runtime.frames import create_small_dataframe, union_all
from wattledger.runtime.threads import run_concurrently
from wattledger.sources.warehouse import Warehouse

BACKFILL_FIRST = date(2025, 4, 1)
BACKFILL_LAST = date(2025, 4, 6)
WITHDRAWN_FROM = datetime(2025, 4, 1)
WITHDRAWN_UNTIL = datetime(2025, 4, 2, 6)

_GATE_REPORT_SCHEMA = "allowed_percent int, relation string, status string, row_count bigint, blocking_checks bigint"
_RELATION_COUNTS_SCHEMA = (
    "layer string, relation string, kind string,"
    " rows_built bigint, rows_landed bigint, rows_rebuilt bigint"
)


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build all relations, record all checks, and return control totals for the core relations."""
    inputs = Inputs(spark, folder)
    warehouse = inputs.warehouse(*SOURCE_TABLES, catalog.GRID_REGIONS, named=True)
    build(
        warehouse, BuildOptions(factors=inputs.read(catalog.FUEL_FACTORS), totals=True)
    )
    is_core = F.col("relation").isin([table.name for table in CORE_RELATIONS])
    return warehouse.read(catalog.CONTROL_TOTALS).filter(is_core)


def query_warehouse_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts after a build, after landing pending batches, and after a full refresh.

    The relations are queried by catalog name from a second session.
    """
    inputs = Inputs(spark, folder)
    reader_session = spark.newSession()
    warehouse = inputs.warehouse(*SOURCE_TABLES, catalog.FUEL_FACTORS, named=True)
    names = {
        table: warehouse.names.of(table) for table in (*SOURCE_TABLES, *CORE_RELATIONS)
    }
    count_query = " UNION ALL ".join(
        f"SELECT '{n}', count(*) FROM {n}" for n in names.values()
    )

    build(warehouse, TABLES_ONLY)
    counts_by_step = [dict(reader_session.sql(count_query).collect())]
    _land_pending_batches(inputs, warehouse, *SOURCE_TABLES)
    counts_by_step.append(dict(reader_session.sql(count_query).collect()))
    build(warehouse, replace(TABLES_ONLY, full_refresh=True))
    counts_by_step.append(dict(reader_session.sql(count_query).collect()))

    rows = []
    for table, name in names.items():
        kind = (
            "view"
            if reader_session.catalog.getTable(name).tableType == "VIEW"
            else "table"
        )
        rows.append(
            (
                catalog.LAYER_OF[table],
                table.name,
                kind,
                *(counts[name] for counts in counts_by_step),
            )
        )
    return create_small_dataframe(spark, rows, _RELATION_COUNTS_SCHEMA)


def build_with_quality_gate(
    spark: SparkSession, folder: str, allowed_percents: tuple[int, ...] = (0, 5)
) -> DataFrame:
    """Run a quality-gated build for each failure threshold and return each relation's status."""
    inputs = Inputs(spark, folder)
    build_tasks = (
        partial(_run_gated_build, inputs, percent) for percent in allowed_percents
    )
    return union_all(run_concurrently(spark, *build_tasks))


def incremental_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Return the grid hours one watermark refresh would write after all pending deliveries."""
    inputs = Inputs(spark, folder)
    rebuilt_fact = build_grid_fact(
        inputs.landed(catalog.GRID_GENERATION), inputs.read(catalog.FUEL_FACTORS)
    )
    # A fact table has the same latest ingestion time as its source log.
    watermark = refresh.compute_watermark(inputs.read(catalog.GRID_GENERATION))
    return rebuilt_fact.filter(refresh.arrived_since(watermark))


def grid_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run a watermark refresh after landing each delivery and return the stored grid fact."""
    return _run_watermark_refresh(Inputs(spark, folder)).read(catalog.GRID_FACT)


def incremental_vs_full_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the grid hours that differ between a watermark refresh and a full rebuild."""
    warehouse = _run_watermark_refresh(Inputs(spark, folder))
    differences = diff_tables(
        warehouse.read(catalog.GRID_FACT).drop("grid_hour_id"),
        refresh.compute_grid_hours(warehouse.latest()),
        catalog.GRID_FACT.key,
        labels=("incremental", "full"),
    )
    return differences.selectExpr(
        *catalog.GRID_FACT.key,
        "difference",
        "changed_columns",
        "incremental.estimated_co2_kg AS incremental_co2_kg",
        "`full`.estimated_co2_kg AS full_co2_kg",
    )


def changed_hours_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute only the hours affected by each delivery and return the stored grid fact."""
    inputs = Inputs(spark, folder)
    warehouse = inputs.warehouse(catalog.GRID_GENERATION, catalog.FUEL_FACTORS)
    initial_fact = refresh.compute_grid_hours(warehouse.latest())
    audited_fact = initial_fact.selectExpr("*", "bigint(NULL) AS refreshed_by_batch")
    warehouse.publish_table(catalog.AUDITED_GRID_FACT, audited_fact)
    for batch_id, batch in inputs.batches(catalog.GRID_GENERATION).items():
        with warehouse.transaction() as tx:
            refresh.refresh_audited_grid(
                tx, land(tx, catalog.GRID_GENERATION, batch), batch_id
            )
    return warehouse.read(catalog.AUDITED_GRID_FACT)


def late_correction_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Process all deliveries incrementally and return the stored daily mart."""
    inputs = Inputs(spark, folder)
    warehouse = inputs.warehouse(*SOURCE_TABLES, catalog.FUEL_FACTORS)
    run_deliveries(warehouse, inputs.deliveries(), TABLES_ONLY)
    return warehouse.read(catalog.FACILITY_DAILY)


def delivery_quality_history(spark: SparkSession, folder: str) -> DataFrame:
    """Process all deliveries and return the history of check failures each introduced or fixed."""
    inputs = Inputs(spark, folder)
    warehouse = inputs.warehouse(
        *SOURCE_TABLES, catalog.FUEL_FACTORS, catalog.GRID_REGIONS
    )
    run_deliveries(warehouse, inputs.deliveries(), BuildOptions(suite=CORE_SUITE))
    return warehouse.read(catalog.CHECK_HISTORY)


def maintain_regional_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Process the generation deliveries incrementally and return the stored regional mart."""
    warehouse = Inputs(spark, folder).warehouse(
        catalog.GRID_GENERATION, catalog.FUEL_FACTORS
    )
    deliveries = read_deliveries(spark, folder, (catalog.GRID_GENERATION,))
    options = BuildOptions(targets=(catalog.REGION_DAILY,), suite=REGION_SUITE)
    run_deliveries(warehouse, deliveries, options)
    return warehouse.read(catalog.REGION_DAILY)


def resume_interrupted_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt and restart an incremental run twice, then return the stored facility fact."""
    inputs = Inputs(spark, folder)
    warehouse = inputs.warehouse(*SOURCE_TABLES, catalog.FUEL_FACTORS)
    restart_drill(warehouse, inputs.deliveries())
    return warehouse.read(catalog.FACILITY_FACT)


def warehouse_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return control totals after a full refresh that loads backdated readings and keeps history."""
    inputs = Inputs(spark, folder)
    log_tables = (catalog.GRID_GENERATION, catalog.FACILITY_LOAD)
    warehouse = inputs.warehouse(*log_tables, catalog.FUEL_FACTORS)
    snapshots = inputs.read(catalog.FACILITY_STATES)
    with warehouse.transaction() as tx:
        run_concurrently(
            spark,
            lambda: refresh.record_register_snapshots(
                tx, snapshots, get_snapshot_times(snapshots)
            ),
            partial(refresh.refresh_grid, tx),
        )
    _land_pending_batches(inputs, warehouse, *log_tables)
    build(warehouse, replace(TABLES_ONLY, full_refresh=True, observe_register=False))
    derived_tables = [
        table for table in CORE_RELATIONS if UPSTREAM[table] and table not in VIEWS
    ]
    return control_totals(RelationResolver(warehouse.latest()), derived_tables)


def factor_change_backfill(
    spark: SparkSession,
    folder: str,
    first: date = BACKFILL_FIRST,
    last: date = BACKFILL_LAST,
) -> DataFrame:
    """Backfill a date range with effective-dated factors and return the stored daily mart."""
    inputs = Inputs(spark, folder)
    warehouse = inputs.built_warehouse()
    backfill(warehouse, first, last, inputs.read(catalog.FACTOR_VERSIONS))
    return warehouse.read(catalog.FACILITY_DAILY)


def withdraw_readings(
    spark: SparkSession,
    folder: str,
    ingested_from: datetime = WITHDRAWN_FROM,
    ingested_until: datetime = WITHDRAWN_UNTIL,
) -> DataFrame:
    """Delete readings ingested in a half-open time range and return the stored daily mart."""
    warehouse = Inputs(spark, folder).built_warehouse()
    ingested_at = F.col("ingested_at")
    delete_condition = (ingested_at >= timestamp(ingested_from)) & (
        ingested_at < timestamp(ingested_until)
    )
    withdraw(warehouse, generation=delete_condition, load=delete_condition)
    return warehouse.read(catalog.FACILITY_DAILY)


def apply_meter_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest uploaded meter files, refresh the daily mart, and return a receipt per reading."""
    inputs = Inputs(spark, folder)
    return apply_uploads(
        inputs.built_warehouse(), inputs.read(catalog.METER_CSV_LINES)
    ).receipts


def _land_pending_batches(
    inputs: Inputs, warehouse: Warehouse, *sources: Table
) -> None:
    with warehouse.transaction() as tx:
        ingest_tasks = (
            partial(land, tx, table, inputs.read(BATCH_TABLES[table]))
            for table in sources
        )
        run_concurrently(inputs.spark, *ingest_tasks)


def _run_watermark_refresh(inputs: Inputs) -> Warehouse:
    warehouse = inputs.warehouse(catalog.GRID_GENERATION, catalog.FUEL_FACTORS)
    with warehouse.transaction() as tx:
        refresh.refresh_grid(tx)
    for batch in inputs.batches(catalog.GRID_GENERATION).values():
        with warehouse.transaction() as tx:
            land(tx, catalog.GRID_GENERATION, batch)
            refresh.refresh_grid(tx)
    return warehouse


def _run_gated_build(inputs: Inputs, allowed_percent: int) -> DataFrame:
    options = BuildOptions(
        factors=inputs.read(catalog.FUEL_FACTORS),
        gate=True,
        allowed_percent=allowed_percent,
    )
    report = build(
        inputs.warehouse(*SOURCE_TABLES, catalog.GRID_REGIONS, named=True), options
    )
    rows = []
    for table in CORE_RELATIONS:
        result = report.verdicts.get(table)
        counts = (
            (result.row_count, len(result.blocking(allowed_percent)))
            if result
            else (None, None)
        )
        rows.append((allowed_percent, table.name, report.status(table), *counts))
    return create_small_dataframe(inputs.spark, rows, _GATE_REPORT_SCHEMA)
