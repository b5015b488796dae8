"""Streaming queries that replay input tables in increments, restarting between increments."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattledger import catalog
from wattledger.catalog import Table
from wattledger.queries.inputs import Inputs
from wattledger.runtime.threads import run_concurrently
from wattledger.streaming import jobs
from wattledger.streaming.replay import Replay, run_replays


def stream_land_meter_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Stream pending deliveries into the meter log, deduplicating by reading ID."""
    inputs = Inputs(spark, folder)
    warehouse = inputs.warehouse(catalog.FACILITY_LOAD)
    deliveries = _create_replay(inputs, catalog.LOAD_BATCHES, "batch_id")
    run_replays(jobs.ingest_meter_deliveries(deliveries.stream), warehouse, deliveries)
    return warehouse.read(catalog.FACILITY_LOAD)


def stream_latest_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest meter readings after processing a stream of revisions."""
    inputs = Inputs(spark, folder)
    warehouse = inputs.warehouse()
    load = _create_replay(inputs, catalog.FACILITY_LOAD)
    run_replays(jobs.maintain_latest_load(load.stream), warehouse, load)
    return warehouse.latest().read(catalog.LATEST_LOAD)


def stream_grid_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Build the grid fact table from a stream of generation revisions."""
    inputs = Inputs(spark, folder)
    warehouse = inputs.warehouse(catalog.FUEL_FACTORS)
    generation = _create_replay(inputs, catalog.GRID_GENERATION)
    run_replays(jobs.maintain_grid_fact(generation.stream), warehouse, generation)
    return warehouse.latest().read(catalog.GRID_FACT)


def stream_cleaner_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Build the window mart from a stream of generation revisions."""
    inputs = Inputs(spark, folder)
    warehouse = inputs.warehouse(catalog.FUEL_FACTORS)
    generation = _create_replay(inputs, catalog.GRID_GENERATION)
    run_replays(jobs.maintain_cleaner_windows(generation.stream), warehouse, generation)
    return warehouse.latest().read(catalog.CLEANER_WINDOWS)


def stream_facility_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily mart from streams of generation and meter revisions."""
    inputs = Inputs(spark, folder)
    warehouse = inputs.warehouse(catalog.FUEL_FACTORS)
    generation, load, _ = run_concurrently(
        spark,
        partial(_create_replay, inputs, catalog.GRID_GENERATION),
        partial(_create_replay, inputs, catalog.FACILITY_LOAD),
        partial(
            warehouse.publish_table, catalog.DIM_FACILITIES, inputs.staged_facilities()
        ),
    )
    run_replays(
        jobs.maintain_facility_daily(generation.stream, load.stream),
        warehouse,
        generation,
        load,
    )
    return warehouse.latest().read(catalog.FACILITY_DAILY)


def stream_facility_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the facility history from a stream of register snapshots."""
    inputs = Inputs(spark, folder)
    warehouse = inputs.warehouse()
    snapshots = _create_replay(inputs, catalog.FACILITY_STATES, "observed_at")
    run_replays(jobs.maintain_facility_history(snapshots.stream), warehouse, snapshots)
    return warehouse.latest().read(catalog.FACILITY_HISTORY)


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain streaming counts of invalid and late meter readings per ingestion hour."""
    inputs = Inputs(spark, folder)
    warehouse = inputs.warehouse(catalog.FACILITIES)
    load = _create_replay(inputs, catalog.FACILITY_LOAD)
    run_replays(jobs.monitor_meter_arrivals(load.stream), warehouse, load)
    return warehouse.latest().read(catalog.METER_ARRIVALS)


def _create_replay(
    inputs: Inputs, table: Table, order_by: str = "ingested_at"
) -> Replay:
    return Replay(inputs.read(table), table, order_by)
