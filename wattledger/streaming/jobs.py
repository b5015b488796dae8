"""Streaming jobs. Each matches the batch job's output regardless of micro-batch boundaries."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger import catalog
from wattledger.catalog import Table
from wattledger.operators.facility import (
    aggregate_facility_daily,
    build_facility_hourly,
)
from wattledger.operators.grid import aggregate_grid_totals, with_rates
from wattledger.operators.history import get_snapshot_times
from wattledger.operators.revisions import repartition_by_day
from wattledger.operators.staging import stage_generation, stage_load
from wattledger.operators.windows import cleaner_windows
from wattledger.plans import refresh
from wattledger.plans.load import land
from wattledger.plans.provenance import describe_sources
from wattledger.plans.relations import with_stored_factors
from wattledger.plans.scope import RefreshScope, append_new_keys, merge_revisions
from wattledger.quality.coverage import compute_arrival_quality
from wattledger.runtime.scratch import (
    COMPRESSION_OPTIONS,
    Materializer,
    materialized,
    workspace,
)
from wattledger.runtime.sizing import estimate_sort_partitions
from wattledger.runtime.threads import run_concurrently
from wattledger.sources.days import sum_by_day
from wattledger.sources.public_feed import Feed, map_feed
from wattledger.sources.warehouse import Transaction
from wattledger.streaming.sink import StreamJob


def ingest_meter_deliveries(deliveries_df: DataFrame) -> StreamJob:
    """Append meter readings to the log, deduplicating by reading ID across all history."""
    return StreamJob(
        "meter_landing",
        deliveries_df,
        lambda tx, batch_df: land(tx, catalog.FACILITY_LOAD, batch_df),
    )


def maintain_latest_load(load_df: DataFrame) -> StreamJob:
    """Upsert the latest reading per facility-hour. Older revisions never replace newer ones."""
    return _build_update_job(catalog.LATEST_LOAD, load_df, _update_load)


def maintain_grid_fact(generation_df: DataFrame) -> StreamJob:
    """Upsert the latest generation readings and recompute each affected hour from all its fuels.

    The warehouse must contain the emission factors.
    """
    return _build_update_job(catalog.GRID_FACT, generation_df, _update_grid)


def maintain_cleaner_windows(generation_df: DataFrame) -> StreamJob:
    """Like `maintain_grid_fact`, but also replace or delete affected window mart region-days."""

    def process_batch(
        tx: Transaction, revisions: DataFrame, materialize: Materializer
    ) -> None:
        scope = _expand_to_days(_update_grid(tx, revisions, materialize), "region")
        windows_df = scope.recompute(
            tx.read(catalog.GRID_FACT, scope.days), cleaner_windows
        )
        scope.replace(tx, catalog.CLEANER_WINDOWS, windows_df)

    return _build_update_job(catalog.CLEANER_WINDOWS, generation_df, process_batch)


def maintain_facility_daily(generation_df: DataFrame, load_df: DataFrame) -> StreamJob:
    """Recompute the facility-days affected by either stream, regardless of arrival order.

    The warehouse must contain the emission factors and the facility dimension. One query reads
    both streams, so that they share a checkpoint and the mart has a single writer.
    """
    combined_df = generation_df.withColumn("is_generation", F.lit(True)).unionByName(
        load_df.withColumn("is_generation", F.lit(False)), allowMissingColumns=True
    )

    def process_batch(
        tx: Transaction, revisions: DataFrame, materialize: Materializer
    ) -> None:
        grid_scope, load_scope = run_concurrently(
            tx.spark,
            partial(_update_grid, tx, revisions.filter("is_generation"), materialize),
            partial(
                _update_load, tx, revisions.filter("NOT is_generation"), materialize
            ),
        )
        facilities_df = tx.read(catalog.DIM_FACILITIES)
        load_affected_df = _expand_to_days(load_scope, "facility_id").keys
        grid_affected_df = facilities_df.join(
            _expand_to_days(grid_scope, "region").keys, "region"
        )
        scope = RefreshScope(
            load_affected_df.unionByName(
                grid_affected_df.select(*load_affected_df.columns)
            ),
            grid_scope.days | load_scope.days,
        )
        grid_df = tx.read(catalog.GRID_FACT, scope.days)
        daily_df = scope.recompute(
            tx.read(catalog.LATEST_LOAD, scope.days),
            lambda readings_df: aggregate_facility_daily(
                build_facility_hourly(readings_df, facilities_df, grid_df)
            ),
        )
        scope.replace(tx, catalog.FACILITY_DAILY, daily_df)

    return _build_update_job(catalog.FACILITY_DAILY, combined_df, process_batch)


def maintain_facility_history(snapshots_df: DataFrame) -> StreamJob:
    """Update facility history from full register snapshots, which arrive in chronological order."""

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        refresh.record_register_snapshots(tx, batch_df, get_snapshot_times(batch_df))

    return StreamJob(catalog.FACILITY_HISTORY.name, snapshots_df, process_batch)


def monitor_meter_arrivals(load_df: DataFrame) -> StreamJob:
    """Accumulate counts of invalid and late readings per arrival hour across micro-batches.

    The warehouse must contain the facility register. Counting is not idempotent, so processed
    files are recorded and skipped if the stream restarts with a new checkpoint.
    """
    table = catalog.METER_ARRIVALS

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        files_df = batch_df.select("file_name").distinct()
        duplicate_files_df = tx.read(catalog.COUNTED_FILES).join(
            files_df, "file_name", "left_semi"
        )
        with materialized(duplicate_files_df) as processed_files_df:
            add_counts(tx, batch_df.join(processed_files_df, "file_name", "left_anti"))
            tx.append(catalog.COUNTED_FILES, files_df.subtract(processed_files_df))

    def add_counts(tx: Transaction, readings_df: DataFrame) -> None:
        counts_df = tx.read(table).unionByName(
            compute_arrival_quality(readings_df, tx.read(catalog.FACILITIES))
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in table.columns if name not in table.key
        ]
        tx.replace(table, counts_df.groupBy(*table.key).agg(*sum_exprs))

    return StreamJob(
        table.name,
        load_df.selectExpr("*", "_metadata.file_path AS file_name"),
        process_batch,
    )


def ingest_public_feed(spark: SparkSession, pages_folder: str, feed: Feed) -> StreamJob:
    """Ingest each feed page under `pages_folder` into the generation log once.

    The readings, their provenance and the rejected records are committed atomically.
    """
    lines_df = spark.readStream.text(pages_folder, recursiveFileLookup=True).selectExpr(
        "value AS feed_record", "_metadata.file_name AS file_name"
    )

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        with materialized(
            map_feed(batch_df, feed), **COMPRESSION_OPTIONS
        ) as records_df:
            valid_df = records_df.filter("reasons = ''")
            rejected_df = records_df.filter("reasons <> ''").select(
                *catalog.FEED_REJECTS.columns
            )
            run_concurrently(
                tx.spark,
                partial(land, tx, catalog.GRID_GENERATION, valid_df, bulk=True),
                partial(land, tx, catalog.FEED_PROVENANCE, valid_df, bulk=True),
                partial(append_new_keys, tx, catalog.FEED_REJECTS, rejected_df),
                partial(
                    describe_sources, tx, {catalog.GRID_GENERATION: feed.provenance}
                ),
            )

    return StreamJob(f"feed_{feed.dataset}", lines_df, process_batch)


def _build_update_job(
    table: Table,
    stream_df: DataFrame,
    update: Callable[[Transaction, DataFrame, Materializer], object],
) -> StreamJob:
    """Build a job that updates a table, with a temporary workspace for each micro-batch."""

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        with workspace(tx.spark, **COMPRESSION_OPTIONS) as materialize:
            update(tx, batch_df, materialize)

    return StreamJob(table.name, stream_df, process_batch)


def _get_affected_hours(
    staged_df: DataFrame, entity_column: str, materialize: Materializer
) -> tuple[RefreshScope, int]:
    """Return the hours affected by the staged revisions, and the revision count.

    The hours are materialized so that later steps do not read and clean the micro-batch again.
    """
    hours = materialize(staged_df.groupBy(entity_column, "hour_utc").count())
    counts_by_day = sum_by_day(hours, "hour_utc", "count")
    return RefreshScope(hours.drop("count"), frozenset(counts_by_day), bulk=True), sum(
        counts_by_day.values()
    )


def _update_load(
    tx: Transaction, revisions: DataFrame, materialize: Materializer
) -> RefreshScope:
    staged_df = stage_load(revisions)
    scope, revision_count = _get_affected_hours(staged_df, "facility_id", materialize)
    merge_revisions(tx, catalog.LATEST_LOAD, staged_df, scope, revision_count)
    return scope


def _update_grid(
    tx: Transaction, revisions: DataFrame, materialize: Materializer
) -> RefreshScope:
    latest_table = catalog.LATEST_GENERATION
    staged_df = stage_generation(revisions)
    scope, revision_count = _get_affected_hours(staged_df, "region", materialize)
    existing_scope = scope.held_by(tx, latest_table)
    candidate_count = merge_revisions(
        tx, latest_table, staged_df, scope, revision_count
    )

    def compute_totals(readings_df: DataFrame) -> DataFrame:
        repartitioned_df = repartition_by_day(
            readings_df, "region", estimate_sort_partitions(tx.spark, candidate_count)
        )
        return aggregate_grid_totals(with_stored_factors(tx, repartitioned_df))

    # On days with no previous readings every hour is affected, so no key lookup is needed.
    new_hours = compute_totals(tx.read(latest_table, scope.days - existing_scope.days))
    hours = new_hours.unionByName(
        existing_scope.recompute(
            tx.read(latest_table, existing_scope.days), compute_totals
        )
    )
    # Row keys and rates compress poorly, so add them after the last shuffle.
    scope.replace(tx, catalog.GRID_FACT, with_rates(hours))
    return scope


def _expand_to_days(hours: RefreshScope, entity_column: str) -> RefreshScope:
    return RefreshScope(
        hours.keys.selectExpr(entity_column, "date(hour_utc) AS date_utc").distinct(),
        hours.days,
    )
