"""Load deliveries into a warehouse's three source tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.catalog import (
    FACILITIES,
    FACILITY_BATCHES,
    FACILITY_LOAD,
    FUEL_FACTORS,
    GENERATION_BATCHES,
    GRID_GENERATION,
    LOAD_BATCHES,
    Table,
)
from wattledger.operators.landing import (
    TableStats,
    is_stale,
    tally,
    unseen_in_bulk,
    unseen_readings,
    with_facilities_upserted,
)
from wattledger.plans.relations import SOURCE_BY_STAGING_VIEW
from wattledger.runtime.frames import create_small_dataframe, union_all
from wattledger.runtime.threads import run_concurrently
from wattledger.sources.csv_files import read_csv
from wattledger.sources.names import publish_view
from wattledger.sources.parquet import read_table
from wattledger.sources.warehouse import Snapshot, Transaction, Warehouse

# Maps each source table to the input table that holds its pending batches.
BATCH_TABLES = {
    GRID_GENERATION: GENERATION_BATCHES,
    FACILITY_LOAD: LOAD_BATCHES,
    FACILITIES: FACILITY_BATCHES,
}
SOURCE_TABLES = tuple(BATCH_TABLES)

# Metadata key that holds the ID of the last loaded delivery until the next build.
UNBUILT_DELIVERY_KEY = "unbuilt_delivery"

_SEEN_DELIVERIES_KEY = "deliveries"
_TABLE_STATS_KEY = "tally"


@dataclass(frozen=True)
class Delivery:
    """One batch of rows for each of the three source tables."""

    batch_id: int
    generation: DataFrame
    load: DataFrame
    facilities: DataFrame

    def rows_for(self, table: Table) -> DataFrame:
        """Return this delivery's rows for one of `SOURCE_TABLES`."""
        return (self.generation, self.load, self.facilities)[SOURCE_TABLES.index(table)]


class TableLoadResult(NamedTuple):
    """The status and row counts from loading a delivery into one source table."""

    batch_id: int
    table_name: str
    status: str
    offered_rows: int
    inserted_rows: int
    updated_rows: int
    rows_after: int


@dataclass(frozen=True)
class LoadResult:
    """A delivery's load status ('loaded' or 'refused') and per-table results."""

    batch_id: int
    status: str
    lines: list[TableLoadResult]

    @property
    def loaded(self) -> bool:
        """Whether the delivery was loaded."""
        return self.status == "loaded"


def get_batch_ids(*batch_dfs: DataFrame) -> list[int]:
    """Return the sorted, distinct batch IDs across the given DataFrames."""
    batch_ids_df = union_all(df.select("batch_id") for df in batch_dfs).distinct()
    return sorted(batch_id for (batch_id,) in batch_ids_df.collect())


def read_deliveries(
    spark: SparkSession, folder: str, sources: tuple[Table, ...] = SOURCE_TABLES
) -> list[Delivery]:
    """Read the pending deliveries for the given source tables from a folder, in batch order."""
    batch_dfs = [
        (
            read_table(spark, folder, batch_table)
            if source in sources
            else create_small_dataframe(spark, [], batch_table.schema)
        )
        for source, batch_table in BATCH_TABLES.items()
    ]
    return [
        Delivery(
            batch_id, *(df.filter(F.col("batch_id") == batch_id) for df in batch_dfs)
        )
        for batch_id in get_batch_ids(*batch_dfs)
    ]


def load_delivery(warehouse: Warehouse, delivery: Delivery) -> LoadResult:
    """Load a delivery into all three source tables atomically, creating any that are missing.

    A stale delivery, whose generation readings were all ingested before the latest stored one, is
    refused before any table is written. Its ID is recorded either way. Reloading a delivery
    changes no rows.
    """
    with warehouse.transaction() as tx:
        *incoming_stats, stored_generation_stats = run_concurrently(
            tx.spark,
            *(partial(tally, delivery.rows_for(table)) for table in SOURCE_TABLES),
            partial(stored_tally, tx, GRID_GENERATION),
        )
        status = (
            "refused"
            if is_stale(stored_generation_stats, incoming_stats[0])
            else "loaded"
        )

        def load_table(table: Table, batch_stats: TableStats) -> TableLoadResult:
            rows_before = stored_tally(tx, table).rows
            result = TableLoadResult(
                delivery.batch_id,
                table.name,
                status,
                batch_stats.rows,
                0,
                0,
                rows_before,
            )
            if status == "refused":
                return result
            changed_df = land(tx, table, delivery.rows_for(table))
            rows_after = stored_tally(tx, table).rows
            inserted_count = rows_after - rows_before
            updated_count = (
                changed_df.count() - inserted_count if table == FACILITIES else 0
            )
            return result._replace(
                inserted_rows=inserted_count,
                updated_rows=updated_count,
                rows_after=rows_after,
            )

        tables_with_stats = zip(SOURCE_TABLES, incoming_stats, strict=True)
        table_results = run_concurrently(
            tx.spark, *(partial(load_table, *args) for args in tables_with_stats)
        )
        if get_delivery_status(tx, delivery) != "loaded":
            tx.marks.setdefault(_SEEN_DELIVERIES_KEY, {})[
                str(delivery.batch_id)
            ] = status
        if status == "loaded":
            tx.marks[UNBUILT_DELIVERY_KEY] = delivery.batch_id
            _publish_staged_views(tx)
    return LoadResult(delivery.batch_id, status, table_results)


def get_delivery_status(snapshot: Snapshot, delivery: Delivery) -> str | None:
    """Return the delivery's status, 'loaded' or 'refused', or `None` if none is recorded."""
    return snapshot.marks.get(_SEEN_DELIVERIES_KEY, {}).get(str(delivery.batch_id))


def land(
    tx: Transaction, table: Table, delivered: DataFrame, bulk: bool = False
) -> DataFrame:
    """Upsert newer records into the facility register, or append new readings to any other table.

    Returns the inserted or updated rows. A `bulk` load, such as a full log, produces the same
    rows without shuffling them; its input should be cheap to read.
    """
    existing_df = tx.read(table)
    if table == FACILITIES:
        tx.replace(table, with_facilities_upserted(existing_df, delivered))
        _record_table_stats(tx, table, tally(tx.read(table)))
        return tx.read(table).exceptAll(existing_df)
    previous_stats = stored_tally(tx, table)
    find_new_readings = unseen_in_bulk if bulk else unseen_readings
    appended_df = tx.append(
        table, find_new_readings(existing_df, delivered), gather=not bulk
    )
    _record_table_stats(tx, table, previous_stats.plus(tally(appended_df)))
    return appended_df


def stored_tally(tx: Transaction, table: Table) -> TableStats:
    """Return a table's row count and latest ingestion time, scanning only if they are not cached."""
    if not tx.has(table):
        return TableStats()
    if _TABLE_STATS_KEY not in tx.entry(table).notes:
        _record_table_stats(tx, table, tally(tx.read(table)))
    row_count, last_ingested_at = tx.entry(table).notes[_TABLE_STATS_KEY]
    return TableStats(
        row_count, last_ingested_at and datetime.fromisoformat(last_ingested_at)
    )


def copy_inputs(warehouse: Warehouse, folder: str, *tables: Table) -> Warehouse:
    """Initialize the given tables from the Parquet tables in an input folder."""
    with warehouse.transaction() as tx:

        def copy_table(table: Table) -> None:
            tx.replace(table, read_table(tx.spark, folder, table), gather=False)

        run_concurrently(tx.spark, *(partial(copy_table, table) for table in tables))
        _publish_staged_views(tx)
    return warehouse


def load_factor_csv(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite the emission-factor lookup from a CSV file. A malformed file leaves it unchanged."""
    return warehouse.publish_table(
        FUEL_FACTORS, read_csv(warehouse.spark, path, FUEL_FACTORS)
    )


def _record_table_stats(tx: Transaction, table: Table, stats: TableStats) -> None:
    row_count, last_ingested_at = stats
    tx.entry(table).notes[_TABLE_STATS_KEY] = [
        row_count,
        last_ingested_at and last_ingested_at.isoformat(),
    ]


def _publish_staged_views(tx: Transaction) -> None:
    for view, source in SOURCE_BY_STAGING_VIEW.items():
        if tx.has(source):
            publish_view(tx, view)
