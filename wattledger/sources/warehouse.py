"""A Parquet warehouse with atomic multi-table commits.

Plain Parquet has no transactions, so jobs write data first and commit afterwards. Spark writes
every result to a new folder, partitioned by UTC day if the table sets `dated_by`. A small commit
manifest then lists the folders that make up each table::

    <location>/<table>/write_id=<id>/day=2025-03-24/part-....parquet
    <location>/_commits/00000007.json

Readers use the latest manifest, so they never see partial writes from an interrupted job.
Files are never overwritten or deleted. A warehouse supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from typing import Literal
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattledger.catalog import Table
from wattledger.runtime.files import HadoopFileSystem
from wattledger.runtime.frames import create_small_dataframe, union_all
from wattledger.runtime.scratch import COMPRESSION_OPTIONS
from wattledger.runtime.session import unsorted_writes
from wattledger.sources.days import ALL_DAYS, Days, is_in_days
from wattledger.sources.names import CatalogSync

log = logging.getLogger(__name__)

WritePhase = Literal["writing", "written"]
WriteListener = Callable[[Table, WritePhase], None]

_CATALOG_NAME_KEY = "catalog_name"


class SchemaDriftError(ValueError):
    """Raised when a DataFrame's column names or types do not match the target table's schema."""

    def __init__(self, table: Table, columns: list[str]) -> None:
        super().__init__(
            f"columns differ from those of {table.name}: {', '.join(columns)}"
        )
        self.columns = columns


@dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry. `notes` holds job metadata about its rows, cleared on write."""

    description: str
    schema: dict
    folders: list[str]
    notes: dict = field(default_factory=dict)


class Snapshot:
    """The state of the warehouse as of one commit.

    `marks` holds job progress, which is committed atomically with the data the jobs wrote.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        commit_number: int,
        tables: dict[str, StoredTable],
        marks: dict,
    ) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.number = commit_number
        self.tables = tables
        self.marks = marks

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this snapshot."""
        return table.name in self.tables

    def require(self, table: Table) -> None:
        """Raise `LookupError` if the table does not exist in this snapshot."""
        if not self.has(table):
            raise LookupError(
                f"{table.name} has not been published in {self.warehouse.location}"
            )

    def entry(self, table: Table) -> StoredTable:
        """Return the table's entry, defaulting to an empty one with the declared schema."""
        return self.tables.get(table.name) or _build_table_entry(table, [])

    def read(self, table: Table, days: Days = ALL_DAYS) -> DataFrame:
        """Read the table, optionally filtered to `days`. A missing table is read as empty."""
        return self._scan(table, self.entry(table).folders, days)

    def partitions(self, table: Table, folder: str) -> list[str]:
        """Expand one of a table's folders into its leaf partition paths."""
        if table.dated_by is None or "/" in folder:
            return [folder]
        names = self.warehouse.files.names(
            self.warehouse.resolve(f"{table.name}/{folder}")
        )
        return [f"{folder}/{name}" for name in names if name.startswith("day=")]

    def days(self, table: Table) -> Days:
        """Return the days present in a date-partitioned table, based on its partition paths."""
        partition_lists = (
            self.partitions(table, folder) for folder in self.entry(table).folders
        )
        return frozenset(
            path.rpartition("=")[2] for paths in partition_lists for path in paths
        )

    def _scan(
        self, table: Table, folders: list[str], days: Days = ALL_DAYS
    ) -> DataFrame:
        schema = StructType.fromJson(self.entry(table).schema)
        if not folders or not days:
            return create_small_dataframe(self.spark, [], schema)
        root = self.warehouse.resolve(table.name)
        reader = self.spark.read.schema(StructType([*schema, *table.partitioning]))
        df = reader.option("basePath", root).parquet(
            *(f"{root}/{folder}" for folder in folders)
        )
        if days != ALL_DAYS:
            df = df.filter(is_in_days(F.col("day"), days))
        return df.select(*schema.names)


class Transaction(Snapshot):
    """A pending commit. Its writes are visible only to itself until it is committed.

    With `gather`, a write first rebalances rows by day to avoid small files. Disable it for bulk
    data with well-sized partitions: each task then writes one file for each day it contains.
    """

    def append(self, table: Table, rows: DataFrame, gather: bool = True) -> DataFrame:
        """Append rows to the table, creating it if needed, and return a scan of the new rows."""
        self.require_stored_columns(table, rows)
        new_folders = self._write(table, rows, None, gather)
        self.tables[table.name] = _build_table_entry(
            table, self.entry(table).folders + new_folders
        )
        return self._scan(table, new_folders)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        days: Days = ALL_DAYS,
        carried: DataFrame | None = None,
        gather: bool = True,
    ) -> None:
        """Replace the partitions for `days` with `rows`, leaving other partitions untouched.

        `carried` holds existing rows to retain in those partitions. They are already grouped by
        day when read from their files, so they are written without a shuffle.
        """
        retained_folders = []
        if days != ALL_DAYS:
            self.require_stored_columns(table, rows)
            for folder in self.entry(table).folders:
                partitions = self.partitions(table, folder)
                unaffected = [
                    path for path in partitions if path.rpartition("=")[2] not in days
                ]
                retained_folders += [folder] if unaffected == partitions else unaffected
        new_folders = self._write(table, rows, carried, gather) if days else []
        self.tables[table.name] = _build_table_entry(
            table, retained_folders + new_folders
        )

    def require_stored_columns(self, table: Table, rows: DataFrame) -> None:
        """Raise `SchemaDriftError` unless `rows` has the stored column names and types."""
        _validate_schema(table, StructType.fromJson(self.entry(table).schema), rows)

    def _write(
        self, table: Table, rows: DataFrame, carried: DataFrame | None, gather: bool
    ) -> list[str]:
        _validate_schema(table, table.schema, rows)
        folder = f"write_id={uuid4().hex}"
        input_dfs = [df.to(table.schema) for df in (rows, carried) if df is not None]
        if table.dated_by is None:
            writer = union_all(input_dfs).write
        else:
            new_df, *retained_dfs = (
                df.withColumn("day", F.to_date(table.dated_by)) for df in input_dfs
            )
            # Rebalance to write few files per day while splitting skewed days across tasks.
            new_df = new_df.hint("rebalance", "day") if gather else new_df
            writer = union_all([new_df, *retained_dfs]).write.partitionBy("day")
        self.warehouse.on_write(table, "writing")
        with unsorted_writes(rows.sparkSession):
            writer.options(**COMPRESSION_OPTIONS).parquet(
                self.warehouse.resolve(f"{table.name}/{folder}")
            )
        self.warehouse.on_write(table, "written")
        return [folder] if self.partitions(table, folder) else []


def _build_table_entry(table: Table, folders: list[str]) -> StoredTable:
    return StoredTable(table.description, table.schema.jsonValue(), folders)


def _validate_schema(
    table: Table, expected_schema: StructType, rows: DataFrame
) -> None:
    mismatched_fields = {(f.name, f.dataType) for f in expected_schema} ^ {
        (f.name, f.dataType) for f in rows.schema
    }
    if mismatched_fields:
        raise SchemaDriftError(table, sorted({name for name, _ in mismatched_fields}))


def _log_write(table: Table, phase: WritePhase) -> None:
    log.info("%s: %s", table.name, phase)


class Warehouse:
    """Manages the tables under `location`, calling `on_write` before and after each write.

    If `name` is set, tables are also registered in the Spark catalog; see `CatalogSync`. The name
    is persisted with the next commit, so later writers also keep the catalog in sync.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        on_write: WriteListener = _log_write,
        name: str | None = None,
    ) -> None:
        self.spark = spark
        self.files = HadoopFileSystem(spark, str(location))
        self.location = self.files.absolute(str(location))
        self.on_write = on_write
        self._names = CatalogSync(name) if name else None
        commit_files = self.files.names(self.resolve("_commits"))
        commit_numbers = [
            int(file.removesuffix(".json"))
            for file in commit_files
            if file[0].isdigit()
        ]
        self._latest = (
            self._read_commit(max(commit_numbers))
            if commit_numbers
            else Snapshot(self, 0, {}, {})
        )

    @property
    def names(self) -> CatalogSync | None:
        """The warehouse's `CatalogSync`, or `None` if it has no catalog name."""
        if self._names is None and (
            stored_prefix := self.latest().marks.get(_CATALOG_NAME_KEY)
        ):
            self._names = CatalogSync(stored_prefix)
        return self._names

    def reopen(self, on_write: WriteListener = _log_write) -> Warehouse:
        """Return a new instance loaded only from persisted state, as after a process restart."""
        return Warehouse(self.spark, self.location, on_write)

    def resolve(self, path: str) -> str:
        """Resolve a relative path against the warehouse location."""
        return f"{self.location}/{path}"

    def latest(self) -> Snapshot:
        """Return the snapshot for the latest commit."""
        while self.files.exists(
            self._commit_path(next_number := self._latest.number + 1)
        ):
            self._latest = self._read_commit(next_number)
        return self._latest

    def read(self, table: Table, days: Days = ALL_DAYS) -> DataFrame:
        """Read a table's committed rows, optionally filtered to `days`."""
        snapshot = self.latest()
        snapshot.require(table)
        return snapshot.read(table, days)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the `with` block atomically on exit, or none if it raises."""
        base, catalog_sync = self.latest(), self.names
        tx = Transaction(
            self, base.number + 1, deepcopy(base.tables), deepcopy(base.marks)
        )
        if catalog_sync:
            catalog_sync.claim(self)
            tx.marks[_CATALOG_NAME_KEY] = catalog_sync.prefix
        yield tx
        if (tx.tables, tx.marks) != (base.tables, base.marks):
            tables = {name: asdict(entry) for name, entry in tx.tables.items()}
            manifest = json.dumps({"tables": tables, "marks": tx.marks})
            self.files.publish_text(self._commit_path(tx.number), manifest)
        if catalog_sync:
            catalog_sync.renew(self.latest())

    def publish_table(
        self, table: Table, rows: DataFrame, gather: bool = True
    ) -> DataFrame:
        """Replace an entire table in one transaction and return its committed rows."""
        with self.transaction() as tx:
            tx.replace(table, rows, gather=gather)
        return self.read(table)

    def _read_commit(self, commit_number: int) -> Snapshot:
        manifest = json.loads(self.files.read_text(self._commit_path(commit_number)))
        tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(self, commit_number, tables, manifest["marks"])

    def _commit_path(self, commit_number: int) -> str:
        return self.resolve(f"_commits/{commit_number:08d}.json")
