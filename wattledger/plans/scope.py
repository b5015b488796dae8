"""Replace rows in a stored table by key, rewriting only the affected day partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.catalog import Table
from wattledger.operators.joins import bloom_prefilter, split_by_bloom_filter
from wattledger.operators.keyed import join_on_key, anti_join_on_key
from wattledger.operators.revisions import latest_by_day
from wattledger.runtime.scratch import materialized
from wattledger.runtime.sizing import estimate_sort_partitions
from wattledger.sources.days import ALL_DAYS, Days, collect_distinct_days, is_in_days
from wattledger.sources.warehouse import Snapshot, Transaction


@dataclass(frozen=True)
class RefreshScope:
    """The keys that a job recomputes, and their day partitions. Key matching is null-safe.

    Keys with a `date_utc` also match the hourly rows of that date. A `bulk` scope may cover a large
    share of a table, so its keys are never broadcast and new rows are not repartitioned by day.
    """

    keys: DataFrame
    days: Days
    bulk: bool = False

    def inside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in scope."""
        return self._filter(rows, "left_semi")

    def held_by(self, snapshot: Snapshot, table: Table) -> RefreshScope:
        """Prune the scope to the table's existing days, since keys on other days cannot match."""
        if self.days == ALL_DAYS or table.dated_by not in self.keys.columns:
            return self
        days = self.days & snapshot.days(table)
        return RefreshScope(
            self.keys.filter(is_in_days(F.to_date(table.dated_by), days)),
            days,
            self.bulk,
        )

    def recompute(
        self, rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Compute `aggregate(self.inside(rows))`, where `aggregate` reduces each key independently.

        A Bloom filter drops most out-of-scope rows during the scan. The exact join, which may
        require a shuffle, is deferred to the much smaller aggregated result.
        """
        key_columns = self.keys.columns
        columns = rows.columns
        rows = self._keyed(rows)
        # Spark does not push joins below a generator, so each row's labels are cleaned only once.
        pushdown_barrier_df = rows.select(F.inline(F.array(F.struct(*rows.columns))))
        return self.inside(
            aggregate(
                bloom_prefilter(pushdown_barrier_df, self.keys, key_columns).select(
                    *columns
                )
            )
        )

    def replace(self, tx: Transaction, table: Table, rows: DataFrame) -> None:
        """Replace the table's in-scope rows with `rows`. Keys without a new row are deleted."""
        existing_df = tx.read(table, self.days)
        if self.bulk:
            pruned_scope = self.held_by(tx, table)
            possible_matches, unmatched_df = split_by_bloom_filter(
                self._keyed(existing_df), pruned_scope.keys, pruned_scope.keys.columns
            )
            unchanged_df = unmatched_df.unionByName(
                pruned_scope._filter(possible_matches, "left_anti")
            ).select(*existing_df.columns)
        else:
            unchanged_df = self._filter(existing_df, "left_anti")
        tx.replace(table, rows, self.days, carried=unchanged_df, gather=not self.bulk)

    def _filter(self, rows: DataFrame, how: str) -> DataFrame:
        # Materialized keys compress so well that Spark would broadcast millions as a small table.
        keys = self.keys.hint("shuffle_hash") if self.bulk else self.keys
        return join_on_key(self._keyed(rows), keys, keys.columns, how).select(
            *rows.columns
        )

    def _keyed(self, rows: DataFrame) -> DataFrame:
        if "date_utc" not in self.keys.columns or "date_utc" in rows.columns:
            return rows
        return rows.withColumn("date_utc", F.to_date("hour_utc"))


@contextmanager
def scope_of(
    rows: DataFrame, key_columns: Sequence[str], date_column: str = "hour_utc"
) -> Iterator[RefreshScope]:
    """Yield a refresh scope for the distinct keys in `rows`.

    The keys are materialized for the duration of the block, so Spark knows their size. If it
    broadcasts them, out-of-scope rows are copied from the old files to the new without a shuffle.
    """
    with materialized(rows.select(*key_columns).distinct()) as keys:
        yield RefreshScope(keys, collect_distinct_days(keys, date_column))


def upsert_rows(tx: Transaction, table: Table, updates_df: DataFrame) -> None:
    """Upsert `updates_df` into the table by key. The operation is idempotent.

    Raises `SchemaDriftError` before any write if its columns differ from the stored ones.
    """
    tx.require_stored_columns(table, updates_df)
    with materialized(updates_df) as rows:
        days = (
            collect_distinct_days(rows, table.dated_by) if table.dated_by else ALL_DAYS
        )
        RefreshScope(rows.select(*table.key), days).replace(tx, table, rows)


def merge_revisions(
    tx: Transaction,
    table: Table,
    revisions: DataFrame,
    scope: RefreshScope | None = None,
    row_count: int | None = None,
) -> int:
    """Merge staged revisions into a table of current readings, and return the number of rows ranked.

    That number covers the revisions and the stored rows that may share their keys, and determines
    the sort partition count. Given their `scope` and `row_count`, the revisions are read only once.
    """
    scope = scope or RefreshScope(
        revisions.select(*table.key), collect_distinct_days(revisions, table.dated_by)
    )
    row_count = revisions.count() if row_count is None else row_count
    pruned_scope = scope.held_by(tx, table)
    candidates = revisions
    unchanged_df = None
    if pruned_scope.days:
        # A Bloom filter false positive has no incoming revision, so that reading stays current.
        possible_matches, unchanged_df = split_by_bloom_filter(
            tx.read(table, pruned_scope.days),
            pruned_scope.keys,
            pruned_scope.keys.columns,
        )
        candidates = possible_matches.unionByName(revisions.select(*table.columns))
        row_count += possible_matches.count()
    num_partitions = estimate_sort_partitions(tx.spark, row_count)
    latest_df = latest_by_day(
        candidates.select(*table.columns), table.key, num_partitions
    )
    tx.replace(table, latest_df, scope.days, carried=unchanged_df, gather=False)
    return row_count


def append_new_keys(tx: Transaction, table: Table, rows: DataFrame) -> None:
    """Append the rows whose key is not already in the table."""
    tx.append(table, anti_join_on_key(rows, tx.read(table), table.key))
