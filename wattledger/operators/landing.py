"""Rules for merging incoming batches into the source tables.

Both the readings insert and the facilities upsert accept a single batch or several batches
identified by `batch_id`. Merging several in one pass is equivalent to merging them sequentially.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.operators.joins import (
    bloom_prefilter,
    split_by_fingerprints,
    find_duplicate_fingerprints,
)
from wattledger.operators.keyed import get_first_per_key


class TableStats(NamedTuple):
    """A table's row count and latest ingestion time."""

    rows: int = 0
    last_arrival: datetime | None = None

    def plus(self, other: TableStats) -> TableStats:
        """Return the combined statistics of both tables."""
        arrival_times = filter(None, (self.last_arrival, other.last_arrival))
        return TableStats(self.rows + other.rows, max(arrival_times, default=None))


def tally(rows: DataFrame) -> TableStats:
    """Return the row count and the latest `ingested_at`, if that column exists."""
    last_arrival_expr = "max(ingested_at)" if "ingested_at" in rows.columns else "NULL"
    return TableStats(*rows.selectExpr("count(*)", last_arrival_expr).first())


def unseen_readings(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return delivered readings with new IDs, deduplicated and projected to the stored columns.

    Duplicates are resolved by earliest batch, then earliest ingestion time, then smallest
    values in column order.
    """
    value_columns = [
        name for name in stored.columns if name not in ("reading_id", "ingested_at")
    ]
    order_by = _get_batch_order_columns(delivered) + [
        f"{name} NULLS LAST" for name in ("ingested_at", *value_columns)
    ]
    deduplicated = get_first_per_key(delivered, ["reading_id"], order_by).select(
        *stored.columns
    )
    # An ID can be resent no matter how old it is, so all stored IDs must be scanned. A Bloom
    # filter of the delivered IDs prunes them before the join.
    candidate_ids = bloom_prefilter(
        stored.select("reading_id"), delivered, ["reading_id"]
    )
    return deduplicated.join(candidate_ids, "reading_id", "left_anti")


def unseen_in_bulk(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Compute `unseen_readings` for a large batch in which most IDs are new and unique.

    Only a hash is shuffled for those rows, at the cost of scanning `delivered` up to four times.
    """
    key = ["reading_id"]
    ids = delivered.select(*key).union(
        bloom_prefilter(stored.select(*key), delivered, key)
    )
    duplicate_fingerprints = find_duplicate_fingerprints(ids, key)
    possible_duplicates, unique_readings = split_by_fingerprints(
        delivered, duplicate_fingerprints, key
    )
    stored_matches, _ = split_by_fingerprints(stored, duplicate_fingerprints, key)
    return unique_readings.select(*stored.columns).unionByName(
        unseen_readings(stored_matches, possible_duplicates)
    )


def with_readings_landed(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the log with new readings appended. Resent readings never update stored rows."""
    return stored.unionByName(unseen_readings(stored, delivered))


def with_facilities_upserted(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the facility register with the delivered records upserted. No rows are deleted.

    A record replaces the entire stored row only if its `updated_at` is strictly later. A row with
    a null `updated_at` therefore never replaces another, and is never replaced once stored.
    """
    recency_order = ["updated_at DESC NULLS LAST"]
    tiebreakers = [
        f"{name} NULLS LAST" for name in ("facility_name", "region", "owner_name")
    ]
    load_order = ["is_stored DESC", *_get_batch_order_columns(delivered)]
    records = stored.withColumn("is_stored", F.lit(True)).unionByName(
        delivered.withColumn("is_stored", F.lit(False)), allowMissingColumns=True
    )
    first_loaded = get_first_per_key(
        records, ["facility_id"], load_order + recency_order + tiebreakers
    )
    most_recent = get_first_per_key(
        records, ["facility_id"], recency_order + load_order + tiebreakers
    )
    candidates = first_loaded.filter("updated_at IS NULL").unionByName(most_recent)
    upserted = get_first_per_key(
        candidates, ["facility_id"], ["updated_at NULLS FIRST"]
    )
    return upserted.select(*stored.columns)


def is_stale(stored: TableStats, delivered: TableStats) -> bool:
    """Return whether the batch's latest ingestion precedes the log's. False if either has none."""
    both_known = stored.last_arrival is not None and delivered.last_arrival is not None
    return both_known and delivered.last_arrival < stored.last_arrival


def _get_batch_order_columns(delivered: DataFrame) -> list[str]:
    return ["batch_id"] if "batch_id" in delivered.columns else []
