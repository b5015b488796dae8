"""Deduplication of append-only revision logs, where each correction is stored as a new row.

The current revision has the latest ingestion time, with nulls treated as earliest. Ties are broken
by the lexicographically greatest reading ID, so `_r2` takes precedence over `_r10`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.catalog import LATEST_GENERATION, LATEST_LOAD
from wattledger.functions.clock import timestamp
from wattledger.operators.keyed import get_first_per_key, join_on_key, get_top_n_per_key
from wattledger.operators.staging import stage_generation, stage_load

NEWEST_FIRST = ("ingested_at DESC NULLS LAST", "reading_id DESC")


def latest_revision(
    revisions: DataFrame, key: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return the full row of each key's latest revision, even if its amount is null or negative."""
    return get_first_per_key(revisions, key, NEWEST_FIRST, partition_by)


def repartition_by_day(
    readings: DataFrame, entity_column: str, num_partitions: int | None = None
) -> DataFrame:
    """Repartition by day and `entity_column`. Spark picks the count unless `num_partitions` > 1."""
    partition_by = F.to_date("hour_utc"), entity_column
    return (
        readings.repartition(num_partitions, *partition_by)
        if num_partitions and num_partitions > 1
        else readings.repartition(*partition_by)
    )


def latest_by_day(
    revisions: DataFrame, key: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Compute `latest_revision`, partitioned by day and the first key column (region or facility).

    Hourly and daily aggregations then need no further shuffle, and adjacent hours compress well.
    """
    partition_by = ["to_date(hour_utc)", key[0]]
    return latest_revision(
        repartition_by_day(revisions, key[0], num_partitions), key, partition_by
    )


def latest_generation(generation: DataFrame, by_day: bool = False) -> DataFrame:
    """Stage a raw generation log and return the latest reading per region, hour and fuel."""
    deduplicate = latest_by_day if by_day else latest_revision
    return deduplicate(stage_generation(generation), LATEST_GENERATION.key)


def latest_load(load: DataFrame) -> DataFrame:
    """Stage a raw meter log and return the latest reading per facility and hour."""
    return latest_revision(stage_load(load), LATEST_LOAD.key)


def filter_as_of(
    df: DataFrame, as_of: datetime, timestamp_column: str = "ingested_at"
) -> DataFrame:
    """Return the rows with a timestamp at or before `as_of`. Null timestamps are excluded."""
    return df.filter(F.col(timestamp_column) <= timestamp(as_of))


def get_revision_history(
    revisions: DataFrame, key: Sequence[str], shown: int = 10
) -> DataFrame:
    """Return the first `shown` revisions, in ingestion order, of each key that has more than one.

    `revision_count` is the key's total number of revisions and `is_current` flags the latest,
    so a truncated history contains no current row.
    """
    oldest_first = ["ingested_at NULLS FIRST", "reading_id"]
    revised_keys = (
        revisions.groupBy(*key)
        .agg(F.count("*").alias("revision_count"))
        .filter("revision_count > 1")
    )
    history = get_top_n_per_key(revisions, key, oldest_first, shown, "revision_no")
    return join_on_key(history, revised_keys, key, "inner").withColumns(
        {
            "revision_no": F.col("revision_no").cast("long"),
            "is_current": F.expr("revision_no = revision_count"),
        }
    )
