"""Exact deduplication that avoids skew by keeping large duplicate groups out of the shuffle.

Texts are duplicates if they are identical after removing whitespace, so null, empty and blank
texts form one group. Each group keeps the text with the most code points, breaking ties by
smallest ID, nulls last.

Misra-Gries summaries find the heavy-hitter digests in one pass with fixed memory. Their exact
counts and winners are then broadcast, so their duplicates are resolved map-side. Every other
digest has at most `1 / (counters + 1)` of the rows, so a regular shuffle of those is balanced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.llm.batches import ColumnBatch, map_batches
from wattledger.llm.columns import (
    null_to_empty,
    pack_rows,
    unpack_rows,
    remove_whitespace,
)
from wattledger.operators.joins import split_by_bloom_filter
from wattledger.runtime.scratch import materialize, materialized

MAX_HEAVY_HITTERS = 10_000


def find_exact_duplicates(
    docs: DataFrame, counters: int = MAX_HEAVY_HITTERS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    Identical input rows each count toward the group size and get the same result.
    """
    keys = materialize(pack_rows(docs, **_dedup_keys()).drop("row"))
    return _with_group_stats(
        keys, F.broadcast(aggregate_heavy_hitters(keys, counters))
    ).selectExpr(
        "claim.doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "claim = winner AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = MAX_HEAVY_HITTERS
) -> DataFrame:
    """Keep exactly one row per duplicate group, even if that row is repeated in the input.

    Duplicates are identified from digests alone, so most unique texts are never shuffled.
    """
    with materialized(pack_rows(docs, **_dedup_keys()).drop("row")) as keys:
        heavy_hitters = F.broadcast(aggregate_heavy_hitters(keys, counters))
        duplicates = _with_group_stats(keys, heavy_hitters).filter("group_size > 1")
        duplicate_ids = materialize(duplicates.select("claim.doc_id"))
    candidates, unique = split_by_bloom_filter(
        pack_rows(docs, doc_id=F.col("doc_id")), duplicate_ids, ["doc_id"]
    )

    joined = pack_rows(unpack_rows(candidates), **_dedup_keys()).join(
        heavy_hitters, "digest", "left"
    )
    remaining = joined.filter("winner IS NULL OR claim = winner")
    row_num = F.row_number().over(Window.partitionBy("digest").orderBy("claim"))
    return unpack_rows(unique).union(
        unpack_rows(remaining.withColumn("place", row_num).filter("place = 1"))
    )


def aggregate_heavy_hitters(keys: DataFrame, counters: int) -> DataFrame:
    """Compute exact `group_size` and `winner` (min `claim`) for up to `counters` repeated digests."""
    candidates = F.broadcast(find_heavy_hitters(keys, counters))
    groups = keys.join(candidates, "digest", "left_semi").groupBy("digest")
    group_stats = groups.agg(
        F.min("claim").alias("winner"), F.count("*").alias("group_size")
    )
    return materialize(group_stats.filter("group_size > 1"))


def find_heavy_hitters(keys: DataFrame, counters: int) -> DataFrame:
    """Return up to `counters` digests, including all with over 1 / (counters + 1) of the rows.

    The guarantee still holds after merging summaries across batches and partitions (Agarwal et
    al., "Mergeable Summaries", 2012).
    """

    def summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        digests = pa.array([], pa.binary())
        counts = np.zeros(0, np.int64)
        for batch in batches:
            batch_digests = batch["digest"].cast(pa.binary())
            encoded = pa.concat_arrays([digests, batch_digests]).dictionary_encode()
            weights = np.concatenate([counts, np.ones(batch.num_rows)])
            counts = np.bincount(encoded.indices.to_numpy(), weights).astype(np.int64)
            if len(counts) > counters:
                counts -= np.sort(counts)[-counters - 1]
            digests = encoded.dictionary.filter(counts > 0)
            counts = counts[counts > 0]
        yield {"digest": digests, "at_least": counts}

    summaries = map_batches(
        keys.select("digest"), summarize_partition, "digest binary, at_least long"
    )
    merged = summaries.groupBy("digest").agg(F.sum("at_least").alias("at_least"))
    return merged.orderBy(F.desc("at_least"), "digest").limit(counters).select("digest")


def _with_group_stats(keys: DataFrame, heavy_hitters: DataFrame) -> DataFrame:
    """Add `winner` and `group_size` from `heavy_hitters`, or via a shuffle for other digests."""
    digest_window = Window.partitionBy("digest")
    unmatched = keys.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "winner": F.min("claim").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return keys.join(heavy_hitters, "digest").unionByName(unmatched)


def _dedup_keys() -> dict[str, Column]:
    """Return the group key `digest` and the sort key `claim`, whose minimum is the row to keep."""
    sort_key = F.struct(
        (-F.length(null_to_empty("text"))).alias("shortness"),
        F.isnull("doc_id").alias("has_no_id"),
        F.col("doc_id"),
    )
    return {
        "digest": F.unhex(F.sha2(remove_whitespace("text"), 256)),
        "claim": sort_key,
    }
