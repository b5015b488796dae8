"""Sum weights from a large lookup table over long key lists, shuffling few bytes per key.

Equivalent to an explode, join and group-by. Shuffling one row per key would be mostly overhead, so
each batch instead sends one sorted, compressed request to each shard of the table and receives one
response with that shard's partial sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from wattledger.llm.batches import ColumnBatch, map_batches, split_batch

_KEYS_PER_TASK = 2_000_000
_BATCHES_PER_CHUNK = 100
_MAX_SHARDS = 1 << 16
_HASH_MULTIPLIER = 0x1E3779B97F4A7C15
_MESSAGE_SCHEMA = "shard int, asker long, parcel binary"


def choose_shard_count(spark: SparkSession, num_keys: int) -> int:
    """Return a shard count that keeps the cluster busy and the number of keys per task small."""
    return min(
        num_keys // _KEYS_PER_TASK + spark.sparkContext.defaultParallelism, _MAX_SHARDS
    )


def get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    """Hash each key to a shard ID."""
    return ((keys * _HASH_MULTIPLIER >> 32) % shards).astype(np.uint16)


def sum_key_weights(
    key_lists: DataFrame, lookup_table: DataFrame, shards: int
) -> DataFrame:
    """Return the total `weight` of the `keys` for each unique `row` of `key_lists`.

    A `key`'s weight is summed over `lookup_table`, or 0 if absent. Rows without keys are omitted.
    """
    messages = map_batches(
        lookup_table,
        lambda batches: _emit_table_entries(batches, shards),
        _MESSAGE_SCHEMA,
    ).union(
        map_batches(
            key_lists,
            lambda batches: _emit_lookup_requests(batches, shards),
            _MESSAGE_SCHEMA,
        )
    )
    sorted_messages = messages.repartitionById(shards, "shard").sortWithinPartitions(
        "asker"
    )
    responses = map_batches(
        sorted_messages, _serve_lookup_requests, "asker long, parcel binary"
    )
    return responses.groupBy("asker").applyInArrow(
        _aggregate_responses, "row long, weight double"
    )


def _emit_table_entries(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[ColumnBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        entries = pa.Table.from_batches(chunk)
        yield _partition_by_shard(
            entries["key"].to_numpy(), entries["weight"].to_numpy(), shards, None
        )


def _emit_lookup_requests(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[ColumnBatch]:
    for batch in batches:
        for chunk in split_batch(
            batch, batch["keys"].value_lengths().to_numpy(), _KEYS_PER_TASK
        ):
            row_ids = np.repeat(chunk["row"].to_numpy(), chunk["keys"].value_lengths())
            yield _partition_by_shard(
                chunk["keys"].flatten().to_numpy(),
                row_ids,
                shards,
                chunk["row"][0].as_py(),
            )


def _serve_lookup_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Load one shard's table entries (null `asker`) into memory, then stream requests against it."""
    table_payloads, key_index = [], None
    for message in chain.from_iterable(batch.to_pylist() for batch in batches):
        if message["asker"] is None:
            table_payloads.append(message["parcel"])
            continue
        if key_index is None:
            keys, weights = _deserialize_pairs(table_payloads)
            keys, weights = _sum_by_row(keys, weights.view(float))
            key_index = pd.Index(keys)
            weights = np.append(weights, 0.0)
        requested_keys, row_ids = _deserialize_pairs([message["parcel"]])
        sums = _sum_by_row(row_ids, weights[key_index.get_indexer(requested_keys)])
        yield {"asker": [message["asker"]], "parcel": [_serialize_pairs(*sums)]}


def _aggregate_responses(responses: pa.Table) -> pa.Table:
    row_ids, weights = _deserialize_pairs(responses["parcel"].to_pylist())
    return pa.table(_sum_by_row(row_ids, weights.view(float)), ["row", "weight"])


def _sum_by_row(row_ids: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    unique_ids, inverse = np.unique(row_ids, return_inverse=True)
    return [unique_ids, np.bincount(inverse, weights)]


def _partition_by_shard(
    keys: np.ndarray, values: np.ndarray, shards: int, requester_id: int | None
) -> ColumnBatch:
    shard_ids = get_shard_ids(keys, shards)
    order = np.lexsort((keys, shard_ids))
    unique_shards, starts = np.unique(shard_ids[order], return_index=True)
    payloads = [
        _serialize_pairs(keys[indices], values[indices])
        for indices in np.split(order, starts)[1:]
    ]
    return {
        "shard": unique_shards.astype(np.int32),
        "asker": [requester_id] * len(payloads),
        "parcel": payloads,
    }


def _serialize_pairs(sorted_keys: np.ndarray, values: np.ndarray) -> bytes:
    """Serialize 64-bit key-value pairs, delta-encoding keys and byte-shuffling to compress well."""
    pairs = np.column_stack([np.diff(sorted_keys, prepend=0), values.view(np.int64)])
    return zstandard.compress(pairs.view(np.uint8).T.tobytes(), level=1)


def _deserialize_pairs(payloads: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    chunks = [np.zeros((0, 2), np.int64)]
    for payload in payloads:
        byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
            16, -1
        )
        chunks.append(byte_planes.T.copy().view(np.int64))
        chunks[-1][:, 0] = chunks[-1][:, 0].cumsum()
    keys, values = np.concatenate(chunks).T.copy()
    return keys, values
