"""Serialize batches of n-grams into compact messages for the shards of a language model.

One row per n-gram would be mostly overhead, so a batch sends one compressed message to each shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import zstandard

MESSAGE_SCHEMA = "shard int, part int, kind int, asker long, parcel binary"

# Message kinds, in the order a shard must process them.
TEXTS, WORD_COUNTS, NGRAM_COUNTS, QUESTIONS = range(4)

_UINT32_MAX = np.iinfo(np.uint32).max


def serialize_matrix(matrix: np.ndarray) -> bytes:
    """Compress a matrix of 64-bit integers, most of which are small and non-negative."""
    clipped = np.minimum(matrix.view(np.uint64), _UINT32_MAX).astype("<u4", order="C")
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    blocks = [len(matrix).to_bytes(2)]
    # Flush each byte plane as a separate block so it gets its own entropy coding.
    for row in clipped:
        for plane in row.view(np.uint8).reshape(-1, 4).T:
            blocks.append(compressor.compress(plane.tobytes()))
            blocks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    blocks += [
        compressor.compress(matrix[clipped == _UINT32_MAX].tobytes()),
        compressor.flush(),
    ]
    return matrix.shape[1].to_bytes(4) + b"".join(blocks)


def deserialize_matrix(payload: bytes) -> np.ndarray:
    """Decode a matrix written by `serialize_matrix`."""
    n_cols = int.from_bytes(payload[:4])
    n_rows = int.from_bytes(payload[4:6])
    content = zstandard.ZstdDecompressor().decompressobj().decompress(payload[6:])
    planes = np.frombuffer(content, np.uint8, 4 * n_rows * n_cols).reshape(
        n_rows, 4, n_cols
    )
    matrix = planes.transpose(0, 2, 1).copy().view("<u4")[..., 0].astype(np.int64)
    matrix[matrix == _UINT32_MAX] = np.frombuffer(content, np.int64, offset=planes.size)
    return matrix


def partition_into_messages(
    matrix: np.ndarray,
    shard_ids: np.ndarray,
    part_ids: np.ndarray | int,
    kind: int,
    requester_id: int = 0,
) -> Iterator[dict]:
    """Group the columns of `matrix` by shard and part, yielding one `MESSAGE_SCHEMA` row each."""
    partition_keys = shard_ids.astype(np.int64) << 24 | part_ids
    # Sort by symbol within each partition, since runs of equal symbols compress well.
    sort_order = np.argsort(
        partition_keys << 20 | np.minimum(matrix[1], (1 << 20) - 1), kind="stable"
    )
    for indices in np.split(
        sort_order, np.flatnonzero(np.diff(partition_keys[sort_order], prepend=-1))
    )[1:]:
        shard, part = divmod(int(partition_keys[indices[0]]), 1 << 24)
        yield make_message_row(shard, part, kind, requester_id, matrix.take(indices, 1))


def make_message_row(
    shard: int, part: int, kind: int, requester_id: int, matrix: np.ndarray
) -> dict:
    """Build a `MESSAGE_SCHEMA` row with the serialized `matrix` as its payload."""
    return {
        "shard": shard,
        "part": part,
        "kind": kind,
        "asker": requester_id,
        "parcel": serialize_matrix(matrix),
    }


def as_columns(rows: list[dict]) -> dict[str, list]:
    """Convert `MESSAGE_SCHEMA` rows to a dict of columns."""
    names = ("shard", "part", "kind", "asker", "parcel")
    return {name: [row[name] for row in rows] for name in names}
