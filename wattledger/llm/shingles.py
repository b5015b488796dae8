"""Word shingle sets and their MinHash signatures."""

from __future__ import annotations

from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from wattledger.llm.batches import (
    ColumnBatch,
    to_list_array,
    map_texts,
    offsets,
    split_words,
)

# Odd multipliers for bit mixing: 2**64 and 2**32 divided by the golden ratio.
_HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_32 = np.uint32(0x9E3779B9)


def compute_shingle_sets(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Return `doc_id` and the sorted 64-bit hashes of each text's distinct `shingles`."""

    def shingle_batch(doc_ids: pa.Array, texts: pa.Array) -> ColumnBatch:
        shingle_sets = _hash_shingles(texts, shingle_size)
        hashes = np.concatenate(shingle_sets).view(np.int64)
        return {
            "doc_id": doc_ids,
            "shingles": to_list_array(offsets([len(s) for s in shingle_sets]), hashes),
        }

    return map_texts(docs, shingle_batch, "doc_id long, shingles array<long>")


def compute_minhash_sketches(
    docs: DataFrame, shingle_size: int, num_hashes: int
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, a 128-bit set `digest` and a `num_hashes`-byte `signature`.

    Two signatures agree in each byte with a probability of at least the sets' Jaccard
    similarity. The empty set has a null signature.
    """

    def sketch_batch(doc_ids: pa.Array, texts: pa.Array) -> ColumnBatch:
        shingle_sets = _hash_shingles(texts, shingle_size)
        signatures = iter(
            _compute_minhash_signatures([s for s in shingle_sets if len(s)], num_hashes)
        )
        return {
            "doc_id": doc_ids,
            "n_shingles": [len(s) for s in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in shingle_sets],
            "signature": [next(signatures) if len(s) else None for s in shingle_sets],
        }

    return map_texts(
        docs,
        sketch_batch,
        "doc_id long, n_shingles long, digest binary, signature binary",
    )


def _hash_shingles(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    If a text has fewer than `shingle_size` words, those words form a single shingle.
    """
    words = split_words(texts)
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)

    # Zero-pad each text so that a short text's window does not overlap the next text.
    padded_hashes = np.insert(
        word_hashes[words.codes], np.repeat(words.bounds[1:], shingle_size), 0
    )
    window_hashes = np.zeros(len(padded_hashes) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        window_hashes ^= window_hashes >> np.uint64(32)
        window_hashes *= _HASH_MULTIPLIER_64
        window_hashes += padded_hashes[shift : shift + len(window_hashes)]

    shingle_sets = []
    for row, (start, stop) in enumerate(pairwise(words.bounds.tolist())):
        offset = start + row * shingle_size
        count = max(stop - start - shingle_size + 1, min(stop - start, 1))
        hashes = np.sort(window_hashes[offset : offset + count])
        shingle_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
    return shingle_sets


def _compute_minhash_signatures(
    shingle_sets: list[np.ndarray], num_hashes: int
) -> list[bytes]:
    if not shingle_sets:
        return []
    hashes = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(
        np.uint32
    ) | np.uint32(1)
    starts = offsets([len(s) for s in shingle_sets])[:-1]
    permuted = np.empty_like(hashes)
    min_hashes = np.empty((num_hashes, len(shingle_sets)), np.uint32)
    for multiplier, row in zip(
        _generate_hash_multipliers(num_hashes), min_hashes, strict=True
    ):
        np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts, out=row
        )
    return [
        row.tobytes()
        for row in (min_hashes.T * _HASH_MULTIPLIER_32 >> np.uint32(24)).astype(
            np.uint8
        )
    ]


@cache
def _generate_hash_multipliers(count: int) -> np.ndarray:
    """Generate odd multipliers, each of which defines a permutation of the 32-bit hashes."""
    return np.array(
        [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(count)], np.uint32
    )
