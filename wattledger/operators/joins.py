"""Join optimizations: salting for skewed keys and Bloom filters for joins where few rows match."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of rows in a Bloom filter, at 16 bytes each. The false positive rate stays within
# about 10% for up to ten million keys and rises beyond that.
BLOOM_FILTER_WORDS = 1 << 20

# A fingerprint is a bucket ID of this many bits followed by a 32-bit suffix.
_BUCKET_BITS = 12
# Approximate number of fingerprints (8 bytes each) that a task buffers before flushing.
_HELD_PRINTS = 1 << 22

_SALT_COLUMN = "_salt"
_FINGERPRINT_COLUMN = "_fingerprint"


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a `lookup` table with far fewer rows per key.

    `salt_by` is hashed into as many salt values as there are shuffle partitions. Salted keys are
    hash-partitioned, so a task may receive several. Lookup rows are replicated only for the salts
    that occur with their key. `rows` is scanned twice, so it should be cheap to read.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn(
        _SALT_COLUMN, F.pmod(F.xxhash64(salt_by), F.lit(num_salts))
    )
    replicated = salted.select(*keys, _SALT_COLUMN).distinct().join(lookup, list(keys))
    return salted.join(replicated, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def split_by_bloom_filter(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str | Column],
    words: int = BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches in `lookup` and definite non-matches.

    `rows` is not shuffled. Each key sets three bits in one 64-bit word of a broadcast Bloom
    filter. Key types must be the same on both sides, and matching is null-safe.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, F.lit(words))
    one = F.lit(1).cast("long")
    bits = (
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in (40, 46, 52)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", one, b) for b in bits),
    )
    bloom = lookup.groupBy(word_index.alias("_bloom_word")).agg(
        F.bit_or(mask).alias("_bloom_bits")
    )
    might_contain = (word_index == F.col("_bloom_word")) & (
        F.col("_bloom_bits").bitwiseAND(mask) == mask
    )
    bloom = F.broadcast(bloom)
    return rows.join(bloom, might_contain, "left_semi"), rows.join(
        bloom, might_contain, "left_anti"
    )


def bloom_prefilter(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return the rows whose keys occur in `lookup`, plus any Bloom filter false positives."""
    return split_by_bloom_filter(rows, lookup, keys, words)[0]


def find_duplicate_fingerprints(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the fingerprints (short hashes) of duplicate keys, plus any hash collisions.

    Fingerprints are packed into binary chunks for the shuffle, at four bytes per fingerprint. Each
    appears at most twice per chunk, so a hot key does not skew its bucket.
    """

    def pack_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        fingerprints, counts = np.unique(np.concatenate(buffer), return_counts=True)
        fingerprints = fingerprints.repeat(np.minimum(counts, 2))
        buckets, offsets = np.unique(fingerprints >> 32, return_index=True)
        suffixes = [
            chunk.tobytes()
            for chunk in np.split(fingerprints.astype("<u4"), offsets[1:])
        ]
        return pa.record_batch(
            [buckets, pa.array(suffixes, pa.binary())], ["bucket", "tails"]
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for batch in batches:
            buffer.append(batch[_FINGERPRINT_COLUMN].to_numpy())
            size += len(batch)
            if size >= _HELD_PRINTS:
                yield pack_buffer(buffer)
                buffer, size = [], 0
        if size:
            yield pack_buffer(buffer)

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for bucket, group in groupby(chunks, lambda chunk: chunk["bucket"]):
            suffixes = np.sort(
                np.frombuffer(b"".join(chunk["tails"] for chunk in group), "<u4")
            )
            if len(duplicates := suffixes[1:][suffixes[1:] == suffixes[:-1]]):
                yield pa.record_batch(
                    [np.unique(duplicates).astype(np.int64) | bucket << 32],
                    [_FINGERPRINT_COLUMN],
                )

    fingerprints = rows.select(_fingerprint(keys).alias(_FINGERPRINT_COLUMN))
    packed = fingerprints.mapInArrow(
        pack_partition, "bucket long, tails binary"
    ).repartition("bucket")
    return packed.sortWithinPartitions("bucket").mapInArrow(
        find_duplicates, f"{_FINGERPRINT_COLUMN} long"
    )


def split_by_fingerprints(
    rows: DataFrame, fingerprints: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Like `split_by_bloom_filter`, but match against the output of `find_duplicate_fingerprints`."""
    fingerprinted = rows.withColumn(_FINGERPRINT_COLUMN, _fingerprint(keys))
    candidates, unmatched = split_by_bloom_filter(
        fingerprinted, fingerprints, [_FINGERPRINT_COLUMN]
    )
    return candidates.drop(_FINGERPRINT_COLUMN), unmatched.drop(_FINGERPRINT_COLUMN)


def sparse_semi_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join `rows` to `lookup`. A Bloom filter drops most non-matches before any shuffle."""
    return bloom_prefilter(rows, lookup, keys).join(lookup, list(keys), "left_semi")


def sparse_anti_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join `rows` to `lookup`. `rows` is scanned twice, but most rows skip the shuffle."""
    candidates, unmatched = split_by_bloom_filter(rows, lookup, keys)
    return unmatched.unionByName(candidates.join(lookup, list(keys), "left_anti"))


def _fingerprint(keys: Sequence[str]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*keys), 32 - _BUCKET_BITS)
