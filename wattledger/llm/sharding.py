"""Hilbert curve sharding over multiple metadata dimensions.

Rows that are close on the curve are close in every dimension, so each shard spans a narrow range
of each. Readers filtering on any dimension can then skip most files using min/max statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wattledger.llm.columns import null_to_empty, pack_rows
from wattledger.llm.ranks import weighted_bucket, add_running_totals
from wattledger.runtime.scratch import workspace
from wattledger.runtime.threads import run_concurrently

_SHARD_COLUMNS = ("shard", "slot", "curve_index")


def stored_size(text: Column | str) -> Column:
    """Return a document's size in bytes: its UTF-8 text plus 8 bytes for its ID."""
    return F.octet_length(null_to_empty(text)).cast("long") + 8


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    num_shards: int,
    weight: Column | None = None,
    bits: int = 7,
) -> DataFrame:
    """Add `shard`, a contiguous zero-based `slot` within the shard, and `curve_index`.

    Each dimension is split into `2 ** bits` quantile buckets with equal row counts, as far as ties
    allow; nulls go in the last. The curve is split into shards whose row counts differ by at most
    one or, given a positive integer `weight` such as `stored_size`, whose weights differ from the
    mean by at most one row's weight. Rows with the same curve index are ordered by ID, nulls last,
    and duplicate rows get consecutive positions. Input columns with the three names above are
    replaced.
    """
    if num_shards < 1 or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError("there must be a shard, and 1 to 63 bits over all dimensions")
    coordinates = run_concurrently(
        docs.sparkSession, *(partial(_cell, docs, d, bits) for d in dimensions)
    )
    weight = F.lit(1) if weight is None else F.greatest(weight, F.lit(1))
    index = hilbert_index(coordinates, bits)
    indexed_df = pack_rows(
        docs, curve_index=index, doc_id=F.col("doc_id"), weight=weight.cast("long")
    )

    ranked_df, total_weight = add_running_totals(
        indexed_df, ["curve_index", "doc_id"], F.col("weight")
    )
    sharded_df = ranked_df.withColumn(
        "shard", weighted_bucket(F.col("weight"), total_weight, num_shards)
    )
    shard_offsets = F.broadcast(
        sharded_df.groupBy("shard").agg(F.min("rank").alias("start"))
    )
    assigned_df = sharded_df.join(shard_offsets, "shard").withColumn(
        "slot", F.col("rank") - F.col("start")
    )
    input_cols = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _SHARD_COLUMNS
    )
    return assigned_df.select(*input_cols, *_SHARD_COLUMNS)


def write_shards(
    sharded_df: DataFrame, location: str, rows_per_file: int = 250_000
) -> None:
    """Write the result of `assign_shards` to a new directory, partitioned by shard.

    Each Parquet file holds up to `rows_per_file` consecutive slots, in order. This lets multiple
    tasks write a large shard in parallel and lets readers skip files within a shard.
    """
    if rows_per_file < 1:
        raise ValueError("a file must have room for a row")
    file_index = F.expr(f"slot div {rows_per_file:d}")
    sorted_df = sharded_df.repartitionByRange("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(location)


def build_shard_manifest(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Build a pruning manifest with each shard's `n_rows` and per-dimension `min_` and `max_`."""
    min_max_aggs = (
        f(name).alias(f"{f.__name__}_{name}")
        for name in dimensions
        for f in (F.min, F.max)
    )
    return sharded_df.groupBy("shard").agg(F.count("*").alias("n_rows"), *min_max_aggs)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return a point's Hilbert curve index in a grid with `bits` bits per coordinate.

    The method is from Skilling, "Programming the Hilbert Curve" (2004): undo the reflections
    and exchanges of each level from the top, interleave the bits, and decode that Gray code.
    """
    levels = range(bits - 1, -1, -1)
    axes = range(len(coordinates))
    steps = ", ".join(
        f"struct({1 << n}L AS bit, {axis} AS axis)" for n in levels for axis in axes
    )
    steps = F.expr(f"array({steps})")

    def is_bit_set(point: Column, step: Column) -> Column:
        return point[step["axis"]].bitwiseAND(step["bit"]) != 0

    def undo_transform(point: Column, step: Column) -> Column:
        low_mask = step["bit"] - 1
        swap_mask = point[0].bitwiseXOR(point[step["axis"]]).bitwiseAND(low_mask)

        def flip_bits(mask: Column, *target_axes: Column | int) -> Column:
            return F.transform(
                point,
                lambda x, i: x.bitwiseXOR(mask * i.isin(*target_axes).cast("int")),
            )

        swapped = flip_bits(swap_mask, 0, step["axis"])
        return F.when(is_bit_set(point, step), flip_bits(low_mask, 0)).otherwise(
            swapped
        )

    def decode_gray_code(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return 2 * index + (index + is_bit_set(point, step).cast("int")) % 2

        return F.aggregate(steps, F.lit(0).cast("long"), append_bit)

    return F.aggregate(
        steps,
        F.array(*coordinates).cast("array<long>"),
        undo_transform,
        decode_gray_code,
    )


def _cell(docs: DataFrame, dimension: Column | str, bits: int) -> Column:
    """Return each row's bucket index, using exact quantiles of the dimension over all rows."""
    value = F.col(dimension) if isinstance(dimension, str) else dimension
    value_counts = (
        docs.groupBy(value.alias("value")).count().filter("value IS NOT NULL")
    )
    with workspace(docs.sparkSession) as materializer:
        ranked_df, total_count = add_running_totals(
            value_counts, ["value"], F.col("count"), materializer
        )
        buckets = ranked_df.groupBy(
            weighted_bucket(F.col("count"), total_count, 1 << bits).alias("cell")
        )
        lower_bounds = sorted(buckets.agg(F.min("value").alias("lowest")).collect())
    last_bucket = F.lit((1 << bits) - 1)
    return (
        F.when(value.isNull(), last_bucket).otherwise(_bisect(value, lower_bounds))
        if lower_bounds
        else last_bucket
    )


def _bisect(value: Column, buckets: Sequence[Row]) -> Column:
    if len(buckets) == 1:
        return F.lit(buckets[0].cell)
    lower = buckets[: len(buckets) // 2]
    upper = buckets[len(buckets) // 2 :]
    return F.when(value < upper[0].lowest, _bisect(value, lower)).otherwise(
        _bisect(value, upper)
    )
