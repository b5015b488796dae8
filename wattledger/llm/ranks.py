"""Global ranks and running totals, computed without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.runtime.frames import create_small_dataframe
from wattledger.runtime.scratch import Materializer, materialize


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    weight: Column,
    materializer: Materializer = materialize,
) -> tuple[DataFrame, int]:
    """Add a zero-based `rank` and the sum of preceding weights, `before`; also return the total.

    Rows are range-partitioned by `order_by`, nulls last, and each partition is summed separately.
    Only two numbers per partition are collected and broadcast. Weights must be non-null integers.
    """
    sort_cols = [F.asc_nulls_last(name) for name in order_by]
    partitioned_df = materializer(
        df.repartitionByRange(*sort_cols).withColumn("range", F.spark_partition_id())
    )

    offsets, row_count, total_weight = [], 0, 0
    for stats in sorted(
        partitioned_df.groupBy("range").agg(F.count("*"), F.sum(weight)).collect()
    ):
        offsets.append((stats[0], row_count, total_weight))
        row_count = row_count + stats[1]
        total_weight = total_weight + stats[2]
    offsets = create_small_dataframe(
        df.sparkSession, offsets, "range int, rank long, before long"
    )

    partition_window = Window.partitionBy("range").orderBy(*sort_cols)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {
        "rank": F.col("rank") + F.row_number().over(running_window) - 1,
        "before": F.col("before") + F.sum(weight).over(running_window) - weight,
    }
    return (
        partitioned_df.join(F.broadcast(offsets), "range")
        .withColumns(totals)
        .drop("range"),
        total_weight,
    )


def weighted_bucket(weight: Column, total_weight: int, num_buckets: int) -> Column:
    """Assign a row from `add_running_totals` to one of `num_buckets` equal-weight buckets.

    A row goes to the bucket that contains the midpoint of its cumulative weight interval.
    """
    doubled_midpoint = (2 * F.col("before") + weight).cast("decimal(20, 0)")
    return F.call_function(
        "div", doubled_midpoint * num_buckets, F.lit(2 * max(total_weight, 1))
    ).cast("int")
