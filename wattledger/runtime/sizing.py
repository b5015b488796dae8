"""Estimate shuffle partition counts from row counts.

Spark starts with a fixed number of shuffle partitions and coalesces them by compressed size.
Sorting readings takes about seven times that size, so the resulting tasks exceed their memory.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import SparkSession

# Sorting this many readings takes about 100 MB.
ROWS_PER_TASK = 500_000

# Minimum rows that justify a task on an idle core, since each task writes its own files.
_ROWS_PER_CORE = 50_000


def estimate_sort_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partition count needed to sort `rows` readings in memory and keep cores busy."""
    usable_cores = min(spark.sparkContext.defaultParallelism, rows // _ROWS_PER_CORE)
    return max(1, usable_cores, ceil(rows / ROWS_PER_TASK))
