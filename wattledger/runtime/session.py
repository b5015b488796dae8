"""Spark session defaults."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A build has more stages than the default codegen cache holds, and each build repeats them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32

_active_writer_counts: Counter[SparkSession] = Counter()
_writers_lock = Lock()


def get_session(extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; `spark-submit` supplies the cluster config."""
    builder = SparkSession.builder.appName("wattledger")
    return builder.config(map=_DEFAULT_SPARK_CONF | (extra_conf or {})).getOrCreate()


def local_session(cores: int, extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a local-mode session with one shuffle partition per core."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return get_session(local_conf | (extra_conf or {}))


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers so that partitioned writes avoid sorting and spilling.

    A task that exceeds the open file limit falls back to sorting its remaining rows. A value
    already set by the user is preserved; otherwise it is unset when the last active block exits.
    """
    with _writers_lock:
        owns_setting = (
            spark in _active_writer_counts
            or spark.conf.get(OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(OPEN_FILES_SETTING, _MAX_OPEN_FILES)
            _active_writer_counts[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _writers_lock:
                _active_writer_counts[spark] -= 1
                if not _active_writer_counts[spark]:
                    del _active_writer_counts[spark]
                    spark.conf.unset(OPEN_FILES_SETTING)
