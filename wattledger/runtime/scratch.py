"""Scratch storage in the cluster's shared checkpoint folder.

Intermediate results are written to shared storage, never to executor disk or memory, so they
survive executor loss. Each is deleted when its job no longer needs it, or on application exit
if the caller may still read it.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from wattledger.runtime.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Shrinks Parquet output to just over half its default size, at the cost of slower writes.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _get_local_temp_folder()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path in the checkpoint folder for output deleted on application exit."""
    return f"{create_temp_folder(spark, prefix).location}/files"


def create_temp_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create a subfolder of the checkpoint folder, deleted on application exit."""
    folder = ManagedFolder(spark, get_checkpoint_folder(spark), prefix)
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, write them to Parquet on shared storage and read them back.

    This truncates the lineage and gives the planner accurate size statistics for broadcast
    decisions. The files are deleted on application exit.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def workspace(spark: SparkSession, **options: str) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose files are deleted when the `with` block exits."""
    folder = ManagedFolder(spark, get_checkpoint_folder(spark), "work")
    counter = count()
    try:
        yield lambda rows: _materialize_to_parquet(
            rows, f"{folder.location}/{next(counter)}", **options
        )
    finally:
        folder.remove()


@contextmanager
def materialized(rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of the `with` block."""
    with workspace(rows.sparkSession, **options) as materializer:
        yield materializer(rows)


def iterate_until_converged(
    initial_state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    has_converged: Callable[[DataFrame], bool],
    max_steps: int,
) -> DataFrame:
    """Apply `step` until convergence, materializing each state and deleting the previous one.

    Raises `ArithmeticError` if the state does not converge within `max_steps`.
    """
    state, previous_folder = initial_state, None
    for _ in range(max_steps + 1):
        folder = create_temp_folder(initial_state.sparkSession, "step")
        state = _materialize_to_parquet(state, f"{folder.location}/0")
        if previous_folder:
            previous_folder.remove()
        if has_converged(state):
            return state
        state, previous_folder = step(state), folder
    raise ArithmeticError(f"no convergence within {max_steps} steps")


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="wattledger-")


def _materialize_to_parquet(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
