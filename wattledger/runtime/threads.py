"""Submit independent Spark jobs concurrently to improve cluster utilization."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8


@contextmanager
def in_background(
    spark: SparkSession,
) -> Iterator[Callable[[Callable[[], Result]], Future]]:
    """Yield a function that submits actions to a thread pool, and wait for all of them on exit.

    Actions inherit the caller's job group and tags, so cancelling those also cancels the actions.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        yield lambda action: pool.submit(inheritable_thread_target(spark)(action))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run actions concurrently. Once all finish, return their results or raise the first error."""
    with in_background(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]
