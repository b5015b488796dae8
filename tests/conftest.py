"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from wattledger.catalog import Table
from wattledger.plans.load import SOURCE_TABLES, Delivery
from wattledger.runtime.frames import create_small_dataframe
from wattledger.runtime.session import local_session
from wattledger.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Start a small local session. Its DST gap on 2025-03-30 exposes time zone dependencies."""
    spark_conf = {
        "spark.sql.session.timeZone": "Europe/Vienna",
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "4g",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    session = local_session(4, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the sample data directory, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from tuples or dicts (missing keys become null)."""

    def make_dataframe(table: Table, *rows: tuple | dict) -> DataFrame:
        row_tuples = [
            tuple(map(r.get, table.columns)) if isinstance(r, dict) else r for r in rows
        ]
        return create_small_dataframe(spark, row_tuples, table.schema)

    return make_dataframe


@pytest.fixture(scope="session")
def delivery(frame: Callable[..., DataFrame]) -> Callable[..., Delivery]:
    """Return a factory that builds a `Delivery` from lists of rows."""

    def make_delivery(batch_id: int, generation=(), load=(), facilities=()) -> Delivery:
        sources = zip(SOURCE_TABLES, (generation, load, facilities), strict=True)
        return Delivery(batch_id, *(frame(table, *rows) for table, rows in sources))

    return make_delivery


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return an empty warehouse in a temporary directory."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so Spark plans as if every table were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def no_coalescing(spark: SparkSession) -> Iterator[None]:
    """Disable AQE coalescing so each shuffle partition gets its own task, as with large tables."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def explain(
    spark: SparkSession, capsys: pytest.CaptureFixture
) -> Callable[[DataFrame], str]:
    """Return a function that captures a DataFrame's physical plan as text."""

    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan
