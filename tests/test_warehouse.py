"""Tests for publishing and updating warehouse tables and materializing intermediate results."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.rows import DAY, FACTORS, NEXT_DAY, at, column, get_rewritten_days
from wattledger.catalog import FACILITY_LOAD, FUEL_FACTORS, LATEST_LOAD
from wattledger.plans.deletion import delete_where
from wattledger.plans.scope import upsert_rows
from wattledger.runtime.scratch import (
    iterate_until_converged,
    materialized,
    get_checkpoint_folder,
)
from wattledger.runtime.session import OPEN_FILES_SETTING, unsorted_writes
from wattledger.sources.days import NULL_DAY_PARTITION, day_range
from wattledger.sources.warehouse import SchemaDriftError, Warehouse

LOG_ROWS = (
    ("first", "F", at(1), 1.0, None),
    ("second", "F", at(25), -2.0, None),
    ("undated", "F", None, None, None),
)


def ids(df):
    return sorted(column(df, "reading_id"))


def get_input_dirs(df):
    return {Path(urlparse(file).path).parent for file in df.inputFiles()}


@pytest.fixture
def with_log(frame, warehouse):
    warehouse.publish_table(FACILITY_LOAD, frame(FACILITY_LOAD, *LOG_ROWS))
    return warehouse


def test_transaction_commits_atomically(spark, frame, warehouse):
    reader = Warehouse(spark, warehouse.location)

    def write_both_tables(fail):
        with warehouse.transaction() as tx:
            tx.replace(FUEL_FACTORS, frame(FUEL_FACTORS, *FACTORS))
            tx.append(FACILITY_LOAD, frame(FACILITY_LOAD, *LOG_ROWS))
            assert tx.read(FACILITY_LOAD).count() == len(LOG_ROWS)
            assert not reader.latest().tables
            if fail:
                raise OSError("lost the cluster")

    with pytest.raises(OSError, match="lost the cluster"):
        write_both_tables(fail=True)
    with pytest.raises(LookupError, match="fuel_factors has not been published"):
        reader.read(FUEL_FACTORS)
    write_both_tables(fail=False)
    assert_same_rows(reader.read(FUEL_FACTORS), FACTORS)
    assert_same_rows(reader.read(FACILITY_LOAD), LOG_ROWS)


def test_concurrent_writer_cannot_overwrite_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction() as slow_tx:
        slow_tx.marks["writer"] = "slow"
        with Warehouse(spark, warehouse.location).transaction() as quick_tx:
            quick_tx.marks["writer"] = "quick"
    assert warehouse.latest().marks == {"writer": "quick"}


def test_persists_table_description_and_column_comments(spark, frame, warehouse):
    published_df = warehouse.publish_table(
        FACILITY_LOAD, frame(FACILITY_LOAD, *LOG_ROWS).repartition(1)
    )
    assert (
        warehouse.latest().tables["facility_load"].description
        == FACILITY_LOAD.description
    )
    assert (
        spark.read.parquet(published_df.inputFiles()[0]).schema == FACILITY_LOAD.schema
    )


def test_reads_and_overwrites_selected_day_partitions(frame, with_log, explain):
    first_day = day_range(DAY, DAY)
    before_df = with_log.read(FACILITY_LOAD)
    assert f"= {DAY})], PushedFilters" in explain(
        with_log.read(FACILITY_LOAD, first_day)
    )
    assert ids(with_log.read(FACILITY_LOAD, first_day | {NULL_DAY_PARTITION})) == [
        "first",
        "undated",
    ]
    assert ids(with_log.read(FACILITY_LOAD, frozenset())) == []
    with with_log.transaction() as tx:
        tx.replace(
            FACILITY_LOAD,
            frame(FACILITY_LOAD, ("new", "F", at(2), 3.0, None)),
            first_day,
        )
    assert ids(with_log.read(FACILITY_LOAD)) == ["new", "second", "undated"]
    assert get_rewritten_days(before_df, with_log.read(FACILITY_LOAD)) == first_day
    assert_same_rows(before_df, LOG_ROWS)


def test_day_range_is_inclusive_and_rejects_reversed_bounds():
    assert day_range(NEXT_DAY, date(2025, 4, 1)) == {"2025-03-31", "2025-04-01"}
    with pytest.raises(ValueError, match="before it starts"):
        day_range(NEXT_DAY, DAY)


def test_delete_can_empty_partition_and_keeps_rows_with_null_predicate(with_log):
    for _ in range(2):
        delete_where(with_log, FACILITY_LOAD, F.col("load_kwh") < 0)
        assert ids(with_log.read(FACILITY_LOAD)) == ["first", "undated"]
        assert with_log.latest().number == 2


def test_upsert_replaces_by_key_and_rewrites_only_affected_partitions(frame, warehouse):
    before_df = warehouse.publish_table(LATEST_LOAD, frame(LATEST_LOAD, *LOG_ROWS))
    updates_df = frame(
        LATEST_LOAD, ("redated", "F", None, 5.0, None), ("added", "G", at(1), 6.0, None)
    )
    for _ in range(2):
        with warehouse.transaction() as tx:
            upsert_rows(
                tx, LATEST_LOAD, updates_df.select(*reversed(updates_df.columns))
            )
        assert ids(warehouse.read(LATEST_LOAD)) == [
            "added",
            "first",
            "redated",
            "second",
        ]
    assert get_rewritten_days(before_df, warehouse.read(LATEST_LOAD)) == {
        str(DAY),
        NULL_DAY_PARTITION,
    }


@pytest.mark.parametrize(
    ("offending", "drift"),
    [
        ("note", lambda df: df.withColumn("note", F.lit(""))),
        ("load_mwh", lambda df: df.drop("load_mwh")),
        ("load_mwh", lambda df: df.withColumn("load_mwh", F.expr("float(load_mwh)"))),
    ],
)
def test_rejects_schema_drift_before_writing(frame, warehouse, offending, drift):
    df = warehouse.publish_table(LATEST_LOAD, frame(LATEST_LOAD, *LOG_ROWS))
    files_before = set(Path(urlparse(warehouse.location).path).rglob("*"))
    with pytest.raises(
        SchemaDriftError, match=offending
    ), warehouse.transaction() as tx:
        upsert_rows(tx, LATEST_LOAD, drift(df))
    assert set(Path(urlparse(warehouse.location).path).rglob("*")) == files_before


def test_materialized_writes_to_checkpoint_dir_and_cleans_up(spark, frame):
    with materialized(frame(FUEL_FACTORS, *FACTORS)) as df:
        [input_dir] = get_input_dirs(df)
        assert input_dir.is_relative_to(urlparse(get_checkpoint_folder(spark)).path)
        assert_same_rows(df, FACTORS)
    assert not input_dir.exists()


def test_iteration_keeps_only_last_checkpoint_and_raises_if_not_converged(spark):
    checkpoint_dirs = []

    def has_converged(df):
        checkpoint_dirs.extend(get_input_dirs(df))
        return df.first().id == 2

    initial_df = spark.range(1)
    step = lambda df: df.selectExpr("id + 1 AS id")
    assert column(
        iterate_until_converged(initial_df, step, has_converged, max_steps=2), "id"
    ) == [2]
    assert [path.exists() for path in checkpoint_dirs] == [False, False, True]
    with pytest.raises(ArithmeticError, match="within 1 steps"):
        iterate_until_converged(initial_df, step, has_converged, max_steps=1)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///scratch/"}
    assert (
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf=conf))
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_output_writers_handle_more_partitions_than_limit(
    spark, frame, warehouse, monkeypatch
):
    recorded_limits = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        recorded_limits.append(int(spark.conf.get(OPEN_FILES_SETTING)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    log_rows = [(str(n), "F", at(24 * (n % 40)), 1.0, None) for n in range(80)]
    df = frame(FACILITY_LOAD, *log_rows).coalesce(1)
    assert_same_rows(warehouse.publish_table(FACILITY_LOAD, df, gather=False), log_rows)
    assert recorded_limits == [32] and spark.conf.get(OPEN_FILES_SETTING, None) is None


def test_unsorted_writes_preserves_session_open_files_limit(spark):
    session = spark.newSession()
    session.conf.set(OPEN_FILES_SETTING, 0)
    with unsorted_writes(session):
        assert session.conf.get(OPEN_FILES_SETTING) == "0"
    assert session.conf.get(OPEN_FILES_SETTING, None) == "0"
