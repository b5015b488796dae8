"""Tests for staging readings and deduplicating them to the latest revision."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.rows import at, collect_as_dict, column
from wattledger.catalog import FACILITIES, FACILITY_LOAD, GRID_GENERATION, LATEST_LOAD
from wattledger.operators import revisions
from wattledger.operators.staging import stage_facilities, stage_generation, stage_load
from wattledger.sources.parquet import read_table, table_path


def cast_to_strings(df):
    return df.select(*(F.col(name).cast("string") for name in df.columns))


def test_staging_normalizes_labels_and_preserves_ids(frame):
    facilities_df = frame(FACILITIES, (" f1", " Mill ", " north ", " ACME ", None))
    staged_df = stage_facilities(facilities_df)
    assert_same_rows(staged_df, [(" f1", "Mill", "NORTH", "ACME", None)])
    assert_same_rows(stage_facilities(staged_df), staged_df)
    load_df = frame(FACILITY_LOAD, ("a", " f1", at(0.5), -1500.0, None))
    assert_same_rows(stage_load(load_df), [("a", " f1", at(0.5), -1.5, None)])


def test_staging_casts_strings_to_schema_types(frame):
    readings_df = frame(GRID_GENERATION, ("a", "R", at(2), "coal", 1.5, None))
    assert_same_rows(stage_generation(cast_to_strings(readings_df)), readings_df)


@pytest.mark.parametrize("ansi", [True, False])
def test_staging_raises_on_invalid_cast(spark, frame, ansi):
    readings_df = cast_to_strings(frame(FACILITY_LOAD, {"reading_id": "a"})).withColumn(
        "load_kwh", F.lit("n/a")
    )
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(
            PySparkException, match="load_kwh is not a valid double: n/a"
        ):
            stage_load(readings_df).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_scan_raises_on_source_schema_mismatch(spark, frame, tmp_path):
    readings_df = cast_to_strings(frame(FACILITY_LOAD, ("a", "F", at(0), 1.0, at(1))))
    readings_df.write.parquet(table_path(tmp_path, FACILITY_LOAD))
    with pytest.raises(Exception, match="DATA_TYPE_MISMATCH"):
        read_table(spark, tmp_path, FACILITY_LOAD).collect()


def test_labels_are_normalized_before_deduplication(frame):
    readings_df = frame(
        GRID_GENERATION,
        ("old", "R", at(0), "coal", 1.0, at(1)),
        ("new", " r", at(0), "COAL ", 2.0, at(2)),
        ("tabbed", "R\t", at(0), "coal", 3.0, at(1)),
    )
    assert sorted(column(revisions.latest_generation(readings_df), "reading_id")) == [
        "new",
        "tabbed",
    ]


def test_latest_revision_is_selected_by_ingestion_time_then_reading_id(frame):
    readings_df = frame(
        FACILITY_LOAD,
        ("tie_r10", "tie", at(0), 1.0, at(1)),
        ("tie_r2", "tie", at(0), 2000.0, at(1)),
        ("z_undated", "dated", at(0), 1.0, None),
        ("a_dated", "dated", at(0), -3000.0, at(-99)),
        ("value", "emptied", at(0), 1.0, at(1)),
        ("no_value", "emptied", at(0), None, at(2)),
        ("～", None, None, 1.0, None),
        ("\U0001f50b", None, None, 4000.0, None),
    )
    load_by_facility = collect_as_dict(
        revisions.latest_load(readings_df), "facility_id", "load_mwh"
    )
    assert load_by_facility == {"tie": 2.0, "dated": -3.0, "emptied": None, None: 4.0}


def test_filter_as_of_keeps_rows_ingested_at_or_before_cutoff(frame):
    ingestion_times = {"before": at(1), "exactly": at(2), "after": at(3), "never": None}
    readings_df = frame(
        FACILITY_LOAD,
        *((name, "F", at(0), 1.0, time) for name, time in ingestion_times.items()),
    )
    assert column(revisions.filter_as_of(readings_df, at(2)), "reading_id") == [
        "before",
        "exactly",
    ]


def test_truncated_revision_history_omits_current_revision(frame):
    readings_df = frame(
        FACILITY_LOAD,
        *((f"long{n}", "long", at(0), 1.0, at(n)) for n in range(3)),
        ("dated", None, None, 1.0, at(0)),
        ("undated", None, None, 1.0, None),
        ("single", "single", at(0), 1.0, at(0)),
    )
    history_df = revisions.get_revision_history(readings_df, LATEST_LOAD.key, shown=2)
    assert_same_rows(
        history_df.select("reading_id", "revision_no", "revision_count", "is_current"),
        [
            ("long0", 1, 3, False),
            ("long1", 2, 3, False),
            ("undated", 1, 2, False),
            ("dated", 2, 2, True),
        ],
    )
