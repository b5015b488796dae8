"""Tests for CSV export and import."""

import csv
import math
import random
from datetime import datetime, timedelta

import pytest

from tests.comparison import assert_same_rows
from tests.rows import FACTORS, at, collect_as_dict
from wattledger.catalog import FACILITIES, FACILITY_LOAD, FUEL_FACTORS
from wattledger.plans.load import load_factor_csv
from wattledger.sources.csv_files import export_table, read_csv, write_csv

FACTOR_HEADER = "fuel_type,co2_kg_per_mwh,is_carbon_free\n"


def make_edge_case_facilities():
    # Generate synthetic text from characters that CSV tools tend to treat specially.
    rng = random.Random(11)
    tokens = [*",\"\\\n\r\t #'é ﻿\U0001f50bx", "\r\n", '""', "null", "\\N"]

    def make_text():
        return rng.choice(
            [None, *["".join(rng.choices(tokens, k=rng.randrange(4)))] * 9]
        )

    timestamps = [
        None,
        at(2),
        at(2.5) + timedelta(microseconds=120),
        datetime(1500, 3, 1),
    ]
    rows = [
        (
            f"{make_text()}{n}",
            make_text(),
            make_text(),
            make_text(),
            rng.choice(timestamps),
        )
        for n in range(1500)
    ]
    return [
        *rows,
        ("long", "x" * 30_000, None, None, None),
        ("", None, None, None, None),
    ]


def test_export_writes_sorted_standard_csv(spark, frame, tmp_path):
    facilities = make_edge_case_facilities()
    export_dir = tmp_path / "export"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        export_table(frame(FACILITIES, *facilities), FACILITIES, str(export_dir))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    files, records = sorted(export_dir.glob("*.csv")), []
    for path in files:
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file, strict=True)
        assert tuple(header) == FACILITIES.columns
        records += rows
    assert len(files) > 1
    assert [row[:4] for row in records] == sorted(
        [v or "" for v in row[:4]] for row in facilities
    )
    expected_timestamps = {
        "",
        "2025-03-30 02:00:00",
        "2025-03-30 02:30:00.00012",
        "1500-03-01 00:00:00",
    }
    assert {row[4] for row in records} == expected_timestamps

    empty_as_null = [[value or None for value in row] for row in facilities]
    assert_same_rows(read_csv(spark, str(export_dir), FACILITIES), empty_as_null)


def test_round_trip_preserves_text_with_keep_empty_text(spark, frame, tmp_path):
    facilities = make_edge_case_facilities()
    export_dir = str(tmp_path / "export")
    write_csv(frame(FACILITIES, *facilities), export_dir, keep_empty_text=True)
    assert_same_rows(
        read_csv(spark, export_dir, FACILITIES, keep_empty_text=True), facilities
    )


def test_round_trip_preserves_float_precision(spark, frame, tmp_path):
    numbers = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        -0.0,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ]
    readings_df = frame(
        FACILITY_LOAD, *({"reading_id": repr(n), "load_kwh": n} for n in numbers)
    )
    write_csv(readings_df, str(tmp_path / "log"), keep_empty_text=True)
    loaded_df = read_csv(
        spark, str(tmp_path / "log"), FACILITY_LOAD, keep_empty_text=True
    )
    actual = collect_as_dict(loaded_df, "reading_id", "load_kwh")
    assert [repr(actual[repr(number)]) for number in numbers] == list(
        map(repr, numbers)
    )


def test_export_raises_if_path_exists(frame, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        export_table(frame(FUEL_FACTORS, *FACTORS), FUEL_FACTORS, str(tmp_path))


def test_loading_factors_overwrites_lookup_table(frame, warehouse, tmp_path):
    warehouse.publish_table(FUEL_FACTORS, frame(FUEL_FACTORS, *FACTORS))
    path = tmp_path / "factors.csv"
    path.write_text(f"{FACTOR_HEADER}gas,433.5,false\nwaste,,\n", newline="\r\n")
    loaded_df = load_factor_csv(warehouse, str(path))
    assert_same_rows(loaded_df, [("gas", 433.5, False), ("waste", None, None)])


# Synthetic files that are deliberately malformed.
@pytest.mark.parametrize(
    "content",
    [
        f"{FACTOR_HEADER}gas,much,false\n",
        f"{FACTOR_HEADER}gas,1,maybe\n",
        f"{FACTOR_HEADER}gas,1\n",
        f"{FACTOR_HEADER}gas,1,false,extra\n",
        f'{FACTOR_HEADER}"g"as,1,false\n',
        "fuel,factor,clean\ngas,1,false\n",
    ],
)
def test_malformed_factor_file_leaves_lookup_table_unchanged(
    frame, warehouse, tmp_path, content
):
    warehouse.publish_table(FUEL_FACTORS, frame(FUEL_FACTORS, *FACTORS))
    path = tmp_path / "factors.csv"
    path.write_text(content)
    with pytest.raises(Exception, match="factors.csv"):
        load_factor_csv(warehouse, str(path))
    assert_same_rows(warehouse.read(FUEL_FACTORS), FACTORS)
