"""Tests for column expression helpers."""

import hashlib
import math
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.rows import at, column
from wattledger.functions import clock, measures, text, zones
from wattledger.functions.casts import to_utc_ntz
from wattledger.functions.keys import row_key
from wattledger.runtime.frames import create_small_dataframe


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, data_type, *values):
        df = create_small_dataframe(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        return column(df.select(expression.alias("result")), "result")

    return evaluate_expression


def test_trimming_removes_unicode_spaces_but_not_tabs_or_inner_spaces(evaluate):
    inputs = ("  a  b 　", "\ta\n", "a \n", "  ", None)
    assert evaluate(text.trim_spaces("x"), "string", *inputs) == [
        "a  b",
        "\ta\n",
        "a \n",
        "",
        None,
    ]


def test_label_normalization_converts_non_ascii_case(evaluate):
    assert evaluate(text.normalize_region("x"), "string", " mérvi ") == ["MÉRVI"]
    assert evaluate(text.normalize_fuel("x"), "string", "BIOÖL ") == ["bioöl"]


def test_hour_and_month_truncation_ignores_session_time_zone_dst_gap(evaluate):
    assert evaluate(clock.truncate_to_hour("x"), "timestamp_ntz", at(2.5), None) == [
        at(2),
        None,
    ]
    assert evaluate(clock.truncate_to_month("x"), "timestamp_ntz", at(47.9)) == [
        date(2025, 3, 1)
    ]


def test_seconds_between_keeps_sign_and_fractions(evaluate):
    elapsed = clock.seconds_between(clock.timestamp(at(1)), F.col("x"))
    end_time = at(4) + timedelta(microseconds=250_000)
    assert evaluate(elapsed, "timestamp_ntz", end_time, at(0)) == [10800.25, -3600.0]


def test_converts_tz_aware_timestamps_to_utc(evaluate):
    aware_time = datetime(2025, 3, 30, 7, 30, 0, 1, tzinfo=timezone(timedelta(hours=5)))
    expected = [at(2.5) + timedelta(microseconds=1)]
    assert evaluate(clock.timestamp(aware_time), "int", 0) == expected
    assert (
        evaluate(to_utc_ntz(F.col("x")), "timestamp", aware_time.astimezone(UTC))
        == expected
    )


def test_round_half_up_rounds_ties_away_from_zero(evaluate):
    inputs = (1.005, -1.005, 2.675, 0.0049999, 0.0049999995, 1e300, math.inf, None)
    expected = [1.01, -1.01, 2.68, 0.0, 0.01, 1e300, math.inf, None]
    assert evaluate(measures.round_half_up(F.col("x")), "double", *inputs) == expected


def test_safe_divide_returns_null_for_zero_denominator(evaluate):
    assert evaluate(
        measures.safe_divide(F.lit(1.0), "x"), "double", 4.0, 0.0, -0.0
    ) == [0.25, None, None]


def test_is_close_handles_tolerances_nulls_and_non_finite_values(spark):
    cases = [
        (1.0, 1.0 + 1e-10, True),
        (1.0, 1.0 + 1e-8, False),
        (1e9, 1e9 + 1e-4, True),
        (None, None, True),
        (None, 0.0, False),
        (math.nan, math.nan, True),
        (math.nan, 1.0, False),
        (math.inf, math.inf, True),
        (math.inf, 1.0, False),
    ]
    pairs_df = create_small_dataframe(
        spark, cases, "a double, b double, expected boolean"
    )
    is_close = measures.is_close(F.col("a"), F.col("b"), absolute=1e-9, relative=1e-12)
    assert_same_rows(pairs_df.select("a", "b", is_close), cases)


def test_row_keys_are_reproducible_outside_spark(spark):
    inputs = [
        ("É", at(2)),
        ("É", at(2) + timedelta(milliseconds=500)),
        (None, None),
        ("", None),
    ]
    serialized = [
        "É-2025-03-30 02:00:00",
        "É-2025-03-30 02:00:00.5",
        "<null>-<null>",
        "-<null>",
    ]
    df = create_small_dataframe(spark, inputs, "entity string, time timestamp_ntz")
    keys = column(df.select(row_key("entity", "time").alias("key")), "key")
    assert keys == [hashlib.md5(value.encode()).hexdigest() for value in serialized]


def test_resolves_only_exact_iana_zone_names(spark, evaluate):
    valid_names = ["UTC", "Asia/Kolkata", "Etc/GMT+5", "EST"]
    invalid_names = [
        "utc",
        "+01:00",
        "PST",
        "Z",
        "SystemV/EST5",
        "Mars/Olympus",
        " UTC",
        "",
        None,
    ]
    zone = zones.resolve_iana_zone(spark, "x")
    assert evaluate(zone, "string", *valid_names, *invalid_names) == valid_names + [
        None
    ] * len(invalid_names)
    local_times = evaluate(
        zones.to_local(clock.timestamp(at(12)), zone), "string", *valid_names
    )
    assert local_times == [at(12), at(17.5), at(7), at(7)]
    assert evaluate(zones.to_local(clock.timestamp(at(12)), zone), "string", "ROC") == [
        at(20)
    ]


@pytest.mark.parametrize(
    ("zone", "day", "length"),
    [
        ("Europe/Vienna", date(2025, 3, 30), 23.0),
        ("Australia/Sydney", date(2025, 4, 6), 25.0),
        ("Australia/Lord_Howe", date(2025, 4, 6), 24.5),
        ("America/Havana", date(2025, 3, 9), 23.0),
        ("America/Havana", date(2025, 11, 2), 25.0),
        ("Asia/Kolkata", date(2025, 3, 30), 24.0),
    ],
)
def test_local_day_length_accounts_for_dst(evaluate, zone, day, length):
    assert evaluate(zones.day_length_hours(F.col("x"), F.lit(zone)), "date", day) == [
        length
    ]
