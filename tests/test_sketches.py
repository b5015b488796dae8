"""Tests that compare sketch-based approximate aggregates with exact results."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.rows import DAY, at, collect_as_dict
from wattledger.catalog import FACILITY_FACT, FACILITY_LOAD, GRID_GENERATION
from wattledger.operators import sketches
from wattledger.operators.facility import CO2


def assert_quantiles(values, estimates):
    values = np.array(values)
    for quantile, estimate in estimates.items():
        assert estimate in values
        assert np.mean(values <= estimate) >= quantile - 0.01
        assert np.mean(values < estimate) <= quantile + 0.01


def test_arrival_lag_quantiles_are_within_tolerance(frame):
    rng = random.Random(6)
    lags = {
        "R": [int(rng.expovariate(0.001)) / 2 - 30 for _ in range(20_000)],
        None: [1.5],
    }
    rows = (
        {"region": region, "hour_utc": at(0), "ingested_at": at(1 + minutes / 60)}
        for region, region_lags in lags.items()
        for minutes in region_lags
    )
    readings_df = frame(
        GRID_GENERATION, *rows, {"region": "undated", "hour_utc": at(0)}
    )
    summaries = sketches.estimate_arrival_lag(readings_df.repartition(3)).collect()
    assert {row.region for row in summaries} == set(lags)
    for row in summaries:
        region_lags = lags[row.region]
        assert (row.readings, row.max_minutes) == (len(region_lags), max(region_lags))
        assert_quantiles(
            region_lags,
            {0.5: row.p50_minutes, 0.95: row.p95_minutes, 0.99: row.p99_minutes},
        )


def test_emission_quantiles_include_zeros_and_negatives(frame):
    values = [0.0] * 500 + list(np.random.default_rng(7).normal(10, 20, 5000))
    hourly_df = frame(
        FACILITY_FACT, *({"region": "R", CO2: kg} for kg in [*values, None])
    )
    [row] = sketches.estimate_emission_quantiles(hourly_df).collect()
    assert row.facility_hours == len(values)
    assert_quantiles(values, {0.1: row.p10_kg, 0.5: row.p50_kg, 0.9: row.p90_kg})


def test_coverage_estimates_are_within_tolerance_and_ignore_order_and_revisions(frame):
    rows = [
        {"facility_id": f"F{n}", "hour_utc": at(h)}
        for n in range(3000)
        for h in range(10)
    ]
    readings_df = frame(
        FACILITY_LOAD, *rows, {"facility_id": "undated"}, {"hour_utc": at(0)}
    )
    [(day, reading_count, facility_count, hour_count)] = (
        sketches.estimate_daily_coverage(readings_df.coalesce(1)).collect()
    )
    assert (day, reading_count) == (DAY, 30_000)
    assert (facility_count, hour_count) == pytest.approx((3000, 30_000), rel=0.03)

    revised_df = frame(FACILITY_LOAD, *reversed(rows), *rows[:5000]).repartition(7)
    assert_same_rows(
        sketches.estimate_daily_coverage(revised_df),
        [(DAY, 35_000, facility_count, hour_count)],
    )


def test_empty_string_facility_id_is_counted(frame):
    readings_df = frame(FACILITY_LOAD, ("a", "", at(0), None, at(0)))
    assert_same_rows(sketches.estimate_daily_coverage(readings_df), [(DAY, 1, 1, 1)])
    assert_same_rows(sketches.find_heavy_hitter_meters(readings_df), [(DAY, "", 1, 1)])


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(frame):
    reading_counts = Counter({"flood": 20_000, "at the limit": 1200, "quiet": 599})
    reading_counts.update(f"F{i}" for i in range(60_000 - reading_counts.total()))
    meters = random.Random(8).sample(list(reading_counts.elements()), 60_000)
    rows = ({"facility_id": meter, "ingested_at": at(2)} for meter in [*meters, None])
    heavy_hitters_df = sketches.find_heavy_hitter_meters(
        frame(FACILITY_LOAD, *rows).repartition(3)
    )
    approx_counts = collect_as_dict(
        heavy_hitters_df.filter("day_readings = 60000"),
        "facility_id",
        "approx_readings",
    )
    assert approx_counts == pytest.approx(
        {"flood": 20_000, "at the limit": 1200}, abs=300
    )
