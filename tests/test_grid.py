"""Tests for grid totals and intensities, including missing data handling."""

import random

import pytest

from tests.comparison import assert_same_rows
from tests.rows import DAY, FACTORS, at, collect_as_dict, column
from wattledger.catalog import FACTOR_VERSIONS, FUEL_FACTORS, GRID_GENERATION
from wattledger.operators import grid


@pytest.fixture
def log(frame):
    def make_generation_df(*readings):
        rows = (
            (f"r{index}", "R", at(hour), fuel, mwh, at(index))
            for index, (hour, fuel, mwh) in enumerate(readings)
        )
        return frame(GRID_GENERATION, *rows)

    return make_generation_df


@pytest.mark.parametrize(
    ("fuels", "expected"),
    [
        pytest.param(
            {"coal": 1.0, "wind": 3.0}, (4, 1000, 3, 250, 0.75, 2), id="plain"
        ),
        pytest.param(
            {"coal": 1.0, "tidal": 3.0}, (4, None, None, None, None, 2), id="unlisted"
        ),
        pytest.param(
            {"coal": 1.0, None: 3.0}, (4, None, None, None, None, 2), id="null fuel"
        ),
        pytest.param(
            {"coal": 1.0, "waste": 3.0}, (4, 1000, 0, 250, 0, 2), id="null factor"
        ),
        pytest.param(
            {"coal": 1.0, "wind": None}, (1, 1000, 0, 1000, 0, 2), id="null amount"
        ),
        pytest.param(
            {"coal": -1.0, "wind": 1.0}, (0, -1000, 1, None, None, 2), id="zero total"
        ),
        pytest.param(
            {"wind": None}, (None, None, None, None, None, 1), id="nothing known"
        ),
    ],
)
def test_grid_hourly_aggregation(frame, log, fuels, expected):
    readings_df = log(*((0, fuel, mwh) for fuel, mwh in fuels.items()))
    fact_df = grid.build_grid_fact(readings_df, frame(FUEL_FACTORS, *FACTORS))
    assert_same_rows(
        fact_df.drop("grid_hour_id", "region", "hour_utc", "ingested_at"), [expected]
    )


def test_hourly_totals_are_independent_of_row_order(frame, log):
    readings = [(hour, f"fuel{n}", 0.1 * 3**n) for hour in range(24) for n in range(9)]
    random.Random(4).shuffle(readings)
    enriched_df = grid.with_factors(log(*readings).repartition(5), frame(FUEL_FACTORS))
    assert (
        len(set(column(grid.aggregate_grid_totals(enriched_df), "generation_mwh"))) == 1
    )


def test_uses_factor_version_effective_at_each_hour(frame, log):
    versions_df = frame(
        FACTOR_VERSIONS,
        ("coal", at(1), 1, 900.0, False),
        ("coal", at(3), 10, 800.0, False),
        ("coal", at(3), 2, 700.0, False),
        ("coal", at(4), 1, None, None),
    )
    readings_df = log(*((hour, "coal", 1.0) for hour in range(5)))
    fact_df = grid.compute_grid_intensity(
        grid.with_dated_factors(readings_df, versions_df)
    )
    assert_same_rows(
        fact_df.select(
            "hour_utc", "estimated_co2_kg", "carbon_free_share", "fuel_count"
        ),
        [
            (at(0), None, None, 1),
            (at(1), 900.0, 0.0, 1),
            (at(2), 900.0, 0.0, 1),
            (at(3), 800.0, 0.0, 1),
            (at(4), None, 0.0, 1),
        ],
    )


def test_region_daily_weights_by_generation_and_optionally_requires_complete_data(
    frame, log
):
    readings_df = log((0, "coal", 1.0), (1, "wind", 3.0), (2, "tidal", 6.0))
    fact_df = grid.build_grid_fact(readings_df, frame(FUEL_FACTORS, *FACTORS))
    assert_same_rows(grid.region_daily(fact_df), [("R", DAY, 3, 10.0, 1000.0, 100.0)])
    assert_same_rows(
        grid.region_daily(fact_df, complete_only=True),
        [("R", DAY, 3, 10.0, None, None)],
    )


def test_fuel_shares_are_ratios_of_sums(log):
    readings_df = log(
        (2, "coal", 1.0), (26.5, "coal", 5.0), (2, "wind", 2.0), (2, None, None)
    )
    assert_same_rows(
        grid.compute_fuel_mix_by_hour_of_day(readings_df).drop("region"),
        [
            (2, "coal", 2, 6.0, 0.75),
            (2, "wind", 1, 2.0, 0.25),
            (2, None, 0, None, None),
        ],
    )


def test_traces_grid_hour_to_source_readings(frame, log):
    readings_df = log(
        (2, "coal", 9.0), (2, " Coal", 1.0), (2, "wind", 3.0), (3, "coal", 5.0)
    )
    factors_df = frame(FUEL_FACTORS, *FACTORS)
    assert_same_rows(
        grid.trace_grid_hour(readings_df, factors_df, "R", at(2)),
        [
            ("coal", "r1", 1.0, 2, 1000.0, 1000.0, 250.0, 75.0),
            ("wind", "r2", 3.0, 1, 0.0, 0.0, 250.0, 75.0),
        ],
    )
    null_fuel_df = grid.trace_grid_hour(log((2, None, 1.0)), factors_df, "R", at(2))
    assert collect_as_dict(null_fuel_df, "fuel_type", "revisions") == {None: 1}
    assert grid.trace_grid_hour(readings_df, factors_df, "S", at(2)).isEmpty()
