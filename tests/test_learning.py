"""Tests for forecasting, regression and clustering, using known results and holdout data."""

import math
from datetime import date

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.rows import at, collect_as_dict, column, intensities
from wattledger import catalog
from wattledger.learning import load_shapes, seasonal
from wattledger.learning.marginal import marginal_intensity
from wattledger.queries import models
from wattledger.queries.inputs import Inputs
from wattledger.runtime.frames import create_small_dataframe

SUNDAY = date(2025, 4, 13)
PAST = range(14 * 24)
AHEAD = range(14 * 24, 16 * 24)


def office_load(hour):
    is_business_hour = at(hour).weekday() < 5 and 8 <= hour % 24 < 18
    return 10.0 if is_business_hour else 2.0


@pytest.fixture
def readings(frame):
    def make_readings_df(**series):
        rows = (
            {"facility_id": facility_id, "hour_utc": at(hour), "load_mwh": load}
            for facility_id, loads in series.items()
            for hour, load in loads.items()
        )
        return frame(catalog.LATEST_LOAD, *rows)

    return make_readings_df


def test_forecast_fits_weekly_seasonality_despite_outliers_without_data_leakage(
    readings,
):
    past = {hour: office_load(hour) for hour in PAST} | {34: 900.0, 59: -50.0, 60: None}
    future = dict.fromkeys(AHEAD[:10], 1e6)
    past_only_df = seasonal.forecast(readings(F=past), seasonal.FACILITY_LOAD, SUNDAY)
    with_future_df = seasonal.forecast(
        readings(F=past | future), seasonal.FACILITY_LOAD, SUNDAY
    )

    forecasts = collect_as_dict(past_only_df, "hour_utc", "forecast_mwh")
    assert forecasts == pytest.approx(
        {at(hour): office_load(hour) for hour in AHEAD}, rel=0.05
    )
    assert_same_rows(with_future_df.drop("actual_mwh"), past_only_df.drop("actual_mwh"))
    assert (
        column(with_future_df.orderBy("hour_utc"), "actual_mwh")
        == [1e6] * 10 + [None] * 38
    )
    mean = np.mean([load for load in past.values() if load is not None])
    assert column(past_only_df, "baseline_mwh") == pytest.approx([mean] * 48)


def test_forecast_is_finite_for_degenerate_series_and_skips_short_series(readings):
    history_df = readings(
        short=dict.fromkeys(range(71), 1.0),
        mornings={hour: 3.0 for hour in PAST if hour % 24 < 6},
        broken=dict.fromkeys(range(72), math.nan) | {0: math.inf},
    )
    rows = seasonal.forecast(history_df, seasonal.FACILITY_LOAD, SUNDAY).collect()
    assert (
        sorted(row.facility_id for row in rows) == ["broken"] * 48 + ["mornings"] * 48
    )
    assert all(math.isfinite(row.forecast_mwh) for row in rows)


def test_intensity_forecast_is_non_negative(frame):
    grid_df = frame(catalog.GRID_FACT, *intensities(dict.fromkeys(PAST, -5.0)))
    forecasts_df = seasonal.forecast_intensity(grid_df, SUNDAY)
    assert set(column(forecasts_df, "forecast_co2_kg_per_mwh")) == {0.0}


def test_windows_are_planned_from_history_and_scored_on_actuals(frame):
    history = {hour: 10.0 if 11 <= hour % 24 <= 13 else 100.0 for hour in PAST}
    actuals = {hour: 1.0 if hour % 24 < 3 else 40.0 for hour in AHEAD[:24]}
    plan_df = seasonal.plan_windows(
        frame(catalog.GRID_FACT, *intensities(history | actuals)), SUNDAY
    )
    assert_same_rows(
        plan_df.drop("region", "date_utc"),
        [(at(AHEAD[11]), 40.0, 1.0, 40.0), (at(AHEAD[35]), None, None, None)],
    )


@pytest.mark.parametrize(
    ("query", "model"),
    [
        (models.forecast_grid_intensity, seasonal.GRID_INTENSITY),
        (models.forecast_facility_load, seasonal.FACILITY_LOAD),
    ],
)
def test_forecasts_beat_mean_baseline_on_holdout_days(spark, data_root, query, model):
    forecasts_df = query(spark, str(data_root / "sf0.01"))
    holdout = np.array([row[2:] for row in forecasts_df.dropna().collect()])
    forecast_mae, baseline_mae = np.abs(holdout[:, :2] - holdout[:, 2:]).mean(axis=0)
    assert forecast_mae <= 0.7 * baseline_mae
    assert_same_rows(
        seasonal.compute_holdout_error(forecasts_df, model),
        [(len(holdout), forecast_mae, baseline_mae, forecast_mae / baseline_mae)],
    )


def test_regional_mae_matches_forecast_errors(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    forecasts = models.forecast_grid_intensity(spark, data_dir).dropna().collect()
    expected = {
        region: np.mean(
            [abs(row[2] - row[4]) for row in forecasts if row.region == region]
        )
        for region in {row.region for row in forecasts}
    }
    errors_df = models.forecast_error_by_region(spark, data_dir)
    assert collect_as_dict(errors_df, "region", "forecast_mae") == pytest.approx(
        expected
    )


def test_planned_windows_achieve_most_of_the_possible_intensity_reduction(
    spark, data_root
):
    plans = (
        models.forecast_cleaner_windows(spark, str(data_root / "sf0.01"))
        .dropna()
        .collect()
    )
    realised, best, baseline = np.array([row[3:] for row in plans]).sum(axis=0)
    assert baseline - realised >= 0.7 * (baseline - best)


def test_marginal_intensity_regression(frame):
    rng = np.random.default_rng(9)
    mwh = rng.uniform(100, 200, 40)
    series = {
        "noisy": (mwh, 400 * mwh + rng.normal(0, 3000, 40)),
        "clean": (mwh, np.zeros(40)),
        "ramp": (np.arange(1.0, 41), mwh),
        "brief": (mwh[:26], mwh[:26]),
    }
    rows = (
        {
            "region": region,
            "hour_utc": at(hour),
            "generation_mwh": generation,
            "estimated_co2_kg": emissions,
            "fuel_count": 5 if hour == 20 else 6,
        }
        for region, columns in series.items()
        for hour, (generation, emissions) in enumerate(zip(*columns, strict=True))
    )
    x, y = (np.delete(np.diff(values), [19, 20]) for values in series["noisy"])
    assert_same_rows(
        marginal_intensity(frame(catalog.GRID_FACT, *rows)),
        [
            ("noisy", 37, *np.polyfit(x, y, 1), np.corrcoef(x, y)[0, 1] ** 2),
            ("clean", 37, 0.0, 0.0, None),
            ("ramp", 37, None, None, None),
        ],
    )


def test_load_profiles_use_local_time(frame, readings):
    hourly_loads = dict.fromkeys(range(24), 1.0) | {0: 25.0, 24: -9.0}
    loads_df = readings(
        ok=hourly_loads,
        zoneless=hourly_loads,
        idle=dict.fromkeys(hourly_loads, 0.0),
        partial={0: 1.0},
    )
    regions = {"ok": "R", "zoneless": "S", "idle": "R", "partial": "R"}
    profiles_df = load_shapes.build_load_profiles(
        loads_df,
        frame(
            catalog.FACILITIES,
            *({"facility_id": f, "region": r} for f, r in regions.items()),
        ),
        frame(catalog.GRID_REGIONS, ("R", "Asia/Kolkata"), ("S", "Nowhere")),
    )
    assert_same_rows(profiles_df, [("ok", 2.0, [0.5] * 5 + [12.5] + [0.5] * 18)])


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_profiles_than_clusters(spark, count):
    rows = [(f"F{index}", 1.0, [1.0] * 24) for index in range(count)]
    schema = "facility_id string, mean_hourly_mwh double, profile array<double>"
    clustered_df = load_shapes.cluster_profiles(
        create_small_dataframe(spark, rows, schema)
    )
    assert column(clustered_df, "distance") == [0.0] * count


def test_clusters_are_compact_and_independent_of_partitioning(spark, data_root):
    inputs = Inputs(spark, str(data_root / "sf0.01"))
    profiles_df = load_shapes.build_load_profiles(
        inputs.latest_load(),
        inputs.staged_facilities(),
        inputs.read(catalog.GRID_REGIONS),
    )
    profile_by_facility = collect_as_dict(profiles_df, "facility_id", "profile")
    assignments = models.load_shape_clusters(spark, inputs.folder).collect()
    points = np.array([profile_by_facility[row.facility_id] for row in assignments])
    labels = np.array([row.cluster_id for row in assignments])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]

    assert [row.distance for row in assignments] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert np.sum(assigned_distances**2) <= 0.3 * np.sum(
        (points - points.mean(axis=0)) ** 2
    )
    assert_same_rows(
        load_shapes.cluster_profiles(profiles_df.repartition(7)), assignments
    )
