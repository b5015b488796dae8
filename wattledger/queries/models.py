"""Queries for forecasts and fitted models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattledger import catalog
from wattledger.learning import load_shapes, seasonal
from wattledger.learning.marginal import marginal_intensity
from wattledger.plans.forecasts import record_forecast_error
from wattledger.queries.inputs import Inputs

FIRST_FORECAST_DAY = date(2025, 4, 5)


def forecast_grid_intensity(
    spark: SparkSession, folder: str, start_date: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Forecast two days of hourly intensity per region from prior data and record the error."""
    inputs = Inputs(spark, folder)
    forecasts = seasonal.forecast_intensity(inputs.grid(), start_date)
    return record_forecast_error(
        inputs.warehouse(), forecasts, seasonal.GRID_INTENSITY, start_date
    )


def forecast_error_by_region(
    spark: SparkSession, folder: str, start_date: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Compute the intensity forecast's holdout error per region to assess its reliability."""
    forecasts = seasonal.forecast_intensity(Inputs(spark, folder).grid(), start_date)
    return seasonal.compute_holdout_error(forecasts, seasonal.GRID_INTENSITY, "region")


def forecast_facility_load(
    spark: SparkSession, folder: str, start_date: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Forecast two days of hourly load per facility from prior data and record the error."""
    inputs = Inputs(spark, folder)
    model = seasonal.FACILITY_LOAD
    forecasts = seasonal.forecast(inputs.latest_load(), model, start_date)
    return record_forecast_error(inputs.warehouse(), forecasts, model, start_date)


def forecast_cleaner_windows(
    spark: SparkSession, folder: str, start_date: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Plan two days of job windows from the forecast and compare with the actual best windows."""
    return seasonal.plan_windows(Inputs(spark, folder).grid(), start_date)


def marginal_intensity_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each region's marginal intensity (CO2 per additional MWh) to hour-over-hour changes."""
    return marginal_intensity(Inputs(spark, folder).grid())


def load_shape_clusters(
    spark: SparkSession, folder: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster facilities by their daily load profile in local time."""
    inputs = Inputs(spark, folder)
    profiles = load_shapes.build_load_profiles(
        inputs.latest_load(),
        inputs.staged_facilities(),
        inputs.read(catalog.GRID_REGIONS),
    )
    return load_shapes.cluster_profiles(profiles, num_clusters)
