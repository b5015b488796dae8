"""Queries for production-based and consumption-based grid carbon intensity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattledger import catalog
from wattledger.operators import grid, tracing, transfers
from wattledger.plans.refresh import build_regional_mart
from wattledger.queries.inputs import Inputs

TRACED_REGION = "ORVANE"
TRACED_HOUR = datetime(2025, 3, 26, 18)


def join_fuel_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Join the latest generation readings to emission factors, keeping unmatched fuels."""
    readings = _get_generation_with_factors(Inputs(spark, folder))
    return readings.selectExpr(
        *catalog.LATEST_GENERATION.columns,
        "co2_kg_per_mwh",
        "is_carbon_free",
        "fuel_listed IS NOT NULL AS fuel_listed",
    )


def grid_totals_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Sum generation, CO2 and carbon-free energy across fuels by region and hour."""
    return grid.aggregate_grid_totals(
        _get_generation_with_factors(Inputs(spark, folder))
    )


def grid_intensity_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the grid fact table: hourly carbon intensity and carbon-free share per region."""
    inputs = Inputs(spark, folder)
    return inputs.warehouse().publish_table(catalog.GRID_FACT, inputs.grid())


def grid_intensity_dated_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Build the grid fact table using the emission factors effective in each hour."""
    inputs = Inputs(spark, folder)
    factor_versions = inputs.read(catalog.FACTOR_VERSIONS)
    return grid.compute_grid_intensity(
        grid.with_dated_factors(inputs.latest_generation(), factor_versions)
    )


def region_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Publish daily generation, CO2 and generation-weighted intensity per region."""
    inputs = Inputs(spark, folder)
    mart = inputs.warehouse().publish_table(
        catalog.REGION_DAILY, build_regional_mart(inputs.grid())
    )
    return mart.drop("failed_checks")


def fuel_mix_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fuel mix by region and hour of day."""
    return grid.compute_fuel_mix_by_hour_of_day(
        Inputs(spark, folder).latest_generation()
    )


def trace_grid_hour(
    spark: SparkSession,
    folder: str,
    region: str = TRACED_REGION,
    hour: datetime = TRACED_HOUR,
) -> DataFrame:
    """Return the fuel readings and emission factors used for one region-hour's intensity."""
    inputs = Inputs(spark, folder)
    generation = inputs.read(catalog.GRID_GENERATION)
    factors = inputs.read(catalog.FUEL_FACTORS)
    return grid.trace_grid_hour(generation, factors, region, hour)


def consumption_intensity_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly consumption-based intensity per region, tracing imports to their source."""
    inputs = Inputs(spark, folder)
    flows = transfers.get_current_flows(inputs.read(catalog.GRID_TRANSFERS))
    return tracing.compute_consumption_intensity(inputs.grid(), flows)


def grid_interconnections(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each accepted region to its interconnection (connected component)."""
    inputs = Inputs(spark, folder)
    flows = transfers.get_current_flows(inputs.read(catalog.GRID_TRANSFERS))
    return transfers.find_interconnections(flows, inputs.read(catalog.GRID_REGIONS))


def _get_generation_with_factors(inputs: Inputs) -> DataFrame:
    return grid.with_factors(
        inputs.latest_generation(), inputs.read(catalog.FUEL_FACTORS)
    )
