"""Generation, CO2 and carbon intensity by grid region."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.catalog import FUEL_FACTORS, GRID_FACT
from wattledger.functions.clock import timestamp
from wattledger.functions.keys import row_key
from wattledger.functions.measures import sum_if, null_if_incomplete, safe_divide
from wattledger.functions.text import normalize_region
from wattledger.operators.keyed import get_first_per_key, join_on_key
from wattledger.operators.revisions import latest_generation
from wattledger.operators.staging import stage_generation

_VALIDITY_CONDITION = (
    "valid_from <= hour_utc AND (valid_to IS NULL OR hour_utc < valid_to)"
)


def with_factors(readings: DataFrame, factors: DataFrame) -> DataFrame:
    """Join each generation reading to its fuel's emission factor.

    `fuel_listed` is null for fuels missing from `factors`, which distinguishes them from listed
    fuels with a null factor.
    """
    factor_lookup = factors.selectExpr(*FUEL_FACTORS.columns, "true AS fuel_listed")
    return readings.join(factor_lookup, "fuel_type", "left")


def with_dated_factors(readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Like `with_factors`, but use the factor version in effect at each reading's hour."""
    join_condition = F.expr(f"fuel_type = factor_fuel AND {_VALIDITY_CONDITION}")
    joined = readings.join(_build_factor_periods(versions), join_condition, "left")
    return joined.drop("factor_fuel", "valid_from", "valid_to")


def expand_factors_by_date(versions: DataFrame, first: date, last: date) -> DataFrame:
    """Return the factor periods overlapping each `date_utc` in a range, or nulls if none do."""
    dates = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date_utc")
    overlaps = "date(valid_from) <= date_utc AND (valid_to IS NULL OR date_utc <= date(valid_to))"
    periods = _build_factor_periods(versions).select("*", dates).filter(overlaps)
    expanded = (
        versions.sparkSession.sql("SELECT 1")
        .select(dates)
        .join(periods, "date_utc", "left")
    )
    return expanded.withColumnRenamed("factor_fuel", "fuel_type").drop("fuel_listed")


def with_factors_by_date(
    readings: DataFrame, factors: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Like `with_factors`, but apply per-date overrides from `expand_factors_by_date`."""
    all_factors = overrides.unionByName(factors, True).selectExpr(
        "*", "true AS fuel_listed"
    )
    all_factors = all_factors.withColumnsRenamed(
        {"fuel_type": "factor_fuel", "date_utc": "factor_date"}
    )
    join_condition = F.expr(
        "fuel_type = factor_fuel AND date_utc <=> factor_date"
        f" AND (date_utc IS NULL OR {_VALIDITY_CONDITION})"
    )
    override_dates = overrides.select("date_utc").distinct()
    flagged = readings.join(override_dates, F.expr("date(hour_utc) = date_utc"), "left")
    joined = flagged.join(all_factors, join_condition, "left")
    return joined.drop(
        "date_utc", "factor_date", "factor_fuel", "valid_from", "valid_to"
    )


def _build_factor_periods(versions: DataFrame) -> DataFrame:
    latest_versions = get_first_per_key(
        versions, ["fuel_type", "valid_from"], ["version_no DESC"]
    )
    next_start = F.lead("valid_from").over(
        Window.partitionBy("fuel_type").orderBy("valid_from")
    )
    periods = latest_versions.withColumns(
        {"valid_to": next_start, "fuel_listed": F.lit(True)}
    )
    return periods.drop("version_no").withColumnRenamed("fuel_type", "factor_fuel")


def aggregate_grid_totals(readings: DataFrame) -> DataFrame:
    """Aggregate current readings, already joined to emission factors, by region and hour.

    An unlisted fuel makes the hour's CO2 and carbon-free energy null, but still counts towards
    its MWh.
    """
    # The row-number window also fixes the summation order, so identical hours produce bit-identical
    # totals regardless of input order or partitioning.
    fuel_window = Window.partitionBy("day", "region", "hour_utc").orderBy("fuel_type")
    # Including the day in the keys avoids another shuffle for readings from `latest_by_day`.
    with_day = readings.withColumn("day", F.to_date("hour_utc"))
    numbered = with_day.withColumn("fuel_no", F.row_number().over(fuel_window))
    mwh = F.col("generation_mwh")
    co2 = F.sum(mwh * F.col("co2_kg_per_mwh"))
    carbon_free = sum_if(F.col("is_carbon_free"), mwh)
    totals = numbered.groupBy("day", "region", "hour_utc").agg(
        F.sum(mwh).alias("generation_mwh"),
        null_if_incomplete("fuel_listed", co2).alias("estimated_co2_kg"),
        null_if_incomplete("fuel_listed", carbon_free).alias(
            "carbon_free_generation_mwh"
        ),
        F.max("fuel_no").cast("long").alias("fuel_count"),
        F.max("ingested_at").alias("ingested_at"),
    )
    return totals.drop("day")


def compute_grid_intensity(readings: DataFrame) -> DataFrame:
    """Compute the grid fact table from current readings already joined to emission factors."""
    return with_rates(aggregate_grid_totals(readings))


def with_rates(totals: DataFrame) -> DataFrame:
    """Add the grid fact's row key, intensity and carbon-free share to `aggregate_grid_totals` rows."""
    derived_columns = {
        "grid_hour_id": row_key(*GRID_FACT.key),
        "production_co2_kg_per_mwh": safe_divide("estimated_co2_kg", "generation_mwh"),
        "carbon_free_share": safe_divide(
            "carbon_free_generation_mwh", "generation_mwh"
        ),
    }
    return totals.withColumns(derived_columns).select(*GRID_FACT.columns)


def build_grid_fact(generation: DataFrame, factors: DataFrame) -> DataFrame:
    """Build the grid fact table from a raw generation log, using one emission factor per fuel."""
    return compute_grid_intensity(
        with_factors(latest_generation(generation, by_day=True), factors)
    )


def region_daily(grid: DataFrame, complete_only: bool = False) -> DataFrame:
    """Aggregate generation, CO2 and generation-weighted intensity by region and UTC day.

    Hours with null CO2 still contribute their MWh, which understates the intensity. Set
    `complete_only` to return null CO2 and intensity for those days instead.
    """
    co2 = F.sum("estimated_co2_kg")
    if complete_only:
        co2 = null_if_incomplete("estimated_co2_kg", co2)
    mwh = F.sum("generation_mwh")
    return grid.groupBy("region", F.to_date("hour_utc").alias("date_utc")).agg(
        F.count("*").alias("observed_hours"),
        mwh.alias("generation_mwh"),
        co2.alias("estimated_co2_kg"),
        safe_divide(co2, mwh).alias("generation_weighted_co2_kg_per_mwh"),
    )


def compute_fuel_mix_by_hour_of_day(readings: DataFrame) -> DataFrame:
    """Compute each fuel's energy and share by region and UTC hour of day from current readings."""
    fuel_mix = (
        readings.dropna(subset=["region", "hour_utc"])
        .groupBy("region", F.hour("hour_utc").alias("hour_of_day"), "fuel_type")
        .agg(
            F.count("generation_mwh").alias("readings"),
            F.sum("generation_mwh").alias("generation_mwh"),
        )
    )
    total_mwh = F.sum("generation_mwh").over(
        Window.partitionBy("region", "hour_of_day")
    )
    return fuel_mix.withColumn("share", safe_divide("generation_mwh", total_mwh))


def trace_grid_hour(
    generation: DataFrame, factors: DataFrame, region: str, hour: datetime
) -> DataFrame:
    """Break down a region-hour's intensity into one row per fuel, using the raw generation log."""
    revisions = generation.filter(
        (F.col("hour_utc") == timestamp(hour)) & (normalize_region("region") == region)
    )
    counts = (
        stage_generation(revisions)
        .groupBy("fuel_type")
        .agg(F.count("*").alias("revisions"))
    )
    fuel_readings = with_factors(latest_generation(revisions), factors)
    hourly_rates = compute_grid_intensity(fuel_readings).selectExpr(
        "region",
        "production_co2_kg_per_mwh AS hour_co2_kg_per_mwh",
        "100 * carbon_free_share AS hour_carbon_free_percent",
    )
    return (
        join_on_key(fuel_readings, counts, ["fuel_type"], "inner")
        .join(hourly_rates, "region")
        .selectExpr(
            "fuel_type",
            "reading_id",
            "generation_mwh",
            "revisions",
            "co2_kg_per_mwh",
            "generation_mwh * co2_kg_per_mwh AS fuel_co2_kg",
            "hour_co2_kg_per_mwh",
            "hour_carbon_free_percent",
        )
    )
