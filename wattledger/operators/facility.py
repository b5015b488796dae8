"""Facility emissions: metered load multiplied by the region's carbon intensity.

The facility register and the grid fact table both grow with the data, so the joins here have no
broadcast hints. Spark broadcasts a side it finds to be small enough, and otherwise shuffles and
splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.catalog import FACILITY_FACT
from wattledger.functions.keys import row_key
from wattledger.functions.measures import null_if_incomplete, safe_divide, weighted_mean
from wattledger.functions.zones import day_length_hours, resolve_iana_zone, to_local
from wattledger.operators.grid import build_grid_fact
from wattledger.operators.joins import split_by_bloom_filter
from wattledger.operators.revisions import latest_revision
from wattledger.operators.staging import stage_facilities, stage_load

INTENSITY_COLUMN = "production_co2_kg_per_mwh"
CO2 = "estimated_production_proxy_co2_kg"

# Readings are joined to the grid on region and 8-hour bucket. This co-locates a facility's hours
# for better compression and partial aggregation, while spreading a large region over many tasks.
_TIME_BUCKET_EXPRS = ("to_date({})", "hour({}) div 8")


def with_current_region(
    readings: DataFrame, facilities: DataFrame, *more: str
) -> DataFrame:
    """Add the facility's current region to each reading, or null if the facility is unknown."""
    return readings.join(
        facilities.select("facility_id", "region", *more), "facility_id", "left"
    )


def with_emissions(readings: DataFrame, grid: DataFrame) -> DataFrame:
    """Add carbon intensity, carbon-free share and CO2 to readings that have a `region` column."""
    keys = ["region", "hour_utc"]
    rate_cols = [INTENSITY_COLUMN, "carbon_free_share"]
    rates = grid.selectExpr(
        "region AS grid_region", "hour_utc AS grid_hour", *rate_cols
    )
    same_bucket = [
        f"{expr.format('hour_utc')} = {expr.format('grid_hour')}"
        for expr in _TIME_BUCKET_EXPRS
    ]
    # Express hour equality as two inequalities so that the hour does not become a shuffle key.
    same_hour = [
        "region = grid_region",
        "hour_utc >= grid_hour",
        "hour_utc <= grid_hour",
    ]
    joined = readings.join(rates, F.expr(" AND ".join(same_bucket + same_hour)), "left")
    joined = joined.select(*keys, *readings.drop(*keys).columns, *rate_cols)
    return joined.withColumn(CO2, F.col("load_mwh") * F.col(INTENSITY_COLUMN))


def latest_with_region(revisions: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return the latest revisions with their current region, partitioned for `with_emissions`."""
    # Preserve normal join semantics: a duplicated facility row also duplicates its readings.
    row_number = F.row_number().over(
        Window.partitionBy("facility_id").orderBy("region")
    )
    region_lookup = facilities.select(
        "facility_id", "region", row_number.alias("listing")
    )
    partition_exprs = [
        *(expr.format("hour_utc") for expr in _TIME_BUCKET_EXPRS),
        "region",
    ]
    joined = with_current_region(revisions, region_lookup, "listing").repartition(
        *map(F.expr, partition_exprs)
    )
    return latest_revision(
        joined, [*FACILITY_FACT.key, "listing"], partition_exprs
    ).drop("listing")


def build_facility_hourly(
    readings: DataFrame, facilities: DataFrame, grid: DataFrame, resolve: bool = False
) -> DataFrame:
    """Build the facility fact table: one row per current meter reading, even without a grid match.

    If `resolve` is true, `readings` contains all staged revisions, which are deduplicated to the
    latest in the same shuffle as the grid join.
    """
    add_region = latest_with_region if resolve else with_current_region
    emissions = with_emissions(add_region(readings, facilities), grid)
    fact = emissions.withColumn("facility_hour_id", row_key(*FACILITY_FACT.key))
    return fact.select(*FACILITY_FACT.columns)


def restate_facility_hourly(
    fact: DataFrame,
    revisions: DataFrame,
    facilities: DataFrame,
    grid: DataFrame,
    meter_hours: DataFrame,
    grid_hours: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Incrementally update the facility fact table, returning (recomputed, unchanged) rows.

    Readings in and near `meter_hours` are rebuilt from the staged `revisions`. Other rows that may
    match `grid_hours` only have their emissions recomputed. The rest pass through without a shuffle.
    """
    # Changes tend to span consecutive hours, so time buckets avoid saturating the Bloom filter.
    bucket_keys = [
        "facility_id",
        *(F.expr(expr.format("hour_utc")) for expr in _TIME_BUCKET_EXPRS),
    ]
    candidates, _ = split_by_bloom_filter(revisions, meter_hours, bucket_keys)
    _, unchanged_load = split_by_bloom_filter(fact, meter_hours, bucket_keys)
    stale, unchanged = split_by_bloom_filter(
        unchanged_load, grid_hours, ["region", "hour_utc"]
    )
    recomputed = with_emissions(
        stale.drop(INTENSITY_COLUMN, "carbon_free_share", CO2), grid
    )
    return (
        build_facility_hourly(candidates, facilities, grid, resolve=True).unionByName(
            recomputed
        ),
        unchanged,
    )


def build_facility_fact(
    generation: DataFrame,
    load: DataFrame,
    raw_facilities: DataFrame,
    factors: DataFrame,
) -> DataFrame:
    """Build the facility fact table from the raw generation log, load log and facility register."""
    grid = build_grid_fact(generation, factors)
    return build_facility_hourly(
        stage_load(load), stage_facilities(raw_facilities), grid, resolve=True
    )


def sum_co2_if_complete() -> Column:
    """Sum a group's CO2, returning null if any hour lacks an intensity."""
    return null_if_incomplete(INTENSITY_COLUMN, F.sum(CO2))


def aggregate_facility_daily(hourly: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate load, CO2, load-weighted rates and coverage by facility and UTC day.

    Days with missing hours are still totalled; use `observed_hours` to identify them.
    """
    load = F.sum("load_mwh")
    co2 = sum_co2_if_complete()
    share = weighted_mean(F.col("carbon_free_share"), F.col("load_mwh"))
    return hourly.groupBy(
        "facility_id", "region", F.to_date("hour_utc").alias("date_utc")
    ).agg(
        F.count("*").alias("observed_hours"),
        F.count(INTENSITY_COLUMN).alias("matched_grid_hours"),
        load.alias("load_mwh"),
        co2.alias(CO2),
        safe_divide(co2, load).alias("load_weighted_co2_kg_per_mwh"),
        null_if_incomplete("carbon_free_share", share).alias(
            "load_weighted_carbon_free_share"
        ),
        *extra_aggregates,
    )


def aggregate_facility_local_daily(hourly: DataFrame, regions: DataFrame) -> DataFrame:
    """Aggregate load and CO2 by facility and local date (23 or 25 hours on DST transitions).

    Readings without an hour or a valid time zone are kept and grouped under a null date.
    """
    zones = regions.withColumn(
        "zone", resolve_iana_zone(regions.sparkSession, "time_zone")
    )
    local_date = F.to_date(to_local(F.col("hour_utc"), F.col("zone"))).alias(
        "local_date"
    )
    daily = (
        hourly.join(zones, "region", "left")
        .groupBy("facility_id", local_date, "time_zone", "zone")
        .agg(
            F.count("*").alias("observed_hours"),
            F.sum("load_mwh").alias("load_mwh"),
            sum_co2_if_complete().alias(CO2),
        )
    )
    return daily.select(
        "facility_id",
        "local_date",
        "time_zone",
        day_length_hours(F.col("local_date"), F.col("zone")).alias("day_hours"),
        "observed_hours",
        "load_mwh",
        CO2,
    )
