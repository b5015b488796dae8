"""Emissions attribution: aggregate and rank facility emissions by owner and region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.clock import truncate_to_month
from wattledger.functions.measures import safe_divide
from wattledger.operators.facility import (
    CO2,
    INTENSITY_COLUMN,
    sum_co2_if_complete,
    with_emissions,
)
from wattledger.operators.keyed import get_top_n_per_key


def attribute_emissions_as_of(
    readings: DataFrame, history: DataFrame, grid: DataFrame
) -> DataFrame:
    """Attribute each current meter reading to the facility's owner and region as of that hour.

    The point-in-time join uses the version valid at the start of the hour. Versions never
    overlap, so readings are not duplicated. Readings with no matching version are kept with nulls.
    """
    versions = history.selectExpr(
        "facility_id AS version_facility_id",
        "owner_name",
        "region",
        "valid_from",
        "valid_to",
    )
    join_condition = F.expr(
        "facility_id = version_facility_id AND valid_from <= hour_utc"
        " AND (valid_to IS NULL OR hour_utc < valid_to)"
    )
    return with_emissions(readings.join(versions, join_condition, "left"), grid).select(
        "facility_id",
        "hour_utc",
        "owner_name",
        "region",
        "load_mwh",
        INTENSITY_COLUMN,
        CO2,
    )


def aggregate_owner_monthly(attributed: DataFrame) -> DataFrame:
    """Aggregate the output of `attribute_emissions_as_of` by owner and UTC month.

    `matched_co2_kg` sums the known CO2; `complete_co2_kg` is null if any hour lacks an intensity.
    """
    return attributed.groupBy(
        "owner_name", truncate_to_month("hour_utc").alias("month_utc")
    ).agg(
        F.count_distinct("facility_id").alias("facility_count"),
        F.count("*").alias("observed_hours"),
        F.count(INTENSITY_COLUMN).alias("matched_grid_hours"),
        F.sum("load_mwh").alias("load_mwh"),
        F.sum(CO2).alias("matched_co2_kg"),
        sum_co2_if_complete().alias("complete_co2_kg"),
    )


def build_emissions_rollup(hourly: DataFrame, facilities: DataFrame) -> DataFrame:
    """Roll up the facility fact table to four levels: 'owner', 'region', 'month' and 'total'.

    `level` distinguishes rollup nulls from nulls in the data. Hourly rows are aggregated once at
    the finest grain, and the coarser levels are derived from those sums.
    """
    owner_totals = (
        hourly.join(
            facilities.select("facility_id", "owner_name"), "facility_id", "left"
        )
        .groupBy(
            truncate_to_month("hour_utc").alias("month_utc"), "region", "owner_name"
        )
        .agg(
            F.count("*").alias("observed_hours"),
            F.sum("load_mwh").alias("load_mwh"),
            F.sum(F.when(F.isnotnull(INTENSITY_COLUMN), F.col("load_mwh"))).alias(
                "matched_load_mwh"
            ),
            F.sum(CO2).alias("matched_co2_kg"),
        )
    )
    sums = [F.zeroifnull(F.sum("observed_hours")).alias("observed_hours")] + [
        F.sum(name).alias(name)
        for name in ("load_mwh", "matched_load_mwh", "matched_co2_kg")
    ]
    keys = ["month_utc", "region", "owner_name"]
    level = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'owner' WHEN 1 THEN 'region' ELSE 'month' END"
    )
    subtotals = owner_totals.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level.alias("level"), *sums
    )
    # An empty grouping set returns no row for empty input; a global aggregate always returns one.
    grand_total = owner_totals.agg(F.lit("total").alias("level"), *sums)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "level",
        *owner_totals.columns,
        safe_divide("matched_co2_kg", "matched_load_mwh").alias(
            "matched_co2_kg_per_mwh"
        ),
    )


def get_top_emitters(daily: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` facilities by CO2 per region and day, with their regional share.

    Null totals are excluded. Shares are relative to all ranked facilities, not just those returned.
    """
    keys = ["region", "date_utc"]
    emitters = daily.selectExpr(*keys, "facility_id", f"{CO2} AS co2_kg").filter(
        "co2_kg IS NOT NULL"
    )
    region_totals = emitters.groupBy(*keys).agg(F.sum("co2_kg").alias("region_co2_kg"))
    top_n = get_top_n_per_key(
        emitters, keys, ["co2_kg DESC", "facility_id"], count, "co2_rank"
    )
    return top_n.join(region_totals, keys).select(
        *keys,
        "co2_rank",
        "facility_id",
        "co2_kg",
        safe_divide("co2_kg", "region_co2_kg").alias("share_of_region"),
    )
