"""Approximate aggregations over the logs and fact tables.

Each runs in a single pass with a fixed-size sketch per group. Only the sketches are shuffled, so
a heavily skewed group costs no more than any other in the final aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.clock import hours, seconds_between
from wattledger.operators.facility import CO2

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# HyperLogLog with 2^14 registers estimates distinct counts with a standard error of 0.8 percent.
_HLL_PRECISION = 14


def estimate_arrival_lag(staged: DataFrame) -> DataFrame:
    """Estimate ingestion lag per region, in minutes from the end of each revision's hour."""
    lag_minutes = (
        seconds_between(F.col("hour_utc") + hours(1), F.col("ingested_at")) / 60
    )
    lags = staged.dropna(subset=["hour_utc", "ingested_at"]).select(
        "region", lag_minutes.alias("lag")
    )
    return lags.groupBy("region").agg(
        F.count("*").alias("readings"),
        F.max("lag").alias("max_minutes"),
        *_approx_percentiles("lag", (50, 95, 99), "minutes"),
    )


def estimate_emission_quantiles(facility_hourly: DataFrame) -> DataFrame:
    """Estimate hourly facility CO2 percentiles per region, to benchmark individual facilities."""
    return (
        facility_hourly.filter(F.isnotnull(CO2))
        .groupBy("region")
        .agg(
            F.count("*").alias("facility_hours"),
            *_approx_percentiles(CO2, (10, 50, 90), "kg"),
        )
    )


def estimate_daily_coverage(load: DataFrame) -> DataFrame:
    """Estimate distinct facility and facility-hour counts per UTC day in the raw meter log."""
    return (
        load.dropna(subset=["facility_id", "hour_utc"])
        .groupBy(F.to_date("hour_utc").alias("date_utc"))
        .agg(
            F.count("*").alias("readings"),
            _estimate_distinct_count("facility_id").alias("approx_facilities"),
            _estimate_distinct_count("facility_id", "hour_utc").alias(
                "approx_facility_hours"
            ),
        )
    )


def find_heavy_hitter_meters(load: DataFrame, share: float = 0.02) -> DataFrame:
    """Find the meters that account for a large share of the revisions ingested each day.

    Includes every meter with at least `share` of the day's rows, and none with less than half
    of that. The error in each count is below `share / 4` of the day's rows.
    """
    if not 1e-4 <= share <= 1:
        raise ValueError("share must lie between 0.0001 and 1")
    num_candidates = int(2 / share) + 1
    top_meters = F.expr(
        f"approx_top_k(facility_id, {num_candidates}, {20 * num_candidates})"
    )
    daily_counts = (
        load.dropna(subset=["facility_id", "ingested_at"])
        .groupBy(F.to_date("ingested_at").alias("arrival_date"))
        .agg(F.count("*").alias("day_readings"), top_meters.alias("frequent"))
    )
    return (
        daily_counts.select(
            "*", F.inline("frequent").alias("facility_id", "approx_readings")
        )
        .filter(F.col("approx_readings") >= F.col("day_readings") * (0.75 * share))
        .select("arrival_date", "facility_id", "day_readings", "approx_readings")
    )


def _approx_percentiles(
    column: str, percentiles: Sequence[int], unit: str
) -> list[Column]:
    values = F.percentile_approx(
        column, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return [values[index].alias(f"p{p}_{unit}") for index, p in enumerate(percentiles)]


def _estimate_distinct_count(*columns: str) -> Column:
    sketch = F.hll_sketch_agg(F.xxhash64(*columns), _HLL_PRECISION)
    # Union the sketch with itself: unlike an unmerged one, its estimate ignores input order.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
