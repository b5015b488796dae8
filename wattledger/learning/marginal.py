"""Marginal emission rates: the change in a region's CO2 per unit change in generation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.measures import safe_divide
from wattledger.quality.rules import FUELS_PER_HOUR


def marginal_intensity(
    grid: DataFrame, min_pairs: int = 24, num_fuels: int = FUELS_PER_HOUR
) -> DataFrame:
    """Fit a least-squares regression of hourly CO2 deltas on generation deltas for each region.

    Only hours with non-null CO2, all fuels present and positive generation are paired. Slope and
    intercept are null if the generation delta is constant; `r_squared` is null if either delta is.
    """
    valid_hours = grid.dropna(subset=["region", "hour_utc"]).filter(
        f"estimated_co2_kg IS NOT NULL AND fuel_count = {num_fuels:d} AND generation_mwh > 0"
    )
    # Each hour is added to the pair that it ends and subtracted from the pair that it starts.
    deltas = (
        valid_hours.selectExpr(
            "*", "stack(2, hour_utc, 1, hour_utc + INTERVAL 1 HOUR, -1) (pair, sign)"
        )
        .groupBy("region", "pair")
        .agg(
            F.count("*").alias("hours"),
            F.expr("sum(sign * generation_mwh) AS x"),
            F.expr("sum(sign * estimated_co2_kg) AS y"),
        )
        .filter("hours = 2")
    )
    # Compare min and max, since floating-point error can give constant values a nonzero variance.
    x_varies, y_varies = (F.min(name) != F.max(name) for name in ("x", "y"))
    r_squared = safe_divide(
        F.pow(F.covar_pop("x", "y"), 2), F.var_pop("x") * F.var_pop("y")
    )
    regressions = deltas.groupBy("region").agg(
        F.count("*").alias("pairs"),
        F.when(x_varies, F.regr_slope("y", "x")).alias("marginal_co2_kg_per_mwh"),
        F.when(x_varies, F.regr_intercept("y", "x")).alias("intercept_kg"),
        F.when(x_varies & y_varies, r_squared).alias("r_squared"),
    )
    return regressions.filter(F.col("pairs") >= min_pairs)
