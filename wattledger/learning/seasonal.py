"""Forecast many hourly time series at once using daily and weekly seasonality.

For each series and hour of day, the model takes a weighted average of two historical medians:

* the median for the same day type (weekday or weekend), weighted by the number of such days;
* the median over all days, scaled by the day-type effect pooled across all series, and
  weighted by `prior_days`.

Medians make the model robust to spikes and negative readings. Fitting is a single aggregation with
one value per day in each group, so all series are fitted in parallel, each across multiple tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.clock import at_hour, timestamp
from wattledger.functions.measures import is_finite, safe_divide
from wattledger.operators.facility import INTENSITY_COLUMN
from wattledger.operators.windows import (
    select_best_windows,
    cleaner_windows,
    get_complete_windows,
)
from wattledger.runtime.scratch import materialize


@dataclass(frozen=True)
class SeasonalModel:
    """Forecast settings: the `series` key, the target `value` and the output suffix `unit`."""

    series: str
    value: str
    unit: str
    prior_days: float
    min_hours: int = 72


# Grid intensity varies more with weather than with the day of week, so use a strong prior.
GRID_INTENSITY = SeasonalModel(
    "region", INTENSITY_COLUMN, "co2_kg_per_mwh", prior_days=12.0
)
# Each facility has its own stable weekly pattern, so even one past weekend outweighs the prior.
FACILITY_LOAD = SeasonalModel("facility_id", "load_mwh", "mwh", prior_days=0.1)


def fit(df: DataFrame, model: SeasonalModel, cutoff: date) -> DataFrame:
    """Fit the model on the hours before `cutoff`.

    Returns one row per series, `hour_of_day` and `is_weekend`, with the `forecast` and the
    series mean as `baseline`. Series with fewer than `min_hours` values are dropped.
    """
    medians = materialize(_hourly_medians(df, model, cutoff))
    by_day_type = medians.selectExpr(
        "series",
        "hour_of_day",
        "usual",
        "stack(2, true, weekend, weekend_days, false, weekday, weekday_days)"
        " AS (is_weekend, own, own_days)",
    )
    # At most two rows, so safe to broadcast. Rounding removes noise from summation order.
    effects = by_day_type.groupBy("is_weekend").agg(
        F.expr(
            "round(try_divide(sum(own * own_days), sum(usual * own_days)), 6) AS effect"
        )
    )
    prior = F.col("usual") * F.coalesce("effect", F.lit(1.0))
    blend = (F.zeroifnull("own") * F.col("own_days") + prior * model.prior_days) / (
        F.col("own_days") + model.prior_days
    )
    blended = by_day_type.join(F.broadcast(effects), "is_weekend").withColumn(
        "blend", blend
    )

    spine = (
        medians.groupBy("series")
        .agg(
            F.sum("hours").alias("hours"),
            F.expr("sum(total) / sum(hours) AS baseline"),
            F.median("usual").alias("level"),
        )
        .filter(F.col("hours") >= model.min_hours)
        .withColumn("hour_of_day", F.expr("explode(sequence(0, 23))"))
        .withColumn("is_weekend", F.expr("explode(array(true, false))"))
    )
    join_keys = ["series", "hour_of_day", "is_weekend"]
    return spine.join(blended, join_keys, "left").selectExpr(
        *join_keys, "coalesce(blend, level, 0d) AS forecast", "baseline"
    )


def predict(fitted: DataFrame, start_date: date, days: int = 2) -> DataFrame:
    """Return the hourly `forecast` and `baseline` per series for `days` days from `start_date`."""
    expanded = fitted.withColumn(
        "offset", F.explode(F.lit(list(range(days))))
    ).withColumn(
        "hour_utc",
        at_hour(F.date_add(F.lit(start_date), "offset"), F.col("hour_of_day")),
    )
    predictions = expanded.filter(F.col("is_weekend") == _is_weekend())
    return predictions.select("series", "hour_utc", "forecast", "baseline")


def forecast(
    df: DataFrame, model: SeasonalModel, start_date: date, days: int = 2
) -> DataFrame:
    """Forecast `days` days from `start_date`, training only on the hours before it.

    Each row also includes the baseline and, if available in `df`, the actual value.
    """
    actuals = df.filter(F.col("hour_utc") >= _midnight(start_date)).selectExpr(
        f"{model.series} AS series", "hour_utc", f"{model.value} AS actual"
    )
    predictions = predict(fit(df, model, start_date), start_date, days)
    return predictions.join(actuals, ["series", "hour_utc"], "left").selectExpr(
        f"series AS {model.series}",
        "hour_utc",
        *(
            f"{name} AS {name}_{model.unit}"
            for name in ("forecast", "baseline", "actual")
        ),
    )


def forecast_intensity(grid: DataFrame, start_date: date, days: int = 2) -> DataFrame:
    """Forecast carbon intensity from the grid fact table, clipping negative forecasts to zero."""
    column = f"forecast_{GRID_INTENSITY.unit}"
    forecasts = forecast(grid, GRID_INTENSITY, start_date, days)
    return forecasts.withColumn(column, F.greatest(column, F.lit(0.0)))


def compute_holdout_error(
    forecasts: DataFrame, model: SeasonalModel, *group_by: str
) -> DataFrame:
    """Compute the mean absolute error of the forecast and baseline, overall or per group."""
    actual = F.col(f"actual_{model.unit}")
    errors = (
        forecasts.filter(is_finite(actual))
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("scored_hours"),
            F.avg(F.abs(F.col(f"forecast_{model.unit}") - actual)).alias(
                "forecast_mae"
            ),
            F.avg(F.abs(F.col(f"baseline_{model.unit}") - actual)).alias(
                "baseline_mae"
            ),
        )
    )
    return errors.withColumn("error_ratio", safe_divide("forecast_mae", "baseline_mae"))


def plan_windows(grid: DataFrame, start_date: date, days: int = 2) -> DataFrame:
    """Select each day's window from forecast intensities and backtest it against actuals.

    Returns the actual mean intensity of the planned, best and baseline windows.
    """
    forecasts = predict(
        fit(grid, GRID_INTENSITY, start_date), start_date, days
    ).selectExpr("series AS region", "hour_utc", f"forecast AS {INTENSITY_COLUMN}")
    day_keys = ["region", "date_utc"]
    planned = cleaner_windows(forecasts).selectExpr(
        *day_keys, "best_start_hour_utc AS start_hour_utc"
    )
    actual = get_complete_windows(
        grid.filter(F.col("hour_utc") >= _midnight(start_date))
    )
    return (
        planned.join(actual, [*day_keys, "start_hour_utc"], "left")
        .join(select_best_windows(actual), day_keys, "left")
        .selectExpr(
            *day_keys,
            "start_hour_utc AS planned_start_hour_utc",
            "mean_co2_kg_per_mwh AS realised_co2_kg_per_mwh",
            "best_co2_kg_per_mwh",
            "baseline_co2_kg_per_mwh",
        )
    )


def _hourly_medians(df: DataFrame, model: SeasonalModel, cutoff: date) -> DataFrame:
    value = F.col(model.value)
    train_df = df.filter(
        F.isnotnull(model.series)
        & value.isNotNull()
        & (F.col("hour_utc") < _midnight(cutoff))
    )
    finite = F.when(is_finite(value), value)
    weekend = F.when(_is_weekend(), finite)
    weekday = F.when(~_is_weekend(), finite)
    group_keys = {"series": F.col(model.series), "hour_of_day": F.hour("hour_utc")}
    # Shuffle first: a group has one value per day, and a partial median would retain them all.
    repartitioned = train_df.withColumns(group_keys).repartition(*group_keys)
    return repartitioned.groupBy(*group_keys).agg(
        F.count("*").alias("hours"),
        F.sum(value).alias("total"),
        F.median(finite).alias("usual"),
        F.median(weekend).alias("weekend"),
        F.count(weekend).alias("weekend_days"),
        F.median(weekday).alias("weekday"),
        F.count(weekday).alias("weekday_days"),
    )


def _is_weekend() -> Column:
    return F.weekday(F.to_date("hour_utc")) >= 5


def _midnight(day: date) -> Column:
    return timestamp(datetime.combine(day, time.min))
