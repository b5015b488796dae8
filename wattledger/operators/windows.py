"""Selection of each day's lowest-carbon time window for running a flexible job.

The comparison is retrospective and uses average intensities. It illustrates a difference
between two estimates and does not measure avoided emissions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.clock import at_hour

JOB_HOURS = 3
JOB_POWER_MW = 1.0
BASELINE_START_HOUR = 18

_REGION_DAY_KEY = ["region", "date_utc"]


def build_window_candidates(
    grid: DataFrame, durations: Sequence[int] = (JOB_HOURS,)
) -> DataFrame:
    """For each duration n, summarize the n-row window starting at each grid hour in its UTC day.

    All durations are computed in a single pass over each region-day.
    """
    if not durations or min(durations) < 1:
        raise ValueError("a window lasts at least one hour")
    offsets = range(max(durations))

    def build_lead_array_expr(column: str) -> str:
        over_clause = "OVER (PARTITION BY region, date_utc ORDER BY hour_utc)"
        leads = (f"lead({column}, {offset}) {over_clause}" for offset in offsets)
        return f"array({', '.join(leads)})"

    def build_sum_expr(template: str) -> str:
        return " + ".join(template.format(offset) for offset in offsets)

    # Sum in sorted order so windows with the same intensities get identical floating-point totals.
    # The sums are unrolled because Spark has no codegen for higher-order functions.
    total_expr = build_sum_expr("zeroifnull(get(intensities, {}))")
    matched_hours_expr = build_sum_expr("int(get(intensities, {}) IS NOT NULL)")
    with_date = grid.filter("hour_utc IS NOT NULL").withColumn(
        "date_utc", F.to_date("hour_utc")
    )
    return (
        with_date.selectExpr(
            *_REGION_DAY_KEY,
            "hour_utc AS start_hour_utc",
            f"{build_lead_array_expr('hour_utc')} AS hours",
            f"{build_lead_array_expr('production_co2_kg_per_mwh')} AS intensities",
        )
        .withColumn("window_hours", F.explode(F.lit(sorted(set(durations)))))
        .withColumns(
            {
                "hours": F.expr("slice(hours, 1, window_hours)"),
                "intensities": F.expr(
                    "sort_array(slice(intensities, 1, window_hours))"
                ),
            }
        )
        .selectExpr(
            *_REGION_DAY_KEY,
            "window_hours",
            "start_hour_utc",
            "array_max(hours) AS last_hour_utc",
            f"{build_sum_expr('int(get(hours, {}) IS NOT NULL)')} AS observed_hours",
            f"{matched_hours_expr} AS matched_hours",
            f"try_divide({total_expr}, {matched_hours_expr}) AS mean_co2_kg_per_mwh",
        )
    )


def get_complete_windows(
    grid: DataFrame, durations: Sequence[int] = (JOB_HOURS,)
) -> DataFrame:
    """Return the candidate windows with no gaps or null intensities that do not cross midnight."""
    complete = build_window_candidates(grid, durations).filter(
        "matched_hours = window_hours"
        " AND last_hour_utc = start_hour_utc + make_dt_interval(0, window_hours - 1)"
    )
    return complete.drop("last_hour_utc", "observed_hours", "matched_hours")


def starts_at(hour: int) -> Column:
    """Return a predicate matching windows that start exactly at `hour` of their UTC day."""
    return F.col("start_hour_utc") == at_hour(F.col("date_utc"), hour)


def select_best_windows(
    windows: DataFrame,
    usual_start: int = BASELINE_START_HOUR,
    power_mw: float = JOB_POWER_MW,
) -> DataFrame:
    """Compare the best of `get_complete_windows` with the baseline, per region, day and duration.

    The best window has the lowest mean intensity, with ties broken by earliest start. If no
    complete window starts at `usual_start`, the baseline and the difference are null.
    """
    mean_intensity = F.col("mean_co2_kg_per_mwh")
    daily_best = windows.groupBy(*_REGION_DAY_KEY, "window_hours").agg(
        F.min(F.struct(mean_intensity, "start_hour_utc"))["start_hour_utc"].alias(
            "best_start_hour_utc"
        ),
        F.min(mean_intensity).alias("best_co2_kg_per_mwh"),
        F.max(F.when(starts_at(usual_start), mean_intensity)).alias(
            "baseline_co2_kg_per_mwh"
        ),
    )
    energy_mwh = F.col("window_hours") * float(power_mw)
    return daily_best.withColumns(
        {
            "job_energy_mwh": energy_mwh,
            "illustrative_co2_difference_kg": _intensity_reduction() * energy_mwh,
        }
    )


def cleaner_windows(
    grid: DataFrame,
    hours: int = JOB_HOURS,
    usual_start: int = BASELINE_START_HOUR,
    power_mw: float = JOB_POWER_MW,
) -> DataFrame:
    """Build the window mart: a job's best window in each region-day that has a complete one."""
    return select_best_windows(
        get_complete_windows(grid, [hours]), usual_start, power_mw
    ).drop("window_hours")


def compute_load_shift_potential(
    load_with_region: DataFrame,
    windows: DataFrame,
    hours: int = JOB_HOURS,
    usual_start: int = BASELINE_START_HOUR,
) -> DataFrame:
    """Estimate each facility's CO2 difference from shifting evening load to the day's best window.

    `load_with_region` holds current meter readings with their region, and `windows` is the mart
    for the same `hours` and `usual_start`. A day is included only if the mart has a baseline for
    it and every evening hour has a non-negative load.
    """
    day = F.to_date("hour_utc")
    evening_hours = [at_hour(day, usual_start + offset) for offset in range(hours)]
    evening_load = (
        load_with_region.filter(F.col("hour_utc").isin(evening_hours))
        .filter("load_mwh >= 0")
        .groupBy("facility_id", "region", day.alias("date_utc"))
        .agg(
            F.count("*").alias("evening_hours"), F.sum("load_mwh").alias("evening_mwh")
        )
        .filter(F.col("evening_hours") == hours)
    )
    comparable_days = evening_load.join(
        windows.filter("baseline_co2_kg_per_mwh IS NOT NULL"), _REGION_DAY_KEY
    )
    return comparable_days.groupBy("facility_id", "region").agg(
        F.count("*").alias("compared_days"),
        F.sum("evening_mwh").alias("evening_mwh"),
        F.sum(F.col("evening_mwh") * _intensity_reduction()).alias(
            "illustrative_co2_difference_kg"
        ),
    )


def _intensity_reduction() -> Column:
    return F.expr("baseline_co2_kg_per_mwh - best_co2_kg_per_mwh")
