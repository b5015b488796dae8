"""Flag individual readings as invalid or anomalous, without modifying their values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.quality.checks import find_unmatched_keys
from wattledger.runtime.scratch import materialize

# Prevents floating-point error from flagging a reading that is exactly at the threshold.
_SPIKE_TOLERANCE_MWH = 1e-9


def with_fault_reasons(
    staged_df: DataFrame, amount_column: str, key: str, parent_df: DataFrame
) -> DataFrame:
    """Add `reasons`: comma-separated fault codes, or an empty string for a valid reading.

    The codes are 'null_value' (in any column), 'negative' (in `amount_column`) and 'unknown_key'
    (no match in `parent_df`). Unmatched keys are computed first, so only they are joined to the log.
    """
    fault_conditions = {
        "null_value": F.expr(
            " OR ".join(f"`{name}` IS NULL" for name in staged_df.columns)
        ),
        "negative": F.col(amount_column) < 0,
        "unknown_key": F.col("is_unknown"),
    }
    reasons = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in fault_conditions.items())
    )
    unmatched_keys = materialize(
        find_unmatched_keys(staged_df, key, parent_df)
    ).selectExpr(key, "true AS is_unknown")
    return staged_df.join(unmatched_keys, key, "left").select(
        *staged_df.columns, reasons.alias("reasons")
    )


def detect_meter_spikes(
    readings: DataFrame, multiplier: float = 5.0, min_readings: int = 7
) -> DataFrame:
    """Return current readings above `multiplier` times the facility's median for that UTC hour of day.

    Only groups with at least `min_readings` readings and a positive median are evaluated. Each
    group has about one current reading per day, so the exact median is computed by sorting.
    """
    non_null_readings = readings.filter(
        "facility_id IS NOT NULL AND hour_utc IS NOT NULL AND load_mwh IS NOT NULL"
    ).withColumn("hour_of_day", F.hour("hour_utc"))
    rank_window = Window.partitionBy("facility_id", "hour_of_day").orderBy("load_mwh")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = non_null_readings.withColumns(
        {
            "place": F.row_number().over(rank_window),
            "peers": F.count("*").over(unbounded_window),
        }
    )
    lower_median, upper_median = (
        F.max(F.expr(f"if(place = {median_rank}, load_mwh, NULL)")).over(
            unbounded_window
        )
        for median_rank in ("(peers + 1) div 2", "peers div 2 + 1")
    )
    return (
        ranked.filter(F.col("peers") >= min_readings)
        .withColumn("usual_mwh", (lower_median + upper_median) / 2)
        .filter("usual_mwh > 0")
        .filter(
            F.col("load_mwh") - F.col("usual_mwh") * multiplier > _SPIKE_TOLERANCE_MWH
        )
        .select("facility_id", "hour_utc", "reading_id", "load_mwh", "usual_mwh")
    )
