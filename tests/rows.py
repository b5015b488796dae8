"""Helpers for building and inspecting synthetic test data."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from wattledger.sources.datasets import Dataset

DAY = date(2025, 3, 30)
NEXT_DAY = date(2025, 3, 31)

FACTORS = (("coal", 1000.0, False), ("wind", 0.0, True), ("waste", None, None))
DATASET_METADATA = Dataset(
    "measured",
    "2025-03",
    "https://example.org",
    "CC0-1.0",
    "Example",
    "MWh",
    "UTC",
    "direct",
    "R",
)


def at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after the start of `DAY`."""
    return datetime(DAY.year, DAY.month, DAY.day) + timedelta(hours=hours)


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values into a list, preserving row order."""
    return [row[name] for row in df.collect()]


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect a mapping from `key_col` to `value_col`. Keys must be unique."""
    pairs = df.select(key_col, value_col).collect()
    assert len(pairs) == len(dict(pairs)), f"{key_col} repeats"
    return dict(pairs)


def get_rewritten_days(before_df: DataFrame, after_df: DataFrame) -> set[str]:
    """Return the day partitions whose files differ between two versions of a stored table."""
    changed_files = set(before_df.inputFiles()) ^ set(after_df.inputFiles())
    return {file.split("/")[-2].removeprefix("day=") for file in changed_files}


def intensities(
    intensity_by_hour: dict[float, float | None], region: str | None = "R"
) -> list[dict]:
    """Build grid fact rows with the given carbon intensity for each hour."""
    return [
        {"region": region, "hour_utc": at(hour), "production_co2_kg_per_mwh": intensity}
        for hour, intensity in intensity_by_hour.items()
    ]
