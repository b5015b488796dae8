"""Conversions between UTC and local time, including daylight saving time (DST) transitions."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.clock import hours, seconds_between

# Fixed-offset IANA zones that Spark resolves but Java's zone list omits.
_UNLISTED_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")
# IANA names that Java does not support, mapped to equivalent zones.
_ALIASES = {"ROC": "Asia/Taipei", "Factory": "UTC"}


def resolve_iana_zone(spark: SparkSession, column: str) -> Column:
    """Resolve an exact IANA name to a zone ID that Spark supports, or null for any other value.

    Spark's conversions also accept offsets and abbreviations and fail on other strings, so time
    zones from input data are validated here first.
    """
    java_zones = spark._jvm.String.join(
        ",", spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    )
    names = [name for name in java_zones.split(",") if not name.startswith("SystemV/")]
    quoted = ", ".join(f"'{name}'" for name in sorted([*names, *_UNLISTED_ZONES]))
    aliases = " ".join(
        f"WHEN `{column}` = '{name}' THEN '{z}'" for name, z in _ALIASES.items()
    )
    return F.expr(f"CASE WHEN `{column}` IN ({quoted}) THEN `{column}` {aliases} END")


def to_local(utc: Column, zone: Column) -> Column:
    """Convert a UTC timestamp to local time in `zone`."""
    return F.convert_timezone(F.lit("UTC"), zone, utc)


def to_utc(local: Column, zone: Column) -> Column:
    """Convert local time to UTC. Ambiguous times use the earlier instant; gaps shift forward."""
    return F.convert_timezone(zone, F.lit("UTC"), local)


def is_nonexistent_time(local: Column, zone: Column) -> Column:
    """Check whether a local time is skipped in `zone`, as in a DST gap."""
    return to_local(to_utc(local, zone), zone) != local


def is_ambiguous_time(local: Column, zone: Column) -> Column:
    """Check whether a local time occurs twice in `zone`, as in a DST overlap.

    It does if the UTC offset in effect a day later yields a second instant with that local time.
    """
    first_utc = to_utc(local, zone)
    next_day = first_utc + hours(24)
    second_utc = local - (to_local(next_day, zone) - next_day)
    return (second_utc > first_utc) & (to_local(second_utc, zone) == local)


def day_length_hours(day: Column, zone: Column) -> Column:
    """Return the length of a local calendar day in hours: 24 unless the UTC offset changes."""
    start = to_utc(day.cast("timestamp_ntz"), zone)
    end = to_utc(F.date_add(day, 1).cast("timestamp_ntz"), zone)
    return seconds_between(start, end) / 3600
