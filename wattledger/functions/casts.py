"""Strict casts that raise on invalid values instead of returning null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType


def to_utc_ntz(ts: Column) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC. A plain cast would use the session time zone."""
    since_epoch = F.unix_micros(ts) * F.expr("INTERVAL 1 MICROSECOND")
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch


def strict_cast(column: str, source_type: DataType, target_type: DataType) -> Column:
    """Cast a column, failing the job on an invalid value regardless of ANSI mode."""
    value = F.col(column)
    if isinstance(source_type, TimestampType) and isinstance(
        target_type, TimestampNTZType
    ):
        return to_utc_ntz(value)
    converted = value.try_cast(target_type)
    error_msg = F.concat(
        F.lit(f"{column} is not a valid {target_type.simpleString()}: "), value
    )
    is_valid = value.isNull() | converted.isNotNull()
    return F.when(is_valid, converted).otherwise(F.raise_error(error_msg))
