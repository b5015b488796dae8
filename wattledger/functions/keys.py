"""Deterministic surrogate keys that other systems can reproduce."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKER = "<null>"


def row_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the columns, cast to strings and joined by hyphens.

    Timestamps are formatted as `yyyy-MM-dd HH:mm:ss`, plus any fractional seconds without trailing
    zeros. Nulls are replaced with `NULL_MARKER`, so the key itself is never null.
    """
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_MARKER)) for name in columns
    ]
    return F.md5(F.concat_ws("-", *parts))
