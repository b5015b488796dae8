"""Label and name normalization SQL, shared by operators and views. IDs are never normalized."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (regular, no-break, em, etc.). Excludes tabs and line breaks.
_SPACES = "".join(
    rf"\u{c:04x}" for c in range(0x3001) if unicodedata.category(chr(c)) == "Zs"
)


def trim_spaces_sql(column: str) -> str:
    """Return SQL that trims leading and trailing Unicode space separators."""
    return f"btrim(`{column}`, '{_SPACES}')"


def normalize_region_sql(column: str) -> str:
    """Return SQL that trims and uppercases a region label."""
    # Replace "i" explicitly, since a Turkish JVM locale would uppercase it to a dotted I.
    return f"upper(replace({trim_spaces_sql(column)}, 'i', 'I'))"


def normalize_fuel_sql(column: str) -> str:
    """Return SQL that trims and lowercases a fuel label, independent of locale."""
    return f"lower(replace({trim_spaces_sql(column)}, 'I', 'i'))"


def trim_spaces(column: str) -> Column:
    """Return `trim_spaces_sql` as a column expression."""
    return F.expr(trim_spaces_sql(column))


def normalize_region(column: str) -> Column:
    """Return `normalize_region_sql` as a column expression."""
    return F.expr(normalize_region_sql(column))


def normalize_fuel(column: str) -> Column:
    """Return `normalize_fuel_sql` as a column expression."""
    return F.expr(normalize_fuel_sql(column))
