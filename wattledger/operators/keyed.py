"""Null-safe joins and ranking by key.

Key columns may contain nulls (e.g. a reading without an hour), and those rows must be replaced and
compared like any other. Lookups, where null keys should not match, use regular joins instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping only the left key columns."""
    aliases = {name: f"other_{name}" for name in keys}
    join_condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def anti_join_on_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` that have no null-safe key match in `right`."""
    return join_on_key(left, right.select(*keys), keys, "left_anti")


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_col: str,
    partition_exprs: Sequence[str] = (),
) -> DataFrame:
    """Return the top `n` rows per key by the SQL expressions `order_by`, numbered in `rank_col`.

    Spark applies the limit within each input partition before the shuffle, so a hot key sends
    at most `n` rows per partition to the task that ranks it.

    If `df` is already partitioned by the SQL expressions `partition_exprs`, no shuffle is needed.
    These expressions must not split a key across partitions.
    """
    window_keys = dict.fromkeys([*partition_exprs, *_order_key_hour_first(keys)])
    window = f"PARTITION BY {', '.join(window_keys)} ORDER BY {', '.join(order_by)}"
    ranked = df.withColumn(rank_col, F.expr(f"row_number() OVER ({window})"))
    return ranked.filter(f"{rank_col} <= {n:d}")


def get_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    partition_exprs: Sequence[str] = (),
) -> DataFrame:
    """Return the first row per key, ordered by the SQL expressions `order_by`."""
    return get_top_n_per_key(
        df, keys, order_by, 1, "place_in_key", partition_exprs
    ).drop("place_in_key")


def _order_key_hour_first(keys: Sequence[str]) -> list[str]:
    # Sorting is fastest when the first key differs in its 8-byte prefix, as hours do and IDs don't.
    return sorted(keys, key=lambda name: name != "hour_utc")
