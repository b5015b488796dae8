"""Comparing two versions of a table, row by row."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.catalog import FACILITY_DAILY
from wattledger.functions.measures import is_close
from wattledger.operators.facility import CO2


def table_diff(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    *,
    labels: tuple[str, str] = ("left", "right"),
    absolute: float = 1e-9,
    relative: float = 1e-12,
) -> DataFrame:
    """One row per key that is on one side only or whose values disagree; none for equal tables.

    Doubles agree within the larger tolerance, and everything else must be equal. `difference`
    is 'changed', or 'only_' and a label. `changed_columns` lists the disagreeing columns in
    alphabetical order. Each side's row follows as a struct named by its label.
    """
    first, second = (F.col(label) for label in labels)

    def agrees(name: str, data_type: str) -> Column:
        if data_type == "double":
            return is_close(first[name], second[name], absolute, relative)
        return first[name].eqNullSafe(second[name])

    paired = left.select(F.struct(*left.columns).alias(labels[0])).join(
        right.select(F.struct(*left.columns).alias(labels[1])),
        reduce(and_, (first[name].eqNullSafe(second[name]) for name in key)),
        "full",
    )
    disagreeing = [
        F.when(~agrees(name, data_type), name)
        for name, data_type in sorted(left.dtypes)
        if name not in key
    ]
    unpaired = F.when(second.isNull(), f"only_{labels[0]}").when(
        first.isNull(), f"only_{labels[1]}"
    )
    return paired.select(
        *(F.coalesce(first[name], second[name]).alias(name) for name in key),
        unpaired.otherwise("changed").alias("difference"),
        F.when(unpaired.isNull(), F.concat_ws(",", *disagreeing)).alias(
            "changed_columns"
        ),
        *labels,
    ).filter("NOT changed_columns <=> ''")


def restated_days(
    published: DataFrame, rebuilt: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """The facility-days of a published mart whose region, load or CO2 differs in a rebuilt one."""
    figures = [*FACILITY_DAILY.key, "region", "load_mwh", f"{CO2} AS co2_kg"]
    differences = table_diff(
        published.selectExpr(*figures),
        rebuilt.selectExpr(*figures),
        FACILITY_DAILY.key,
        labels=("old", "new"),
        absolute=tolerance,
        relative=0.0,
    )
    return differences.filter("difference = 'changed'").selectExpr(
        *FACILITY_DAILY.key,
        *(
            f"{side}.{name} AS {side}_{name}"
            for name in ("region", "load_mwh", "co2_kg")
            for side in ("old", "new")
        ),
    )
