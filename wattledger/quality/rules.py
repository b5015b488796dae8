"""Define named data quality rules and count their failures on a relation."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from wattledger.catalog import FACILITY_FACT, Table
from wattledger.operators.joins import (
    split_by_fingerprints,
    find_duplicate_fingerprints,
)
from wattledger.quality import checks
from wattledger.quality.checks import HOURS_PER_DAY, TOLERANCE_KG
from wattledger.runtime.frames import union_all, union_with_labels

FUELS_PER_HOUR = 6
WHOLE_ROW = "*"

_ROW_COUNT_INDEX = -1


@dataclass(frozen=True)
class RowRule:
    """A row-level rule. A row fails when the SQL `condition` is true."""

    name: str
    column: str
    condition: str

    def offenders(self, rows: DataFrame) -> DataFrame:
        """Return the rows that violate the rule."""
        return rows.filter(self.condition)


@dataclass(frozen=True)
class TableRule:
    """A table-level rule, evaluated across rows.

    `offenders` takes the checked relation, followed by the dependencies in `needs`, and returns
    the violations. The SQL expression `weight` gives the failure count for each returned row.
    A rule that sets `key` reads only those columns.
    """

    name: str
    column: str
    offenders: Callable[..., DataFrame]
    needs: tuple[Table, ...] = ()
    weight: str = "1"
    key: tuple[str, ...] = ()


Rule = RowRule | TableRule
Suite = dict[Table, list[Rule]]


class CheckResult(NamedTuple):
    """One row of the `check_results` table."""

    relation: str
    check_name: str
    column_name: str
    failures: int
    passed: bool


@dataclass(frozen=True)
class ValidationResult:
    """The results of a relation's checks."""

    row_count: int
    results: tuple[CheckResult, ...]

    def blocking(self, allowed_percent: float) -> list[CheckResult]:
        """Return the checks whose failures exceed `allowed_percent` of the relation's rows."""
        return [
            r
            for r in self.results
            if r.failures * 100 > allowed_percent * self.row_count
        ]


def run_checks(
    suite: Suite, relation: Callable[[Table], DataFrame]
) -> dict[Table, ValidationResult]:
    """Count the failures of all rules in one query, using `relation` to resolve each table.

    The row rules of a relation share one scan, and Spark reuses identical shuffles.
    """
    count_dfs = {
        table.name: _count_failures(table, rules, relation)
        for table, rules in suite.items()
    }
    counts = {
        (name, index): failures or 0
        for name, counts_by_index in union_with_labels("relation", count_dfs).collect()
        for index, failures in counts_by_index.items()
    }

    def build_result(table: Table, index: int, rule: Rule) -> CheckResult:
        failures = counts[table.name, index]
        return CheckResult(table.name, rule.name, rule.column, failures, failures == 0)

    return {
        table: ValidationResult(
            counts[table.name, _ROW_COUNT_INDEX],
            tuple(build_result(table, *entry) for entry in enumerate(rules)),
        )
        for table, rules in suite.items()
    }


def with_failed_checks(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `failed_checks`: the number of row rules that each row violates."""
    failure_flags = (
        f"if({rule.condition}, 1L, 0L)" for rule in rules if isinstance(rule, RowRule)
    )
    return rows.selectExpr("*", f"{' + '.join(failure_flags)} AS failed_checks")


def _count_failures(
    table: Table, rules: Sequence[Rule], relation: Callable[[Table], DataFrame]
) -> DataFrame:
    """Return rows of maps from rule index to failure count, plus the table's row count."""
    rows = relation(table)
    map_entries = [f"{_ROW_COUNT_INDEX}, count(*)"]
    count_dfs = []
    for index, rule in enumerate(rules):
        if isinstance(rule, RowRule):
            map_entries.append(f"{index}, count_if({rule.condition})")
        else:
            violations = rule.offenders(rows, *map(relation, rule.needs))
            count_dfs.append(
                violations.selectExpr(f"map({index}, sum({rule.weight})) AS failures")
            )
    return union_all(
        [rows.selectExpr(f"map({', '.join(map_entries)}) AS failures"), *count_dfs]
    )


# Generic rules. A null by itself fails only `not_null`.


def not_null(column: str) -> RowRule:
    """Require the column to be non-null."""
    return RowRule("not_null", column, f"`{column}` IS NULL")


def non_negative(column: str) -> RowRule:
    """Require values to be zero or greater."""
    return RowRule("non_negative", column, f"`{column}` < 0")


def accepted_range(
    column: str, min_value: float, max_value: float, inclusive: bool = True
) -> RowRule:
    """Require values to be between `min_value` and `max_value`."""
    below_op, above_op = ("<", ">") if inclusive else ("<=", ">=")
    condition = (
        f"`{column}` {below_op} {min_value} OR `{column}` {above_op} {max_value}"
    )
    return RowRule("accepted_range", column, condition)


def unique(column: str, wide: bool = False) -> TableRule:
    """Require non-null values to be unique. Each duplicated value counts as one failure.

    Set `wide` for long values, such as digests, to shuffle and compare them only when their
    short hash is duplicated.
    """

    def find_duplicates(rows: DataFrame) -> DataFrame:
        return _find_duplicate_keys(
            [column], wide, rows.filter(f"`{column}` IS NOT NULL")
        )

    return TableRule("unique", column, find_duplicates)


def unique_grain(key: Sequence[str], wide: bool = False) -> TableRule:
    """Require the composite key to be unique, treating nulls as equal. See `unique`."""
    return TableRule(
        "unique_grain",
        WHOLE_ROW,
        partial(_find_duplicate_keys, key, wide),
        key=tuple(key),
    )


def _find_duplicate_keys(key: Sequence[str], wide: bool, rows: DataFrame) -> DataFrame:
    if wide:
        rows, _ = split_by_fingerprints(
            rows, find_duplicate_fingerprints(rows, key), key
        )
    return checks.find_duplicate_keys(rows, key)


def accepted_values(column: str, listing: Table | Sequence[object]) -> TableRule:
    """Require values to be in a list, or in the same column of a lookup table.

    Each distinct invalid value counts as one failure.
    """
    if isinstance(listing, Table):
        return TableRule(
            "accepted_values",
            column,
            partial(_find_unmatched_values, column),
            (listing,),
        )

    def find_invalid_values(rows: DataFrame) -> DataFrame:
        return rows.filter(~rows[column].isin(*listing)).select(column).distinct()

    return TableRule("accepted_values", column, find_invalid_values)


def relationships(column: str, parent: Table) -> TableRule:
    """Require referential integrity with `parent`. Each orphan row counts as one failure."""
    find_violations = partial(_find_unmatched_values, column)
    return TableRule(
        "relationships", column, find_violations, (parent,), weight="`count`"
    )


def _find_unmatched_values(
    column: str, rows: DataFrame, listing: DataFrame
) -> DataFrame:
    return checks.find_unmatched_keys(rows, column, listing)


# Energy domain rules


def generation_mix(fuel_count: int = FUELS_PER_HOUR) -> RowRule:
    """Require each grid hour to have all fuels (zeros included) and positive total generation."""
    return RowRule(
        "generation_mix",
        WHOLE_ROW,
        f"fuel_count <> {fuel_count} OR generation_mwh <= 0",
    )


def grid_days(hours: int = HOURS_PER_DAY) -> TableRule:
    """Require each region-day in the data to have exactly `hours` distinct hours."""
    return TableRule(
        "grid_days", WHOLE_ROW, partial(checks.incomplete_grid_days, hours=hours)
    )


def grid_coverage() -> RowRule:
    """Require each meter reading to have a region and a grid intensity."""
    condition = "region IS NULL OR production_co2_kg_per_mwh IS NULL"
    return RowRule("grid_coverage", WHOLE_ROW, condition)


def facility_days(hours: int = HOURS_PER_DAY) -> RowRule:
    """Require each facility-day in the data to have `hours` readings, all with a grid intensity."""
    condition = f"observed_hours <> {hours} OR matched_grid_hours <> observed_hours"
    return RowRule("facility_days", WHOLE_ROW, condition)


def daily_reconciles(tolerance: float = TOLERANCE_KG) -> TableRule:
    """Require each facility-day's CO2 to match the sum of its hours in the facility fact."""
    find_violations = partial(checks.unreconciled_days, tolerance=tolerance)
    return TableRule("daily_reconciles", WHOLE_ROW, find_violations, (FACILITY_FACT,))


def one_current(allow_closed: bool = False) -> TableRule:
    """Require exactly one open version per facility, or at most one if `allow_closed` is set."""
    find_violations = partial(
        checks.without_one_open_version, allow_closed=allow_closed
    )
    return TableRule("one_current", WHOLE_ROW, find_violations)


def region_days(hours: int = HOURS_PER_DAY, tolerance: float = TOLERANCE_KG) -> RowRule:
    """Require complete region-days with positive generation and an intensity consistent with CO2."""
    recomputed_co2 = "generation_weighted_co2_kg_per_mwh * generation_mwh"
    return RowRule(
        "region_days",
        WHOLE_ROW,
        f"observed_hours <> {hours} OR generation_mwh <= 0"
        f" OR abs(estimated_co2_kg - {recomputed_co2}) > {tolerance}",
    )
