"""Data quality audits of a stored warehouse without a rebuild, and the history of check results."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.catalog import (
    CHECK_HISTORY,
    CHECK_RESULTS,
    GRID_TOTALS,
    LATEST_GENERATION,
    Table,
)
from wattledger.plans.relations import (
    INTERMEDIATE_VIEWS,
    SOURCE_BY_STAGING_VIEW,
    VIEWS,
    RelationResolver,
    get_source_tables,
)
from wattledger.quality.rules import (
    CheckResult,
    Suite,
    TableRule,
    ValidationResult,
    run_checks,
)
from wattledger.quality.suites import FULL_SUITE
from wattledger.runtime.frames import create_small_dataframe
from wattledger.runtime.scratch import COMPRESSION_OPTIONS, workspace
from wattledger.runtime.threads import run_concurrently
from wattledger.sources.warehouse import Transaction, Warehouse

_RECORDED_RUNS_KEY = "recorded_runs"

# Check a view in the same query as its upstream relation so that they share shuffles.
_CHECK_GROUP_BY_RELATION = {**SOURCE_BY_STAGING_VIEW, GRID_TOTALS: LATEST_GENERATION}


@dataclass(frozen=True)
class CheckReport:
    """Validation results per relation, tolerating failures in up to `allowed_percent` of rows."""

    verdicts: dict[Table, ValidationResult]
    allowed_percent: float

    @property
    def failed(self) -> bool:
        """Whether any check exceeded the failure threshold."""
        return any(
            validation.blocking(self.allowed_percent)
            for validation in self.verdicts.values()
        )

    @property
    def results(self) -> list[CheckResult]:
        """The result of every check that ran."""
        return sorted(
            result
            for validation in self.verdicts.values()
            for result in validation.results
        )

    @property
    def failed_checks(self) -> list[CheckResult]:
        """The checks with at least one failure, regardless of the threshold."""
        return [result for result in self.results if not result.passed]


def select_checks(
    suite: Suite,
    relation_names: Collection[str] = (),
    check_names: Collection[str] = (),
) -> Suite:
    """Filter a suite by relation names and check names. An empty filter selects everything.

    Raises `ValueError` if a name matches nothing, so a typo is not mistaken for a passing audit.
    """
    selected = {
        table: [rule for rule in rules if not check_names or rule.name in check_names]
        for table, rules in suite.items()
        if not relation_names or table.name in relation_names
    }
    selected = {table: rules for table, rules in selected.items() if rules}
    matched_names = {
        item.name for table, rules in selected.items() for item in (table, *rules)
    }
    if unknown_names := sorted({*relation_names, *check_names} - matched_names):
        raise ValueError(f"no checks match {', '.join(unknown_names)}")
    return selected


def run_audit(
    warehouse: Warehouse, suite: Suite = FULL_SUITE, allowed_percent: float = 0
) -> CheckReport:
    """Run every check in the suite against the latest snapshot, without modifying any relation.

    Raises `LookupError` if a checked table, or the source of a checked view, was never stored.
    """
    snapshot = warehouse.latest()
    for table in suite:
        for required_table in get_source_tables(table) if table in VIEWS else [table]:
            snapshot.require(required_table)
    resolver, groups = RelationResolver(snapshot), {}
    for table, rules in suite.items():
        groups.setdefault(_CHECK_GROUP_BY_RELATION.get(table, table), {})[table] = rules
    with workspace(warehouse.spark, **COMPRESSION_OPTIONS) as materialize:
        tasks = (
            partial(_run_check_group, group, resolver, materialize)
            for group in groups.values()
        )
        return CheckReport(
            dict(ChainMap(*run_concurrently(warehouse.spark, *tasks))), allowed_percent
        )


def _run_check_group(
    suite: Suite, resolver: RelationResolver, materialize: Keep
) -> dict[Table, ValidationResult]:
    """Run a group of checks. If they read only keys of expensive views, materialize those once."""
    is_key_rule = (
        isinstance(rule, TableRule) and rule.key for rule in chain(*suite.values())
    )
    if not all(is_key_rule) or not suite.keys() <= set(INTERMEDIATE_VIEWS):
        return run_checks(suite, resolver)

    def select_key_columns(view: Table) -> DataFrame:
        columns = dict.fromkeys(name for rule in suite[view] for name in rule.key)
        return resolver(view).select(F.lit(view.name).alias("relation"), *columns)

    keys = materialize(
        reduce(
            lambda acc, df: acc.unionByName(df, True), map(select_key_columns, suite)
        )
    )
    return run_checks(suite, lambda view: keys.filter(F.col("relation") == view.name))


def record_check_results(
    tx: Transaction, results: Sequence[CheckResult], batch_id: int | None
) -> None:
    """Overwrite the current check results and append them to the history as a new run.

    Each failure count is compared with the most recent run that included the same check.
    """
    if not results:
        return
    run_no = tx.marks.get(_RECORDED_RUNS_KEY, 0)
    current = create_small_dataframe(tx.spark, results, CHECK_RESULTS.schema).coalesce(
        1
    )
    history_by_check = tx.read(CHECK_HISTORY).groupBy(*CHECK_RESULTS.key)
    previous = history_by_check.agg(F.max_by("failures", "run_no").alias("previous"))
    run_results = current.join(previous, list(CHECK_RESULTS.key), "left").select(
        F.lit(run_no).cast("long").alias("run_no"),
        F.lit(batch_id).cast("long").alias("batch_id"),
        *CHECK_RESULTS.columns,
        (F.col("failures") - F.col("previous")).alias("failures_change"),
    )
    tx.replace(CHECK_RESULTS, current)
    tx.append(CHECK_HISTORY, run_results)
    tx.marks[_RECORDED_RUNS_KEY] = run_no + 1
