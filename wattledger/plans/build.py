"""Build and validate all views, history tables and marts from the loaded source tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from wattledger import catalog
from wattledger.catalog import Table
from wattledger.operators.grid import with_rates
from wattledger.operators.history import get_current_facilities
from wattledger.plans import refresh
from wattledger.plans.audit import CheckReport, record_check_results
from wattledger.plans.load import (
    UNBUILT_DELIVERY_KEY,
    Delivery,
    LoadResult,
    load_delivery,
    get_delivery_status,
)
from wattledger.plans.relations import (
    INTERMEDIATE_VIEWS,
    SOURCE_BY_STAGING_VIEW,
    UPSTREAM,
    VIEWS,
    RelationResolver,
    control_totals,
    include_upstream,
)
from wattledger.quality.rules import Suite, ValidationResult, run_checks
from wattledger.quality.suites import FULL_SUITE
from wattledger.runtime.scratch import COMPRESSION_OPTIONS, Materializer, workspace
from wattledger.runtime.threads import in_background, run_concurrently
from wattledger.sources.names import publish_view
from wattledger.sources.warehouse import Transaction, Warehouse

_GRID_BRANCH = (
    catalog.FUEL_FACTORS,
    catalog.STAGE_GENERATION,
    catalog.LATEST_GENERATION,
    catalog.GRID_TOTALS,
    catalog.GRID_FACT,
)
_METER_BRANCH = (catalog.STAGE_FACILITY_LOAD, catalog.LATEST_LOAD)
_REGISTER_BRANCH = (
    catalog.STAGE_FACILITIES,
    catalog.FACILITY_HISTORY,
    catalog.DIM_FACILITIES,
)
_WINDOW_BRANCH = (catalog.CLEANER_WINDOWS,)
_REGION_BRANCH = (catalog.REGION_DAILY,)
_FACILITY_BRANCH = (catalog.FACILITY_FACT, catalog.FACILITY_DAILY)


@dataclass(frozen=True)
class BuildOptions:
    """Configuration for a warehouse build.

    Attributes:
        factors: Emission factors to write before building. Defaults to the stored factors.
        full_refresh: Also rebuild the grid fact, ignoring its watermark. History is preserved.
        observe_register: Snapshot the stored facility register into the facility history.
        observed_at: Timestamp of that snapshot. Defaults to the current time.
        targets: Build only these relations and their upstream dependencies.
        suite: The checks to run and record.
        totals: Record the control totals of every relation that is built.
        gate: Skip everything downstream of a relation that has a blocking check.
        allowed_percent: A check blocks when its failures exceed this percentage of the rows.
    """

    factors: DataFrame | None = None
    full_refresh: bool = False
    observe_register: bool = True
    observed_at: datetime | None = None
    targets: tuple[Table, ...] = tuple(UPSTREAM)
    suite: Suite = field(default_factory=FULL_SUITE.copy)
    totals: bool = False
    gate: bool = False
    allowed_percent: float = 0


TABLES_ONLY = BuildOptions(suite={})


@dataclass(frozen=True)
class BuildReport(CheckReport):
    """A build's check results and the relations that its quality gate blocked or skipped."""

    blocked: frozenset[Table]
    skipped: frozenset[Table]

    def status(self, table: Table) -> str:
        """Return a relation's quality gate status: 'skipped', 'failed' or 'passed'."""
        if table in self.skipped:
            return "skipped"
        return "failed" if table in self.blocked else "passed"


@dataclass(frozen=True)
class RunReport:
    """The load results and build reports of a recurring pipeline run."""

    receipts: list[LoadResult]
    builds: list[BuildReport]

    @property
    def failed(self) -> bool:
        """Whether a check failed in any of the builds."""
        return any(report.failed for report in self.builds)


def build(warehouse: Warehouse, options: BuildOptions | None = None) -> BuildReport:
    """Build or incrementally update the warehouse, and publish the result atomically.

    Rebuilding without new data is idempotent. A relation skipped by the quality gate keeps its
    existing rows and is updated by the next build that reaches it.
    """
    spark = warehouse.spark
    options = options or BuildOptions()
    with (
        warehouse.transaction() as tx,
        workspace(spark, **COMPRESSION_OPTIONS) as materialize,
        in_background(spark) as submit,
    ):
        run = _BuildRun(tx, options, materialize, submit)
        run.build_branches(_GRID_BRANCH, _METER_BRANCH, _REGISTER_BRANCH)
        run.build_branches(_WINDOW_BRANCH, _REGION_BRANCH, _FACILITY_BRANCH)
        if options.totals:
            tx.replace(catalog.CONTROL_TOTALS, control_totals(run.relations, run.built))
        report = run.report()
        record_check_results(
            tx, report.results, tx.marks.pop(UNBUILT_DELIVERY_KEY, None)
        )
    return report


def run_deliveries(
    warehouse: Warehouse,
    deliveries: Iterable[Delivery],
    options: BuildOptions | None = None,
) -> RunReport:
    """Run the recurring pipeline: load each new delivery, then build and validate the marts.

    A delivery is new until it has been loaded or rejected, regardless of its ID. To recover from
    a crash, call this again with the same deliveries; any pending build is completed first.
    """
    options, snapshot, report = (
        options or BuildOptions(),
        warehouse.latest(),
        RunReport([], []),
    )
    all_targets_exist = all(
        table in VIEWS or snapshot.has(table) for table in options.targets
    )
    needs_initial_build = (
        snapshot.has(catalog.GRID_GENERATION) and not all_targets_exist
    )
    if needs_initial_build or UNBUILT_DELIVERY_KEY in snapshot.marks:
        report.builds.append(build(warehouse, options))
    for delivery in deliveries:
        if get_delivery_status(warehouse.latest(), delivery) is None:
            report.receipts.append(load_delivery(warehouse, delivery))
            if report.receipts[-1].loaded:
                report.builds.append(build(warehouse, options))
    return report


class _BuildRun:
    """State of a running build. Checks run in the background unless the quality gate needs them."""

    def __init__(
        self,
        tx: Transaction,
        options: BuildOptions,
        materialize: Materializer,
        start: Callable[..., Future],
    ) -> None:
        self.tx = tx
        self.options = options
        self.keep = materialize
        self.start = start
        self.relations = RelationResolver(tx)
        self.wanted = include_upstream(options.targets)
        self.built: set[Table] = set()
        self.verdicts: dict[Table, Future[dict[Table, ValidationResult]]] = {}

    def build_branches(self, *branches: tuple[Table, ...]) -> None:
        run_concurrently(
            self.tx.spark, *(partial(self._build_branch, branch) for branch in branches)
        )

    def report(self) -> BuildReport:
        return BuildReport(
            {table: self._verdict(table) for table in self.verdicts},
            self.options.allowed_percent,
            blocked=frozenset(filter(self._blocks, self.built)),
            skipped=frozenset(self.wanted - self.built),
        )

    def _build_branch(self, branch: tuple[Table, ...]) -> None:
        for table in branch:
            if table in self.wanted and all(map(self._has_passed, UPSTREAM[table])):
                if table in VIEWS:
                    self._update_view(table)
                else:
                    self._update_table(table)
                self.built.add(table)
                self._start_checks(table)

    def _start_checks(self, table: Table) -> None:
        # Check a source and its staging view in one query so that their IDs are shuffled only once.
        check_group = (table, SOURCE_BY_STAGING_VIEW.get(table))
        if suite := {
            relation: rules
            for relation, rules in self.options.suite.items()
            if relation in check_group
        }:
            future = self.start(partial(run_checks, suite, self.relations))
            self.verdicts.update(dict.fromkeys(suite, future))

    def _verdict(self, table: Table) -> ValidationResult:
        return self.verdicts[table].result()[table]

    def _has_passed(self, table: Table) -> bool:
        return table in self.built and not self._blocks(table)

    def _blocks(self, table: Table) -> bool:
        if not self.options.gate or table not in self.verdicts:
            return False
        return bool(self._verdict(table).blocking(self.options.allowed_percent))

    def _update_view(self, view: Table) -> None:
        if view in (catalog.STAGE_GENERATION, catalog.STAGE_FACILITY_LOAD):
            self.tx.require(SOURCE_BY_STAGING_VIEW[view])
        if view in INTERMEDIATE_VIEWS and (
            view in self.options.suite or self.options.totals
        ):
            self.relations.share(view, self.keep)
        publish_view(self.tx, view)

    def _update_table(self, table: Table) -> None:
        tx, options = self.tx, self.options
        match table:
            case catalog.FUEL_FACTORS if options.factors is not None:
                tx.replace(table, options.factors)
            case catalog.FUEL_FACTORS:
                tx.require(table)
            case catalog.FACILITY_HISTORY if options.observe_register:
                refresh.snapshot_register(tx, options.observed_at or datetime.now(UTC))
            case catalog.DIM_FACILITIES:
                tx.replace(
                    table, get_current_facilities(tx.read(catalog.FACILITY_HISTORY))
                )
            case catalog.GRID_FACT if options.full_refresh or not tx.has(table):
                tx.replace(
                    table, with_rates(self.relations(catalog.GRID_TOTALS)), gather=False
                )
            case catalog.GRID_FACT:
                refresh.refresh_grid(tx)
            case catalog.CLEANER_WINDOWS:
                refresh.refresh_windows(tx)
            case catalog.REGION_DAILY:
                refresh.refresh_regions(tx)
            case catalog.FACILITY_FACT:
                refresh.refresh_facility_fact(
                    tx, self.relations.shared(catalog.LATEST_LOAD)
                )
            case catalog.FACILITY_DAILY:
                refresh.refresh_daily_mart(tx)
