"""View definitions and the dependency graph of a built warehouse's relations."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from wattledger import catalog
from wattledger.catalog import Table
from wattledger.operators.facility import CO2
from wattledger.operators.grid import (
    aggregate_grid_totals,
    with_factors,
    with_factors_by_date,
)
from wattledger.operators.revisions import latest_by_day
from wattledger.operators.staging import stage_facilities, stage_generation, stage_load
from wattledger.runtime.frames import union_all
from wattledger.runtime.scratch import Materializer
from wattledger.sources.warehouse import Snapshot

# Maps each relation to its direct dependencies. Entries are in topological order.
UPSTREAM: dict[Table, tuple[Table, ...]] = {
    catalog.FUEL_FACTORS: (),
    catalog.STAGE_GENERATION: (),
    catalog.LATEST_GENERATION: (catalog.STAGE_GENERATION,),
    catalog.GRID_TOTALS: (catalog.LATEST_GENERATION, catalog.FUEL_FACTORS),
    catalog.GRID_FACT: (catalog.GRID_TOTALS,),
    catalog.STAGE_FACILITY_LOAD: (),
    catalog.LATEST_LOAD: (catalog.STAGE_FACILITY_LOAD,),
    catalog.STAGE_FACILITIES: (),
    catalog.FACILITY_HISTORY: (catalog.STAGE_FACILITIES,),
    catalog.DIM_FACILITIES: (catalog.FACILITY_HISTORY,),
    catalog.CLEANER_WINDOWS: (catalog.GRID_FACT,),
    catalog.FACILITY_FACT: (
        catalog.LATEST_LOAD,
        catalog.DIM_FACILITIES,
        catalog.GRID_FACT,
    ),
    catalog.FACILITY_DAILY: (catalog.FACILITY_FACT,),
    catalog.REGION_DAILY: (catalog.GRID_FACT,),
}

# The relations needed for the facility and window reports: all except the regional mart.
CORE_RELATIONS = tuple(table for table in UPSTREAM if table != catalog.REGION_DAILY)

SOURCE_BY_STAGING_VIEW = {
    catalog.STAGE_GENERATION: catalog.GRID_GENERATION,
    catalog.STAGE_FACILITY_LOAD: catalog.FACILITY_LOAD,
    catalog.STAGE_FACILITIES: catalog.FACILITIES,
}
# The views that require a shuffle to compute.
INTERMEDIATE_VIEWS = catalog.LAYERS["intermediate"]
VIEWS = (*SOURCE_BY_STAGING_VIEW, *INTERMEDIATE_VIEWS)


class RelationResolver:
    """Resolves any view or stored table in a snapshot to a DataFrame."""

    def __init__(self, snapshot: Snapshot) -> None:
        self._snapshot = snapshot
        self._shared: dict[Table, DataFrame] = {}

    def __call__(self, table: Table) -> DataFrame:
        if table in self._shared:
            return self._shared[table]
        match table:
            case catalog.STAGE_GENERATION:
                return stage_generation(self(catalog.GRID_GENERATION))
            case catalog.STAGE_FACILITY_LOAD:
                return stage_load(self(catalog.FACILITY_LOAD))
            case catalog.STAGE_FACILITIES:
                return stage_facilities(self(catalog.FACILITIES))
            case catalog.LATEST_GENERATION | catalog.LATEST_LOAD:
                return latest_by_day(self(*UPSTREAM[table]), table.key)
            case catalog.GRID_TOTALS:
                readings = self(catalog.LATEST_GENERATION)
                return aggregate_grid_totals(
                    with_stored_factors(self._snapshot, readings)
                )
        return self._snapshot.read(table)

    def share(self, view: Table, materializer: Materializer) -> None:
        """Materialize a view now so that later reads reuse the result."""
        self._shared[view] = materializer(self(view))

    def shared(self, view: Table) -> DataFrame | None:
        """Return the view's DataFrame if `share` has materialized it, otherwise `None`."""
        return self._shared.get(view)


def with_stored_factors(snapshot: Snapshot, readings: DataFrame) -> DataFrame:
    """Apply date-specific emission factors on backfilled dates, and fixed factors otherwise."""
    factors = snapshot.read(catalog.FUEL_FACTORS)
    if not snapshot.has(catalog.BACKFILLED_FACTORS):
        return with_factors(readings, factors)
    return with_factors_by_date(
        readings, factors, snapshot.read(catalog.BACKFILLED_FACTORS)
    )


def include_upstream(targets: Iterable[Table]) -> set[Table]:
    """Return the targets and all their transitive dependencies."""
    required_tables = set(targets)
    for table in reversed(UPSTREAM):
        if table in required_tables:
            required_tables.update(UPSTREAM[table])
    return required_tables


def get_source_tables(table: Table) -> set[Table]:
    """Return the source tables that a relation depends on, directly or transitively."""
    return {
        SOURCE_BY_STAGING_VIEW.get(relation, relation)
        for relation in include_upstream([table])
        if not UPSTREAM[relation]
    }


def control_totals(resolver: RelationResolver, tables: Iterable[Table]) -> DataFrame:
    """Return each relation's row count, total MWh and total CO2 for reconciliation."""

    def build_sum_expr(table: Table, *candidate_columns: str) -> str:
        return next(
            (f"sum({c})" for c in candidate_columns if c in table.columns),
            "double(NULL)",
        )

    return union_all(
        resolver(table).selectExpr(
            f"'{table.name}' AS relation",
            "count(*) AS row_count",
            f"{build_sum_expr(table, 'generation_mwh', 'load_mwh')} AS total_mwh",
            f"{build_sum_expr(table, 'estimated_co2_kg', CO2)} AS total_co2_kg",
        )
        for table in tables
    )
