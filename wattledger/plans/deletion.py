"""Delete stored rows, and retract readings from the logs and their downstream tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.catalog import (
    FACILITY_FACT,
    FACILITY_LOAD,
    GRID_FACT,
    GRID_GENERATION,
    Table,
)
from wattledger.operators.staging import stage_generation, stage_load
from wattledger.plans.refresh import require_grid_up_to_date, restate_hours
from wattledger.plans.scope import RefreshScope
from wattledger.runtime.scratch import COMPRESSION_OPTIONS, workspace
from wattledger.runtime.threads import run_concurrently
from wattledger.sources.days import ALL_DAYS, NO_DAYS, Days, collect_distinct_days
from wattledger.sources.warehouse import Transaction, Warehouse

Condition = Column | str


def delete_where(warehouse: Warehouse, table: Table, condition: Condition) -> None:
    """Delete the rows where `condition` is true. Rows where it evaluates to null are kept.

    Only day partitions with matching rows are rewritten, and a partition may be dropped entirely.
    """
    with warehouse.transaction() as tx:
        _delete_rows(tx, table, condition)


def withdraw(
    warehouse: Warehouse, generation: Condition = "false", load: Condition = "false"
) -> None:
    """Delete matching readings from both logs, and restate their hours in every fact and mart.

    The latest remaining revision replaces a deleted one, and hours or days with no readings left
    are removed. All changes are committed atomically. The facility history is not modified.
    """
    with warehouse.transaction() as tx, workspace(
        tx.spark, **COMPRESSION_OPTIONS
    ) as materializer:
        require_grid_up_to_date(tx)

        def delete_readings(
            log_table: Table, condition: Condition, stage: Callable, fact: Table
        ) -> RefreshScope:
            affected_keys = (
                stage(tx.read(log_table).filter(condition)).select(*fact.key).distinct()
            )
            return RefreshScope(
                materializer(affected_keys),
                _delete_rows(tx, log_table, condition),
                bulk=True,
            )

        grid_scope, meter_scope = run_concurrently(
            tx.spark,
            partial(
                delete_readings,
                GRID_GENERATION,
                generation,
                stage_generation,
                GRID_FACT,
            ),
            partial(delete_readings, FACILITY_LOAD, load, stage_load, FACILITY_FACT),
        )
        if grid_scope.days or meter_scope.days:
            restate_hours(tx, grid_scope, meter_scope)


def _delete_rows(tx: Transaction, table: Table, condition: Condition) -> Days:
    tx.require(table)
    condition = F.expr(condition) if isinstance(condition, str) else condition
    matching_df = tx.read(table).filter(condition)
    if table.dated_by:
        days = collect_distinct_days(matching_df, table.dated_by)
    else:
        days = NO_DAYS if matching_df.isEmpty() else ALL_DAYS
    if days:
        remaining_df = tx.read(table, days).filter(~condition.eqNullSafe(True))
        tx.replace(table, remaining_df, days, gather=False)
    return days
