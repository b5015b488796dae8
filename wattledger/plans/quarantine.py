"""Quarantine invalid readings together with their failure reasons."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger import catalog
from wattledger.catalog import Table
from wattledger.plans.relations import RelationResolver
from wattledger.quality.faults import with_fault_reasons
from wattledger.runtime.frames import union_all
from wattledger.runtime.threads import run_concurrently
from wattledger.sources.warehouse import Transaction, Warehouse


class _QuarantineSpec(NamedTuple):
    staged: Table
    amount: str
    parent: Table
    accepted: Table
    quarantined: Table


_QUARANTINE_SPECS = (
    _QuarantineSpec(
        catalog.STAGE_GENERATION,
        "generation_mwh",
        catalog.FUEL_FACTORS,
        catalog.ACCEPTED_GENERATION,
        catalog.QUARANTINED_GENERATION,
    ),
    _QuarantineSpec(
        catalog.STAGE_FACILITY_LOAD,
        "load_mwh",
        catalog.FACILITIES,
        catalog.ACCEPTED_LOAD,
        catalog.QUARANTINED_LOAD,
    ),
)


def quarantine_readings(warehouse: Warehouse) -> DataFrame:
    """Split both staged logs into accepted and quarantined tables, and list quarantined readings.

    Nothing is committed unless the row counts of each pair of tables add up to that of its log.
    """
    with warehouse.transaction() as tx:
        run_concurrently(
            tx.spark,
            *(partial(_write_quarantine_split, tx, spec) for spec in _QUARANTINE_SPECS),
        )
    return union_all(
        warehouse.read(spec.quarantined).select(
            F.lit(spec.staged.name).alias("relation"), "reading_id", "reasons"
        )
        for spec in _QUARANTINE_SPECS
    )


def _write_quarantine_split(tx: Transaction, spec: _QuarantineSpec) -> None:
    staged_df = RelationResolver(tx)(spec.staged)
    flagged_df = with_fault_reasons(
        staged_df, spec.amount, spec.parent.key[0], tx.read(spec.parent)
    )

    def write_and_count(table: Table, condition: str) -> int:
        tx.replace(table, flagged_df.filter(condition).select(*table.columns))
        return tx.read(table).count()

    total_count, accepted_count, quarantined_count = run_concurrently(
        tx.spark,
        staged_df.count,
        partial(write_and_count, spec.accepted, "reasons = ''"),
        partial(write_and_count, spec.quarantined, "reasons <> ''"),
    )
    if accepted_count + quarantined_count != total_count:
        raise RuntimeError(
            f"{spec.staged.name} has {total_count} rows, but {accepted_count} were accepted"
            f" and {quarantined_count} quarantined"
        )
