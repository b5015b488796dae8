"""Backfill of a date range, typically after the emission factors have changed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.catalog import BACKFILLED_FACTORS
from wattledger.operators.grid import expand_factors_by_date
from wattledger.plans.refresh import require_grid_up_to_date, restate_days
from wattledger.sources.days import NO_DAYS, day_range
from wattledger.sources.warehouse import Warehouse


def backfill(
    warehouse: Warehouse,
    first: date,
    last: date,
    factor_versions: DataFrame | None = None,
) -> None:
    """Recompute the grid fact and its downstream fact and marts from `first` through `last`.

    No other dates are written, and all tables are committed atomically. Each date retains the
    `factor_versions` it was last backfilled with, for use in later corrections and full
    refreshes. All other dates continue to use the fixed factors.
    """
    days = day_range(first, last)
    with warehouse.transaction() as tx:
        require_grid_up_to_date(tx)
        if factor_versions is not None:
            retained_factors = tx.read(BACKFILLED_FACTORS).filter(
                ~F.col("date_utc").between(first, last)
            )
            new_factors = expand_factors_by_date(factor_versions, first, last)
            tx.replace(BACKFILLED_FACTORS, retained_factors.unionByName(new_factors))
        restate_days(tx, days, NO_DAYS)
