"""Record the holdout error of each forecast."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from wattledger.catalog import FORECAST_ERRORS
from wattledger.learning.seasonal import SeasonalModel, compute_holdout_error
from wattledger.plans.scope import upsert_rows
from wattledger.runtime.frames import create_small_dataframe
from wattledger.runtime.scratch import materialize
from wattledger.sources.warehouse import Warehouse


def record_forecast_error(
    warehouse: Warehouse, forecasts: DataFrame, model: SeasonalModel, first_day: date
) -> DataFrame:
    """Upsert the holdout error of the forecasts and their baseline, and return the forecasts.

    The same metrics are attached to the returned forecast column as metadata.
    """
    materialized_df = materialize(forecasts)
    error_metrics = compute_holdout_error(materialized_df, model).first()
    with warehouse.transaction() as tx:
        metrics_df = create_small_dataframe(
            tx.spark, [(model.value, first_day, *error_metrics)], FORECAST_ERRORS.schema
        )
        upsert_rows(tx, FORECAST_ERRORS, metrics_df)
    return materialized_df.withMetadata(
        f"forecast_{model.unit}", error_metrics.asDict()
    )
