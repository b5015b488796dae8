"""Queries for staging source tables and resolving reading revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger import catalog
from wattledger.catalog import Table
from wattledger.functions.keys import row_key
from wattledger.operators import revisions
from wattledger.plans.relations import SOURCE_BY_STAGING_VIEW
from wattledger.queries.inputs import Inputs
from wattledger.runtime.frames import union_with_labels


def stage_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a view of the generation revisions with normalized region and fuel labels."""
    return _read_staged_view(Inputs(spark, folder), catalog.STAGE_GENERATION)


def stage_facility_load(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a view of the meter revisions in MWh."""
    return _read_staged_view(Inputs(spark, folder), catalog.STAGE_FACILITY_LOAD)


def stage_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a view of the facility register with normalized names, owners and regions."""
    return _read_staged_view(Inputs(spark, folder), catalog.STAGE_FACILITIES)


def latest_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest generation reading for each region, hour and fuel."""
    return Inputs(spark, folder).latest_generation()


def latest_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest meter reading for each facility and hour."""
    return Inputs(spark, folder).latest_load()


def revision_trail(spark: SparkSession, folder: str, shown: int = 10) -> DataFrame:
    """Return the first `shown` revisions of each corrected generation reading, in order."""
    staged = Inputs(spark, folder).staged_generation()
    return revisions.get_revision_history(staged, catalog.LATEST_GENERATION.key, shown)


def grain_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return grid-hour and facility-hour surrogate keys for systems that reference fact rows."""
    inputs = Inputs(spark, folder)
    hours_by_kind = {
        "grid": inputs.staged_generation().selectExpr("region AS entity", "hour_utc"),
        "facility": inputs.staged_load().selectExpr(
            "facility_id AS entity", "hour_utc"
        ),
    }
    natural_keys = union_with_labels("kind", hours_by_kind).dropna().distinct()
    return natural_keys.withColumn("row_key", row_key("entity", "hour_utc"))


def _read_staged_view(inputs: Inputs, table: Table) -> DataFrame:
    return inputs.spark.table(
        inputs.warehouse(SOURCE_BY_STAGING_VIEW[table], named=True).names.of(table)
    )
