"""Data quality queries.

Suite queries return failure counts. The others return violations, so an empty result is a pass.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wattledger import catalog
from wattledger.catalog import Table
from wattledger.operators.facility import build_facility_fact
from wattledger.operators.grid import region_daily
from wattledger.plans.build import BuildOptions, build
from wattledger.plans.load import SOURCE_TABLES
from wattledger.plans.relations import UPSTREAM
from wattledger.quality import checks, rules, suites
from wattledger.queries.inputs import Inputs
from wattledger.runtime.frames import union_with_labels

log = logging.getLogger(__name__)


def check_suite_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the sources, factors and staged relations, and store the results."""
    tables = (*SOURCE_TABLES, catalog.FUEL_FACTORS, catalog.GRID_REGIONS)
    return _run_suite(Inputs(spark, folder), suites.INPUT_SUITE, *tables)


def check_suite_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Validate current generation, the grid fact and the window mart, and store the results."""
    tables = (catalog.GRID_GENERATION, catalog.FUEL_FACTORS)
    return _run_suite(Inputs(spark, folder), suites.GRID_SUITE, *tables)


def check_suite_facility(spark: SparkSession, folder: str) -> DataFrame:
    """Validate current load and the facility history, fact and mart, and store the results."""
    return _run_suite(
        Inputs(spark, folder),
        suites.FACILITY_SUITE,
        *SOURCE_TABLES,
        catalog.FUEL_FACTORS,
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per null in a required column of a staged relation."""
    inputs = Inputs(spark, folder)
    staged_dfs = {
        catalog.STAGE_GENERATION: inputs.staged_generation(),
        catalog.STAGE_FACILITY_LOAD: inputs.staged_load(),
        catalog.STAGE_FACILITIES: inputs.staged_facilities(),
    }
    violations = {
        table.name: checks.find_null_values(
            df, table.key[0], suites.get_required_columns(table)
        )
        for table, df in staged_dfs.items()
    }
    return union_with_labels("relation", violations)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate reading IDs in the deliveries, and whether their records conflict."""
    inputs = Inputs(spark, folder)
    duplicates = {
        table.name: checks.find_duplicate_readings(inputs.read(table))
        for table in (catalog.GENERATION_BATCHES, catalog.LOAD_BATCHES)
    }
    return union_with_labels("table_name", duplicates)


def check_unique_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate facility-hours in the raw log, which a plain sum would double-count."""
    load = Inputs(spark, folder).read(catalog.FACILITY_LOAD)
    return checks.find_duplicate_keys(load, catalog.LATEST_LOAD.key)


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged readings and emission factors with negative values."""
    inputs = Inputs(spark, folder)
    check_targets = (
        (catalog.STAGE_GENERATION, inputs.staged_generation(), "generation_mwh"),
        (catalog.STAGE_FACILITY_LOAD, inputs.staged_load(), "load_mwh"),
        (catalog.FUEL_FACTORS, inputs.read(catalog.FUEL_FACTORS), "co2_kg_per_mwh"),
    )
    violations = {
        table.name: rules.non_negative(amount_column)
        .offenders(df)
        .selectExpr(f"{table.key[0]} AS row_key", f"{amount_column} AS amount")
        for table, df, amount_column in check_targets
    }
    return union_with_labels("relation", violations)


def check_accepted_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Return facilities whose region is not an accepted value."""
    inputs = Inputs(spark, folder)
    accepted_regions = inputs.read(catalog.GRID_REGIONS)
    violations = checks.find_orphan_rows(
        inputs.staged_facilities(), "region", accepted_regions
    )
    return violations.select("facility_id", "region")


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Return readings whose fuel has no factor row or whose facility is not registered."""
    inputs = Inputs(spark, folder)
    foreign_keys = (
        (
            catalog.STAGE_GENERATION,
            inputs.staged_generation(),
            "fuel_type",
            catalog.FUEL_FACTORS,
        ),
        (
            catalog.STAGE_FACILITY_LOAD,
            inputs.staged_load(),
            "facility_id",
            catalog.FACILITIES,
        ),
    )
    orphan_rows = {
        table.name: checks.find_orphan_rows(df, column, inputs.read(parent)).selectExpr(
            "reading_id", f"{column} AS missing_key"
        )
        for table, df, column, parent in foreign_keys
    }
    return union_with_labels("relation", orphan_rows)


def check_share_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return grid hours with a carbon-free share outside [0, 1], e.g. from negative readings."""
    violations = rules.accepted_range("carbon_free_share", 0, 1).offenders(
        Inputs(spark, folder).grid()
    )
    return violations.select(
        "region",
        "hour_utc",
        "generation_mwh",
        "carbon_free_generation_mwh",
        "carbon_free_share",
    )


def check_generation_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return grid hours that do not have exactly six fuels, or whose generation is not positive."""
    violations = rules.generation_mix().offenders(Inputs(spark, folder).grid())
    return violations.select("region", "hour_utc", "fuel_count", "generation_mwh")


def check_grid_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return region-days that have readings, but not for exactly 24 hours."""
    return checks.incomplete_grid_days(Inputs(spark, folder).staged_generation())


def check_region_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return region-days with missing hours, non-positive generation or inconsistent measures."""
    return rules.region_days().offenders(region_daily(Inputs(spark, folder).grid()))


def check_facility_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return facility-days without exactly 24 readings, or with a missing grid intensity."""
    violations = rules.facility_days().offenders(Inputs(spark, folder).daily())
    return violations.select(
        "facility_id", "region", "date_utc", "observed_hours", "matched_grid_hours"
    )


def check_grid_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return current meter readings whose CO2 cannot be estimated, with the reason."""
    inputs = Inputs(spark, folder)
    readings = inputs.latest_load()
    facilities = inputs.staged_facilities()
    return checks.find_readings_without_intensity(readings, facilities, inputs.grid())


def check_daily_reconciles(spark: SparkSession, folder: str) -> DataFrame:
    """Return published facility-days that differ from their hourly sums after deliveries land."""
    inputs = Inputs(spark, folder)
    hourly = build_facility_fact(
        inputs.landed(catalog.GRID_GENERATION),
        inputs.landed(catalog.FACILITY_LOAD),
        inputs.read(catalog.FACILITIES),
        inputs.read(catalog.FUEL_FACTORS),
    )
    return checks.unreconciled_days(inputs.daily(), hourly)


def check_one_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return facilities without exactly one open version, including deregistered ones."""
    return checks.without_one_open_version(Inputs(spark, folder).history())


def _run_suite(inputs: Inputs, suite: rules.Suite, *tables: Table) -> DataFrame:
    warehouse = inputs.warehouse(*tables)
    targets = tuple(table for table in suite if table in UPSTREAM)
    report = build(warehouse, BuildOptions(targets=targets, suite=suite))
    if report.failed_checks:
        log.warning(
            "%d of %d checks failed", len(report.failed_checks), len(report.results)
        )
    return warehouse.read(catalog.CHECK_RESULTS)
