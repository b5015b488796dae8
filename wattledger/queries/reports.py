"""Queries for human-readable reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattledger import catalog
from wattledger.operators import reports
from wattledger.operators.facility import aggregate_facility_daily, build_facility_fact
from wattledger.operators.joins import bloom_prefilter
from wattledger.queries.facilities import facility_emissions_daily
from wattledger.queries.inputs import Inputs
from wattledger.queries.windows import cleaner_windows
from wattledger.sources.days import is_on_day

LOOKUP_FACILITY = "S0000000"
LOOKUP_DATE = date(2025, 3, 26)


def report_facility_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily MWh, CO2 and intensity from the published mart, rounded and sorted."""
    return reports.build_facility_report(facility_emissions_daily(spark, folder))


def report_cleaner_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Report each day's best start time and CO2 difference from the mart, rounded and sorted."""
    return reports.build_window_report(cleaner_windows(spark, folder))


def report_named_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily emissions with facility names instead of IDs, rounded and sorted."""
    inputs = Inputs(spark, folder)
    return reports.build_named_facility_report(
        inputs.daily(), inputs.staged_facilities()
    )


def point_lookup(
    spark: SparkSession,
    folder: str,
    facility_id: str = LOOKUP_FACILITY,
    day: date = LOOKUP_DATE,
) -> DataFrame:
    """Compute one facility's metrics for a UTC day from that day's load and regional generation."""
    inputs = Inputs(spark, folder)
    date_filter = is_on_day("hour_utc", day)
    facility = reports.filter_by_values(
        inputs.staged_facilities(), {"facility_id": facility_id}
    )
    load = reports.filter_by_values(
        inputs.read(catalog.FACILITY_LOAD), {"facility_id": facility_id}
    )
    generation = bloom_prefilter(
        inputs.staged_generation().filter(date_filter), facility, ["region"]
    )
    factors = inputs.read(catalog.FUEL_FACTORS)
    return aggregate_facility_daily(
        build_facility_fact(generation, load.filter(date_filter), facility, factors)
    )
