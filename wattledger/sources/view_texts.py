"""SQL templates for views, needed because the Spark catalog cannot store a DataFrame.

Each view returns the same rows as its DataFrame operator. `$name` references another relation.
"""

from __future__ import annotations

from string import Template

from wattledger import catalog
from wattledger.catalog import Table
from wattledger.functions.text import (
    normalize_fuel_sql,
    normalize_region_sql,
    trim_spaces_sql,
)
from wattledger.operators.revisions import NEWEST_FIRST


def _latest(table: Table, staging_table: Table) -> str:
    window = f"PARTITION BY {', '.join(table.key)} ORDER BY {', '.join(NEWEST_FIRST)}"
    return f"""
        SELECT {", ".join(table.columns)}
        FROM (SELECT *, row_number() OVER ({window}) AS place FROM ${staging_table.name})
        WHERE place = 1"""


_VIEW_SQL = {
    catalog.STAGE_GENERATION: f"""
        SELECT reading_id, {normalize_region_sql("region")} AS region, hour_utc,
            {normalize_fuel_sql("fuel_type")} AS fuel_type, generation_mwh, ingested_at
        FROM $grid_generation""",
    catalog.STAGE_FACILITY_LOAD: """
        SELECT reading_id, facility_id, hour_utc, load_kwh / 1000 AS load_mwh, ingested_at
        FROM $facility_load""",
    catalog.STAGE_FACILITIES: f"""
        SELECT facility_id, {trim_spaces_sql("facility_name")} AS facility_name,
            {normalize_region_sql("region")} AS region,
            {trim_spaces_sql("owner_name")} AS owner_name, updated_at
        FROM $facilities""",
    catalog.LATEST_GENERATION: _latest(
        catalog.LATEST_GENERATION, catalog.STAGE_GENERATION
    ),
    catalog.LATEST_LOAD: _latest(catalog.LATEST_LOAD, catalog.STAGE_FACILITY_LOAD),
    catalog.GRID_TOTALS: """
        WITH factors (factor_date, fuel, valid_from, valid_to, co2_kg_per_mwh, is_carbon_free) AS (
            SELECT date_utc, fuel_type, valid_from, valid_to, co2_kg_per_mwh, is_carbon_free
            FROM $backfilled_factors
            UNION ALL
            SELECT NULL, fuel_type, NULL, NULL, co2_kg_per_mwh, is_carbon_free FROM $fuel_factors
        )
        SELECT region, hour_utc, sum(generation_mwh) AS generation_mwh,
            if(count(fuel) = count(*), sum(generation_mwh * co2_kg_per_mwh), NULL)
                AS estimated_co2_kg,
            if(count(fuel) = count(*), sum(if(is_carbon_free, generation_mwh, 0)), NULL)
                AS carbon_free_generation_mwh,
            count(*) AS fuel_count, max(ingested_at) AS ingested_at
        FROM $latest_generation
        LEFT JOIN (SELECT DISTINCT date_utc FROM $backfilled_factors) ON date_utc = date(hour_utc)
        LEFT JOIN factors ON fuel = fuel_type AND factor_date <=> date_utc
            AND (date_utc IS NULL OR valid_from <= hour_utc AND coalesce(hour_utc < valid_to, true))
        GROUP BY region, hour_utc""",
}

VIEW_SQL_TEMPLATES = {view: Template(sql) for view, sql in _VIEW_SQL.items()}
