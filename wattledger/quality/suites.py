"""Data quality suites run during a build, keyed by relation."""

from __future__ import annotations

from wattledger import catalog
from wattledger.catalog import Table
from wattledger.quality import rules
from wattledger.quality.rules import (
    Rule,
    Suite,
    non_negative,
    not_null,
    unique,
    unique_grain,
)

_OPTIONAL_COLUMNS = {
    catalog.STAGE_FACILITIES: "facility_name",
    catalog.GRID_FACT: "fuel_count",
    catalog.FACILITY_FACT: "carbon_free_share",
}


def get_required_columns(table: Table) -> list[str]:
    """Return the columns of a staged relation or fact table that are checked for nulls."""
    return [name for name in table.columns if name != _OPTIONAL_COLUMNS.get(table)]


def _build_primary_key_rules(column: str, wide: bool = False) -> list[Rule]:
    return [unique(column, wide), not_null(column)]


def _build_not_null_rules(table: Table) -> list[Rule]:
    return [not_null(name) for name in get_required_columns(table)]


INPUT_SUITE: Suite = {
    catalog.GRID_GENERATION: _build_primary_key_rules("reading_id", wide=True),
    catalog.FACILITY_LOAD: _build_primary_key_rules("reading_id", wide=True),
    catalog.FACILITIES: _build_primary_key_rules("facility_id"),
    catalog.FUEL_FACTORS: [
        unique("fuel_type"),
        *_build_not_null_rules(catalog.FUEL_FACTORS),
        non_negative("co2_kg_per_mwh"),
    ],
    catalog.STAGE_GENERATION: [
        unique("reading_id", wide=True),
        *_build_not_null_rules(catalog.STAGE_GENERATION),
        non_negative("generation_mwh"),
        rules.relationships("fuel_type", catalog.FUEL_FACTORS),
    ],
    catalog.STAGE_FACILITY_LOAD: [
        unique("reading_id", wide=True),
        *_build_not_null_rules(catalog.STAGE_FACILITY_LOAD),
        non_negative("load_mwh"),
        rules.relationships("facility_id", catalog.STAGE_FACILITIES),
    ],
    catalog.STAGE_FACILITIES: [
        unique("facility_id"),
        *_build_not_null_rules(catalog.STAGE_FACILITIES),
        rules.accepted_values("region", catalog.GRID_REGIONS),
    ],
}

GRID_SUITE: Suite = {
    catalog.LATEST_GENERATION: [unique_grain(catalog.LATEST_GENERATION.key, wide=True)],
    catalog.GRID_TOTALS: [unique_grain(catalog.GRID_TOTALS.key)],
    catalog.GRID_FACT: [
        unique("grid_hour_id", wide=True),
        *_build_not_null_rules(catalog.GRID_FACT),
        non_negative("generation_mwh"),
        non_negative("estimated_co2_kg"),
        non_negative("carbon_free_generation_mwh"),
        non_negative("production_co2_kg_per_mwh"),
        rules.accepted_range("carbon_free_share", 0, 1),
        rules.generation_mix(),
        rules.grid_days(),
    ],
    catalog.CLEANER_WINDOWS: [
        unique_grain(catalog.CLEANER_WINDOWS.key),
        not_null("best_start_hour_utc"),
        not_null("baseline_co2_kg_per_mwh"),
        not_null("illustrative_co2_difference_kg"),
        non_negative("illustrative_co2_difference_kg"),
    ],
}

FACILITY_SUITE: Suite = {
    catalog.LATEST_LOAD: [unique_grain(catalog.LATEST_LOAD.key, wide=True)],
    catalog.FACILITY_HISTORY: [
        *_build_primary_key_rules("scd_id"),
        rules.one_current(),
    ],
    catalog.DIM_FACILITIES: _build_primary_key_rules("facility_id"),
    catalog.FACILITY_FACT: [
        unique("facility_hour_id", wide=True),
        *_build_not_null_rules(catalog.FACILITY_FACT),
        rules.relationships("facility_id", catalog.DIM_FACILITIES),
        non_negative("load_mwh"),
        non_negative("estimated_production_proxy_co2_kg"),
        rules.grid_coverage(),
    ],
    catalog.FACILITY_DAILY: [
        unique_grain(catalog.FACILITY_DAILY.key),
        not_null("estimated_production_proxy_co2_kg"),
        non_negative("estimated_production_proxy_co2_kg"),
        rules.facility_days(),
        rules.daily_reconciles(),
    ],
}

_REGION_MEASURE_COLUMNS = (
    "generation_mwh",
    "estimated_co2_kg",
    "generation_weighted_co2_kg_per_mwh",
)

REGION_SUITE: Suite = {
    catalog.REGION_DAILY: [
        unique_grain(catalog.REGION_DAILY.key),
        *map(not_null, (*catalog.REGION_DAILY.key, *_REGION_MEASURE_COLUMNS)),
        *map(non_negative, _REGION_MEASURE_COLUMNS),
        rules.region_days(),
    ],
}

CORE_SUITE: Suite = INPUT_SUITE | GRID_SUITE | FACILITY_SUITE
FULL_SUITE: Suite = CORE_SUITE | REGION_SUITE
