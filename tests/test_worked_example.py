"""End-to-end tests on a small grid, from initial load to reports, with hand-calculated results.

The grid is synthetic. VALE generates 100 MWh per hour: 10 from gas at 400 kg/MWh, 10 from each
of three carbon-free plants, and 60 split between coal at 1,000 kg/MWh and wind. The hourly
intensity is therefore 10 * coal MWh + 40:

    03:00 to 05:00   coal 10   140 kg/MWh
    18:00 to 20:00   coal 50   540 kg/MWh
    other hours      coal 30   340 kg/MWh

Hourly intensities sum to 3 * 140 + 3 * 540 + 18 * 340 = 8,160 per day. The dairy uses 2 MWh per
hour (16,320 kg of CO2 per day) and the pump uses 0.5 MWh per hour (4,080 kg per day).

The second delivery adds the next day and the dairy's ownership change. It also corrects noon on
the first day: an extra 100 MWh of wind halves the intensity to 170, and the dairy's load is 6 MWh.
"""

from dataclasses import replace
from types import SimpleNamespace

import pytest

from tests.comparison import assert_same_rows
from tests.rows import DAY, NEXT_DAY, at
from wattledger import catalog
from wattledger.operators.facility import CO2
from wattledger.operators.reports import (
    build_facility_report,
    filter_by_values,
    build_window_report,
)
from wattledger.plans.build import TABLES_ONLY, BuildOptions, build
from wattledger.plans.load import SOURCE_TABLES, load_delivery
from wattledger.sources.warehouse import Warehouse

FACTORS = {
    "coal": 1000.0,
    "gas": 400.0,
    "wind": 0.0,
    "dam": 0.0,
    "tide": 0.0,
    "spring": 0.0,
}
CONSTANT_MWH_BY_FUEL = {"gas": 10.0, "dam": 10.0, "tide": 10.0, "spring": 10.0}
COAL_BY_HOUR = [30.0] * 3 + [10.0] * 3 + [30.0] * 12 + [50.0] * 3 + [30.0] * 3
KWH_BY_FACILITY = {"dairy": 2000.0, "pump": 500.0}
NOON, SALE = at(12), at(30)

MARTS = (
    catalog.GRID_FACT,
    catalog.FACILITY_FACT,
    catalog.FACILITY_DAILY,
    catalog.CLEANER_WINDOWS,
    catalog.REGION_DAILY,
)


def make_daily_generation_rows(start_hour):
    return [
        (f"{fuel}{hour}", "VALE", at(hour), fuel, mwh, at(start_hour + 24))
        for hour, coal_mwh in enumerate(COAL_BY_HOUR, start_hour)
        for fuel, mwh in (
            CONSTANT_MWH_BY_FUEL | {"coal": coal_mwh, "wind": 60 - coal_mwh}
        ).items()
    ]


def make_daily_load_rows(start_hour):
    return [
        (f"{facility}{hour}", facility, at(hour), kwh, at(start_hour + 24))
        for hour in range(start_hour, start_hour + 24)
        for facility, kwh in KWH_BY_FACILITY.items()
    ]


@pytest.fixture(scope="module")
def example(spark, frame, delivery, tmp_path_factory):
    facility_rows = [
        (facility, facility.title(), "VALE", "Seller", at(0))
        for facility in KWH_BY_FACILITY
    ]
    first_delivery = delivery(
        1, make_daily_generation_rows(0), make_daily_load_rows(0), facility_rows
    )
    second_delivery = delivery(
        2,
        [
            *make_daily_generation_rows(24),
            ("more wind", "VALE", NOON, "wind", 130.0, at(48)),
        ],
        [*make_daily_load_rows(24), ("more load", "dairy", NOON, 6000.0, at(48))],
        [("dairy", "Dairy", "VALE", "Buyer", SALE)],
    )
    factors_df = frame(
        catalog.FUEL_FACTORS, *((fuel, kg, kg == 0) for fuel, kg in FACTORS.items())
    )

    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("example")), name="example"
    )
    warehouse.publish_table(
        catalog.GRID_REGIONS, frame(catalog.GRID_REGIONS, ("VALE", "UTC"))
    )
    load_delivery(warehouse, first_delivery)
    report = build(warehouse, BuildOptions(factors=factors_df, gate=True, totals=True))
    initial_snapshot = warehouse.latest()
    load_delivery(warehouse, second_delivery)
    build(warehouse, TABLES_ONLY)
    return SimpleNamespace(
        warehouse=warehouse,
        factors=factors_df,
        first=first_delivery,
        second=second_delivery,
        report=report,
        before=initial_snapshot,
        after=warehouse.latest(),
    )


def test_all_checks_pass_and_are_recorded(example):
    assert not example.report.failed and not example.report.skipped
    assert example.before.read(catalog.CHECK_RESULTS).filter("passed").count() == 91


def test_row_counts(spark, example):
    def get_row_counts(snapshot):
        return [snapshot.read(table).count() for table in (*SOURCE_TABLES, *MARTS)]

    assert get_row_counts(example.before) == [144, 48, 2, 24, 48, 2, 1, 1]
    assert get_row_counts(example.after) == [289, 97, 2, 48, 96, 4, 2, 2]
    assert spark.table("example_intermediate.latest_generation").count() == 288
    assert spark.table("example_marts.cleaner_windows").count() == 2


def test_control_totals_after_initial_build(example):
    assert_same_rows(
        example.before.read(catalog.CONTROL_TOTALS),
        [
            ("fuel_factors", 6, None, None),
            ("stage_generation", 144, 2400.0, None),
            ("latest_generation", 144, 2400.0, None),
            ("grid_totals_hourly", 24, 2400.0, 816_000.0),
            ("grid_intensity_hourly", 24, 2400.0, 816_000.0),
            ("region_daily", 1, 2400.0, 816_000.0),
            ("cleaner_windows", 1, None, None),
            ("stage_facilities", 2, None, None),
            ("facility_history", 2, None, None),
            ("dim_facilities", 2, None, None),
            ("stage_facility_load", 48, 60.0, None),
            ("latest_load", 48, 60.0, None),
            ("facility_emissions_hourly", 48, 60.0, 20_400.0),
            ("facility_emissions_daily", 2, 60.0, 20_400.0),
        ],
    )


def test_late_corrections_update_grid_and_facility_facts(example):
    def get_noon_metrics(snapshot):
        grid_row = filter_by_values(
            snapshot.read(catalog.GRID_FACT), {"hour_utc": NOON}
        ).first()
        dairy_key = {"hour_utc": NOON, "facility_id": "dairy"}
        dairy_row = filter_by_values(
            snapshot.read(catalog.FACILITY_FACT), dairy_key
        ).first()
        rates = grid_row.production_co2_kg_per_mwh, grid_row.carbon_free_share
        return (
            grid_row.generation_mwh,
            grid_row.estimated_co2_kg,
            *rates,
            dairy_row.load_mwh,
            dairy_row[CO2],
        )

    assert get_noon_metrics(example.before) == (100, 34_000, 340, 0.6, 2, 680)
    assert get_noon_metrics(example.after) == (200, 34_000, 170, 0.8, 6, 1020)


def test_reports_reflect_corrections(example):
    assert build_facility_report(
        example.after.read(catalog.FACILITY_DAILY)
    ).collect() == [
        ("dairy", DAY, 52, 16_320 - 680 + 1020, 320.38),
        ("pump", DAY, 12, 4080 - 170 + 85, 332.92),
        ("dairy", NEXT_DAY, 48, 16_320, 340),
        ("pump", NEXT_DAY, 12, 4080, 340),
    ]
    assert build_window_report(
        example.after.read(catalog.CLEANER_WINDOWS)
    ).collect() == [
        ("VALE", DAY, at(3), 3 * (540 - 140)),
        ("VALE", NEXT_DAY, at(27), 3 * (540 - 140)),
    ]
    assert_same_rows(
        example.after.read(catalog.REGION_DAILY),
        [
            ("VALE", DAY, 24, 2500.0, 816_000.0, 326.4, 0),
            ("VALE", NEXT_DAY, 24, 2400.0, 816_000.0, 340.0, 0),
        ],
    )


def test_ownership_change_creates_new_scd2_version(example):
    history_df = example.after.read(catalog.FACILITY_HISTORY)
    assert_same_rows(
        history_df.select("facility_id", "owner_name", "valid_from", "valid_to"),
        [
            ("dairy", "Seller", at(0), SALE),
            ("dairy", "Buyer", SALE, None),
            ("pump", "Seller", at(0), None),
        ],
    )


def test_replays_and_full_refresh_are_idempotent(example):
    warehouse = example.warehouse
    assert not load_delivery(warehouse, example.first).loaded
    assert warehouse.latest().number == example.after.number

    assert load_delivery(warehouse, example.second).loaded
    for options in (TABLES_ONLY, replace(TABLES_ONLY, full_refresh=True)):
        build(warehouse, options)
        for table in (*SOURCE_TABLES, catalog.FACILITY_HISTORY, *MARTS):
            assert_same_rows(warehouse.read(table), example.after.read(table))
