"""Tests for warehouse refreshes, quality checks, backfills, restarts and migrations."""

import shutil
from dataclasses import replace

import pytest

from tests.comparison import assert_same_rows
from tests.rows import DAY, NEXT_DAY, at, collect_as_dict, column, get_rewritten_days
from wattledger import catalog
from wattledger.operators.facility import CO2, build_facility_fact
from wattledger.plans import migrate
from wattledger.plans.audit import run_audit, select_checks
from wattledger.plans.backfill import backfill
from wattledger.plans.build import TABLES_ONLY, build, run_deliveries
from wattledger.plans.deletion import delete_where, withdraw
from wattledger.plans.load import SOURCE_TABLES, land, load_delivery
from wattledger.plans.uploads import apply_uploads
from wattledger.quality.rules import non_negative
from wattledger.quality.suites import FULL_SUITE
from wattledger.sources.meter_uploads import HEADER
from wattledger.sources.warehouse import Warehouse

DATE_PARTITIONED_TABLES = (
    catalog.GRID_FACT,
    catalog.FACILITY_FACT,
    catalog.FACILITY_DAILY,
    catalog.CLEANER_WINDOWS,
    catalog.REGION_DAILY,
)
NON_NEGATIVE_LOAD_CHECKS = {catalog.STAGE_FACILITY_LOAD: [non_negative("load_mwh")]}


@pytest.fixture(scope="module")
def built_once(spark, frame, delivery, tmp_path_factory):
    """Build a two-day warehouse: coal in region R, wind in S, and one 1 MWh reading a day for facility F in R."""
    warehouse_dir = tmp_path_factory.mktemp("built")
    warehouse = Warehouse(spark, str(warehouse_dir))
    generation_rows = [
        (f"{region}{hour}", region, at(hour), fuel, 1.0, at(hour + 1))
        for region, fuel in (("R", "coal"), ("S", "wind"))
        for hour in (0, 1, 2, 24, 25, 26)
    ]
    load_rows = [(f"F{hour}", "F", at(hour), 1000.0, at(hour + 1)) for hour in (0, 24)]
    load_delivery(
        warehouse,
        delivery(1, generation_rows, load_rows, [("F", "Mill", "R", "A", at(0))]),
    )
    factors_df = frame(
        catalog.FUEL_FACTORS, ("coal", 1000.0, False), ("wind", 0.0, True)
    )
    build(warehouse, replace(TABLES_ONLY, factors=factors_df))
    return warehouse_dir


@pytest.fixture
def built(spark, built_once, tmp_path):
    return Warehouse(spark, str(shutil.copytree(built_once, tmp_path / "built")))


def read_daily_co2(warehouse):
    return collect_as_dict(warehouse.read(catalog.FACILITY_DAILY), "date_utc", CO2)


def wind(hour, arrival):
    return (f"wind{hour}", "R", at(hour), "wind", 3.0, arrival)


@pytest.mark.parametrize("arrival", [at(5), None], ids=["backdated", "undated"])
def test_full_refresh_includes_readings_missed_by_watermark(built, delivery, arrival):
    load_delivery(built, delivery(2, [wind(0, arrival), wind(24, at(27))]))
    build(built, TABLES_ONLY)
    assert read_daily_co2(built) == {DAY: 1000, NEXT_DAY: 250}
    build(built, replace(TABLES_ONLY, full_refresh=True))
    assert read_daily_co2(built) == {DAY: 250, NEXT_DAY: 250}


def test_build_restores_truncated_grid_fact_and_deleted_facility_hour(built):
    delete_where(built, catalog.GRID_FACT, "true")
    delete_where(built, catalog.FACILITY_FACT, f"date(hour_utc) = '{DAY}'")
    build(built, TABLES_ONLY)
    assert built.read(catalog.GRID_FACT).count() == 12
    assert read_daily_co2(built) == {DAY: 1000, NEXT_DAY: 1000}


def test_incremental_refresh_skips_partitions_without_new_data(built, delivery):
    before_df = built.read(catalog.GRID_FACT)
    run_deliveries(built, [delivery(2, [wind(24, at(30))])], TABLES_ONLY)
    assert get_rewritten_days(before_df, built.read(catalog.GRID_FACT)) == {
        str(NEXT_DAY)
    }
    region_df = built.read(catalog.REGION_DAILY).filter("region = 'R'")
    assert collect_as_dict(region_df, "date_utc", "generation_mwh") == {
        DAY: 3,
        NEXT_DAY: 6,
    }


def test_out_of_order_delivery_is_loaded_or_rejected_once(built, delivery):
    late_deliveries = [
        delivery(-1, [wind(0, at(1))]),
        delivery(0, load=[("F1", "F", at(1), 500.0, None)]),
    ]
    receipts = run_deliveries(built, late_deliveries, TABLES_ONLY).receipts
    assert [(receipt.batch_id, receipt.status) for receipt in receipts] == [
        (-1, "refused"),
        (0, "loaded"),
    ]
    assert read_daily_co2(built) == {DAY: 1500, NEXT_DAY: 1000}
    assert run_deliveries(built, late_deliveries, TABLES_ONLY).receipts == []


def test_withdraw_removes_readings_from_facts_and_marts(built, delivery):
    run_deliveries(
        built, [delivery(2, load=[("more", "F", at(0), 3000.0, at(30))])], TABLES_ONLY
    )
    snapshot_before = built.latest()
    withdraw(built, generation="reading_id = 'R1'", load="reading_id = 'more'")
    assert read_daily_co2(built) == {DAY: 1000, NEXT_DAY: 1000}
    windows_df = built.read(catalog.CLEANER_WINDOWS).filter("region = 'R'")
    assert column(windows_df, "date_utc") == [NEXT_DAY]
    for table in DATE_PARTITIONED_TABLES:
        assert get_rewritten_days(snapshot_before.read(table), built.read(table)) == {
            str(DAY)
        }

    for expected_days in ({str(DAY), str(NEXT_DAY)}, set()):
        mart_df = built.read(catalog.FACILITY_DAILY)
        withdraw(built, generation="reading_id = 'R0'", load="reading_id = 'F24'")
        assert read_daily_co2(built) == {DAY: None}
        assert (
            get_rewritten_days(mart_df, built.read(catalog.FACILITY_DAILY))
            == expected_days
        )
    assert built.latest().entry(catalog.FACILITY_HISTORY) == snapshot_before.entry(
        catalog.FACILITY_HISTORY
    )


def test_uploads_update_daily_mart_and_return_receipt_per_reading(built, frame):
    def make_line(reading_id, local_hour, time_zone="UTC", arrival=at(40)):
        return f"{reading_id},F,{at(local_hour)},{time_zone},2000,{arrival}"

    well_formed_lines = [
        HEADER,
        make_line("newer", 0),
        make_line("first", 1, arrival=at(-99)),
        make_line("older", 24, arrival=at(0)),
        make_line("F0", 2),
        make_line("half", 6, "Asia/Kolkata"),
        make_line("gap", 2, "Europe/Vienna"),
    ]
    file_lines = [
        *(("good", line) for line in well_formed_lines),
        ("bad", make_line("lost", 25)),
        ("bad", "junk"),
    ]
    lines_df = frame(
        catalog.METER_CSV_LINES, *((n, *row) for n, row in enumerate(file_lines))
    )
    receipts_df, failed_files_df = apply_uploads(built, lines_df)
    assert_same_rows(
        receipts_df.select(
            "reading_id", "outcome", "replaced_reading_id", "day_co2_kg"
        ),
        [
            ("newer", "current", "F0", 4000.0),
            ("first", "current", None, 4000.0),
            ("older", "superseded", None, None),
            ("F0", "already_stored", None, None),
            ("half", "off_hour", None, None),
            ("gap", "skipped", None, None),
        ],
    )
    assert_same_rows(failed_files_df, [("bad", 1)])
    assert set(column(built.read(catalog.UPLOADS_SET_ASIDE), "reading_id")) == {
        "F0",
        "half",
        "gap",
    }
    apply_uploads(built, lines_df)
    assert read_daily_co2(built) == {DAY: 4000, NEXT_DAY: 1000}
    assert built.read(catalog.FACILITY_LOAD).count() == 5


def test_run_deliveries_records_check_failures_per_delivery(built, delivery):
    options = replace(
        TABLES_ONLY,
        suite=NON_NEGATIVE_LOAD_CHECKS,
        targets=(catalog.STAGE_FACILITY_LOAD,),
    )
    deliveries = [
        delivery(2, load=[("sound", "F", at(1), 1.0, None)]),
        delivery(3, [wind(0, at(1))], [("refused", "F", at(1), -1.0, None)]),
        delivery(4, load=[("negative", "F", at(1), -1.0, None)]),
    ]
    assert run_deliveries(built, deliveries, options).failed
    delete_where(built, catalog.FACILITY_LOAD, "load_kwh < 0")
    assert not build(built, options).failed
    assert_same_rows(
        built.read(catalog.CHECK_HISTORY).drop(*catalog.CHECK_RESULTS.key),
        [(0, 2, 0, True, None), (1, 4, 1, False, 1), (2, None, 0, True, -1)],
    )


def test_audit_detects_violations_without_modifying_warehouse(built, warehouse):
    suite = select_checks(
        FULL_SUITE, ["stage_generation"], ["relationships", "non_negative"]
    )
    assert not run_audit(built, suite).failed
    delete_where(built, catalog.FUEL_FACTORS, "fuel_type = 'coal'")
    version_before = built.latest().number
    report = run_audit(built, suite)
    assert report.failed and [result.failures for result in report.results] == [0, 6]
    assert built.latest().number == version_before
    with pytest.raises(ValueError, match="no checks match stage_generatoin"):
        select_checks(FULL_SUITE, ["stage_generatoin"])
    with pytest.raises(LookupError, match="grid_generation has not been published"):
        run_audit(warehouse, suite)


def test_region_change_recomputes_all_days_for_facility(built, delivery):
    region_change = delivery(2, facilities=[("F", "Mill", " s", "A", at(30))])
    run_deliveries(built, [region_change], TABLES_ONLY)
    assert read_daily_co2(built) == {DAY: 0, NEXT_DAY: 0}
    assert collect_as_dict(
        built.read(catalog.FACILITY_HISTORY), "version_no", "region"
    ) == {1: "R", 2: "S"}


def test_incremental_refresh_matches_full_rebuild(built, delivery):
    unknown_facility_rows = [
        (f"G{hour}", "G", at(hour), 500.0, None) for hour in (0, 1, 25)
    ]
    null_key_rows = [("a", None, None, 1.0, None), ("b", None, None, 2.0, None)]
    correction = ("more", "F", at(0), 2000.0, at(30))
    deliveries = [
        delivery(2, [wind(24, at(30))], [*unknown_facility_rows, null_key_rows[0]]),
        delivery(
            3,
            [wind(0, at(31))],
            [correction, null_key_rows[1]],
            [("G", "", "R", "A", at(0))],
        ),
    ]
    run_deliveries(
        built, deliveries, replace(TABLES_ONLY, targets=(catalog.FACILITY_FACT,))
    )
    rebuilt_df = build_facility_fact(
        *map(built.read, (*SOURCE_TABLES, catalog.FUEL_FACTORS))
    )
    assert_same_rows(built.read(catalog.FACILITY_FACT), rebuilt_df)


def test_build_without_sources_fails_and_publishes_nothing(warehouse):
    with pytest.raises(LookupError, match="has not been published"):
        build(warehouse, TABLES_ONLY)
    assert warehouse.latest().number == 0


def test_missing_facility_register_does_not_expire_history_records(warehouse, frame):
    history_row = ("F", "Mill", "R", "A", at(0), 1, "key", at(0), None)
    warehouse.publish_table(
        catalog.FACILITY_HISTORY, frame(catalog.FACILITY_HISTORY, history_row)
    )
    build(warehouse, replace(TABLES_ONLY, targets=(catalog.DIM_FACILITIES,)))
    assert_same_rows(warehouse.read(catalog.DIM_FACILITIES), [history_row[:5]])


def test_backfill_raises_on_unprocessed_readings(built, delivery):
    load_delivery(built, delivery(2, [wind(0, at(30)), wind(24, at(31))]))
    with pytest.raises(ValueError, match="unprocessed readings"):
        backfill(built, NEXT_DAY, NEXT_DAY)


def test_build_rejects_backdated_register_snapshot(built, delivery):
    load_delivery(built, delivery(2, facilities=[("G", "Forge", "R", "A", at(0))]))
    with pytest.raises(ValueError, match="history already reaches"):
        build(built, replace(TABLES_ONLY, observed_at=at(0)))


def test_quality_gate_skips_downstream_tables_until_checks_pass(built, delivery):
    gated_options = replace(TABLES_ONLY, suite=NON_NEGATIVE_LOAD_CHECKS, gate=True)
    load_delivery(
        built, delivery(2, [wind(0, at(30))], [("bad", "F", at(24), -1.0, at(30))])
    )

    report = build(built, gated_options)
    assert report.failed and report.blocked == {catalog.STAGE_FACILITY_LOAD}
    assert report.skipped == {
        catalog.LATEST_LOAD,
        catalog.FACILITY_FACT,
        catalog.FACILITY_DAILY,
    }
    assert column(built.read(catalog.CHECK_RESULTS), "failures") == [1]
    assert built.read(catalog.GRID_FACT).filter("fuel_count = 2").count() == 1
    assert read_daily_co2(built) == {DAY: 1000, NEXT_DAY: 1000}

    delete_where(built, catalog.FACILITY_LOAD, "load_kwh < 0")
    assert not build(built, gated_options).failed
    assert read_daily_co2(built) == {DAY: 250, NEXT_DAY: 1000}


def test_backfill_rewrites_only_its_date_range_and_persists_after_corrections(
    built, frame, delivery
):
    snapshot_before = built.latest()
    factor_versions_df = frame(
        catalog.FACTOR_VERSIONS,
        ("coal", at(0), 1, 800.0, False),
        ("wind", at(0), 1, 0.0, True),
    )
    for _ in range(2):
        backfill(built, NEXT_DAY, NEXT_DAY, factor_versions_df)
        assert read_daily_co2(built) == {DAY: 1000, NEXT_DAY: 800}
    windows_df = built.read(catalog.CLEANER_WINDOWS).filter("region = 'R'")
    assert collect_as_dict(windows_df, "date_utc", "best_co2_kg_per_mwh") == {
        DAY: 1000,
        NEXT_DAY: 800,
    }
    assert built.latest().entry(catalog.FACILITY_HISTORY) == snapshot_before.entry(
        catalog.FACILITY_HISTORY
    )
    for table in DATE_PARTITIONED_TABLES:
        assert get_rewritten_days(snapshot_before.read(table), built.read(table)) == {
            str(NEXT_DAY)
        }

    run_deliveries(
        built, [delivery(2, [wind(0, at(30)), wind(24, at(30))])], TABLES_ONLY
    )
    assert read_daily_co2(built) == {DAY: 250, NEXT_DAY: 200}
    factors_df = frame(
        catalog.FUEL_FACTORS, ("coal", 400.0, False), ("wind", 0.0, True)
    )
    build(built, replace(TABLES_ONLY, factors=factors_df, full_refresh=True))
    assert read_daily_co2(built) == {DAY: 100, NEXT_DAY: 200}

    backfill(built, DAY, DAY, frame(catalog.FACTOR_VERSIONS))
    build(built, replace(TABLES_ONLY, full_refresh=True))
    assert read_daily_co2(built) == {DAY: None, NEXT_DAY: 200}


@pytest.fixture
def corrections(delivery):
    ownership_change = ("F", "Mill", "R", "B", at(30))
    return [
        delivery(
            2,
            [wind(0, at(30))],
            [("more", "F", at(0), 2000.0, at(30))],
            [ownership_change],
        )
    ]


def test_migration_copies_all_data_and_reimport_is_idempotent(
    built, warehouse, frame, tmp_path
):
    backfill(
        built,
        DAY,
        NEXT_DAY,
        frame(catalog.FACTOR_VERSIONS, ("coal", at(0), 1, 8.0, False)),
    )
    migrate.migrate(built, warehouse, str(tmp_path / "csv"))
    migrate.import_sources(warehouse, str(tmp_path / "csv"))
    for table in (*SOURCE_TABLES, catalog.FACILITY_DAILY):
        assert_same_rows(warehouse.read(table), built.read(table))


@pytest.mark.parametrize(
    ("reading_id", "complaint"),
    [("stray", "facility_load was"), ("F0", "daily marts differ")],
)
def test_migration_raises_on_data_mismatch(
    built, warehouse, frame, tmp_path, reading_id, complaint
):
    existing_df = frame(catalog.FACILITY_LOAD, (reading_id, "F", at(0), 5.0, at(1)))
    warehouse.publish_table(catalog.FACILITY_LOAD, existing_df)
    with pytest.raises(migrate.MigrationError, match=complaint):
        migrate.migrate(built, warehouse, str(tmp_path / "csv"))


def test_migration_writes_compressed_files(built, warehouse, tmp_path):
    migrate.export_sources(built, str(tmp_path / "csv"))
    migrate.import_sources(warehouse, str(tmp_path / "csv"))
    assert {file.suffix for file in (tmp_path / "csv").rglob("part-*")} == {".gz"}
    assert all(
        ".zstd." in file for file in warehouse.read(catalog.FACILITY_LOAD).inputFiles()
    )


def test_bulk_load_deduplicates_by_id(built, frame):
    table = catalog.FACILITY_LOAD
    new_rows = [
        ("once", "F", None, 1.0, None),
        ("twice", "F", at(1), 2.0, at(2)),
        (None,) * 5,
    ]
    duplicates = [
        ("twice", "F", at(30), 1.0, at(3)),
        ("F0", "G", at(5), 9.0, None),
        *new_rows[1:],
    ]
    with built.transaction() as tx:
        assert_same_rows(
            land(tx, table, frame(table, *duplicates, *new_rows), bulk=True), new_rows
        )
        assert land(tx, table, frame(table, *new_rows[:2]), bulk=True).isEmpty()
