"""Tests for data quality checks and monitors, with passing and failing cases for every rule."""

import random
from itertools import pairwise

import pytest

from tests.comparison import assert_same_rows
from tests.rows import DAY, FACTORS, NEXT_DAY, at, column
from wattledger import catalog
from wattledger.operators.facility import CO2
from wattledger.plans.quarantine import quarantine_readings
from wattledger.quality import checks, coverage, faults, rules, suites


def failures(table, table_rules, dfs_by_table):
    validation = rules.run_checks({table: table_rules}, dfs_by_table.__getitem__)[table]
    assert all(result.passed == (result.failures == 0) for result in validation.results)
    return [result.failures for result in validation.results]


def test_suites_contain_91_distinct_checks():
    sub_suites = (
        suites.INPUT_SUITE,
        suites.GRID_SUITE,
        suites.FACILITY_SUITE,
        suites.REGION_SUITE,
    )
    assert [sum(map(len, suite.values())) for suite in sub_suites] == [34, 24, 23, 10]
    check_keys = {
        (t.name, r.name, r.column)
        for t, table_rules in suites.FULL_SUITE.items()
        for r in table_rules
    }
    assert len(check_keys) == 91


def test_generic_rules_count_failures(frame):
    dirty_rows = [
        ("coal", 0.0),
        ("wind", -0.0),
        ("x", -1.0),
        ("x", 1.0),
        (None, None),
        (None, 2.0),
    ]
    table = catalog.STAGE_GENERATION
    factors = catalog.FUEL_FACTORS
    cases = [
        (rules.not_null("fuel_type"), 2),
        (rules.non_negative("generation_mwh"), 1),
        (rules.accepted_range("generation_mwh", 0, 1), 2),
        (rules.accepted_range("generation_mwh", 0, 2, inclusive=False), 4),
        (rules.unique("fuel_type"), 1),
        (rules.unique_grain(["fuel_type", "region"]), 2),
        (rules.accepted_values("fuel_type", factors), 1),
        (rules.accepted_values("fuel_type", ["coal", "gas"]), 2),
        (rules.relationships("fuel_type", factors), 2),
    ]
    table_rules, expected_counts = map(list, zip(*cases, strict=True))

    def build_tables(rows):
        readings = ({"fuel_type": fuel, "generation_mwh": mwh} for fuel, mwh in rows)
        return {table: frame(table, *readings), factors: frame(factors, *FACTORS)}

    assert failures(table, table_rules, build_tables(dirty_rows)) == expected_counts
    assert failures(table, table_rules, build_tables([("coal", 1.0)])) == [0] * len(
        table_rules
    )
    assert failures(table, table_rules, build_tables([])) == [0] * len(table_rules)


def test_check_blocks_only_above_failure_threshold():
    validation = rules.ValidationResult(
        200, (rules.CheckResult("t", "not_null", "c", 10, False),)
    )
    assert [len(validation.blocking(percent)) for percent in (0, 4.9, 5)] == [1, 1, 0]


def test_generation_mix_flags_missing_fuels_and_zero_generation(frame):
    cases = {
        "fine": (6, 1.0),
        "unknown": (6, None),
        "five": (5, None),
        "idle": (6, 0.0),
    }
    rows = (
        {"region": k, "fuel_count": n, "generation_mwh": mwh}
        for k, (n, mwh) in cases.items()
    )
    violations_df = rules.generation_mix().offenders(frame(catalog.GRID_FACT, *rows))
    assert column(violations_df, "region") == ["five", "idle"]


def test_grid_days_count_distinct_hours(frame):
    cases = {"whole": [0, *range(24)], "short": range(23), "extra": [0.5, *range(24)]}
    rows = [
        {"region": region, "hour_utc": at(h)}
        for region, hours in cases.items()
        for h in hours
    ]
    assert_same_rows(
        checks.incomplete_grid_days(frame(catalog.GRID_FACT, *rows, {})),
        [("short", DAY, 23), ("extra", DAY, 25), (None, None, 0)],
    )


def test_region_days_flags_unweighted_intensity_and_missing_hours(frame):
    daily_df = frame(
        catalog.REGION_DAILY,
        ("weighted", DAY, 24, 4.0, 1000.0, 250.0, 0),
        ("unknown", DAY, 24, 4.0, None, None, 2),
        ("plain mean", DAY, 24, 4.0, 1000.0, 500.0, 1),
        ("short", DAY, 23, None, None, None, 4),
    )
    assert column(rules.region_days().offenders(daily_df), "region") == [
        "plain mean",
        "short",
    ]
    region_rules = suites.REGION_SUITE[catalog.REGION_DAILY]
    assert_same_rows(
        rules.with_failed_checks(daily_df.drop("failed_checks"), region_rules), daily_df
    )


def test_daily_mart_completeness_and_reconciliation_rules(frame):
    cases = {
        "fine": (24, 24, 1.0),
        "drifted": (24, 24, 1.1),
        "unmatched": (24, 23, None),
    }
    daily_rows = (
        (name, "R", DAY, observed, matched, 1.0, kg, None, None)
        for name, (observed, matched, kg) in (cases | {"short": (23, 23, 1.0)}).items()
    )
    hourly_rows = ({"facility_id": name, "hour_utc": at(0), CO2: 1.0} for name in cases)
    dfs_by_table = {
        catalog.FACILITY_DAILY: frame(catalog.FACILITY_DAILY, *daily_rows),
        catalog.FACILITY_FACT: frame(catalog.FACILITY_FACT, *hourly_rows),
    }
    table_rules = [
        rules.facility_days(),
        rules.daily_reconciles(),
        rules.daily_reconciles(0.2),
    ]
    assert failures(catalog.FACILITY_DAILY, table_rules, dfs_by_table) == [2, 1, 0]


def test_distinguishes_exact_duplicates_from_conflicts(frame):
    readings = [("once", 1.0, 1), ("resent", None, 1), ("resent", None, 2)]
    readings += [("conflict", 1.0, 1), ("conflict", 1.0, 1), ("conflict", None, 2)]
    rows = (
        {"reading_id": name, "load_kwh": kwh, "batch_id": batch}
        for name, kwh, batch in readings
    )
    duplicates_df = checks.find_duplicate_readings(frame(catalog.LOAD_BATCHES, *rows))
    assert_same_rows(duplicates_df, [("resent", 2, 1), ("conflict", 3, 2)])


def test_reports_missing_days_and_freshness_per_facility(frame):
    facilities_df = frame(
        catalog.FACILITIES, *({"facility_id": name} for name in "ABC")
    )
    readings_df = frame(
        catalog.FACILITY_LOAD,
        ("1", "A", at(23.5), None, at(24)),
        ("2", "A", at(24), 1.0, at(99)),
        ("3", "B", at(1), 1.0, at(1.5)),
        ("4", "C", None, 1.0, None),
        ("5", "unlisted", at(0), 1.0, at(1)),
    )
    assert_same_rows(
        coverage.missing_days(facilities_df, readings_df, "facility_id", DAY, NEXT_DAY),
        [("B", NEXT_DAY), ("C", DAY), ("C", NEXT_DAY)],
    )
    assert_same_rows(
        coverage.freshness(
            facilities_df, readings_df, "facility_id", as_of=at(48), limit_hours=24
        ),
        [
            ("A", at(24), 24.0, "fresh"),
            ("B", at(1.5), 46.5, "stale"),
            ("C", None, None, "never"),
        ],
    )


def test_meter_gaps_match_gaps_between_sorted_hours(frame):
    rng = random.Random(10)
    hours_by_facility = {
        f"F{size}": sorted(rng.sample(range(120), size))
        for size in (1, 3, 40, 110, 120)
    }
    rows = [
        {"facility_id": name, "hour_utc": at(hour + offset)}
        for name, hours in (hours_by_facility | {None: [0, 5]}).items()
        for hour in hours
        for offset in rng.choice([[0], [0.5], [0, 0, 0.75]])
    ]
    assert_same_rows(
        coverage.find_meter_gaps(
            frame(catalog.FACILITY_LOAD, *rows, {"facility_id": "F3"})
        ),
        [
            (name, at(prev_hour + 1), at(next_hour), next_hour - prev_hour - 1)
            for name, hours in hours_by_facility.items()
            for prev_hour, next_hour in pairwise(hours)
            if next_hour - prev_hour > 1
        ],
    )


def test_detects_meter_spikes(frame):
    loads_by_facility = {
        "odd count": [1, 1, 1, 2, 3, 10, 11],
        "even count": [1, 1, 1, 1, 2, 2, 7.5, 8],
        "too few": [1, 1, 1, 1, 1, 99, None],
        "idle": [0, 0, 0, 0, 0, 0, 99],
        "at the limit": [0.1] * 6 + [0.5 + 1e-12],
    }
    rows = (
        ("r", name, at(24 * day + 2), load, None)
        for name, loads in loads_by_facility.items()
        for day, load in enumerate(loads)
    )
    assert_same_rows(
        faults.detect_meter_spikes(frame(catalog.LATEST_LOAD, *rows)).drop(
            "hour_utc", "reading_id"
        ),
        [("odd count", 11.0, 2.0), ("even count", 8.0, 1.5)],
    )


@pytest.fixture
def dirty_warehouse(frame, warehouse):
    rows_by_table = {
        catalog.FUEL_FACTORS: FACTORS,
        catalog.FACILITIES: [{"facility_id": "F"}],
        catalog.GRID_GENERATION: [
            ("sound", "R", at(0), " Waste", 0.0, at(1)),
            ("all three", None, at(0), "tidal", -1.0, at(1)),
        ],
        catalog.FACILITY_LOAD: [
            ("sound", "F", at(0), 1.0, at(1)),
            ("padded", " F", at(0), 1000.0, at(1)),
            ("nameless", None, at(0), 1000.0, at(1)),
        ],
    }
    for table, rows in rows_by_table.items():
        warehouse.publish_table(table, frame(table, *rows))
    return warehouse


def test_every_reading_is_either_accepted_or_quarantined(dirty_warehouse):
    assert_same_rows(
        quarantine_readings(dirty_warehouse),
        [
            ("stage_generation", "all three", "null_value,negative,unknown_key"),
            ("stage_facility_load", "padded", "unknown_key"),
            ("stage_facility_load", "nameless", "null_value"),
        ],
    )
    for accepted_table in (catalog.ACCEPTED_GENERATION, catalog.ACCEPTED_LOAD):
        assert column(dirty_warehouse.read(accepted_table), "reading_id") == ["sound"]
    assert column(dirty_warehouse.read(catalog.QUARANTINED_LOAD), "load_mwh") == [
        1.0,
        1.0,
    ]


def test_quarantine_does_not_publish_on_row_count_mismatch(
    dirty_warehouse, monkeypatch
):
    def with_null_reasons(staged_df, *_):
        return staged_df.selectExpr("*", "string(NULL) AS reasons")

    monkeypatch.setattr(
        "wattledger.plans.quarantine.with_fault_reasons", with_null_reasons
    )
    with pytest.raises(RuntimeError, match="stage_generation has 2 rows"):
        quarantine_readings(dirty_warehouse)
    assert not dirty_warehouse.latest().has(catalog.ACCEPTED_LOAD)
