"""Facility emissions, their attribution, and the reports on them."""

from datetime import date

import pytest

from tests.comparison import assert_same_rows
from tests.rows import DAY, NEXT_DAY, at, by_key, column, intensities
from wattledger import catalog
from wattledger.operators import attribution, facility, reports
from wattledger.operators.diff import restated_days, table_diff
from wattledger.operators.facility import CO2
from wattledger.quality.checks import uncovered_readings


def fact_row(hour, load, intensity, facility_id="F", region="R"):
    co2 = None if None in (load, intensity) else load * intensity
    share = None if intensity is None else 1 - intensity / 1000
    return ("key", facility_id, region, at(hour), load, intensity, share, co2)


def day_row(facility_id, co2, day=DAY, region="R"):
    return {"facility_id": facility_id, "region": region, "date_utc": day, CO2: co2}


def test_unmatched_readings_stay_and_say_why(frame):
    readings = frame(
        catalog.LATEST_LOAD,
        ("a", "F", at(0), 1.0, None),
        ("b", "F", at(0.5), 2.0, None),
        ("c", "F", at(1), 3.0, None),
        ("d", "nowhere", at(0), 4.0, None),
        ("e", "f", at(0), 5.0, None),
        ("f", None, at(0), 6.0, None),
    )
    register = frame(
        catalog.FACILITIES,
        {"facility_id": "F", "region": "R"},
        {"facility_id": "nowhere"},
    )
    grid = frame(
        catalog.GRID_FACT, *intensities({0: 100, 1: None}), *intensities({0: 7}, None)
    )
    hourly = facility.facility_hourly(readings, register, grid)
    assert by_key(hourly, "load_mwh", CO2) == {
        1: 100,
        2: None,
        3: None,
        4: None,
        5: None,
        6: None,
    }
    assert by_key(
        uncovered_readings(readings, register, grid), "load_mwh", "reason"
    ) == {
        2: "no_grid_hour",
        3: "null_intensity",
        4: "no_region",
        5: "unknown_facility",
        6: "unknown_facility",
    }


@pytest.mark.parametrize(
    ("hours", "expected"),
    [
        pytest.param(
            [(1, 100), (3, 500)], (2, 2, 4, 1600, 400, 0.6), id="weighted by load"
        ),
        pytest.param(
            [(1, 100), (3, None)], (2, 1, 4, None, None, None), id="unmatched hour"
        ),
        pytest.param([(1, 100), (None, 500)], (2, 2, 1, 100, 100, 0.9), id="null load"),
        pytest.param(
            [(1, 100), (-1, 500)], (2, 2, 0, -400, None, None), id="zero load"
        ),
    ],
)
def test_one_facility_day(frame, hours, expected):
    hourly = frame(
        catalog.FACILITY_FACT, *(fact_row(n, *hour) for n, hour in enumerate(hours))
    )
    assert_same_rows(facility.facility_daily(hourly), [("F", "R", DAY, *expected)])


def test_local_days(frame):
    hourly = frame(
        catalog.FACILITY_FACT,
        *(fact_row(hour, 1, 10) for hour in range(24)),
        fact_row(0, 1, 10, "G", "S"),
    )
    regions = frame(catalog.GRID_REGIONS, ("R", "Europe/Lisbon"), ("S", "+01:00"))
    assert_same_rows(
        facility.facility_local_daily(hourly, regions),
        [
            ("F", DAY, "Europe/Lisbon", 23.0, 23, 23.0, 230.0),
            ("F", NEXT_DAY, "Europe/Lisbon", 24.0, 1, 1.0, 10.0),
            ("G", None, "+01:00", None, 1, 1.0, 10.0),
        ],
    )


def test_an_hour_belongs_to_the_owner_at_its_start(frame):
    versions = frame(
        catalog.FACILITY_HISTORY,
        ("F", "", "R", "undated", None, 1, "1", None, at(1)),
        ("F", "", "R", "seller", None, 2, "2", at(1), at(2.5)),
        ("F", "", "S", "buyer", None, 3, "3", at(2.5), at(4)),
    )
    readings = frame(
        catalog.LATEST_LOAD, *(("r", "F", at(hour), 1.0, None) for hour in range(5))
    )
    grid = frame(catalog.GRID_FACT, *intensities(dict.fromkeys(range(5), 10)))
    attributed = attribution.emissions_as_of(readings, versions, grid)
    march = date(2025, 3, 1)
    assert_same_rows(
        attribution.owner_monthly(attributed),
        [
            ("seller", march, 1, 2, 2, 2.0, 20.0, 20.0),
            ("buyer", march, 1, 1, 0, 1.0, None, None),
            (None, march, 1, 2, 0, 2.0, None, None),
        ],
    )


def test_rollup_levels_tell_real_nulls_from_rolled_up_columns(frame):
    hourly = frame(
        catalog.FACILITY_FACT, fact_row(0, 2, 10), fact_row(0, 3, None, "G", None)
    )
    register = frame(catalog.FACILITIES, {"facility_id": "F", "owner_name": "A"})
    march = date(2025, 3, 1)
    assert_same_rows(
        attribution.emissions_rollup(hourly, register),
        [
            ("owner", march, "R", "A", 1, 2.0, 2.0, 20.0, 10.0),
            ("owner", march, None, None, 1, 3.0, None, None, None),
            ("region", march, "R", None, 1, 2.0, 2.0, 20.0, 10.0),
            ("region", march, None, None, 1, 3.0, None, None, None),
            ("month", march, None, None, 2, 5.0, 2.0, 20.0, 10.0),
            ("total", None, None, None, 2, 5.0, 2.0, 20.0, 10.0),
        ],
    )
    nothing = attribution.emissions_rollup(frame(catalog.FACILITY_FACT), register)
    assert by_key(nothing, "level", "observed_hours") == {"total": 0}


def test_top_emitters_have_shares_of_all_ranked_facilities(frame):
    totals = {"b": 40, "a": 40, "c": 20, "withheld": None}
    daily = frame(catalog.FACILITY_DAILY, *(day_row(*each) for each in totals.items()))
    assert_same_rows(
        attribution.top_emitters(daily, count=2),
        [("R", DAY, 1, "a", 40.0, 0.4), ("R", DAY, 2, "b", 40.0, 0.4)],
    )


def test_reports_are_ordered_by_code_point_with_nulls_last(frame):
    order = [("B", DAY), ("a", DAY), (None, DAY), ("B", NEXT_DAY), ("a", None)]
    rows = [day_row(name, place, day) for place, (name, day) in enumerate(order)]
    daily = frame(catalog.FACILITY_DAILY, *reversed(rows))
    assert column(reports.facility_report(daily), "estimated_co2_kg") == [0, 1, 2, 3, 4]

    names = frame(
        catalog.FACILITIES, {"facility_id": "B"}, ("a", "Mill", None, None, None)
    )
    assert column(reports.named_report(daily, names), "estimated_co2_kg") == [
        1,
        0,
        3,
        4,
    ]

    days = ({"region": name, "date_utc": day} for name, day in reversed(order))
    windows = reports.window_report(frame(catalog.CLEANER_WINDOWS, *days))
    assert [tuple(row[:2]) for row in windows.collect()] == order


def test_looking_up_a_time_and_a_null(frame):
    hourly = frame(
        catalog.FACILITY_FACT, *(fact_row(hour, hour, 1, None) for hour in (2, 3))
    )
    found = reports.look_up(hourly, {"hour_utc": at(2), "facility_id": None})
    assert column(found, "load_mwh") == [2]


def test_differences_between_two_marts(frame):
    old = [
        day_row(*each) for each in [("same", 1), ("noise", 1), (None, 1), ("gone", 1)]
    ]
    new = [day_row(*each) for each in [("same", 1), ("noise", 1 + 1e-7), ("added", 1)]]
    published = frame(catalog.FACILITY_DAILY, *old)
    rebuilt = frame(catalog.FACILITY_DAILY, *new, day_row(None, None, region="S"))
    assert_same_rows(
        table_diff(published, rebuilt, ["facility_id"]).drop("left", "right"),
        [
            ("noise", "changed", CO2),
            (None, "changed", f"{CO2},region"),
            ("gone", "only_left", None),
            ("added", "only_right", None),
        ],
    )
    restated = restated_days(published, rebuilt)
    assert_same_rows(restated, [(None, DAY, "R", "S", None, None, 1.0, None)])
