"""Tests for selecting each day's lowest-carbon time window."""

import pytest

from tests.comparison import assert_same_rows
from tests.rows import DAY, NEXT_DAY, at, collect_as_dict, intensities
from wattledger.catalog import CLEANER_WINDOWS, FACILITY_FACT, GRID_FACT
from wattledger.operators import windows

FLAT_DAY = dict.fromkeys(range(24), 100.0)


def drop_hours(values, *hours):
    return {hour: value for hour, value in values.items() if hour not in hours}


@pytest.mark.parametrize(
    ("values", "best_start"),
    [
        pytest.param(FLAT_DAY | {10: 1, 11: 1, 12: 1}, 10, id="lowest mean"),
        pytest.param(FLAT_DAY, 0, id="earliest of equals"),
        pytest.param(
            FLAT_DAY | {1: 0.1, 2: 0.2, 3: 0.3, 7: 0.3, 8: 0.2, 9: 0.1},
            1,
            id="permuted",
        ),
        pytest.param(
            drop_hours(FLAT_DAY | {5: 2, 7: 1, 8: 1}, 6), 7, id="not across a gap"
        ),
        pytest.param(FLAT_DAY | {5: 2, 6: None, 7: 1}, 7, id="not across a null"),
        pytest.param(
            FLAT_DAY | {5: 1, 5.5: 1, 6: 2}, 3, id="an extra row breaks the run"
        ),
        pytest.param(FLAT_DAY | {23: 1, 24: 1, 25: 1}, 21, id="not across midnight"),
    ],
)
def test_selects_best_start_hour(frame, values, best_start):
    windows_df = windows.cleaner_windows(frame(GRID_FACT, *intensities(values)))
    assert collect_as_dict(windows_df, "date_utc", "best_start_hour_utc") == {
        DAY: at(best_start)
    }


def test_computes_baseline_and_co2_difference(frame):
    grid_df = frame(
        GRID_FACT,
        *intensities(FLAT_DAY | {2: 10}, None),
        *intensities(drop_hours(FLAT_DAY, 19), "no baseline"),
        *intensities({18.5: 1, 19.5: 1, 20.5: 1}, "off the hour"),
        *intensities({0: 1, 1: 1, 3: 1}, "no window"),
    )
    assert_same_rows(
        windows.cleaner_windows(grid_df),
        [
            (None, DAY, at(0), 70.0, 100.0, 3.0, 90.0),
            ("no baseline", DAY, at(0), 100.0, None, 3.0, None),
            ("off the hour", DAY, at(18.5), 1.0, None, 3.0, None),
        ],
    )


def test_supports_multiple_durations_and_custom_job_parameters(frame):
    grid_df = frame(GRID_FACT, *intensities({0: 30, 1: 10, 2: 50, 3: 5}))
    complete_df = windows.get_complete_windows(grid_df, [1, 2, 5])
    best_df = windows.select_best_windows(complete_df, usual_start=1, power_mw=2)
    assert_same_rows(
        best_df.drop("region", "date_utc"),
        [(1, at(3), 5.0, 10.0, 2.0, 10.0), (2, at(0), 20.0, 30.0, 4.0, 40.0)],
    )
    with pytest.raises(ValueError, match="at least one hour"):
        windows.build_window_candidates(grid_df, [0])


def test_load_shift_requires_complete_evening_and_baseline(frame):
    loads_by_facility = {
        "whole": {17: 9, 18: 1, 18.5: 9, 19: 0, 20: 3, 42: 1, 43: 1, 44: 1},
        "short": {18: 1, 19: 1, 20.5: 1},
        "negative": {18: 1, 19: -1, 20: 1},
    }
    rows = (
        {
            "facility_id": facility_id,
            "region": "R",
            "hour_utc": at(hour),
            "load_mwh": load,
        }
        for facility_id, loads in loads_by_facility.items()
        for hour, load in loads.items()
    )
    windows_df = frame(
        CLEANER_WINDOWS,
        ("R", DAY, at(0), 20.0, 30.0, 3.0, 30.0),
        ("R", NEXT_DAY, at(24), 20.0, None, 3.0, None),
    )
    potential_df = windows.compute_load_shift_potential(
        frame(FACILITY_FACT, *rows), windows_df
    )
    assert_same_rows(potential_df, [("whole", "R", 1, 4.0, 40.0)])
