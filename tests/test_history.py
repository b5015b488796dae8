"""Tests for SCD Type 2 facility history, checked against a sequential replay of snapshots."""

import random

import pytest

from tests.comparison import assert_same_rows
from tests.rows import at, column
from wattledger.catalog import FACILITY_HISTORY, FACILITY_STATES
from wattledger.operators import history
from wattledger.plans.refresh import record_register_snapshots
from wattledger.quality.checks import without_one_open_version

SNAPSHOT_TIMES = [at(10 * index) for index in range(1, 7)]


def make_random_snapshots():
    """Generate snapshots with facility churn and null, stale, duplicate or future timestamps."""
    rng = random.Random(3)
    timestamps = [None, None, *(at(hour) for hour in range(0, 75, 5))]
    return [
        (
            f"F{facility_index}",
            "Mill",
            "R",
            f"owner {snapshot_index}",
            rng.choice(timestamps),
            snapshot_time,
        )
        for snapshot_index, snapshot_time in enumerate(SNAPSHOT_TIMES)
        for facility_index in range(300)
        if rng.random() < 0.7
    ]


def build_expected_history(snapshot_rows):
    versions_by_facility = {}
    for snapshot_time in SNAPSHOT_TIMES:
        snapshot = {row[0]: row[:5] for row in snapshot_rows if row[5] == snapshot_time}
        for facility_id, (*_, latest) in versions_by_facility.items():
            if facility_id not in snapshot and latest["to"] is None:
                latest["to"] = max(snapshot_time, latest["from"] or snapshot_time)
        for facility_id, row in snapshot.items():
            versions, valid_from = (
                versions_by_facility.setdefault(facility_id, []),
                row[4],
            )
            if versions and versions[-1]["to"]:
                valid_from = max(versions[-1]["to"], valid_from or versions[-1]["to"])
            elif versions:
                if not (
                    valid_from
                    and versions[-1]["from"]
                    and valid_from > versions[-1]["from"]
                ):
                    continue
                versions[-1]["to"] = valid_from
            versions.append({"row": row, "from": valid_from, "to": None})
    return [
        (*version["row"], version_number, version["from"], version["to"])
        for versions in versions_by_facility.values()
        for version_number, version in enumerate(versions, start=1)
    ]


def test_full_history_build_matches_sequential_replay(frame):
    snapshot_rows = make_random_snapshots()
    history_df = history.facility_history(frame(FACILITY_STATES, *snapshot_rows))
    assert_same_rows(history_df.drop("scd_id"), build_expected_history(snapshot_rows))


@pytest.mark.parametrize("step", [1, 2, 4])
def test_incremental_history_matches_replay_with_stable_keys(frame, warehouse, step):
    snapshot_rows = make_random_snapshots()
    keys = set()
    for start in range(0, len(SNAPSHOT_TIMES), step):
        with warehouse.transaction() as tx:
            record_register_snapshots(
                tx,
                frame(FACILITY_STATES, *snapshot_rows),
                SNAPSHOT_TIMES[start : start + step],
            )
        previous_keys = keys
        keys = set(column(warehouse.read(FACILITY_HISTORY), "scd_id"))
        assert previous_keys <= keys
    assert_same_rows(
        warehouse.read(FACILITY_HISTORY).drop("scd_id"),
        build_expected_history(snapshot_rows),
    )
    assert len(keys) == len(build_expected_history(snapshot_rows))


def test_recording_snapshots_is_idempotent(frame, warehouse):
    snapshots_df = frame(FACILITY_STATES, *make_random_snapshots())
    for snapshot_times in (SNAPSHOT_TIMES[:2], SNAPSHOT_TIMES[:1], SNAPSHOT_TIMES[1:2]):
        with warehouse.transaction() as tx:
            record_register_snapshots(tx, snapshots_df, snapshot_times)
    assert warehouse.latest().number == 1


def test_empty_snapshot_closes_all_open_versions(frame):
    open_df = history.facility_history(
        frame(FACILITY_STATES, ("F", "", "R", "A", at(0), at(1)))
    )
    closed_df = history.extend_history(open_df, frame(FACILITY_STATES), [at(2)])
    assert column(closed_df, "valid_to") == [at(2)]
    assert history.get_current_facilities(closed_df).isEmpty()
    assert_same_rows(without_one_open_version(closed_df), [("F", 0, 1, at(2))])
    assert without_one_open_version(closed_df, allow_closed=True).isEmpty()


def test_derives_change_events_from_snapshots(frame):
    records_by_hour = {
        10: ("Mill", "R", "A", at(0)),
        30: ("Mill", "R", "A", at(0)),
        40: ("Mill", "R", "B", at(35)),
        50: ("Mill", None, "B", at(45)),
        60: ("Mill", "S", "C", at(55)),
        70: ("Forge", " s", "C", at(65)),
    }
    snapshot_rows = [
        ("F", *record, at(hour)) for hour, record in records_by_hour.items()
    ]
    snapshot_rows += [
        ("steady", "", "R", "A", None, at(hour)) for hour in range(10, 90, 10)
    ]
    assert_same_rows(
        history.detect_facility_changes(frame(FACILITY_STATES, *snapshot_rows)),
        [
            ("steady", 1, "registered", None, None, "A", None, "R"),
            ("F", 1, "registered", at(0), None, "A", None, "R"),
            ("F", 1, "removed", at(20), "A", None, "R", None),
            ("F", 2, "returned", at(20), "A", "A", "R", "R"),
            ("F", 3, "sold", at(35), "A", "B", "R", "R"),
            ("F", 4, "moved", at(45), "B", "B", "R", None),
            ("F", 5, "sold_and_moved", at(55), "B", "C", None, "S"),
            ("F", 6, "updated", at(65), "C", "C", "S", "S"),
            ("F", 6, "removed", at(80), "C", None, "S", None),
        ],
    )
