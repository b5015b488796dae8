"""Tests for batch ingestion, checked against a row-by-row reference implementation."""

import random

import pytest

from tests.comparison import assert_same_rows
from tests.rows import at
from wattledger.catalog import (
    FACILITIES,
    FACILITY_BATCHES,
    FACILITY_LOAD,
    GRID_GENERATION,
    LOAD_BATCHES,
)
from wattledger.operators.landing import (
    is_stale,
    tally,
    with_facilities_upserted,
    with_readings_landed,
)
from wattledger.plans.deletion import delete_where
from wattledger.plans.load import SOURCE_TABLES, load_delivery

TIMES = [None, at(0), at(1), at(2)]
TEXTS = [None, "", "B", "a"]


def nulls_last_key(*values):
    return [(value is None, value) for value in values]


def test_reading_backlog_load_matches_sequential_inserts_and_is_idempotent(frame):
    choice = random.Random(1).choice

    def make_reading(index):
        return (
            f"r{index}",
            choice(TEXTS),
            choice(TIMES),
            choice([None, -1.0, 2.0]),
            choice(TIMES),
        )

    existing_rows = [make_reading(index) for index in range(30)]
    backlog = [
        (*make_reading(choice(range(100))), choice([1, 2, 10])) for _ in range(600)
    ]
    expected = {row[0]: row for row in existing_rows}
    for row in sorted(
        backlog, key=lambda row: nulls_last_key(row[5], row[4], *row[1:4])
    ):
        expected.setdefault(row[0], row[:5])

    landed_df = with_readings_landed(
        frame(FACILITY_LOAD, *existing_rows), frame(LOAD_BATCHES, *backlog)
    )
    assert_same_rows(landed_df, expected.values())
    assert_same_rows(
        with_readings_landed(landed_df, frame(LOAD_BATCHES, *backlog)), landed_df
    )


def test_facility_backlog_merge_matches_sequential_upserts(frame):
    choice = random.Random(2).choice

    def make_facility(index):
        return (f"F{index}", choice(TEXTS), choice(TEXTS), choice(TEXTS), choice(TIMES))

    existing_rows = [make_facility(index) for index in range(60)]
    backlog = [
        (*make_facility(choice(range(200))), choice([1, 2, 10])) for _ in range(700)
    ]
    expected = {row[0]: row for row in existing_rows}
    for row in sorted(
        backlog, key=lambda r: (r[5], -TIMES.index(r[4]), nulls_last_key(*r[1:4]))
    ):
        current = expected.setdefault(row[0], row[:5])
        if current[4] and row[4] and row[4] > current[4]:
            expected[row[0]] = row[:5]

    merged_df = with_facilities_upserted(
        frame(FACILITIES, *existing_rows), frame(FACILITY_BATCHES, *backlog)
    )
    assert_same_rows(merged_df, expected.values())


@pytest.mark.parametrize(
    ("stored", "delivered", "stale"),
    [
        ([at(2)], [at(0), at(1)], True),
        ([at(2)], [at(0), at(2)], False),
        ([at(2)], [None], False),
        ([at(2)], [], False),
        ([], [at(0)], False),
    ],
)
def test_detects_stale_delivery(frame, stored, delivered, stale):
    def compute_stats(ingestion_times):
        return tally(
            frame(GRID_GENERATION, *({"ingested_at": time} for time in ingestion_times))
        )

    assert is_stale(compute_stats(stored), compute_stats(delivered)) is stale


def test_load_results_for_initial_stale_and_subsequent_deliveries(delivery, warehouse):
    def load_batch(batch_id, ingested_at):
        generation_row = (f"g{batch_id}", "R", at(0), "coal", 1.0, ingested_at)
        batch = delivery(
            batch_id,
            [generation_row] * 2,
            [],
            [("F", "Mill", "R", "Owner", at(batch_id))],
        )
        return [line[1:] for line in load_delivery(warehouse, batch).lines]

    assert_same_rows(
        load_batch(1, at(5)),
        [
            ("grid_generation", "loaded", 2, 1, 0, 1),
            ("facility_load", "loaded", 0, 0, 0, 0),
            ("facilities", "loaded", 1, 1, 0, 1),
        ],
    )
    assert all(warehouse.read(table).schema == table.schema for table in SOURCE_TABLES)
    tables_before = warehouse.latest().tables
    assert_same_rows(
        load_batch(2, at(4)),
        [
            ("grid_generation", "refused", 2, 0, 0, 1),
            ("facility_load", "refused", 0, 0, 0, 0),
            ("facilities", "refused", 1, 0, 0, 1),
        ],
    )
    assert warehouse.latest().tables == tables_before
    assert_same_rows(
        load_batch(3, at(5)),
        [
            ("grid_generation", "loaded", 2, 1, 0, 2),
            ("facility_load", "loaded", 0, 0, 0, 0),
            ("facilities", "loaded", 1, 0, 1, 1),
        ],
    )

    delete_where(warehouse, GRID_GENERATION, "true")
    assert load_batch(2, at(4))[0] == ("grid_generation", "loaded", 2, 1, 0, 1)
