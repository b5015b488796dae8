"""Tests for streaming jobs with out-of-order data and restarts between micro-batches."""

import pytest

from tests.comparison import assert_same_rows
from tests.rows import DAY, FACTORS, at, collect_as_dict, column
from wattledger import catalog
from wattledger.operators.facility import CO2
from wattledger.streaming import jobs
from wattledger.streaming.replay import Replay, run_replays
from wattledger.streaming.sink import StreamJob, read_inbox_stream


@pytest.fixture
def inbox(spark, frame, tmp_path):
    """Provide a factory that creates a table's inbox and returns its stream and a row writer."""

    def create_inbox(table):
        inbox_dir = tmp_path / table.name
        inbox_dir.mkdir()

        def write_rows(*rows):
            frame(table, *rows).write.mode("append").parquet(str(inbox_dir))

        return read_inbox_stream(spark, str(inbox_dir), table), write_rows

    return create_inbox


@pytest.fixture
def prepared(frame, warehouse):
    facilities_df = frame(
        catalog.FACILITIES, *((name, "", "R", "A", None) for name in "FG")
    )
    with warehouse.transaction() as tx:
        tx.replace(catalog.FUEL_FACTORS, frame(catalog.FUEL_FACTORS, *FACTORS))
        tx.replace(catalog.FACILITIES, facilities_df)
        tx.replace(catalog.DIM_FACILITIES, facilities_df)
    return warehouse


def run_stream_and_read(job, warehouse, table):
    job.start(warehouse).awaitTermination()
    return warehouse.read(table)


def test_late_arriving_older_revision_does_not_overwrite_latest(inbox, warehouse):
    stream, write_rows = inbox(catalog.FACILITY_LOAD)
    job = jobs.maintain_latest_load(stream)
    write_rows(("new", "F", at(0), 1.0, at(9)), ("a", None, None, 1.0, None))
    run_stream_and_read(job, warehouse, catalog.LATEST_LOAD)
    write_rows(("old", "F", at(0), 2.0, at(1)), ("b", None, None, None, None))
    latest_df = run_stream_and_read(job, warehouse, catalog.LATEST_LOAD)
    assert collect_as_dict(latest_df, "facility_id", "reading_id") == {
        "F": "new",
        None: "b",
    }


def test_emissions_are_recomputed_for_late_and_corrected_grid_data(inbox, prepared):
    generation_stream, write_generation = inbox(catalog.GRID_GENERATION)
    load_stream, write_load = inbox(catalog.FACILITY_LOAD)
    job = jobs.maintain_facility_daily(generation_stream, load_stream)

    def run_and_read_daily_co2():
        return collect_as_dict(
            run_stream_and_read(job, prepared, catalog.FACILITY_DAILY),
            "facility_id",
            CO2,
        )

    write_load(
        ("f", "F", at(0), 1e3, None),
        ("g", "G", at(0), 2e3, None),
        ("x", None, None, 1.0, None),
    )
    assert run_and_read_daily_co2() == {"F": None, "G": None, None: None}
    write_generation(
        ("coal", "r", at(0), "coal", 1.0, at(1)),
        ("wind", "R", at(0), "wind", 1.0, None),
    )
    assert run_and_read_daily_co2() == {"F": 500, "G": 1000, None: None}
    write_generation(("more wind", "R ", at(0), "WIND", 3.0, at(-999)))
    assert run_and_read_daily_co2() == {"F": 250, "G": 500, None: None}


def test_day_is_deleted_when_no_valid_window_remains(inbox, prepared):
    stream, write_rows = inbox(catalog.GRID_GENERATION)
    job = jobs.maintain_cleaner_windows(stream)
    write_rows(*((f"r{hour}", None, at(hour), "coal", 1.0, None) for hour in range(3)))
    assert column(
        run_stream_and_read(job, prepared, catalog.CLEANER_WINDOWS), "date_utc"
    ) == [DAY]
    write_rows(("unlisted", None, at(1), "tidal", 1.0, None))
    assert run_stream_and_read(job, prepared, catalog.CLEANER_WINDOWS).isEmpty()


def test_file_is_processed_exactly_once_across_retries_and_checkpoints(
    inbox, prepared, tmp_path
):
    stream, write_rows = inbox(catalog.FACILITY_LOAD)
    job = jobs.monitor_meter_arrivals(stream)
    rows = [("a", "F", at(-22), 1.0, at(2)), ("b", "?", at(-22), -1.0, at(2.5)), {}]
    expected = [(at(2), 2, 0, 1, 1, 1), (None, 1, 1, 0, 0, 0)]

    def apply_and_fail(tx, batch_df):
        job.apply(tx, batch_df)
        raise OSError("lost the cluster")

    write_rows(*rows)
    with pytest.raises(Exception, match="lost the cluster"):
        StreamJob(job.name, job.rows, apply_and_fail).start(prepared).awaitTermination()
    assert_same_rows(
        run_stream_and_read(job, prepared, catalog.METER_ARRIVALS), expected
    )

    write_rows(("c", "F", at(5), 1.0, at(6)))
    job.start(prepared, checkpoint=str(tmp_path / "new checkpoint")).awaitTermination()
    assert_same_rows(
        prepared.read(catalog.METER_ARRIVALS), [*expected, (at(6), 1, 0, 0, 0, 0)]
    )


def test_micro_batch_commit_is_idempotent_per_checkpoint(frame, warehouse):
    applied_keys = []
    batch_df = frame(catalog.FACILITY_LOAD)
    for batch_key in (
        ("first", 0),
        ("first", 0),
        ("first", 1),
        ("second", 0),
        ("first", 1),
    ):
        job = StreamJob(
            "noted",
            batch_df,
            lambda _tx, _df, batch_key=batch_key: applied_keys.append(batch_key),
        )
        job.commit(warehouse, batch_df, *batch_key)
    assert applied_keys == [("first", 0), ("first", 1), ("second", 0)]


def test_facility_snapshots_update_scd2_history(inbox, warehouse):
    stream, write_rows = inbox(catalog.FACILITY_STATES)
    job = jobs.maintain_facility_history(stream)
    write_rows(
        ("F", "Mill", "R", "A", at(0), at(1)), ("G", "Forge", "R", "A", at(0), at(1))
    )
    run_stream_and_read(job, warehouse, catalog.FACILITY_HISTORY)
    write_rows(("F", "Mill", "R", "B", at(2), at(3)))
    history_df = run_stream_and_read(job, warehouse, catalog.FACILITY_HISTORY)
    assert_same_rows(
        history_df.select("facility_id", "owner_name", "valid_from", "valid_to"),
        [("F", "A", at(0), at(2)), ("F", "B", at(2), None), ("G", "A", at(0), at(3))],
    )


def test_running_stream_ingests_new_files(inbox, warehouse):
    stream, write_rows = inbox(catalog.LOAD_BATCHES)
    write_rows(("a", "F", at(0), 1.0, at(1), 2), ("a", "F", at(0), 2.0, at(9), 1))
    query = jobs.ingest_meter_deliveries(stream).start(
        warehouse, every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert column(warehouse.read(catalog.FACILITY_LOAD), "load_kwh") == [2.0]


@pytest.mark.parametrize(
    ("batches", "increments"),
    [([9, 1, None, 1, 5], [[1, 1], [5], [None, 9]]), ([None], [[None]]), ([], [])],
)
def test_replay_keeps_equal_values_in_same_micro_batch(
    frame, warehouse, batches, increments
):
    table, captured_batches = catalog.LOAD_BATCHES, []
    replay = Replay(
        frame(table, *({"batch_id": n} for n in batches)), table, "batch_id"
    )

    def capture_batch(_tx, batch_df):
        captured_batches.append(column(batch_df.orderBy("batch_id"), "batch_id"))

    run_replays(StreamJob("noted", replay.stream, capture_batch), warehouse, replay)
    assert captured_batches == increments
