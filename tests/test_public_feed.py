"""Tests for mapping and ingesting a public generation feed. The feed and records are synthetic."""

import json
from dataclasses import astuple

from tests.comparison import assert_same_rows
from tests.rows import DATASET_METADATA, at, collect_as_dict, column
from wattledger.catalog import DATASETS, FEED_PROVENANCE, FEED_REJECTS, GRID_GENERATION
from wattledger.operators.revisions import latest_generation
from wattledger.runtime.frames import create_small_dataframe
from wattledger.sources.public_feed import Feed, map_feed
from wattledger.streaming.jobs import ingest_public_feed

FEED = Feed("example", DATASET_METADATA, fuels={"WND": "wind"}, regions={"N1": "NORTH"})


def record(**overrides):
    defaults = {
        "period": "2025-03-30T04:00:00+02:00",
        "area": "N1",
        "fuel": "WND",
        "value": "1.5",
        "unit": "MWh",
        "published": "2025-03-30T03:30:00Z",
    }
    return json.dumps(defaults | overrides)


def map_feed_lines(spark, *lines):
    rows = [(line, "page") for line in lines]
    return map_feed(
        create_small_dataframe(spark, rows, "feed_record string, file_name string"),
        FEED,
    )


def test_normalizes_codes_units_and_utc_offsets(spark):
    readings_df = map_feed_lines(
        spark,
        record(),
        record(value=2500, unit="kWh", fuel="TID", area="S"),
        record(value="0.25", unit="GW"),
        record(value=None, unit=None, period=None),
        "  ",
    )
    assert_same_rows(
        readings_df.select(*GRID_GENERATION.columns[1:], "reasons"),
        [
            ("NORTH", at(2), "wind", 1.5, at(3.5), ""),
            ("S", at(2), "TID", 2.5, at(3.5), ""),
            ("NORTH", at(2), "wind", 250.0, at(3.5), ""),
            ("NORTH", None, "wind", None, at(3.5), ""),
        ],
    )


def test_rejects_malformed_records(spark):
    expected = {
        '{"period": ': "not_json",
        record(period="2025-03-30T04:00:00"): "bad_period",
        record(value="n/a", unit="BTU"): "bad_value,unknown_unit",
        record(published="2025-02-30T00:00:00Z"): "bad_publication_time",
    }
    assert (
        collect_as_dict(map_feed_lines(spark, *expected), "feed_record", "reasons")
        == expected
    )


def test_ingestion_resumes_and_deduplicates_overlapping_pages(
    spark, warehouse, tmp_path
):
    pages_dir = tmp_path / "pages"
    pages_dir.mkdir()
    downloads = {
        "1.json": [record(revision="1"), "cut off"],
        "2.json": [record(revision="1"), record(revision="2", value="0.5")],
    }
    for file_name, lines in downloads.items():
        (pages_dir / file_name).write_text("\n".join(lines))
        ingest_public_feed(spark, str(pages_dir), FEED).start(
            warehouse
        ).awaitTermination()

    generation_df = warehouse.read(GRID_GENERATION)
    with_provenance_df = generation_df.join(
        warehouse.read(FEED_PROVENANCE), "reading_id"
    )
    assert_same_rows(
        with_provenance_df.select("generation_mwh", "file_name", "dataset", "license"),
        [(1.5, "1.json", "example", "CC0-1.0"), (0.5, "2.json", "example", "CC0-1.0")],
    )
    assert column(latest_generation(generation_df), "generation_mwh") == [0.5]
    assert_same_rows(warehouse.read(FEED_REJECTS), [("1.json", "cut off", "not_json")])
    assert_same_rows(
        warehouse.read(DATASETS), [("grid_generation", *astuple(DATASET_METADATA))]
    )
