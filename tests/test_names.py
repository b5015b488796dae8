"""Tests for querying warehouse tables and views by catalog name from a separate Spark session."""

from dataclasses import replace

import pytest

from tests.comparison import assert_same_rows
from tests.rows import DAY, FACTORS, NEXT_DAY, at, column
from wattledger import catalog
from wattledger.plans.backfill import backfill
from wattledger.plans.build import TABLES_ONLY, build
from wattledger.plans.deletion import delete_where
from wattledger.plans.load import load_delivery
from wattledger.plans.relations import (
    SOURCE_BY_STAGING_VIEW,
    UPSTREAM,
    VIEWS,
    RelationResolver,
)
from wattledger.quality.rules import not_null
from wattledger.sources.warehouse import Warehouse


@pytest.fixture
def named(spark, frame, delivery, tmp_path):
    """Return a named warehouse loaded with edge-case data.

    Includes unnormalized labels, tied and null ingestion times, an unknown fuel and null keys.
    """
    generation_rows = [
        ("r10", " ri ", at(0), " COAL", 1.0, at(1)),
        ("r2", "RI", at(0), "coal ", 2.0, at(1)),
        ("w", "RI", at(0), "waste", 4.0, None),
        ("t", "\tRI", at(1), "TIDAL", 1.0, at(2)),
        *((f"n{hour}", "RI", at(hour), "coal", 1.0, at(hour)) for hour in (24, 25, 26)),
        ("x", None, None, None, None, None),
    ]
    load_rows = [
        ("a", "F", at(0), 7.0, None),
        ("b", "F", at(0), 9.0, at(1)),
        ("c", *[None] * 4),
    ]
    warehouse = Warehouse(
        spark, str(tmp_path / "it's here"), name=tmp_path.name.lower()
    )
    warehouse.publish_table(catalog.FUEL_FACTORS, frame(catalog.FUEL_FACTORS, *FACTORS))
    load_delivery(
        warehouse,
        delivery(1, generation_rows, load_rows, [("F", " Mill", "ri", "A ", at(0))]),
    )
    return warehouse


def test_catalog_relations_match_operator_output_and_have_descriptions(
    spark, frame, named
):
    build(named, TABLES_ONLY)
    versions = [(at(25), 1, 1.0), (at(25), 2, 2.0), (at(26), 1, 3.0)]
    versions = frame(
        catalog.FACTOR_VERSIONS, *(("coal", *version, False) for version in versions)
    )
    backfill(named, NEXT_DAY, NEXT_DAY, versions)

    reader_session = spark.newSession()
    resolver = RelationResolver(named.latest())
    for table in UPSTREAM:
        name = named.names.of(table)
        assert_same_rows(
            reader_session.table(name).select(*table.columns), resolver(table)
        )
        metadata = reader_session.catalog.getTable(name)
        assert metadata.description == table.description
        assert (metadata.tableType == "VIEW") == (table in VIEWS)

    mart_name = named.names.of(catalog.REGION_DAILY)
    assert (
        reader_session.catalog.listColumns(mart_name)[0].description
        == catalog.COLUMNS["region"][1]
    )
    assert column(
        reader_session.table(mart_name).filter(f"day = '{DAY}'"), "date_utc"
    ) == [DAY, DAY]


def test_views_reflect_commits_from_any_writer_without_manual_refresh(
    spark, delivery, named
):
    reader_session = spark.newSession()
    views = [named.names.of(view) for view in SOURCE_BY_STAGING_VIEW]

    def get_row_counts():
        return [reader_session.table(view).count() for view in views]

    assert get_row_counts() == [8, 3, 1]
    new_rows = (
        [("g", "RI", at(3), "coal", 1.0, at(40))],
        [("l", *[None] * 4)],
        [("G", *[None] * 4)],
    )
    load_delivery(Warehouse(spark, named.location), delivery(2, *new_rows))
    assert get_row_counts() == [9, 4, 2]
    delete_where(
        Warehouse(spark, named.location), catalog.FACILITY_LOAD, "hour_utc IS NULL"
    )
    assert get_row_counts() == [9, 2, 2]


def test_relations_skipped_by_quality_gate_are_not_published(spark, named):
    suite = {catalog.STAGE_FACILITY_LOAD: [not_null("load_mwh")]}
    report = build(named, replace(TABLES_ONLY, suite=suite, gate=True))
    missing = {
        table
        for table in UPSTREAM
        if not spark.catalog.tableExists(named.names.of(table))
    }
    assert missing == report.skipped != set()


def test_rejects_duplicate_or_invalid_warehouse_name(spark, frame, named, tmp_path):
    other_warehouse = Warehouse(spark, str(tmp_path / "other"), name=named.names.prefix)
    with pytest.raises(ValueError, match="is in use"):
        other_warehouse.publish_table(catalog.FUEL_FACTORS, frame(catalog.FUEL_FACTORS))
    assert spark.table(named.names.of(catalog.FUEL_FACTORS)).count() == len(FACTORS)
    with pytest.raises(ValueError, match="only lower-case letters"):
        Warehouse(spark, other_warehouse.location, name="two words")
