"""Tests for the physical query plans used on large inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.rows import DAY, DATASET_METADATA, FACTORS, at, intensities
from wattledger import catalog
from wattledger.operators import joins
from wattledger.operators.facility import build_facility_fact, build_facility_hourly
from wattledger.operators.grid import build_grid_fact
from wattledger.operators.revisions import latest_revision
from wattledger.plans.audit import run_audit, select_checks
from wattledger.plans.backfill import backfill
from wattledger.plans.build import TABLES_ONLY, BuildOptions, build
from wattledger.plans.deletion import withdraw
from wattledger.plans.load import SOURCE_TABLES, land
from wattledger.plans.provenance import land_datasets
from wattledger.plans.refresh import (
    refresh_facility_fact,
    refresh_grid,
    restate_facilities,
)
from wattledger.plans.scope import merge_revisions
from wattledger.quality.faults import with_fault_reasons
from wattledger.quality.suites import CORE_SUITE, FACILITY_SUITE
from wattledger.queries import (
    checks,
    facilities,
    grid,
    monitoring,
    readings,
    reports,
    windows,
)
from wattledger.queries.inputs import Inputs
from wattledger.queries.statements import load_statements
from wattledger.runtime import sizing
from wattledger.runtime.session import OPEN_FILES_SETTING
from wattledger.streaming import jobs
from wattledger.streaming.replay import Replay


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def inputs(spark, folder):
    return Inputs(spark, folder)


@pytest.fixture
def plan(spark, folder, explain):
    return lambda query: explain(query(spark, folder))


@pytest.fixture
def executed(spark, monkeypatch):
    """Capture the DataFrames that are written or collected during the test."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_collect = df_class.collect

    def capture(df):
        captured_dfs.append(df)
        return df

    monkeypatch.setattr(
        df_class, "write", property(lambda df: DataFrameWriter(capture(df)))
    )
    monkeypatch.setattr(
        df_class, "collect", lambda df: original_collect(capture(df).select("*"))
    )
    return captured_dfs


@pytest.mark.parametrize(
    "query", [readings.latest_generation, readings.latest_load, grid.grid_totals_hourly]
)
def test_revisions_are_partially_deduplicated_before_first_shuffle(plan, query):
    before_first_shuffle = plan(query).rpartition("Exchange hashpartitioning")[2]
    assert "row_number(), 1, Partial" in before_first_shuffle


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    assert "EqualNullSafe(facility_id,S0000000)" in plan(reports.point_lookup)
    assert "struct<facility_id:string,hour_utc:timestamp_ntz>" in plan(
        monitoring.meter_gaps
    )
    assert "md5" not in plan(checks.check_facility_days)


def test_point_lookup_pushes_date_filter_to_both_sources(plan):
    bounds = "GreaterThanOrEqual(hour_utc,2025-03-26T00:00), LessThan(hour_utc,2025-03-27T00:00)"
    assert plan(reports.point_lookup).count(bounds) == 2


def test_refresh_prunes_scans_and_does_not_shuffle_unchanged_rows(
    inputs, executed, explain
):
    with inputs.warehouse(
        catalog.GRID_GENERATION, catalog.FUEL_FACTORS
    ).transaction() as tx:
        for _ in range(3):
            executed.clear()
            refresh_grid(tx)
    plans = "".join(map(explain, executed))
    scans = re.findall(r"FileScan.*/grid_(?:generation|intensity_hourly)/.*", plans)
    is_pruned = re.compile(
        r"GreaterThanOrEqual\(ingested_at|PartitionFilters: \[[^]]*day"
    ).search
    assert len(scans) == 4 and all(map(is_pruned, scans))
    assert re.search("BroadcastHashJoin.*LeftAnti", plans)


@pytest.mark.usefixtures("no_broadcasts")
def test_landing_bloom_filters_existing_ids_before_shuffle(inputs, executed, explain):
    with inputs.warehouse(catalog.FACILITY_LOAD).transaction() as tx:
        for batch in list(inputs.batches(catalog.FACILITY_LOAD).values())[:2]:
            executed.clear()
            land(tx, catalog.FACILITY_LOAD, batch)
        first_write_dir = tx.entry(catalog.FACILITY_LOAD).folders[0]
    [plan] = [text for text in map(explain, executed) if first_write_dir in text]
    below_last_shuffle = plan.partition(first_write_dir)[0].rpartition(
        "Exchange hashpartitioning"
    )[2]
    assert re.search("BroadcastHashJoin.*_bloom_word", below_last_shuffle)


def test_build_deduplicates_each_source_once(inputs, executed, explain):
    warehouse = inputs.warehouse(
        *SOURCE_TABLES, catalog.FUEL_FACTORS, catalog.GRID_REGIONS
    )
    build(warehouse, BuildOptions(totals=True))
    plans = "".join(map(explain, executed))
    assert len(re.findall(r"WindowGroupLimit.*reading_id#\d+ DESC.*Final", plans)) == 2


@pytest.mark.usefixtures("no_broadcasts")
def test_meter_readings_join_to_orphan_keys_instead_of_facilities(
    inputs, plan, explain
):
    facilities_df = inputs.read(catalog.FACILITIES)
    flagged_df = with_fault_reasons(
        inputs.staged_load(), "load_mwh", "facility_id", facilities_df
    )
    for text in (plan(checks.check_relationships), explain(flagged_df)):
        assert "facility_load.parquet" in text and "facilities.parquet" not in text


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "query",
    [
        readings.revision_trail,
        grid.grid_intensity_dated_factors,
        facilities.facility_emissions_as_of,
        facilities.restated_facility_days,
        facilities.top_emitters,
        windows.facility_shift_potential,
        monitoring.missing_days,
    ],
)
def test_large_input_plans_stay_distributed_and_match_sql(spark, folder, plan, query):
    text = plan(query)
    for antipattern in ("CartesianProduct", "SinglePartition", "EvalPython"):
        assert antipattern not in text
    # Only Bloom filters may be broadcast, because their size is fixed.
    assert all(
        "_bloom_word" in join for join in re.findall(r"Broadcast\w+Join.*", text)
    )
    assert_matches_sql(query(spark, folder), load_statements()[query.__name__], folder)


def test_surrogate_key_check_shuffles_only_duplicate_candidates(frame, explain):
    ids = ["a", "b", "b", None, None]
    fact_df = frame(
        catalog.FACILITY_FACT, *({"facility_hour_id": row_id} for row_id in ids)
    )
    [rule] = [
        rule for rule in FACILITY_SUITE[catalog.FACILITY_FACT] if rule.name == "unique"
    ]
    duplicates_df = rule.offenders(fact_df)
    assert (
        "_bloom_word"
        in explain(duplicates_df).partition("hashpartitioning(facility_hour_id")[2]
    )
    assert_same_rows(duplicates_df, [("b", 2)])


def get_shuffle_keys(plan):
    """Return the partitioning keys of each hash-partitioned shuffle in a plan."""
    return re.findall(r"Exchange hashpartitioning(.*)", plan)


@pytest.mark.usefixtures("no_broadcasts")
def test_facility_fact_refresh_shuffles_readings_once(inputs, executed, explain):
    with inputs.built_warehouse().transaction() as tx:
        refresh_facility_fact(tx)
    time_shuffles = [
        keys
        for keys in get_shuffle_keys(explain(executed[-1]))
        if re.search("hour_utc|day", keys)
    ]
    assert len(time_shuffles) == 1


def test_inline_deduplication_matches_deduplicating_first(frame):
    keys = [
        (name, hour)
        for name in ("F", "twice", "?", None)
        for hour in (at(7), at(7.5), None)
    ]
    revisions_df = frame(
        catalog.LATEST_LOAD,
        *((f"{key}{n}", *key, float(n), at(n)) for key in keys for n in (1, 2)),
    )
    facility_rows = (
        {"facility_id": name, "region": "R"} for name in ("F", "twice", "twice")
    )
    facilities_df = frame(catalog.FACILITIES, *facility_rows)
    intensity_df = frame(catalog.GRID_FACT, *intensities({6: 1.0, 7: 10.0, 8: 100.0}))
    fact_df = build_facility_hourly(
        revisions_df, facilities_df, intensity_df, resolve=True
    )
    latest_df = latest_revision(revisions_df, catalog.LATEST_LOAD.key)
    assert_same_rows(
        fact_df, build_facility_hourly(latest_df, facilities_df, intensity_df)
    )
    assert fact_df.selectExpr(
        "count(*)", "sum(estimated_production_proxy_co2_kg)"
    ).first() == (15, 60)


def test_generation_is_deduplicated_and_aggregated_with_one_shuffle(inputs, explain):
    assert len(get_shuffle_keys(explain(inputs.grid()))) == 1


def test_inputs_are_copied_without_a_shuffle(inputs, executed, explain):
    copied_df = inputs.warehouse(catalog.FACILITY_LOAD).read(catalog.FACILITY_LOAD)
    assert not get_shuffle_keys("".join(map(explain, executed)))
    assert copied_df.count() == inputs.read(catalog.FACILITY_LOAD).count()


def test_restatement_shuffles_readings_once(inputs, executed, explain):
    with inputs.built_warehouse().transaction() as tx:
        executed.clear()
        restate_facilities(tx, frozenset({"2025-03-26"}))
    time_shuffles = [
        keys
        for keys in get_shuffle_keys(explain(executed[0]))
        if re.search("hour_utc|day", keys)
    ]
    assert len(time_shuffles) == 1


@pytest.mark.usefixtures("no_broadcasts")
def test_merge_revisions_upserts_without_sort_merge_join(
    frame, warehouse, executed, explain
):
    table = catalog.LATEST_LOAD
    unchanged_row = ("stays", "G", at(0), 1.0, None)
    updated_row = ("new", "F", at(0), 2.0, at(2))
    warehouse.publish_table(
        table, frame(table, unchanged_row, ("old", "F", at(0), 1.0, at(1)))
    )
    with warehouse.transaction() as tx:
        merge_revisions(tx, table, frame(table, updated_row))
    assert "SortMergeJoin" not in explain(executed[-1])
    assert_same_rows(warehouse.read(table), [unchanged_row, updated_row])


@pytest.mark.usefixtures("no_broadcasts")
def test_refresh_bloom_filters_readings_before_shuffle(inputs, executed, explain):
    with inputs.warehouse(
        catalog.GRID_GENERATION, catalog.FUEL_FACTORS
    ).transaction() as tx:
        for _ in range(2):
            executed.clear()
            refresh_grid(tx)
    [plan] = [text for text in map(explain, executed) if "fuel_factors" in text]
    above_scan = plan.partition("/grid_generation/")[0].rpartition(
        "Exchange hashpartitioning"
    )[2]
    assert re.search("BroadcastHashJoin.*_bloom_word", above_scan)


def test_facility_fact_is_not_shuffled_after_adding_surrogate_keys(
    spark, folder, executed, explain
):
    facilities.facility_emissions_hourly(spark, folder)
    above_md5, md5_match, _ = explain(executed[-1]).partition("md5")
    assert md5_match and not get_shuffle_keys(above_md5)


def test_restated_days_do_not_shuffle_by_facility_hour(plan):
    hour_shuffles = [
        keys
        for keys in get_shuffle_keys(plan(facilities.restated_facility_days))
        if "hour" in keys
    ]
    assert hour_shuffles and not any("facility_id" in keys for keys in hour_shuffles)


def test_full_refresh_writes_grid_fact_with_one_shuffle(inputs, executed, explain):
    warehouse = inputs.warehouse(catalog.GRID_GENERATION, catalog.FUEL_FACTORS)
    build(
        warehouse,
        BuildOptions(full_refresh=True, targets=(catalog.GRID_FACT,), suite={}),
    )
    assert len(get_shuffle_keys(explain(executed[-1]))) == 1


def test_backfill_writes_grid_fact_with_one_shuffle(inputs, executed, explain):
    warehouse = inputs.warehouse(catalog.GRID_GENERATION, catalog.FUEL_FACTORS)
    build(warehouse, BuildOptions(targets=(catalog.GRID_FACT,), suite={}))
    backfill(warehouse, DAY, DAY)
    assert len(get_shuffle_keys(explain(executed[-1]))) == 1


def test_land_datasets_shuffles_only_duplicate_candidates(inputs, executed, explain):
    table = catalog.FACILITY_LOAD
    land_datasets(inputs.warehouse(), {table: (DATASET_METADATA, inputs.read(table))})
    [plan] = [
        text for text in map(explain, executed) if "facility_load.parquet" in text
    ]
    above_scan = plan.partition("hashpartitioning(reading_id")[2].partition("FileScan")[
        0
    ]
    assert re.search("BroadcastHashJoin.*_bloom_word", above_scan)


@pytest.fixture
def small_warehouse(frame, warehouse):
    """Build a warehouse with two revisions per reading, including null regions, IDs and hours."""
    hours = (at(0), at(1), at(9), at(17), at(30), None)
    revisions = [
        (f"{index}.{n}", hour, n) for index, hour in enumerate(hours) for n in (1, 2)
    ]
    rows_by_table = {
        catalog.GRID_GENERATION: [
            (f"{region} {fuel} {label}", region, hour, fuel, mwh, at(40 + n))
            for region in ("r", None)
            for label, hour, n in revisions
            for fuel, mwh in (("coal", float(n)), ("wind", 1.0))
        ],
        catalog.FACILITY_LOAD: [
            (f"{name} {label}", name, hour, 1e3 * n, at(40 + n))
            for name in ("F", "G", None)
            for label, hour, n in revisions
        ],
        catalog.FACILITIES: [(name, "", "R", "A", at(0)) for name in "FG"],
        catalog.FUEL_FACTORS: FACTORS,
    }
    with warehouse.transaction() as tx:
        for table, rows in rows_by_table.items():
            tx.replace(table, frame(table, *rows))
    build(warehouse, TABLES_ONLY)
    return warehouse


def test_deleting_readings_shuffles_only_affected_rows(
    small_warehouse, executed, explain
):
    withdraw(
        small_warehouse,
        generation="reading_id = 'r coal 2.2' OR reading_id LIKE '% 3._'",
        load="reading_id IN ('F 0.2', 'F 2.2', 'G 4.1', 'G 4.2', 'None 5.2')",
    )
    plans = list(map(explain, executed))
    source_plans = [
        text for text in plans if re.search("/(facility_load|grid_generation)/", text)
    ]
    assert not any("REBALANCE" in text for text in source_plans)
    dedup_plans = [text for text in source_plans if "row_number" in text]
    assert len(dedup_plans) == 2 and all("_bloom_word" in text for text in dedup_plans)
    rebuilt_df = build_facility_fact(
        *map(small_warehouse.read, (*SOURCE_TABLES, catalog.FUEL_FACTORS))
    )
    assert_same_rows(small_warehouse.read(catalog.FACILITY_FACT), rebuilt_df)


def test_audit_checks_view_and_source_in_one_query(small_warehouse, executed, explain):
    table_names = [
        "grid_generation",
        "stage_generation",
        "latest_generation",
        "grid_totals_hourly",
    ]
    report = run_audit(small_warehouse, select_checks(CORE_SUITE, table_names))
    row_counts = {
        table.name: validation.row_count
        for table, validation in report.verdicts.items()
    }
    assert row_counts == dict(zip(table_names, (48, 48, 24, 12), strict=True))
    assert sum("/grid_generation/" in text for text in map(explain, executed)) == 2


def test_fingerprints_shuffle_by_bucket_and_detect_duplicates_across_batches(
    spark, monkeypatch, explain
):
    monkeypatch.setattr(joins, "_HELD_PRINTS", 1)
    key_expr = "CASE WHEN id < 5000 THEN 0 WHEN id = 25000 THEN 6000 WHEN id = 45000 THEN 7000 END"
    df = spark.range(60_000, numPartitions=2).selectExpr(
        f"coalesce({key_expr}, id) AS key"
    )
    duplicate_hashes = joins.find_duplicate_fingerprints(df, ["key"])
    assert [
        keys.startswith("(bucket")
        for keys in get_shuffle_keys(explain(duplicate_hashes))
    ] == [True]
    candidates_df, _ = joins.split_by_fingerprints(df, duplicate_hashes, ["key"])
    assert_same_rows(
        candidates_df.groupBy("key").count(), [(0, 5000), (6000, 2), (7000, 2)]
    )
    assert joins.find_duplicate_fingerprints(df.filter("key < 0"), ["key"]).isEmpty()


def test_latest_load_grain_check_shuffles_only_duplicate_candidates(frame, explain):
    keys = [
        ("F", at(0)),
        ("F", at(1)),
        ("F", at(1)),
        ("F", None),
        (None, None),
        (None, None),
    ]
    latest_df = frame(catalog.LATEST_LOAD, *(("r", *key, 1.0, None) for key in keys))
    [rule] = FACILITY_SUITE[catalog.LATEST_LOAD]
    duplicates_df = rule.offenders(latest_df)
    assert (
        "_bloom_word"
        in explain(duplicates_df).partition("hashpartitioning(facility_id")[2]
    )
    assert_same_rows(duplicates_df, [("F", at(1), 2), (None, None, 2)])


@pytest.fixture
def correction_plans(frame, warehouse, executed, explain):
    """Return the plans a streaming job runs to apply one correction to a day with four hours."""
    warehouse.publish_table(catalog.FUEL_FACTORS, frame(catalog.FUEL_FACTORS, *FACTORS))
    initial_rows = [(f"r{hour}", "r", at(hour), "coal", 1.0, None) for hour in range(4)]
    for batch_id, rows in enumerate(
        (initial_rows, [("late", "r", at(3), "wind", 1.0, None)])
    ):
        table = catalog.GRID_GENERATION
        batch_df = warehouse.publish_table(table, frame(table, *rows))
        executed.clear()
        jobs.maintain_cleaner_windows(batch_df).commit(
            warehouse, batch_df, "query", batch_id
        )
    return list(map(explain, executed))


def test_stream_scans_micro_batch_only_twice(correction_plans, warehouse):
    assert (
        len(re.findall("FileScan.*/grid_generation/", "".join(correction_plans))) == 2
    )
    assert warehouse.read(catalog.CLEANER_WINDOWS).first().best_start_hour_utc == at(1)


@pytest.mark.parametrize(
    "name",
    ["grid_generation", "facility_load", "stage_generation", "stage_facility_load"],
)
def test_reading_id_check_shuffles_only_duplicate_candidates(frame, explain, name):
    [(table, [rule])] = select_checks(CORE_SUITE, [name], ["unique"]).items()
    ids = ["a", "b", "b", None, None]
    duplicates_df = rule.offenders(
        frame(table, *({"reading_id": reading_id} for reading_id in ids))
    )
    assert (
        "_bloom_word"
        in explain(duplicates_df).partition("hashpartitioning(reading_id")[2]
    )
    assert_same_rows(duplicates_df, [("b", 2)])


def test_stream_shuffles_only_affected_grid_hours(correction_plans, warehouse):
    [plan] = [text for text in correction_plans if "fuel_factors" in text]
    assert "REBALANCE" not in plan and re.search(
        "BroadcastHashJoin.*_bloom_word.*LeftAnti", plan
    )
    fact_df = warehouse.read(catalog.GRID_FACT).select(
        "hour_utc", "production_co2_kg_per_mwh"
    )
    assert_same_rows(
        fact_df, [(at(0), 1e3), (at(1), 1e3), (at(2), 1e3), (at(3), 500.0)]
    )


@pytest.fixture
def apply_to_grid(frame, warehouse, executed, explain):
    """Provide a function that applies a grid micro-batch and returns its reading and fact write plans."""
    warehouse.publish_table(catalog.FUEL_FACTORS, frame(catalog.FUEL_FACTORS, *FACTORS))

    def apply_batch(batch_df):
        with warehouse.transaction() as tx:
            jobs.maintain_grid_fact(batch_df).apply(tx, batch_df)
        return list(map(explain, executed[-2:]))

    return apply_batch


def get_date_shuffle_partition_counts(plans):
    """Return the explicit partition counts of the shuffles by date in each plan."""
    pattern = r"hashpartitioning\(cast\(hour_utc.*, (\d+)\), REPARTITION_BY_NUM"
    return [set(map(int, re.findall(pattern, plan))) for plan in plans]


def generate_readings(spark, regions, fuels):
    """Generate one synthetic reading per region and fuel pair, all in the same hour."""
    return spark.range(regions * fuels).selectExpr(
        "string(id) AS reading_id",
        f"string(id DIV {fuels}) AS region",
        # Avoid a literal hour, which constant folding would remove from the shuffle keys.
        f"IF(id >= 0, TIMESTAMP_NTZ '{at(0)}', NULL) AS hour_utc",
        f"string(id % {fuels}) AS fuel_type",
        "1D AS generation_mwh",
        f"TIMESTAMP_NTZ '{at(1)}' AS ingested_at",
    )


def test_partition_count_scales_with_micro_batch_size(spark, apply_to_grid, warehouse):
    plans = apply_to_grid(generate_readings(spark, regions=16_000, fuels=100))
    files = warehouse.read(catalog.LATEST_GENERATION).inputFiles()
    row_counts = [spark.read.parquet(file).count() for file in files]
    assert sum(row_counts) == 1_600_000 and max(row_counts) <= 500_000
    assert get_date_shuffle_partition_counts(plans) == [{4}, {4}]


def test_partition_count_accounts_for_affected_existing_rows(
    spark, apply_to_grid, warehouse, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    assert get_date_shuffle_partition_counts(
        apply_to_grid(generate_readings(spark, regions=20, fuels=6))
    ) == [{12}, {12}]
    assert get_date_shuffle_partition_counts(
        apply_to_grid(generate_readings(spark, regions=10, fuels=1))
    ) == [{7}, {7}]
    fact_df = warehouse.read(catalog.GRID_FACT)
    assert_same_rows(
        fact_df.groupBy("generation_mwh", "fuel_count").count(), [(6.0, 6, 20)]
    )


def test_new_date_partition_skips_bloom_filter_and_join(frame, apply_to_grid):
    for hour in (0, 24):
        reading = (f"r{hour}", "r", at(hour), "coal", 1.0, None)
        for plan in apply_to_grid(frame(catalog.GRID_GENERATION, reading)):
            assert "_bloom_word" not in plan and len(get_shuffle_keys(plan)) == 1


def test_micro_batches_with_new_existing_and_null_dates_match_full_rebuild(
    frame, apply_to_grid, warehouse
):
    table, all_rows = catalog.GRID_GENERATION, []
    for batch_id, hours in enumerate(
        ([at(0), at(1)], [at(1), at(24), None], [], [at(2), None])
    ):
        rows = [
            (
                f"{batch_id} {region} {hour} {fuel}",
                region,
                hour,
                fuel,
                batch_id + 1.0,
                None,
            )
            for region in ("r", None)
            for hour in hours
            for fuel in ("coal", "wind" if batch_id < 2 else "waste")
        ]
        apply_to_grid(frame(table, *rows))
        all_rows += rows
    rebuilt_df = build_grid_fact(
        frame(table, *all_rows), frame(catalog.FUEL_FACTORS, *FACTORS)
    )
    assert_same_rows(warehouse.read(catalog.GRID_FACT), rebuilt_df.collect())


def test_replay_writes_zstd_micro_batches_with_concurrent_writers(
    spark, frame, monkeypatch
):
    writes = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, path):
        writes.append((path, int(spark.conf.get(OPEN_FILES_SETTING))))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    rows = [(f"r{hour}", "r", at(0), "coal", 1.0, at(hour)) for hour in (6, 0, 3)]
    Replay(
        frame(catalog.GRID_GENERATION, *rows), catalog.GRID_GENERATION, "ingested_at"
    )
    [(path, max_open_files)] = writes
    written_df = spark.read.parquet(path)
    assert max_open_files >= 3 and all(
        name.endswith(".zstd.parquet") for name in written_df.inputFiles()
    )
    assert_same_rows(
        written_df.select("reading_id", "increment"), [("r0", 0), ("r3", 1), ("r6", 2)]
    )
