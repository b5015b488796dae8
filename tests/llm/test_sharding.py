"""Tests for Hilbert curve indexing, shard invariants and file skipping."""

import random
from collections import defaultdict
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, table, whole
from wattledger.llm import sharding
from wattledger.runtime.frames import create_small_dataframe

SCHEMA = "doc_id long, text string, source string, score_0 double"


def make_edge_case_rows():
    choice = random.Random(0).choice
    sources = ["hot", "hot", "a", "É", "", None]
    scores = [0.5, -1.0, None, float("inf")]
    rows = [
        (n, choice(EDGE_CASE_TEXTS), choice(sources), choice(scores))
        for n in range(500)
    ]
    return [*rows, *[rows[0]] * 200, (None, "x" * 300, None, None)]


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in sharded_df.orderBy("shard", "slot").collect():
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize(
    ("axes", "bits"), [("x", 3), ("xy", 4), ("xyz", 3), ("wxyz", 1)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, axes, bits):
    cells = [
        (*cell, list(cell)) for cell in product(range(1 << bits), repeat=len(axes))
    ]
    points_df = create_small_dataframe(
        spark, cells, "".join(f"{axis} int, " for axis in axes) + "at array<int>"
    )
    index_col = sharding.hilbert_index([points_df[axis] for axis in axes], bits)
    path = (
        points_df.withColumn("curve_index", index_col).orderBy("curve_index").collect()
    )
    assert [point.curve_index for point in path] == list(range(len(cells)))
    for previous, current in pairwise(path):
        assert (
            sum(abs(a - b) for a, b in zip(previous.at, current.at, strict=True)) == 1
        )


def test_shards_preserve_rows_and_counts_differ_by_at_most_one(spark):
    docs_df = table(spark, make_edge_case_rows(), SCHEMA).selectExpr(
        "*", "'old' AS Shard"
    )
    sharded_df = sharding.assign_shards(
        docs_df, ["source", "score_0", sharding.stored_size("text")], 24
    )
    assert_same_rows(
        sharded_df.drop("shard", "slot", "curve_index"), whole(make_edge_case_rows())
    )
    shards = group_by_shard(sharded_df)
    assert list(shards) == list(range(24)) and set(map(len, shards.values())) == {
        29,
        30,
    }
    indices = [row.curve_index for rows in shards.values() for row in rows]
    assert indices == sorted(indices)


def test_shard_byte_sizes_are_within_one_row_of_mean(spark):
    docs_df = table(spark, make_edge_case_rows(), SCHEMA)
    size_col = sharding.stored_size("text")
    shards = group_by_shard(
        sharding.assign_shards(docs_df, ["source", size_col], 5, weight=size_col)
    )
    sizes = [
        sum(len((row.text or "").encode()) + 8 for row in rows)
        for rows in shards.values()
    ]
    assert len(sizes) == 5 and all(abs(size - sum(sizes) / 5) <= 308 for size in sizes)


def test_filter_on_either_dimension_prunes_to_a_quarter_of_files(spark, tmp_path):
    grid_df = spark.range(1024).selectExpr(
        "id AS doc_id", "pow(2, id % 32) AS x", "id div 32 AS y"
    )
    sharded_df = sharding.assign_shards(grid_df, ["x", "y"], 16)
    manifest_df = sharding.build_shard_manifest(sharded_df, ["x", "y"])
    for condition in ("1024 BETWEEN min_x AND max_x", "21 BETWEEN min_y AND max_y"):
        assert manifest_df.filter(condition).count() == 4

    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    files = list(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [pq.read_table(file)["slot"].to_pylist() for file in files] == [
        list(range(64))
    ] * 16


@pytest.mark.usefixtures("no_coalescing")
def test_large_shard_is_written_in_contiguous_ranges_by_multiple_tasks(spark, tmp_path):
    sharded_df = spark.range(250).selectExpr("0 AS shard", "id * 7 % 250 AS slot")
    sharding.write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=60)
    files = sorted(tmp_path.glob("shards/shard=0/*.parquet"))
    expected_slots = [
        list(range(start, min(start + 60, 250))) for start in range(0, 250, 60)
    ]
    assert [pq.read_table(file)["slot"].to_pylist() for file in files] == expected_slots
    task_ids = {file.name.split("-")[1] for file in files}
    assert len(task_ids) > 1


def test_fewer_rows_than_shards(spark):
    for rows in ([], [(1, None, None, None), (2, None, None, None)]):
        sharded_df = sharding.assign_shards(table(spark, rows, SCHEMA), ["source"], 24)
        assert [len(shard) for shard in group_by_shard(sharded_df).values()] == [
            1
        ] * len(rows)
