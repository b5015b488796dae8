"""Tests that salted and Bloom-filtered joins return the same rows as standard joins."""

import pytest

from tests.comparison import assert_same_rows
from wattledger.operators.joins import (
    bloom_prefilter,
    split_by_bloom_filter,
    salted_join,
    sparse_anti_join,
    sparse_semi_join,
)


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the join keys are 0, and some are null."""
    return spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 1000, 1)) AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(0, 2000, 20).selectExpr("id AS key", "-id AS value")


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_standard_join(rows, table, how):
    assert_same_rows(
        salted_join(rows, table, ["key"], "id", how), rows.join(table, "key", how)
    )


def test_bloom_filter_has_no_false_negatives_even_when_saturated(rows, table):
    expected_df = rows.join(table, "key", "left_semi")
    assert_same_rows(sparse_semi_join(rows, table, ["key"]), expected_df)
    assert bloom_prefilter(rows, table, ["key"]).count() == expected_df.count()
    candidates_df = bloom_prefilter(rows, table, ["key"], words=2)
    assert candidates_df.count() > expected_df.count()
    assert_same_rows(candidates_df.join(table, "key", "left_semi"), expected_df)


@pytest.mark.parametrize("words", [4, 1024])
def test_bloom_split_assigns_each_row_to_exactly_one_output(rows, table, words):
    candidates_df, unmatched_df = split_by_bloom_filter(rows, table, ["key"], words)
    assert_same_rows(candidates_df.union(unmatched_df), rows)
    assert unmatched_df.join(table, "key").isEmpty() and not unmatched_df.isEmpty()


@pytest.mark.usefixtures("no_broadcasts")
def test_sparse_anti_join_matches_left_anti_join(rows, table):
    for right_df in (table, table.limit(0), rows.filter("id < 50")):
        expected_df = rows.join(right_df, "key", "left_anti").select(*rows.columns)
        assert_same_rows(sparse_anti_join(rows, right_df, ["key"]), expected_df)
