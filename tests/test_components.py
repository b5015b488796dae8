"""Tests for connected components on edge-case graphs and skew handling for hub nodes."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.rows import column
from wattledger.operators.components import connected_components, large_star
from wattledger.runtime.frames import create_small_dataframe


def test_finds_components_of_long_chains_star_and_cycle(spark):
    shuffled_nodes = random.Random(5).sample(range(100, 200), 100)
    components = [list(range(64)), shuffled_nodes, [*range(200, 220), 200]]
    edges = [edge for component in components for edge in pairwise(component)]
    edges += [(399, spoke) for spoke in range(300, 399)] + [(500, 500), (None, 501)]
    components.append(list(range(300, 400)))
    actual_df = connected_components(
        create_small_dataframe(spark, edges, "a int, b int"), "a", "b"
    )
    assert_same_rows(
        actual_df,
        {(node, min(component)) for component in components for node in component},
    )


@pytest.fixture
def many_partitions(spark):
    """Increase shuffle partitions, since all salts may hash to one partition at the session default."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 64)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.mark.usefixtures("no_broadcasts", "no_coalescing", "many_partitions")
def test_each_partition_holds_under_10_percent_of_hub_edges(spark):
    """Node 1 has 3,000 neighbours with higher IDs, and large-star reconnects them all to node 0."""
    edges_df = large_star(
        spark.range(1, 3002).selectExpr("id AS high", "least(id - 1, 1) AS low")
    )
    assert_same_rows(edges_df, [(node, 0) for node in range(1, 3002)])
    partition_counts_df = (
        edges_df.withColumn("task", F.spark_partition_id())
        .groupBy("task", "low")
        .count()
    )
    assert max(column(partition_counts_df, "count")) < 300
