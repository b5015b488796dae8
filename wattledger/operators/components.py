"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
iteration count is logarithmic in path length, and no step increases the edge count. Large
components converge on a single hub node, which skews the join keys, so the joins are salted to
spread a hub's neighbours across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.operators.joins import salted_join
from wattledger.runtime.scratch import iterate_until_converged

# Far more iterations than any realistic graph needs, even if all its nodes form a single path.
_MAX_ITERATIONS = 1000


def connected_components(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per connected `node`, with its component's smallest node as `component`."""
    edges = (
        pairs.filter(F.col(src_col) != F.col(dst_col))
        .select(F.greatest(src_col, dst_col), F.least(src_col, dst_col))
        .toDF("high", "low")
        .distinct()
    )
    stars = iterate_until_converged(
        edges, lambda df: small_star(large_star(df)), _is_star_forest, _MAX_ITERATIONS
    )
    roots = stars.selectExpr("low AS node", "low AS component").distinct()
    return stars.selectExpr("high AS node", "low AS component").unionByName(roots)


def large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours.

    Edges are directed from `high` to `low`.
    """
    joined = salted_join(edges, _get_min_neighbours(edges, "low"), ["low"], "high")
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salted_join(
        edges, _get_min_neighbours(edges, "high"), ["high"], "low", "inner"
    )
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()
