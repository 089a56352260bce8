"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). It
converges in few iterations even on long chains and never increases the edge count. Each step is an
aggregation and a join, so a node's neighbours are never collected into an adjacency list.
"""

from pyspark.sql import DataFrame

from tidegate.functions.columns import aliased_columns
from tidegate.operators.joins import join_summary
from tidegate.sources.storage import materialize, scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its `component`, omitting that root node's own row.

    `edges` must have two columns of the same type. Edge direction is ignored.
    """
    with scratch_tables(edges.sparkSession) as checkpoint:
        current_edges = checkpoint(
            edges.toDF("a", "b")
            .where("a != b")
            .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
            .distinct()
        )
        while not _is_star_forest(current_edges):
            current_edges = checkpoint(_small_star(_large_star(current_edges)))
        return materialize(current_edges.selectExpr("high AS node", "low AS component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(*aliased_columns(smallest="min(low)"))
        .toDF("low", "smallest")
    )
    joined = join_summary(edges, min_neighbours, "low", "left")
    return joined.selectExpr("high", "coalesce(smallest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(*aliased_columns(smallest="min(low)"))
    return (
        join_summary(edges, min_neighbours, "high")
        .selectExpr("if(low = smallest, high, low) AS high", "smallest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        *aliased_columns(degree="count(*)", is_high="max(is_high)")
    )
    return degrees.where("is_high AND degree > 1").isEmpty()
