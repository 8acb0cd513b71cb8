"""Compute connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and a path of n nodes converges in about log n iterations. Neighbours are aggregated to their
minimum and joined back rather than collected, so there is no limit on node degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardlake.operators.joins import join_lookup
from wardlake.operators.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `component`, the smallest node it is connected to by edges (`a`, `b`).

    The smallest node in each component has no row of its own in the result.
    """
    current_edges = stage(
        edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while True:
        current_edges = stage(_small_star(_large_star(current_edges)))
        if current_edges.filter("moved").isEmpty():
            return current_edges.selectExpr("high AS node", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy(expr("high AS node")).agg(expr("min(low) AS lowest"))
    joined = join_lookup(
        edges.selectExpr("high", "low AS node"), min_neighbours, ["node"], "left"
    )
    return joined.selectExpr(
        "high", "coalesce(lowest, node) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(expr("min(low) AS lowest"))
    relinked_edges = join_lookup(edges, min_neighbours, ["high"]).selectExpr(
        "IF(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low <> lowest AS moved",
    )
    return relinked_edges.groupBy("high", "low").agg(expr("bool_or(moved) AS moved"))
