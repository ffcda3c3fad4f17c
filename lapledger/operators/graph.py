"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lapledger.operators.skew import join_aggregate
from lapledger.runtime import Scratch, broadcast_if_small


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its minimum node ID. The minimum node is omitted.

    ``edges`` has two ID columns. Implements the alternating large-star and small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). Long chains collapse in a logarithmic number of iterations,
    the edge count never grows, and a node's neighbours are only aggregated to their minimum, never collected.
    """
    oriented_edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    oriented_edges, metrics = scratch.save_measured(oriented_edges.distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = scratch.save(
            _small_star(_large_star(oriented_edges, metrics["rows"]), metrics["rows"])
        )
    return oriented_edges.toDF("node", "component")


def _large_star(edges: DataFrame, max_edges: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(expr("high AS low")).agg(expr("min(low) AS lowest"))
    joined = join_aggregate(
        edges, broadcast_if_small(min_neighbours, max_edges), ["low"], "left"
    )
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame, max_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(expr("min(low) AS lowest"))
    joined = join_aggregate(
        edges, broadcast_if_small(min_neighbours, max_edges), ["high"]
    )
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(has_lower) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )
