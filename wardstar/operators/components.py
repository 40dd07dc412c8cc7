"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of iterations grows logarithmically with path length.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wardstar.sources.scratch import materialize

_SALTS_PER_NODE = 1024


def with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add `least`, the minimum `neighbour` of each edge's `node`.

    Edges are salted so that a high-degree node does not become a hot key.
    """
    salted = edges.selectExpr(
        "node", "neighbour", f"pmod(hash(neighbour), {_SALTS_PER_NODE}) AS slice"
    )
    min_neighbours = (
        salted.groupBy("node", "slice")
        .agg(F.min("neighbour").alias("least"))
        .withColumn("least", F.min("least").over(Window.partitionBy("node")))
    )
    return salted.join(min_neighbours, ["node", "slice"]).drop("slice")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    larger_neighbours = with_min_neighbour(symmetric_edges).filter("neighbour > node")
    return (
        larger_neighbours.selectExpr("neighbour", "least(least, node)")
        .toDF("node", "neighbour")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    rewired_edges = with_min_neighbour(edges).selectExpr(
        "IF(neighbour = least, node, neighbour)", "least"
    )
    return rewired_edges.toDF("node", "neighbour").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every source node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, neighbour, false) AS (node, points)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1 AS tangled")
    )
    return nodes.filter("tangled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, identified by the minimum node connected to it.

    `edges` must have two non-null endpoint columns. A component's minimum node has no output row,
    so callers should left-join the result and coalesce to the node itself.
    """
    non_loop_edges = edges.toDF("a", "b").filter("a <> b")
    star_edges = materialize(
        non_loop_edges.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS neighbour"
        ).distinct()
    )
    while not _is_star_forest(star_edges):
        star_edges = materialize(_small_star(_large_star(star_edges)))
    return star_edges.withColumnRenamed("neighbour", "component")


def components_by_shared_value(
    pairs: DataFrame, member_column: str, value_column: str
) -> DataFrame:
    """Find the `connected_components` of members linked by a shared non-null value.

    Each member is linked only to the minimum member for a value, which yields the same components
    as linking all pairs.
    """
    edges = pairs.selectExpr(f"{value_column} AS node", f"{member_column} AS neighbour")
    components = connected_components(
        with_min_neighbour(edges).select("neighbour", "least")
    )
    return components.withColumnRenamed("node", member_column)
