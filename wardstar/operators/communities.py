"""Community detection in a weighted bipartite graph by greedy modularity optimization.

Modularity (Barber, "Modularity and community detection in bipartite networks", 2007) is the
fraction of edge weight within communities minus the fraction expected at random. With one side's
assignments fixed, each node on the other side can choose its best community independently, so a
step is a join and an aggregation. The algorithm alternates between sides, merging pairs of
communities that are each other's best match in between. No step decreases modularity.

A single node or community may have a large share of all edges, so joins use skew-aware lookups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from wardstar.operators.joins import SkewAwareLookup
from wardstar.sources.scratch import materialize


def _join_on_first_column(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join a materialized lookup table, using its first column as the join key."""
    return SkewAwareLookup(lookup_df, lookup_df.columns[:1]).attach(df)


def _exact_product_sql(x: str, y: str | int) -> str:
    """Return SQL for an exact decimal product, so rounding errors cannot prevent convergence."""
    return f"CAST({x} AS DECIMAL(18,0)) * CAST({y} AS DECIMAL(18,0))"


def _assign_best_communities(
    edges: DataFrame, side: str, fixed_nodes: DataFrame, total_weight: int
) -> DataFrame:
    """Return each node of `side` with its `degree`, best `community` and the resulting `loss`."""
    (fixed_side,) = {"a", "b"} - {side}
    community_degrees = fixed_nodes.groupBy("community").agg(
        F.sum("degree").alias("mass")
    )
    candidates = (
        _join_on_first_column(edges, fixed_nodes.select(fixed_side, "community"))
        .groupBy(side, f"{side}_degree", "community")
        .agg(F.sum("weight").alias("weight"))
    )
    loss_expr = f"{_exact_product_sql(f'{side}_degree', 'mass')} - {_exact_product_sql('weight', total_weight)} AS loss"
    by_node = _join_on_first_column(candidates, community_degrees).groupBy(
        side, col(f"{side}_degree").alias("degree")
    )
    assignments = by_node.agg(expr(f"min(struct({loss_expr}, community)) AS best"))
    return materialize(assignments.select(side, "degree", "best.*"))


def _sum_community_weights(
    edges: DataFrame, a_nodes: DataFrame, b_nodes: DataFrame
) -> DataFrame:
    """Sum edge weights within each community and between each connected pair of communities."""
    labelled_edges = _join_on_first_column(
        edges, a_nodes.selectExpr("a", "community AS x")
    )
    labelled_edges = _join_on_first_column(
        labelled_edges, b_nodes.selectExpr("b", "community AS y")
    )
    pairs = labelled_edges.groupBy(
        least("x", "y").alias("low"), greatest("x", "y").alias("high")
    )
    return pairs.agg(F.sum("weight").alias("weight"))


def _merge_communities(
    edges: DataFrame, a_nodes: DataFrame, b_nodes: DataFrame, total_weight: int
) -> DataFrame:
    """Merge mutual best matches by modularity gain and return the updated `a` assignments."""
    community_degrees = materialize(
        a_nodes.selectExpr("community", "degree AS a", "0 AS b")
        .unionByName(b_nodes.selectExpr("community", "0 AS a", "degree AS b"))
        .groupBy("community")
        .sum("a", "b")
    )
    pairs = _sum_community_weights(edges, a_nodes, b_nodes).filter("low <> high")
    for endpoint in ("low", "high"):
        pairs = _join_on_first_column(
            pairs, community_degrees.toDF(endpoint, f"{endpoint}_a", f"{endpoint}_b")
        )
    expected_expr = f"{_exact_product_sql('low_a', 'high_b')} + {_exact_product_sql('high_a', 'low_b')}"
    loss_expr = (
        f"{expected_expr} - {_exact_product_sql('weight', total_weight)} AS loss"
    )
    candidates = pairs.selectExpr(
        "low", "high", loss_expr, "explode(array(low, high)) AS community"
    )
    best_match_expr = expr("min(struct(loss, low, high)) AS offer")
    best_matches = (
        candidates.filter("loss < 0").groupBy("community").agg(best_match_expr)
    )
    mutual_matches = best_matches.groupBy("offer").count().filter("count = 2")
    with_targets = _join_on_first_column(
        a_nodes,
        materialize(mutual_matches.selectExpr("offer.high AS community", "offer.low")),
    )
    return with_targets.selectExpr(
        "a", "degree", "coalesce(low, community) AS community"
    )


def detect_bipartite_communities(input_edges: DataFrame) -> DataFrame:
    """Add `a_community` and `b_community` to each edge.

    The input must be materialized, with distinct (`a`, `b`) pairs and an integer `weight`.
    Each community is identified by an `a` node. Iteration stops when modularity no longer improves.
    The result is deterministic.
    """
    a_degrees, b_degrees = (
        materialize(
            input_edges.groupBy(side).agg(F.sum("weight").alias(f"{side}_degree"))
        )
        for side in "ab"
    )
    edges = materialize(
        _join_on_first_column(_join_on_first_column(input_edges, a_degrees), b_degrees)
    )
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1

    a_nodes = a_degrees.selectExpr("a", "a_degree AS degree", "a AS community")
    b_nodes = _assign_best_communities(edges, "b", a_nodes, total_weight)
    best_loss = float("inf")
    while (loss := b_nodes.agg(F.sum("loss")).first()[0] or 0) < best_loss:
        a_nodes = _merge_communities(
            edges,
            _assign_best_communities(edges, "a", b_nodes, total_weight),
            b_nodes,
            total_weight,
        )
        b_nodes = _assign_best_communities(edges, "b", a_nodes, total_weight)
        best_loss = loss

    labelled_edges = _join_on_first_column(
        input_edges, a_nodes.selectExpr("a", "community AS a_community")
    )
    return _join_on_first_column(
        labelled_edges, b_nodes.selectExpr("b", "community AS b_community")
    )
