"""Connected components and shortest paths, computed by iterative joins that materialize each step."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from seatlake.operators.joins import lookup
from seatlake.session import materialize

PATHS_PER_TASK = 2_000_000


def _relabel_nodes(df: DataFrame, column: str, leaders_df: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader (representative). Nodes without a leader are unchanged."""
    joined_df = lookup(df, leaders_df.toDF(column, "_leader"), column)
    return joined_df.withColumn(column, coalesce("_leader", column)).drop("_leader")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each connected `node` and its `component`, given undirected edges between nodes `a` and `b`.

    Each iteration assigns every node a leader, the node with the smallest hash among itself and its
    neighbours, then contracts the edges. This removes a constant fraction of the nodes on average, so even
    a long chain takes a logarithmic number of iterations, each smaller than the last (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). A component is identified by one of its nodes.
    """
    remaining_df = materialize(edges_df.filter("a != b").select("a", "b"))
    leader_mappings = []
    for salt in count():
        candidates_df = remaining_df.selectExpr(
            "explode(array(a, b)) AS node",
            f"IF(xxhash64(a, {salt}) < xxhash64(b, {salt}), a, b) AS choice",
        )
        leaders_df = materialize(
            candidates_df.groupBy("node").agg(
                expr(f"min_by(choice, xxhash64(choice, {salt})) AS leader")
            )
        )
        leader_mappings.append(leaders_df)
        contracted_df = _relabel_nodes(
            _relabel_nodes(remaining_df, "a", leaders_df), "b", leaders_df
        ).filter("a != b")
        remaining_df = materialize(
            contracted_df.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )
        if remaining_df.isEmpty():
            break
    components_df = leader_mappings.pop()
    while leader_mappings:
        components_df = _relabel_nodes(leader_mappings.pop(), "leader", components_df)
    return components_df.toDF("node", "component")


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return the minimum `hops` and minimum `cost` for each reachable `source` and `target` pair.

    Edges are directed and must have a positive `cost`. Each iteration extends the paths that the
    previous iteration improved by one edge.
    """
    direct_df = (
        edges_df.filter("source != target")
        .groupBy("source", "target")
        .agg(F.min("cost").alias("cost"))
    )
    paths_df = materialize(
        direct_df.selectExpr(
            "source", "target", "1 AS hops", "cost", "true AS improved"
        )
    )
    next_hop_df = paths_df.selectExpr(
        "source AS target", "target AS beyond", "cost AS more_cost"
    )
    (avg_out_degree,) = paths_df.selectExpr(
        "ceil(try_divide(count(1), count(DISTINCT source)))"
    ).first()
    while improved_count := paths_df.filter("improved").count():
        # The join has a high fan-out, so size the partitions by its estimated output.
        num_partitions = 1 + improved_count * avg_out_degree // PATHS_PER_TASK
        extended_df = (
            paths_df.filter("improved")
            .repartition(num_partitions, "source")
            .join(next_hop_df, "target")
            .filter("source != beyond")
            .selectExpr("source", "beyond", "hops + 1", "cost + more_cost", "false")
        )
        known_df = paths_df.selectExpr(
            "source", "target", "hops", "cost", "true AS known"
        )
        is_unchanged = "min(hops) <=> min(IF(known, hops, NULL)) AND min(cost) <=> min(IF(known, cost, NULL))"
        agg_exprs = [
            "min(hops) AS hops",
            "min(cost) AS cost",
            f"NOT ({is_unchanged}) AS improved",
        ]
        paths_df = materialize(
            known_df.union(extended_df)
            .groupBy("source", "target")
            .agg(*map(expr, agg_exprs))
        )
    return paths_df.drop("improved")
