"""Shortest-path costs to a set of goal nodes, using join-based Bellman-Ford edge relaxation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, least

from fleetwake.workspace import materialize_with_count, materialize_with_metrics


def compute_shortest_path_costs(links: DataFrame, goals: DataFrame) -> DataFrame:
    """Return the minimum ``total`` cost for each ``node`` that can reach one of ``goals(node)``.

    ``links(source, target, cost)`` are directed edges with non-negative costs. They are read in
    every iteration, so they should be materialized. Each iteration relaxes the incoming edges of
    the nodes whose cost just improved. Runs until convergence, with no limit on path length.
    """
    best_costs, frontier_size = materialize_with_count(
        goals.selectExpr("node", "0D AS total", "true AS improved").distinct()
    )
    while frontier_size:
        frontier = best_costs.filter("improved").selectExpr("node AS target", "total")
        candidates = links.join(frontier, "target").selectExpr(
            "source AS node", "total + cost AS offer"
        )
        current_cost = F.min("total")
        candidate_cost = F.min("offer")
        improved = coalesce(candidate_cost < current_cost, current_cost.isNull())
        best_costs, frontier_size = materialize_with_metrics(
            best_costs.unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                least(current_cost, candidate_cost).alias("total"),
                improved.alias("improved"),
            ),
            count_if("improved"),
        )
    return best_costs.drop("improved")
