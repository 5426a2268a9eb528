"""Connected components by iterative graph contraction.

Follows Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions"
(2018): each iteration removes a constant fraction of the nodes on average, even along long chains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from fleetwake.workspace import broadcast_if_small, materialize, materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of ``edges(a, b)`` with the smallest node in its ``component``.

    Self-loops are ignored. The graph is contracted by joins and partial aggregates until no edges
    remain, so no task ever holds a whole component or adjacency list. Aggregates are materialized
    before being joined back, because only then can Spark broadcast them or split the skewed
    partitions of high-degree nodes.
    """
    edges, edge_count = materialize_with_count(edges.select("a", "b").filter("a != b"))
    if not edge_count:
        return edges.toDF("node", "component")
    leader_maps = []
    while edge_count:
        leader_maps.append(materialize(_pick_leaders(edges, salt=len(leader_maps))))
        edges, edge_count = materialize_with_count(
            _contract_edges(edges, leader_maps[-1])
        )

    labels = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        labels = leader_map.join(
            labels.toDF("leader", "later_leader"), "leader", "left"
        ).select("node", coalesce("later_leader", "leader").alias("leader"))
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return labels.join(broadcast_if_small(component_ids), "leader").select(
        "node", "component"
    )


def _pick_leaders(edges: DataFrame, salt: int) -> DataFrame:
    """Map each ``node`` to its ``leader``: the node within two hops with the lowest salted hash."""

    def pick_by_min_hash(candidates: DataFrame) -> DataFrame:
        salted_hash = xxhash64("leader", lit(salt))
        return candidates.groupBy("node").agg(
            min_by("leader", salted_hash).alias("leader")
        )

    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    one_hop = pick_by_min_hash(
        edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, leader)")
    )
    return pick_by_min_hash(
        adjacency.join(
            broadcast_if_small(one_hop.toDF("neighbour", "leader")), "neighbour"
        )
    )


def _contract_edges(edges: DataFrame, leader_map: DataFrame) -> DataFrame:
    return (
        edges.join(leader_map.toDF("a", "new_a"), "a")
        .join(leader_map.toDF("b", "new_b"), "b")
        .filter("new_a != new_b")
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
