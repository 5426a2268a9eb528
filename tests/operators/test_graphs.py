"""Test connected components and shortest paths against fixed-point reference implementations."""

import random

from fleetwake.operators.components import connected_components
from fleetwake.operators.shortest_paths import compute_shortest_path_costs
from tests.support.brute_force import components
from tests.support.rows import create_df


def test_connected_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(120)] + [(500, leaf) for leaf in range(400, 460)]
    edges += [(rng.randrange(-90, -1), rng.randrange(-90, -1)) for _ in range(50)]
    edges += [(3, 4), (9, 9)]
    edges_df = create_df(spark, [{"a": a, "b": b} for a, b in edges], "a long, b long")
    actual = connected_components(edges_df).collect()
    assert sorted(actual) == sorted(
        components([(a, b) for a, b in edges if a != b]).items()
    )


def test_shortest_paths_follow_directed_edges_with_no_hop_limit(spark):
    rng = random.Random(6)
    edge_costs = {(n + 1, n): 1.0 for n in range(70)} | {
        (80, 81): 1.0,
        (0, 82): 1.0,
        (5, 4): 0.0,
    }
    edge_costs |= {
        (rng.randrange(70), rng.randrange(70)): rng.uniform(5, 60) for _ in range(25)
    }
    expected = {0: 0.0, 99: 0.0}
    for _ in edge_costs:
        for (source, target), cost in edge_costs.items():
            if target in expected:
                expected[source] = min(
                    expected.get(source, 1e9), cost + expected[target]
                )

    rows = [
        {"source": source, "target": target, "cost": cost}
        for (source, target), cost in edge_costs.items()
    ]
    actual = compute_shortest_path_costs(
        create_df(spark, rows, "source long, target long, cost double"),
        create_df(spark, [{"node": 0}, {"node": 0}, {"node": 99}], "node long"),
    )
    assert sorted(actual.collect()) == sorted(expected.items())
