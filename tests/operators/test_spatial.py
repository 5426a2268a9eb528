"""Compare spatial operators with brute-force pairwise implementations."""

import itertools
import random

import pytest

from fleetwake.operators.centres import find_centres
from fleetwake.operators.density import run_dbscan
from tests.support.brute_force import components
from tests.support.rows import create_df, metres_between, place, records

POINTS_SCHEMA = "id long, key int, latitude double, longitude double"


def random_positions(rng, count, spread_m, north_m=0.0, east_m=0.0):
    offsets = (
        (rng.uniform(0, spread_m), rng.uniform(0, spread_m)) for _ in range(count)
    )
    return [place(north_m + north, east_m + east) for north, east in offsets]


def assign_point_ids(rng, positions):
    ids = rng.sample(range(10 * len(positions)), len(positions))
    return [{"id": n, "key": n % 2, **position} for n, position in zip(ids, positions)]


@pytest.mark.parametrize("levels", [1, 9])
def test_dbscan_matches_reference_implementation(spark, monkeypatch, levels):
    monkeypatch.setattr("fleetwake.operators.density._LEVELS", levels)
    rng = random.Random(9)
    positions = (
        [place(-500, -500)] * 50
        + [place(-700, 0)] * 4
        + random_positions(rng, 350, 400)
    )
    # Add pairs of diagonal lines separated by just under or just over the DBSCAN radius.
    for row, gap_m in enumerate([24.9, 24.999, 25.001, 25.1]):
        steps = [step / 4 for step in range(40)]
        shift = gap_m / 2**0.5
        positions += [place(1000 * (row + 1) + step, step) for step in steps]
        positions += [
            place(1000 * (row + 1) + step + shift + (step != 5), step - shift)
            for step in steps
        ]
    points = assign_point_ids(rng, positions)

    neighbours = {
        a["id"]: [b["id"] for b in points if metres_between(a, b) <= 25] for a in points
    }
    core_ids = {
        point_id
        for point_id, neighbour_ids in neighbours.items()
        if len(neighbour_ids) >= 5
    }
    labels = components(
        [(a, b) for a in core_ids for b in neighbours[a] if b in core_ids]
    )
    expected = [
        (
            point_id,
            point_id in core_ids,
            min((labels[n] for n in neighbour_ids if n in core_ids), default=None),
        )
        for point_id, neighbour_ids in neighbours.items()
    ]
    result_df = run_dbscan(create_df(spark, points, POINTS_SCHEMA), 25.0, 5)
    assert sorted(result_df.collect()) == sorted(expected)


def assert_centroids_converged(points, centroids):
    assert [centroid["centre_no"] for centroid in centroids] == list(
        range(1, len(centroids) + 1)
    )
    assert centroids == sorted(
        centroids, key=lambda centroid: (centroid["latitude"], centroid["longitude"])
    )
    assignments = [
        min(centroids, key=lambda centroid: metres_between(centroid, point))
        for point in points
    ]
    for centroid in centroids:
        members = [
            point
            for point, assigned in zip(points, assignments)
            if assigned is centroid
        ]
        assert centroid["points"] == len(members) > 0
        mean = {
            axis: sum(p[axis] for p in members) / len(members)
            for axis in ("latitude", "longitude")
        }
        assert metres_between(centroid, mean) <= 10


def test_centroids_recover_clusters_regardless_of_row_order(spark):
    rng = random.Random(10)
    cluster_origins = [(3000 * row, 2500 * col) for row in range(3) for col in range(4)]
    points = assign_point_ids(
        rng,
        [
            p
            for origin in cluster_origins
            for p in random_positions(rng, 40, 200, *origin)
        ],
    )
    centroids = records(
        find_centres(create_df(spark, points, POINTS_SCHEMA), 12), "centre_no"
    )
    assert_centroids_converged(points, centroids)
    assert [centroid["points"] for centroid in centroids] == [40] * 12
    shuffled_df = create_df(spark, points[::-1], POINTS_SCHEMA).repartition(5)
    assert records(find_centres(shuffled_df, 12), "centre_no") == centroids


@pytest.mark.parametrize(("spots", "expected"), [(1, 1), (3, 3), (30, 5)])
def test_centroids_converge_for_closely_spaced_points(spark, spots, expected):
    rng = random.Random(11)
    points = assign_point_ids(rng, random_positions(rng, spots, 4) * 3)
    centroids = records(
        find_centres(create_df(spark, points, POINTS_SCHEMA), 5), "centre_no"
    )
    assert len(centroids) == expected
    assert_centroids_converged(points, centroids)
