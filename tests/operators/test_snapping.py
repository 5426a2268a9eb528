"""Compare candidate-based snapping with a brute-force search over all segments."""

import numpy as np

from fleetwake import schemas
from fleetwake.operators.snapping import snap_to_lines
from tests.support.rows import create_df, history_row, place, records

VERTICES_SCHEMA = "route_id string, direction_id string, along_m double, latitude double, longitude double"


def test_positions_snap_to_nearest_segment_of_random_polyline(spark):
    rng = np.random.default_rng(23)
    vertices = rng.uniform(-150, 150, (40, 2)).cumsum(axis=0)
    segments = np.diff(vertices, axis=0)
    lengths = np.linalg.norm(segments, axis=1)
    cumulative_m = np.concatenate([[0], lengths.cumsum()])
    nearby_points = vertices[rng.integers(40, size=1500)] + rng.normal(0, 80, (1500, 2))
    points = np.concatenate([nearby_points, vertices, [(90_000, -90_000)]])

    offsets = points[:, None] - vertices[:-1]
    fractions = np.clip((offsets * segments).sum(axis=2) / lengths**2, 0, 1)
    distances = np.linalg.norm(offsets - fractions[..., None] * segments, axis=2)
    expected_along_m = (cumulative_m[:-1] + fractions * lengths)[
        np.arange(len(points)), distances.argmin(axis=1)
    ]

    vertex_rows = [
        history_row(None, along_m=m, **place(*vertex))
        for m, vertex in zip(cumulative_m, vertices)
    ]
    isolated_vertex = history_row(None, route_id="a single point", along_m=0.0)
    rows = [history_row(n, **place(*point)) for n, point in enumerate(points)]
    unmatched_rows = [
        history_row(9000, route_id=route) for route in (None, "a single point", "new")
    ]
    snapped_rows = records(
        snap_to_lines(
            create_df(spark, rows + unmatched_rows, schemas.HISTORY_SCHEMA),
            create_df(spark, [*vertex_rows, isolated_vertex], VERTICES_SCHEMA),
        ),
        "id",
    )
    actual = np.array(
        [(row["offset_m"], row["along_m"]) for row in snapped_rows[: len(rows)]]
    )
    np.testing.assert_allclose(
        actual, np.column_stack([distances.min(axis=1), expected_along_m]), atol=1e-5
    )
    assert [row["offset_m"] for row in snapped_rows[len(rows) :]] == [None] * 3
