"""Compare the GPS jump filter and track simplifier with sequential reference implementations."""

import random

import numpy as np
import pytest

from fleetwake.operators.jumps import filter_jumps
from tests.support.rows import at, column, create_df, metres_between, place

FIXES_SCHEMA = "id long, vehicle_id string, event_time timestamp, latitude double, longitude double"
ORIGIN = {"latitude": 0.0, "longitude": 0.0}


def test_jump_filter_state_propagates_across_blocks(spark):
    rng = random.Random(12)
    tracks = {
        # The first fix determines which of the two positions is accepted, even a day later.
        "two places": [place(40_000 * (n % 2), 0) for n in range(1, 1500)],
        "erratic": [
            rng.choice([ORIGIN, place(rng.uniform(0, 60_000), 0)]) for _ in range(1500)
        ],
        "no signal": [ORIGIN, place(0, 0), *[ORIGIN] * 700, place(90_000, 0)],
    }
    rows, expected = [], []
    for vehicle_id, positions in tracks.items():
        anchor = None
        for minute, position in enumerate(positions, start=1):
            row = {
                "id": len(rows),
                "vehicle_id": vehicle_id,
                "event_time": at(minute),
                **position,
            }
            age_s = (
                anchor and (row["event_time"] - anchor["event_time"]).total_seconds()
            )
            is_plausible = (
                not anchor
                or age_s > 600
                or metres_between(anchor, row) / age_s * 3.6 <= 100
            )
            is_accepted = position != ORIGIN and is_plausible
            rows.append(row)
            expected.append((row["id"], anchor and anchor["id"], is_accepted))
            anchor = row if is_accepted else anchor

    result_df = filter_jumps(create_df(spark, rows, FIXES_SCHEMA)).select(
        "id", "anchor_id", "accepted"
    )
    assert sorted(result_df.collect()) == expected


def douglas_peucker(track):
    if len(track) < 3:
        return {fix["id"] for fix in track}
    points = np.array([[fix["latitude"], fix["longitude"]] for fix in track])
    points = (points - points[0]) * [111_000, 85_000]
    chord = points[-1]
    fractions = np.clip(points @ chord / (chord @ chord or 1), 0, 1)
    distances = np.linalg.norm(points - np.outer(fractions, chord), axis=1).round(3)
    farthest_idx = distances.argmax()
    if distances[farthest_idx] <= 25:
        return {track[0]["id"], track[-1]["id"]}
    return douglas_peucker(track[: farthest_idx + 1]) | douglas_peucker(
        track[farthest_idx:]
    )
