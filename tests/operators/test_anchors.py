"""Test partitioned stall detection against a sequential reference implementation."""

import random

import pytest

from fleetwake.operators import anchors
from fleetwake.operators.anchors import ANCHORED_PING, find_stalls
from tests.support.rows import at, create_df, metres_between, place

PINGS_SCHEMA = (
    "seq long, vid string, received_at timestamp, latitude double, longitude double"
)


def detect_stalls_sequentially(pings):
    anchor_by_vid = {}
    previous_by_vid = {}
    alerts = {}
    for ping in pings:
        anchor = anchor_by_vid.get(ping["vid"])
        previous = previous_by_vid.get(ping["vid"])
        gap_s = (
            previous and (ping["received_at"] - previous["received_at"]).total_seconds()
        )
        if not anchor or metres_between(anchor, ping) > 30 or gap_s >= 300:
            anchor_by_vid[ping["vid"]] = ping
        elif (ping["received_at"] - anchor["received_at"]).total_seconds() >= 600:
            alerts.setdefault(anchor["seq"], ping["seq"])
        previous_by_vid[ping["vid"]] = ping
    return sorted(alerts.items())


def detect_stalls_in_batches(spark, batches, min_lane_rows):
    alerts = []
    states = create_df(spark, [], ANCHORED_PING)
    for batch in batches:
        pings = create_df(spark, batch, PINGS_SCHEMA)
        stalls, states = find_stalls(pings, states, min_lane_rows=min_lane_rows)
        alerts += stalls.select("anchor_seq", "seq").collect()
    return sorted(alerts)


@pytest.mark.parametrize("min_lane_rows", [1, 10_000])
def test_stalls_are_independent_of_partitioning_and_batching(spark, min_lane_rows):
    rng = random.Random(21)
    pings = []
    north_m = dict.fromkeys(["busy", "", "rare"], 0)
    seconds = 0
    for seq in range(-10, 5000):
        [vid] = rng.choices(list(north_m), [80, 18, 2])
        north_m[vid] += rng.choice([-20, 20, 35, 90]) if rng.random() < 0.01 else 0
        seconds += 300 if rng.random() < 0.002 else 5
        received_at = at(seconds=seconds + rng.choice([0, 0, 0, -120, 120]))
        position = place(north_m[vid] + rng.choice([0, 0, 4]), 0)
        pings.append({"seq": seq, "vid": vid, "received_at": received_at, **position})
    expected = detect_stalls_sequentially(pings)
    assert len(expected) > 20
    assert (
        detect_stalls_in_batches(spark, [pings[:2500], [], pings[2500:]], min_lane_rows)
        == expected
    )


def test_parked_vehicle_converges_in_two_iterations(spark, monkeypatch):
    rng = random.Random(22)
    pings = [
        {
            "seq": n,
            "vid": "parked",
            "received_at": at(seconds=n),
            **place(rng.uniform(0, 20), 0),
        }
        for n in range(3000)
    ]
    calls, original_fn = [], anchors._corrected_leads
    monkeypatch.setattr(
        anchors, "_corrected_leads", lambda df: calls.append(1) or original_fn(df)
    )
    assert detect_stalls_in_batches(spark, [pings], min_lane_rows=1) == [(0, 600)]
    assert len(calls) == 2
