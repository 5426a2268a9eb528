from collections import defaultdict
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from fleetwake.operators.fixes import located
from fleetwake.plans.tracks import untangling
from fleetwake.plans.tracks.untangling import split_tracks
from fleetwake.sources import tables
from tests.support.rows import (
    at,
    history,
    metres_between,
    place,
    records,
    collect_sorted_tuples,
)


def untangle_sequentially(rows):
    track_ends_by_group = defaultdict(dict)
    for row in rows:
        track_ends = track_ends_by_group[
            row["vehicle_id"], row["route_id"], row["event_time"].date()
        ]
        candidates = []
        for track_id, last_fix in track_ends.items():
            seconds = (row["event_time"] - last_fix["event_time"]).total_seconds()
            metres = metres_between(row, last_fix)
            if seconds <= 600 and round(metres * 1000) <= round(
                (300 + seconds * 100 / 3.6) * 1000
            ):
                speed = metres / seconds * 3.6 if seconds else 0
                candidates.append(
                    (round(metres * 1000), track_id, last_fix["id"], speed)
                )
        _, track_id, prev_id, speed = min(candidates, default=(0, row["id"], None, 0))
        track_ends[track_id] = row
        yield row["id"], track_id, prev_id, round(speed, 6)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_tracks_match_sequential_reference_across_arrow_batches(spark, request, data):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    history_df = tables.bus_history(session, request.getfixturevalue(data))
    rows = records(
        located(history_df).filter("latitude != 0 OR longitude != 0"),
        "event_time",
        "id",
    )
    actual = collect_sorted_tuples(
        split_tracks(history_df), "id", "track_id", "prev_id", "speed_kmh"
    )
    assert [(*ids, round(speed, 6)) for *ids, speed in actual] == sorted(
        untangle_sequentially(rows)
    )


def test_match_thresholds_are_inclusive_and_ties_prefer_older_track(spark):
    fixes = [
        (0, 0),
        (0, 600),
        (0, 300),
        (60, 700),
        (660, 800),
        (1261, 800),
        (1261, 1100.002),
    ]
    rows = [
        {"event_time": at(seconds=seconds), **place(north_m, 0)}
        for seconds, north_m in fixes
    ]
    assert collect_sorted_tuples(
        split_tracks(history(spark, rows)), "id", "track_id", "prev_id"
    ) == [
        (0, 0, None),
        (1, 1, None),
        (2, 0, 0),
        (3, 1, 1),
        (4, 1, 3),
        (5, 5, None),
        (6, 6, None),
    ]


def test_single_vehicle_is_split_across_partitions_at_time_gaps(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    times = [1201 * n + offset_s for n in range(20) for offset_s in (0, 600)]
    rows = [{"event_time": at(seconds=seconds), **place(0, 0)} for seconds in times]
    tracks_df = split_tracks(history(session, rows)).withColumn(
        "task", spark_partition_id()
    )
    actual = records(tracks_df, "id")
    assert [row["track_id"] for row in actual] == [n - n % 2 for n in range(40)]
    assert len({row["task"] for row in actual}) > 1


def test_rows_are_compared_only_with_nearby_tracks():
    num_buses = 200
    rows = [
        {"group": 0, "id": n, "vehicle_id": "0", "micros": n // num_buses * 60_000_000}
        | place(400 * (n % num_buses) + 10 * (n // num_buses), 0)
        for n in range(5 * num_buses)
    ]
    with mock.patch.object(untangling, "_step", wraps=untangling._step) as step_spy:
        (result_batch,) = untangling._assign_tracks_in_partition(
            [pa.RecordBatch.from_pylist(rows)]
        )
    assert result_batch["track_id"].to_pylist() == [
        n % num_buses for n in range(len(rows))
    ]
    assert step_spy.call_count < 5 * len(rows)
