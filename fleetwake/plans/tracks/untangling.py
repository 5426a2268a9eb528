"""Split the positions of buses that share a vehicle id into separate tracks.

Each row is assigned to the nearest track reachable at a plausible speed, or starts a new track.
Each assignment depends on all earlier ones since the last gap long enough to close every track.
The rows of each vehicle id, route and date are therefore sessionized at these gaps, and each
session is processed in order. Only the endpoints of the open tracks are kept as state.
"""

import bisect
import math
from collections import OrderedDict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    lag,
    unix_micros,
    xxhash64,
)

from fleetwake.config import CITY_PROJECTION, MAX_PLAUSIBLE_KMH, MAX_TRIP_GAP_S
from fleetwake.functions.clock import MICROS, period_number, utc_date
from fleetwake.functions.geo import is_null_island
from fleetwake.operators.fixes import located
from fleetwake.workspace import broadcast_if_small

# Distance allowed between two reports from the same bus even when no time has elapsed.
_DISTANCE_TOLERANCE_M = 300.0

_TRACK_ASSIGNMENT_SCHEMA = (
    "id long, vehicle_id string, track_id long, prev_id long, speed_kmh double"
)
_ArrayOrScalar = np.ndarray | float


class _PositionReport(NamedTuple):
    """A single position report, or a batch of reports when the fields are arrays."""

    group: int
    id: int
    micros: int
    latitude: float
    longitude: float


def split_tracks(history: DataFrame) -> DataFrame:
    """Return each located row's ``track_id``, ``prev_id`` and speed since that previous row."""
    return partition_by_session(history).mapInArrow(
        _assign_tracks_in_partition, _TRACK_ASSIGNMENT_SCHEMA
    )


def partition_by_session(history: DataFrame) -> DataFrame:
    """Partition the located rows by session and sort them. No track spans two sessions."""
    keys = ["vehicle_id", "route_id", "date"]
    rows = (
        located(history)
        .filter(~is_null_island())
        .withColumns(
            {"date": utc_date("event_time"), "micros": unix_micros("event_time")}
        )
        .select(
            *keys,
            "event_time",
            xxhash64(*keys).alias("group"),
            *_PositionReport._fields[1:],
        )
    )
    session_index = array_size(
        F.filter("restarts", lambda start: start <= col("micros"))
    )
    return (
        rows.join(broadcast_if_small(_find_session_starts(rows)), "group", "left")
        .select(*keys, *_PositionReport._fields, session_index.alias("stretch"))
        .repartition(*keys, "stretch")
        .sortWithinPartitions(*keys, "micros", "id")
        .select(*_PositionReport._fields, "vehicle_id")
    )


def _find_session_starts(rows: DataFrame) -> DataFrame:
    """Return the times at which each ``group`` resumes after a gap that closes all its tracks."""
    # Such a gap cannot fit inside one time bucket, so each bucket's min and max times suffice.
    buckets = rows.groupBy("group", period_number("event_time", MAX_TRIP_GAP_S)).agg(
        F.min("micros").alias("first"), F.max("micros").alias("last")
    )
    gap = col("first") - lag("last").over(Window.partitionBy("group").orderBy("first"))
    return (
        buckets.withColumn("silence", gap)
        .filter(col("silence") > MAX_TRIP_GAP_S * MICROS)
        .groupBy("group")
        .agg(collect_list("first").alias("restarts"))
    )


class _OpenTracks:
    """Endpoints of the open tracks, indexed by age and by position along the projection axis."""

    def __init__(self) -> None:
        self.ends: OrderedDict[int, _PositionReport] = OrderedDict()
        self._line: list[tuple[float, int]] = []

    def close_before(self, row: _PositionReport) -> None:
        while self.ends and not _is_track_open(
            self.ends[oldest := next(iter(self.ends))], row
        ):
            self._close(oldest)

    def nearest(self, row: _PositionReport) -> tuple[int, int, float, float]:
        """Return the row's track, its endpoint's id, and the metres and seconds from that endpoint.

        Distance along the axis is a lower bound on the true distance, so the search in each
        direction stops at the best distance so far, capped by the oldest endpoint's maximum range.
        """
        oldest = next(iter(self.ends.values()), row)
        cutoff_mm = (
            _to_millimetres(_max_distance_m((row.micros - oldest.micros) / MICROS)) + 1
        )
        row_position = _project_onto_axis(row)
        best = (cutoff_mm, row.id, row.id, 0, 0)
        start = bisect.bisect_left(self._line, (row_position,))
        for indices in range(start, len(self._line)), range(start - 1, -1, -1):
            for index in indices:
                end_position, track = self._line[index]
                if abs(end_position - row_position) * 1000 > best[0] + 1:
                    break
                end = self.ends[track]
                metres, seconds, is_reachable = _step(end, row)
                if is_reachable:
                    best = min(
                        best, (_to_millimetres(metres), track, end.id, metres, seconds)
                    )
        return best[1:]

    def extend(self, track: int, row: _PositionReport) -> None:
        if track in self.ends:
            self._close(track)
        self.ends[track] = row
        bisect.insort(self._line, (_project_onto_axis(row), track))

    def _close(self, track: int) -> None:
        del self._line[
            bisect.bisect_left(
                self._line, (_project_onto_axis(self.ends.pop(track)), track)
            )
        ]


def _assign_tracks_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    open_tracks = _OpenTracks()
    for batch in batches:
        yield _assign_tracks_in_batch(batch, open_tracks)


def _project_onto_axis(row: _PositionReport) -> float:
    """Return metres along a north-east axis, which separates buses on both N-S and E-W streets."""
    north = row.latitude * CITY_PROJECTION.metres_per_degree_lat
    return (north + row.longitude * CITY_PROJECTION.metres_per_degree_lon) / math.sqrt(
        2
    )


def _to_millimetres(metres: _ArrayOrScalar) -> _ArrayOrScalar:
    return (metres * 1000 + 0.5) // 1


def _is_track_open(end: _PositionReport, row: _PositionReport) -> _ArrayOrScalar:
    return (end.group == row.group) & (
        row.micros - end.micros <= MAX_TRIP_GAP_S * MICROS
    )


def _max_distance_m(seconds: _ArrayOrScalar) -> _ArrayOrScalar:
    return _DISTANCE_TOLERANCE_M + MAX_PLAUSIBLE_KMH / 3.6 * seconds


def _step(
    end: _PositionReport, row: _PositionReport
) -> tuple[_ArrayOrScalar, _ArrayOrScalar, _ArrayOrScalar]:
    """Return the metres and seconds from ``end`` to ``row``, and whether the move is plausible."""
    north = (row.latitude - end.latitude) * CITY_PROJECTION.metres_per_degree_lat
    east = (row.longitude - end.longitude) * CITY_PROJECTION.metres_per_degree_lon
    metres = (north * north + east * east) ** 0.5
    seconds = (row.micros - end.micros) / MICROS
    return (
        metres,
        seconds,
        _to_millimetres(metres) <= _to_millimetres(_max_distance_m(seconds)),
    )


def _assign_tracks_in_batch(
    batch: pa.RecordBatch, open_tracks: _OpenTracks
) -> pa.RecordBatch:
    """Assign each row in a batch to a track, updating ``open_tracks``.

    While only one track is open, all rows up to the next implausible step are assigned in bulk.
    Rows are processed individually only when there are multiple candidate tracks.
    """
    rows = _PositionReport(
        *(batch[name].to_numpy() for name in _PositionReport._fields)
    )
    prev_rows = _PositionReport(*(np.roll(values, 1) for values in rows))
    metres, seconds, is_reachable = _step(prev_rows, rows)
    breaks = np.append(
        np.flatnonzero(~(is_reachable & _is_track_open(prev_rows, rows))), len(batch)
    )
    track_ids = np.zeros_like(rows.id)
    prev_ids = prev_rows.id

    def get_row(index: int) -> _PositionReport:
        return _PositionReport(*(values.item(index) for values in rows))

    index = 0
    while index < len(batch):
        row = get_row(index)
        open_tracks.close_before(row)
        track, prev_ids[index], metres[index], seconds[index] = open_tracks.nearest(row)
        other_track_count = len(open_tracks.ends) - (track in open_tracks.ends)
        stop = (
            index + 1
            if other_track_count
            else breaks[breaks.searchsorted(index, "right")]
        )
        track_ids[index:stop] = track
        open_tracks.extend(track, get_row(stop - 1))
        index = stop

    speed = (
        np.divide(metres, seconds, out=np.zeros(len(batch)), where=seconds > 0) * 3.6
    )
    track_columns = {
        "track_id": track_ids,
        "prev_id": pa.array(prev_ids, mask=track_ids == rows.id),
        "speed_kmh": speed,
    }
    return pa.record_batch(
        {"id": batch["id"], "vehicle_id": batch["vehicle_id"], **track_columns}
    )
