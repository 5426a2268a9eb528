"""Detect stalled vehicles, splitting skewed vehicles across multiple tasks.

A vehicle's *anchor* is the ping at which it reached its current location: its first ping, the
first outside the previous anchor's radius, or the first after a reporting gap. Each anchor depends
on the previous one, so pings are scanned in order within partitions called *lanes*. Most vehicles
fit in a single lane.

A skewed vehicle is split into many lanes, which are scanned in parallel, each from a speculative
initial anchor. Lanes whose initial anchor was wrong are rescanned. Every pass finalizes at least
one more lane, and since a wrong anchor has no effect once the vehicle moves away, the scan usually
converges in two or three passes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last, lit, max_by, struct, unix_micros, when

from fleetwake.config import CITY_PROJECTION, MINUTE, STATUS_TTL_S, PlanarProjection
from fleetwake.functions.clock import MICROS
from fleetwake.operators.bundles import group_by_bucket
from fleetwake.operators.sequences import balanced_block, get_target_block_count
from fleetwake.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    STRING,
    extend_schema,
    record,
)
from fleetwake.workspace import materialize

# A ping and its anchor. ``received`` is in epoch microseconds, and ``alerted`` is true once the
# anchor's stall has been reported. The latest such row is the only state needed per vehicle.
ANCHORED_PING = record(
    vid=STRING,
    seq=BIGINT,
    received=BIGINT,
    anchor_seq=BIGINT,
    since=BIGINT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    alerted=BOOLEAN,
)
_ANCHOR_COLUMNS = ["anchor_seq", "since", "latitude", "longitude", "alerted"]
_LANE_KEYS = ["vid", "lane"]
_SCAN_SCHEMA = extend_schema(
    ANCHORED_PING, lane=INT, first_anchor=BIGINT, is_due=BOOLEAN, is_last=BOOLEAN
)

# Vehicles with fewer pings than this are not worth splitting into lanes.
_MIN_LANE_ROWS = 10_000

_Numbers = np.ndarray | float


@dataclass(frozen=True)
class StallRule:
    """Stall thresholds: ``duration_s`` within ``radius_m``, with no ping gap of ``silence_s``."""

    radius_m: float = 30.0
    duration_s: int = 10 * MINUTE
    silence_s: int = STATUS_TTL_S


def find_stalls(
    pings: DataFrame,
    states: DataFrame,
    rule: StallRule = StallRule(),
    plane: PlanarProjection = CITY_PROJECTION,
    min_lane_rows: int = _MIN_LANE_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Return the pings at which new stalls are first detected, and each vehicle's updated state.

    Both outputs and the initial ``states`` use the ``ANCHORED_PING`` schema. ``pings`` is read
    several times, so it should be persisted or materialized.
    """
    self_anchored = pings.withColumn(
        "received", unix_micros("received_at")
    ).withColumns(
        {"anchor_seq": col("seq"), "since": col("received"), "alerted": lit(False)}
    )
    scanned = _scan_until_converged(self_anchored, states, rule, plane, min_lane_rows)

    # The scan emits at most two rows per anchor in each lane.
    anchor_window = Window.partitionBy("vid", "anchor_seq")
    first_due = F.min(when(col("is_due"), col("seq"))).over(anchor_window)
    with_first_due = scanned.withColumn("first_due", first_due)
    stalls = with_first_due.where("is_due AND seq = first_due AND NOT alerted")
    new_states = (
        with_first_due.where("is_last")
        .withColumn("alerted", col("alerted") | col("first_due").isNotNull())
        .groupBy("vid")
        .agg(*[max_by(name, "lane").alias(name) for name in ANCHORED_PING.names[1:]])
    )
    return stalls.select(*ANCHORED_PING.names), new_states


def _scan_until_converged(
    pings: DataFrame,
    states: DataFrame,
    rule: StallRule,
    plane: PlanarProjection,
    min_lane_rows: int,
) -> DataFrame:
    """Scan until every lane starts from its correct anchor, and return ``_SCAN_SCHEMA`` rows."""
    ping_count = pings.count()
    lane_count = get_target_block_count(pings.sparkSession)

    def scan(rows: DataFrame, seeds: DataFrame) -> DataFrame:
        """Scan each lane of ``rows``, starting from its assumed initial state in ``seeds``."""
        columns = [*ANCHORED_PING.names, "lane"]
        seeded_rows = seeds.select(*columns, lit(False).alias("is_new")).union(
            rows.select(*columns, lit(True).alias("is_new"))
        )
        return group_by_bucket(seeded_rows, _LANE_KEYS, ping_count).applyInArrow(
            lambda bucket: _scan_lanes(bucket, rule, plane), _SCAN_SCHEMA
        )

    # Safe to collect: fewer than ``lane_count`` vehicles can exceed one lane's share of the pings.
    counts = pings.groupBy("vid").count()
    skewed = counts.where(
        col("count") > max(ping_count / lane_count, min_lane_rows)
    ).collect()
    initial_seeds = states.withColumn("lane", lit(0))
    if not skewed:
        return materialize(scan(pings.withColumn("lane", lit(0)), initial_seeds))

    is_skewed = col("vid").isin([row.vid for row in skewed])
    lane = when(
        is_skewed, balanced_block(pings.where(is_skewed), "seq", lane_count)
    ).otherwise(0)
    lane_pings = pings.withColumn("lane", lane)
    first_scan = materialize(scan(lane_pings, initial_seeds))
    scanned = first_scan.where(is_skewed)
    while not (seeds := materialize(_corrected_leads(scanned))).isEmpty():
        rescanned = scan(
            lane_pings.where(is_skewed).join(seeds, _LANE_KEYS, "left_semi"), seeds
        )
        scanned = materialize(
            scanned.join(seeds, _LANE_KEYS, "left_anti").unionByName(rescanned)
        )
    return first_scan.where(~is_skewed).unionByName(scanned)


def _corrected_leads(scanned: DataFrame) -> DataFrame:
    """Return new seed states for lanes that did not start from the preceding lanes' final anchor.

    A lane whose anchor never changed is assumed to preserve the correct anchor too. This propagates
    a parked vehicle's anchor through all of its lanes in a single pass.
    """
    lane_window = Window.partitionBy("vid").orderBy("lane")
    preceding_lanes = lane_window.rowsBetween(Window.unboundedPreceding, -1)
    anchor_changed = col("anchor_seq") != col("first_anchor")
    final_anchor = when(
        anchor_changed | col("before").isNull(), struct(*_ANCHOR_COLUMNS)
    )
    return (
        scanned.where("is_last")
        .withColumn("before", lag(struct("seq", "received")).over(lane_window))
        .withColumn(
            "anchor", last(final_anchor, ignorenulls=True).over(preceding_lanes)
        )
        .where("anchor.anchor_seq != first_anchor")
        .select(*_LANE_KEYS, "before.*", "anchor.*")
    )


def _scan_lanes(rows: pa.Table, rule: StallRule, plane: PlanarProjection) -> pa.Table:
    """For each lane, return the last row and each anchor's first row that is due for an alert."""
    rows = rows.sort_by(
        [(name, "ascending") for name in (*_LANE_KEYS, "is_new", "seq")]
    )
    arrays = {
        name: rows[name].to_numpy() for name in (*_ANCHOR_COLUMNS, "received", "is_new")
    }
    is_lane_start = ~rows.select(_LANE_KEYS).to_pandas().duplicated().to_numpy()
    is_after_gap = np.diff(arrays["received"], prepend=0) >= rule.silence_s * MICROS
    anchor_indices = _find_anchor_indices(
        arrays["latitude"],
        arrays["longitude"],
        is_lane_start | is_after_gap,
        rule.radius_m,
        plane,
    )

    dwell_micros = arrays["received"] - arrays["since"][anchor_indices]
    stalled_indices = np.flatnonzero(
        arrays["is_new"] & (dwell_micros >= rule.duration_s * MICROS)
    )
    is_due = np.zeros(len(rows), dtype=bool)
    is_due[
        stalled_indices[
            np.unique(anchor_indices[stalled_indices], return_index=True)[1]
        ]
    ] = True
    is_last = np.append(is_lane_start[1:], True)
    scanned = {
        **{name: rows[name] for name in ("vid", "seq", "received")},
        **{name: arrays[name][anchor_indices] for name in _ANCHOR_COLUMNS},
        "lane": rows["lane"],
        "first_anchor": arrays["anchor_seq"][_last_flagged_indices(is_lane_start)],
        "is_due": is_due,
        "is_last": is_last,
    }
    return pa.table(scanned).filter(is_due | is_last)


def _find_anchor_indices(
    latitude: np.ndarray,
    longitude: np.ndarray,
    is_reset: np.ndarray,
    radius_m: float,
    plane: PlanarProjection,
) -> np.ndarray:
    """Return the index of each row's anchor.

    A step longer than twice the radius always starts a new anchor, and a repeated position cannot
    leave the radius. Only the short steps in between need to be evaluated sequentially.
    """

    def distance_m(lat_delta: _Numbers, lon_delta: _Numbers) -> _Numbers:
        north = lat_delta * plane.metres_per_degree_lat
        east = lon_delta * plane.metres_per_degree_lon
        return (north * north + east * east) ** 0.5

    step_m = distance_m(np.diff(latitude, prepend=0), np.diff(longitude, prepend=0))
    is_anchor = is_reset | (step_m > 2 * radius_m + 0.001)
    candidates = np.flatnonzero(~is_anchor & (step_m > 0))
    lat = latitude.tolist()
    lon = longitude.tolist()
    anchor = 0
    for i, known_anchor in zip(
        candidates.tolist(), _last_flagged_indices(is_anchor)[candidates].tolist()
    ):
        anchor = max(anchor, known_anchor)
        if distance_m(lat[i] - lat[anchor], lon[i] - lon[anchor]) > radius_m:
            anchor, is_anchor[i] = i, True
    return _last_flagged_indices(is_anchor)


def _last_flagged_indices(flags: np.ndarray) -> np.ndarray:
    """Return the index of the last true flag at or before each position."""
    return np.maximum.accumulate(np.where(flags, np.arange(len(flags)), 0))
