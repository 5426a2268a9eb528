"""Detect position jumps by comparing each fix with the last accepted fix (the *anchor*).

Accepting a fix depends on all earlier decisions, but no task has to process a vehicle's full
history. An anchor only constrains the next few minutes, so each time block has few candidate
start anchors. Each block first computes its end anchor for every candidate. These small tables
are chained per vehicle, and each block is then classified from its actual start anchor.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, timestamp_micros, unix_micros

from fleetwake.config import CITY_PROJECTION, MAX_PLAUSIBLE_KMH, MAX_TRIP_GAP_S
from fleetwake.functions.clock import MICROS
from fleetwake.functions.geo import is_null_island
from fleetwake.operators.bundles import group_by_bucket
from fleetwake.operators.sequences import overlapping_blocks, time_block
from fleetwake.workspace import materialize

_BLOCK_KEYS = ["vehicle_id", "block"]
_BLOCK_ENDS_SCHEMA = "vehicle_id string, block long, start_id long, end_id long"
_BLOCK_STARTS_SCHEMA = "vehicle_id string, block long, start_id long"
_RESULT_SCHEMA = (
    "id long, vehicle_id string, micros long, anchor_id long, accepted boolean"
)


def filter_jumps(fixes: DataFrame) -> DataFrame:
    """Return ``id``, ``vehicle_id``, ``event_time``, ``anchor_id`` and ``accepted`` for each fix.

    A fix is accepted unless it lies at (0, 0) or implies an implausible speed from a recent anchor.
    """
    exploded = fixes.withColumn(
        "block", explode(overlapping_blocks("event_time", MAX_TRIP_GAP_S))
    )
    blocks = materialize(
        exploded.select(
            *_BLOCK_KEYS,
            "id",
            "latitude",
            "longitude",
            unix_micros("event_time").alias("micros"),
            (col("block") == time_block("event_time")).alias("own"),
            (~is_null_island()).alias("usable"),
        )
    )
    row_count = blocks.count()
    ends = group_by_bucket(blocks, _BLOCK_KEYS, row_count).applyInArrow(
        _compute_candidate_ends, _BLOCK_ENDS_SCHEMA
    )
    starts = group_by_bucket(ends, ["vehicle_id"], row_count).applyInArrow(
        _resolve_start_anchors, _BLOCK_STARTS_SCHEMA
    )
    return (
        group_by_bucket(blocks.join(starts, _BLOCK_KEYS), _BLOCK_KEYS, row_count)
        .applyInArrow(_classify_fixes, _RESULT_SCHEMA)
        .withColumn("micros", timestamp_micros("micros"))
        .withColumnRenamed("micros", "event_time")
    )


class _AnchorChains:
    """Sorted blocks of fixes, each preceded by its overlap rows from the previous block.

    Fixes are referenced by row index. ``successor`` maps each fix to the next one its block would
    accept with that fix as the anchor. ``opener`` maps each block to the first fix it accepts
    without a recent anchor. Both use -1 when there is no such fix.
    """

    def __init__(self, fixes: pa.Table):
        self.fixes = fixes.sort_by(
            [(name, "ascending") for name in (*_BLOCK_KEYS, "micros")]
        )
        is_first = ~self.fixes.select(_BLOCK_KEYS).to_pandas().duplicated().to_numpy()
        self.firsts = np.flatnonzero(is_first)
        self.block_of = np.cumsum(is_first) - 1

        in_block = self.fixes["own"].to_numpy()
        is_usable = self.fixes["usable"].to_numpy()
        self.borrowed = np.flatnonzero(~in_block & is_usable)
        candidates = np.flatnonzero(in_block & is_usable)
        blocks, first_indices = np.unique(self.block_of[candidates], return_index=True)
        self.opener = np.full(len(self.firsts), -1)
        self.opener[blocks] = candidates[first_indices]
        self.successor = self._find_successors(np.flatnonzero(is_usable), candidates)

    def ids(self, indices: np.ndarray) -> pa.ChunkedArray:
        """Return the ids of the fixes at ``indices``, with null for -1."""
        return self.fixes["id"].take(pa.array(indices, mask=indices < 0))

    def follow(self, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Traverse all chains from ``heads``; return a visited mask and each chain's end index."""
        visited = np.zeros(len(self.successor), dtype=bool)
        ends = heads.copy()
        active = np.flatnonzero(heads >= 0)
        while len(active):
            visited[ends[active]] = True
            active = active[self.successor[ends[active]] >= 0]
            ends[active] = self.successor[ends[active]]
        return visited, ends

    def _find_successors(
        self, anchors: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        micros, latitude, longitude = (
            self.fixes[name].to_numpy() for name in ("micros", "latitude", "longitude")
        )
        successor = np.full(len(micros), -1)
        cursor = np.searchsorted(candidates, anchors, side="right")
        stop = np.searchsorted(self.block_of[candidates], self.block_of, side="right")
        while (active := cursor < stop[anchors]).any():
            anchors, cursor = anchors[active], cursor[active]
            current = candidates[cursor]
            elapsed_s = (micros[current] - micros[anchors]) / MICROS
            dy = (
                latitude[current] - latitude[anchors]
            ) * CITY_PROJECTION.metres_per_degree_lat
            dx = (
                longitude[current] - longitude[anchors]
            ) * CITY_PROJECTION.metres_per_degree_lon
            speed = np.sqrt(dy * dy + dx * dx) / elapsed_s * 3.6
            accepted = (elapsed_s > MAX_TRIP_GAP_S) | (speed <= MAX_PLAUSIBLE_KMH)
            successor[anchors[accepted]] = current[accepted]
            anchors = anchors[~accepted]
            cursor = cursor[~accepted] + 1
        return successor


def _compute_candidate_ends(fixes: pa.Table) -> pa.Table:
    """Return the last accepted fix, if any, per block and start anchor (null for no anchor)."""
    chains = _AnchorChains(fixes)
    _, ends = chains.follow(
        np.concatenate([chains.opener, chains.successor[chains.borrowed]])
    )
    starts = np.concatenate([np.full_like(chains.opener, -1), chains.borrowed])
    return (
        chains.fixes.select(_BLOCK_KEYS)
        .take(np.concatenate([chains.firsts, chains.borrowed]))
        .append_column("start_id", chains.ids(starts))
        .append_column("end_id", chains.ids(ends))
    )


def _resolve_start_anchors(ends: pa.Table) -> pa.Table:
    """Resolve each block's start anchor by scanning each vehicle's blocks in order."""
    lookup_keys = zip(*(ends[name].to_pylist() for name in (*_BLOCK_KEYS, "start_id")))
    end_lookup = dict(zip(lookup_keys, ends["end_id"].to_pylist()))
    blocks = (
        ends.filter(ends["start_id"].is_null()).select(_BLOCK_KEYS).sort_by("block")
    )
    anchor_by_vehicle, start_ids = {}, []
    for vehicle, block in zip(*blocks.to_pydict().values()):
        start_ids.append(anchor_by_vehicle.get(vehicle))
        end_id = end_lookup.get(
            (vehicle, block, start_ids[-1]), end_lookup[vehicle, block, None]
        )
        if end_id is not None:
            anchor_by_vehicle[vehicle] = end_id
    return blocks.append_column("start_id", pa.array(start_ids, pa.int64()))


def _classify_fixes(fixes: pa.Table) -> pa.Table:
    chains = _AnchorChains(fixes)
    fixes, heads = chains.fixes, chains.opener.copy()
    starts = np.flatnonzero(pc.equal(fixes["id"], fixes["start_id"]).fill_null(False))
    heads[chains.block_of[starts]] = chains.successor[starts]
    accepted, _ = chains.follow(heads)

    last_accepted = np.maximum.accumulate(
        np.where(accepted, np.arange(len(accepted)), -1)
    )
    anchor = np.concatenate([[-1], last_accepted[:-1]])
    in_block = anchor >= chains.firsts[chains.block_of]
    return (
        fixes.select(["id", "vehicle_id", "micros"])
        .append_column(
            "anchor_id", pc.if_else(in_block, chains.ids(anchor), fixes["start_id"])
        )
        .append_column("accepted", pa.array(accepted))
        .filter(fixes["own"])
    )
