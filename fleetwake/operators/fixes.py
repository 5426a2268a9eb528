"""Base views of the history table used by the analyses: position fixes and moving rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, when

from fleetwake.config import (
    MAX_PLAUSIBLE_KMH,
    MAX_STEP_S,
    MAX_TRIP_GAP_S,
    MIN_MOVING_KMH,
    STATIONARY_DISTANCE_M,
)
from fleetwake.functions.clock import seconds_between
from fleetwake.functions.geo import (
    WORLD_BOUNDS,
    row_point,
    is_in_box,
    speed_kmh,
    planar_distance_m,
)
from fleetwake.operators.runs import PairRule, RunSegmenter
from fleetwake.operators.sequences import top_n_per_key, time_block, with_adjacent

# A line is one direction of a route.
LINE = ["route_id", "direction_id"]

# Trips with fewer fixes carry too little information about their route for metrics or training.
MIN_TRIP_FIXES = 5


def moving_speed() -> Column:
    """Return the stored speed of a moving bus; null for stops, duplicates and position jumps."""
    return when(_is_moving(), col("speed"))


def filter_moving_rows(history: DataFrame) -> DataFrame:
    """Keep rows with an event time and a plausible speed for a moving bus."""
    return history.filter(col("event_time").isNotNull() & _is_moving())


def _is_moving() -> Column:
    return col("speed").between(MIN_MOVING_KMH, MAX_PLAUSIBLE_KMH)


def located(history: DataFrame) -> DataFrame:
    """Keep rows with an event time and valid coordinates."""
    return history.filter(col("event_time").isNotNull() & is_in_box(WORLD_BOUNDS))


def deduplicate_fixes(history: DataFrame) -> DataFrame:
    """Deduplicate ``located`` rows by vehicle and event time, keeping the lowest ``id``."""
    return top_n_per_key(located(history), ["event_time", "vehicle_id"], ["id"])


def deduplicate_narrow_fixes(history: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_fixes``, omitting string columns so Spark can avoid a sort."""
    first_values = [
        min_by(name, "id").alias(name)
        for name in ("latitude", "longitude", "is_delayed")
    ]
    grouped = located(history).groupBy("event_time", "vehicle_id")
    return grouped.agg(F.min("id").alias("id"), *first_values)


def with_adjacent_fix(
    fixes: DataFrame, within_s: int, columns: Sequence[str] = (), ahead: bool = False
) -> DataFrame:
    """Add the vehicle's ``previous`` (or ``next``) fix if it is at most ``within_s`` away."""
    return with_adjacent(
        fixes,
        keys=["vehicle_id"],
        time="event_time",
        within_s=within_s,
        columns=columns,
        ahead=ahead,
    )


def with_step(fixes: DataFrame, within_s: int = MAX_STEP_S) -> DataFrame:
    """Add the ``previous`` fix, and ``step_s``, ``step_m`` and ``step_kmh`` measured from it.

    All four are null after a gap of more than ``within_s``.
    """
    previous = col("previous")
    elapsed_s = seconds_between(previous.event_time, "event_time")
    distance_m = planar_distance_m(previous, row_point())
    return with_adjacent_fix(fixes, within_s, ["latitude", "longitude"]).withColumns(
        {
            "step_s": elapsed_s,
            "step_m": distance_m,
            "step_kmh": speed_kmh(distance_m, elapsed_s),
        }
    )


def gap_s(before: Column, after: Column) -> Column:
    """Return the elapsed seconds between two fixes."""
    return seconds_between(before.event_time, after.event_time)


def stood_still(before: Column, after: Column) -> Column:
    """Check whether a bus was stationary, with no reporting gap, between two consecutive fixes."""
    return (gap_s(before, after) <= MAX_STEP_S) & (
        planar_distance_m(before, after) <= STATIONARY_DISTANCE_M
    )


def vehicle_runs(
    columns: Sequence[str], continues: PairRule, step: PairRule | None = None
) -> RunSegmenter:
    """Build a per-vehicle, time-ordered segmenter. Rules can use ``event_time`` and ``columns``."""
    return RunSegmenter(
        keys=["vehicle_id"],
        order=["event_time"],
        block=time_block("event_time"),
        columns=["event_time", *columns],
        continues=continues,
        step=step,
    )


def trip_runs(columns: Sequence[str] = ()) -> RunSegmenter:
    """Build a segmenter for one-way trips, split on a long gap or a route or direction change.

    Trip length is in metres and excludes position jumps.
    """

    def is_same_trip(before: Column, after: Column) -> Column:
        return (
            (gap_s(before, after) <= MAX_TRIP_GAP_S)
            & before.route_id.eqNullSafe(after.route_id)
            & before.direction_id.eqNullSafe(after.direction_id)
        )

    def compute_step_m(before: Column, after: Column) -> Column:
        distance_m = planar_distance_m(before, after)
        return when(
            speed_kmh(distance_m, gap_s(before, after)) <= MAX_PLAUSIBLE_KMH, distance_m
        )

    return vehicle_runs(
        [*LINE, "latitude", "longitude", *columns], is_same_trip, compute_step_m
    )


def is_service_trip(first_fix: Column, fix_count: Column) -> Column:
    """Check whether a trip has a route, a direction and at least ``MIN_TRIP_FIXES`` fixes."""
    return (
        first_fix.route_id.isNotNull()
        & first_fix.direction_id.isNotNull()
        & (fix_count >= MIN_TRIP_FIXES)
    )


def service_trip_fixes(fixes: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return the fixes of service trips with any extra ``columns`` and their trip as ``run``."""
    required_cols = [
        "id",
        "vehicle_id",
        "event_time",
        *LINE,
        "latitude",
        "longitude",
        *columns,
    ]
    labelled = trip_runs(["id"]).label(fixes.select(*required_cols))
    return labelled.filter(is_service_trip(col("run.first"), col("run.size")))
