"""Sessionization of vehicle fixes into trips, route assignments, dwell episodes and visits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from fleetwake.config import MAX_TRIP_GAP_S
from fleetwake.operators.fixes import gap_s, stood_still, trip_runs, vehicle_runs
from fleetwake.operators.sequences import top_n_per_key


def trips(fixes: DataFrame) -> DataFrame:
    """Return one row per one-way trip. Each fix is in exactly one trip; trips can span midnight."""
    return (
        trip_runs()
        .collapse(fixes)
        .select(
            "vehicle_id",
            col("first.event_time").alias("start_time"),
            col("last.event_time").alias("end_time"),
            "first.route_id",
            "first.direction_id",
            col("size").alias("fixes"),
            col("length").alias("distance_m"),
        )
    )


def build_route_assignments(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table of vehicle route assignments; current rows have null ``valid_to``.

    Reports without a position are included, and a reporting gap does not end an assignment.
    """
    reports = top_n_per_key(
        history.dropna(subset=["event_time", "route_id"]),
        ["event_time", "vehicle_id"],
        ["id"],
    )
    route_runs = vehicle_runs(
        ["route_id"], lambda previous, current: previous.route_id == current.route_id
    )
    return route_runs.collapse(reports).select(
        "vehicle_id",
        col("first.event_time").alias("valid_from"),
        col("following.event_time").alias("valid_to"),
        col("last.event_time").alias("last_seen"),
        "first.route_id",
        col("size").alias("reports"),
    )


def find_dwell_episodes(fixes: DataFrame, min_duration_s: int = 180) -> DataFrame:
    """Find where and when vehicles were stationary, such as in layovers, breakdowns and jams."""
    return (
        vehicle_runs(["route_id", "latitude", "longitude"], stood_still)
        .collapse(fixes)
        .filter(gap_s(col("first"), col("last")) >= min_duration_s)
        .select(
            "vehicle_id",
            col("first.event_time").alias("start_time"),
            col("last.event_time").alias("end_time"),
            col("size").alias("fixes"),
            "first.route_id",
            "first.latitude",
            "first.longitude",
        )
    )


def find_downtown_visits(
    fixes: DataFrame, max_gap_s: int = MAX_TRIP_GAP_S
) -> DataFrame:
    """Return one row per downtown visit.

    ``exited_at`` is null if the vehicle stopped reporting while inside.
    """

    def is_same_episode(previous: Column, current: Column) -> Column:
        return (previous.is_delayed == current.is_delayed) & (
            gap_s(previous, current) <= max_gap_s
        )

    last_fix = col("last")
    next_fix = col("following")
    return (
        vehicle_runs(["is_delayed", "route_id"], is_same_episode)
        .collapse(fixes.fillna({"is_delayed": False}))
        .filter("first.is_delayed")
        .select(
            "vehicle_id",
            col("first.event_time").alias("entered_at"),
            last_fix.event_time.alias("last_inside_at"),
            when(gap_s(last_fix, next_fix) <= max_gap_s, next_fix.event_time).alias(
                "exited_at"
            ),
            "first.route_id",
            col("size").alias("fixes"),
        )
    )
