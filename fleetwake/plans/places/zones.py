"""Geofence traffic metrics: volumes, headways at junctions and journeys between terminals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fleetwake.config import HOUR, MAX_TRIP_GAP_S
from fleetwake.functions.clock import period_start, seconds_between, utc_date
from fleetwake.functions.geo import is_in_box
from fleetwake.operators.boxes import BOUNDS, join_points_to_boxes, filter_valid_boxes
from fleetwake.operators.fixes import LINE, trip_runs, with_adjacent_fix
from fleetwake.operators.percentiles import exact_percentiles
from fleetwake.operators.sequences import time_block, with_previous
from fleetwake.operators.traffic import aggregate_per_vehicle, traffic_measures
from fleetwake.workspace import materialize


def filter_by_kind(geofences: DataFrame, kind: str) -> DataFrame:
    """Return the ids and bounds of the geofences of the given kind."""
    return geofences.filter(col("zone_kind") == kind).select("zone_id", *BOUNDS)


def hourly_traffic(history: DataFrame, geofences: DataFrame) -> DataFrame:
    """Aggregate pings, vehicles and moving speed per zone and hour.

    A ping is counted in every zone that contains it.
    """
    pings_with_hour = history.filter(col("event_time").isNotNull()).withColumn(
        "hour_start", period_start("event_time", HOUR)
    )
    keys = ["zone_id", "hour_start", "zone_kind"]
    matches = join_points_to_boxes(pings_with_hour, geofences)
    return aggregate_per_vehicle(matches, keys).groupBy(*keys).agg(*traffic_measures())


def audit_geofences(history: DataFrame, geofences: DataFrame) -> DataFrame:
    """Return each geofence's ping count and its first failed check as ``finding``, or ``ok``.

    The checks, in order, are ``unusable`` (invalid bounds), ``duplicate`` (same bounds as the zone
    in ``same_as``) and ``unvisited`` (no pings).
    """
    distinct_boxes = (
        filter_valid_boxes(geofences)
        .groupBy(*BOUNDS)
        .agg(F.min("zone_id").alias("original"))
    )
    ping_stats = (
        join_points_to_boxes(history, distinct_boxes)
        .groupBy("original")
        .agg(count("*").alias("pings"), F.max("event_time").alias("last_ping_at"))
    )
    is_duplicate = col("original") != col("zone_id")
    finding = (
        when(col("original").isNull(), "unusable")
        .when(is_duplicate, "duplicate")
        .when(col("pings").isNull(), "unvisited")
        .otherwise("ok")
    )
    return (
        geofences.join(distinct_boxes, list(BOUNDS), "left")
        .join(ping_stats, "original", "left")
        .select(
            "zone_id",
            "zone_kind",
            finding.alias("finding"),
            when(is_duplicate, col("original")).alias("same_as"),
            zeroifnull("pings").alias("pings"),
            "last_ping_at",
        )
    )


def arrivals(fixes: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the fixes where a vehicle entered a zone or reappeared in it after a reporting gap."""
    lagged_fixes = with_adjacent_fix(fixes, MAX_TRIP_GAP_S, ["latitude", "longitude"])
    was_inside = is_in_box(struct(*BOUNDS), col("previous")).eqNullSafe(True)
    return (
        join_points_to_boxes(lagged_fixes, zones)
        .filter(~was_inside)
        .drop("previous", *BOUNDS)
    )


def headways(fixes: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the time since the previous arrival for the same zone, route, direction and date.

    Among simultaneous arrivals, the lowest id gets the headway and the rest get zero. Only one row
    per timestamp is sorted, so window size is bounded by the time range rather than the fleet size.
    """
    stop_keys = ["zone_id", *LINE]
    columns = ["zone_id", "id", "vehicle_id", *LINE, "event_time"]
    service_arrivals = materialize(
        arrivals(fixes, zones).dropna(subset=LINE).select(*columns)
    )
    first_arrivals = service_arrivals.groupBy(*stop_keys, "event_time").agg(
        F.min("id").alias("id")
    )
    lagged_arrivals = with_previous(
        first_arrivals.withColumn("event_date", utc_date("event_time")),
        keys=[*stop_keys, "event_date"],
        order=["event_time"],
        block=time_block("event_time"),
        columns=["event_time"],
    ).selectExpr("zone_id", "id", "true AS leads", "previous.event_time AS since")
    headway_s = when(col("leads"), seconds_between("since", "event_time")).otherwise(
        0.0
    )
    joined = service_arrivals.join(lagged_arrivals, ["zone_id", "id"], "left")
    return joined.select(*columns, headway_s.alias("headway_s"))


def estimate_rider_waits(arrival_headways: DataFrame, break_s: int = HOUR) -> DataFrame:
    """Estimate the mean wait of a randomly arriving rider per zone, line and date.

    Takes the output of ``headways``. More riders arrive during long gaps, so uneven spacing raises
    the mean wait above half the mean headway. The difference, ``excess_wait_s``, measures the cost
    of bunching. Long headways are not excluded; ``service_breaks`` counts those over ``break_s``.
    """
    headway_s = col("headway_s")
    mean_wait_s = try_divide(F.sum(headway_s * headway_s), 2 * F.sum(headway_s))
    return (
        arrival_headways.filter(headway_s.isNotNull())
        .groupBy("zone_id", *LINE, utc_date("event_time").alias("event_date"))
        .agg(
            count("*").alias("headways"),
            avg(headway_s).alias("mean_headway_s"),
            mean_wait_s.alias("mean_wait_s"),
            (mean_wait_s - avg(headway_s) / 2).alias("excess_wait_s"),
            count_if(headway_s > break_s).alias("service_breaks"),
            F.max(headway_s).alias("longest_headway_s"),
        )
    )


def compute_terminal_flows(
    fixes: DataFrame, terminals: DataFrame, max_travel_s: int = 2 * HOUR
) -> DataFrame:
    """Aggregate journeys and travel times per origin and destination terminal across all routes."""
    terminal_fixes = _match_fixes_to_zones(fixes, terminals, "vehicle_id")
    return (
        _build_legs(with_adjacent_fix(terminal_fixes, max_travel_s, ["to_zone_id"]))
        .groupBy("from_zone_id", "to_zone_id")
        .agg(
            count("*").alias("journeys"),
            count_distinct("vehicle_id").alias("vehicles"),
            avg("travel_s").alias("avg_travel_s"),
            F.max("travel_s").alias("max_travel_s"),
        )
    )


def compute_running_times(fixes: DataFrame, junctions: DataFrame) -> DataFrame:
    """Compute each line's running times between consecutive junctions, for timetable planning.

    All legs within a trip are included, regardless of duration. ``median_s`` is the typical
    running time and ``p85_s`` is the 85th percentile.
    """
    positions = fixes.select(
        "id", "vehicle_id", "event_time", *LINE, "latitude", "longitude"
    )
    trip_fixes = (
        trip_runs(["id"]).label(positions).withColumn("trip", col("run.first.id"))
    )
    lagged_fixes = with_previous(
        _match_fixes_to_zones(trip_fixes.dropna(subset=LINE), junctions, "trip", *LINE),
        keys=["trip"],
        order=["event_time"],
        block=time_block("event_time"),
        columns=["event_time", "to_zone_id"],
    )
    return exact_percentiles(
        materialize(_build_legs(lagged_fixes).drop("previous")),
        [*LINE, "from_zone_id", "to_zone_id"],
        "travel_s",
        {"median_s": 50, "p85_s": 85},
        count_as="legs",
    )


def _match_fixes_to_zones(fixes: DataFrame, zones: DataFrame, *keys: str) -> DataFrame:
    """Return the fixes inside a zone with its ``to_zone_id``, using the lowest id on overlap."""
    matches = join_points_to_boxes(fixes, zones)
    return matches.groupBy("event_time", *keys).agg(
        F.min("zone_id").alias("to_zone_id")
    )


def _build_legs(lagged_fixes: DataFrame) -> DataFrame:
    """Build legs from the last fix in one zone to the first in the next, with ``travel_s``."""
    return (
        lagged_fixes.withColumn("from_zone_id", col("previous.to_zone_id"))
        .filter("from_zone_id != to_zone_id")
        .withColumn("travel_s", seconds_between("previous.event_time", "event_time"))
    )
