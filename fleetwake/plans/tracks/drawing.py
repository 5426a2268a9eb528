"""Track resampling, simplification and line geometry export for map rendering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from fleetwake.config import MAX_TRIP_GAP_S
from fleetwake.functions.clock import utc_date, whole_minutes
from fleetwake.functions.geo import is_null_island, to_ewkt_linestring
from fleetwake.operators.fixes import gap_s, vehicle_runs, with_adjacent_fix
from fleetwake.operators.simplify import simplify_tracks
from fleetwake.schemas import BIGINT, DATE, STRING, record
from fleetwake.sources import storage

DAY_TRACKS_SCHEMA = record(
    vehicle_id=STRING, event_date=DATE, points=BIGINT, track=STRING
)


def resample(fixes: DataFrame, max_gap_s: int = MAX_TRIP_GAP_S) -> DataFrame:
    """Resample each vehicle's position to whole minutes, interpolating across short gaps only."""
    previous = col("previous")
    minute = col("minute")
    start_us = unix_micros(previous.event_time)
    end_us = unix_micros("event_time")
    is_interpolated = minute < end_us
    fraction = (minute - start_us) / (end_us - start_us)

    def interpolate_coordinate(name: str) -> Column:
        interpolated_value = previous[name] + (col(name) - previous[name]) * fraction
        return (
            when(is_interpolated, interpolated_value).otherwise(col(name)).alias(name)
        )

    return (
        with_adjacent_fix(fixes, max_gap_s, ["latitude", "longitude"])
        .withColumn(
            "minute", explode(whole_minutes(coalesce(start_us + 1, end_us), end_us))
        )
        .select(
            "vehicle_id",
            timestamp_micros(minute).alias("minute_time"),
            interpolate_coordinate("latitude"),
            interpolate_coordinate("longitude"),
            is_interpolated.alias("interpolated"),
        )
    )


def simplify(fixes: DataFrame, tolerance_m: float = 25.0) -> DataFrame:
    """Simplify each track to within ``tolerance_m``. Tracks are split at midnight and long gaps."""

    def is_same_track(previous: Column, current: Column) -> Column:
        is_same_date = utc_date(previous.event_time) == utc_date(current.event_time)
        return is_same_date & (gap_s(previous, current) <= MAX_TRIP_GAP_S)

    positions = fixes.select("id", "vehicle_id", "event_time", "latitude", "longitude")
    track_points = (
        vehicle_runs(["id"], is_same_track)
        .label(positions)
        .select(
            "id",
            "vehicle_id",
            col("run.first.event_time").alias("track_start"),
            "event_time",
            "latitude",
            "longitude",
            col("run.first.id").alias("track"),
        )
    )
    return simplify_tracks(track_points, tolerance_m).drop("track")


def export_day_tracks(fixes: DataFrame, output_dir: str) -> DataFrame:
    """Write each vehicle's daily track as an EWKT linestring, then read back and return the export.

    The output is JSON Lines, partitioned by date, and overwrites any previous export. A track has
    one vertex per distinct timestamp in the day, regardless of how often the vehicle was polled.
    """
    vertices = sort_array(collect_list(struct("event_time", "latitude", "longitude")))
    tracks = (
        fixes.filter(~is_null_island())
        .groupBy("vehicle_id", utc_date("event_time").alias("event_date"))
        .agg(count("*").alias("points"), to_ewkt_linestring(vertices).alias("track"))
        .filter("points >= 2")
        .hint("rebalance", "event_date")
    )
    with storage.replacing(
        fixes.sparkSession, output_dir, all_of="event_date"
    ) as staging_dir:
        tracks.write.partitionBy("event_date").json(staging_dir)
    return (
        fixes.sparkSession.read.schema(DAY_TRACKS_SCHEMA)
        .json(output_dir)
        .select(*DAY_TRACKS_SCHEMA.names)
    )
