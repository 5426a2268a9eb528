"""Detect bus bunching and find the vehicles nearest to zones such as terminals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from fleetwake.config import PANEL_PERIOD_S
from fleetwake.functions.clock import period_start
from fleetwake.functions.geo import (
    bounding_box_around,
    row_point,
    to_millimetres,
    planar_distance_m,
)
from fleetwake.operators.boxes import join_points_to_boxes, filter_valid_boxes
from fleetwake.operators.fixes import located
from fleetwake.operators.neighbours import nearest_neighbours
from fleetwake.operators.sequences import top_n_per_key


def detect_bunching(fixes: DataFrame, max_gap_m: float = 200.0) -> DataFrame:
    """Match fixes to the nearest other bus on the same route and direction within ``max_gap_m``."""
    keys = ["event_time", "route_id", "direction_id"]
    positions = fixes.dropna(subset=keys).select(
        *keys, "id", "vehicle_id", "latitude", "longitude"
    )
    return nearest_neighbours(positions, keys, max_gap_m).select(
        "id",
        "vehicle_id",
        "route_id",
        "event_time",
        col("other.vehicle_id").alias("nearest_vehicle_id"),
        col("distance_m").alias("gap_m"),
    )


def nearest_to_zones(
    history: DataFrame,
    zones: DataFrame,
    max_vehicles: int = 3,
    radius_m: float = 1000.0,
    period_s: int = PANEL_PERIOD_S,
) -> DataFrame:
    """Rank the vehicles nearest to each zone's centre, using their latest fix in each period."""
    positions = top_n_per_key(
        located(history).withColumn("time", period_start("event_time", period_s)),
        ["time", "vehicle_id"],
        [desc("event_time"), "id"],
    )
    midpoint = "struct((lat_min + lat_max) / 2 AS latitude, (lon_min + lon_max) / 2 AS longitude)"
    centre = col("centre")
    distance = col("distance_m")
    search_boxes = (
        filter_valid_boxes(zones)
        .select("zone_id", expr(midpoint).alias("centre"))
        .withColumns(bounding_box_around(centre, radius_m))
    )
    candidates = (
        join_points_to_boxes(positions, search_boxes)
        .withColumn("distance_m", planar_distance_m(centre, row_point()))
        .filter(distance <= radius_m)
    )
    nearest = top_n_per_key(
        candidates,
        ["time", "zone_id"],
        [to_millimetres(distance), "id"],
        max_vehicles,
        rank="near_rank",
    )
    return nearest.select("zone_id", "time", "near_rank", "vehicle_id", "distance_m")
