"""Geospatial helpers for distances, bounding boxes, grid cells and EWKT.

A *point* is anything with ``latitude`` and ``longitude``: a struct column or a ``Point``.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    asin,
    col,
    concat,
    concat_ws,
    cos,
    floor,
    greatest,
    least,
    lit,
    ln,
    radians,
    sin,
    sqrt,
    struct,
    tan,
    transform,
    try_divide,
    when,
)

from fleetwake.config import CITY_PROJECTION, BoundingBox, PlanarProjection, Point

EARTH_RADIUS_M = 6_371_000.0
WORLD_BOUNDS = BoundingBox(lat_min=-90.0, lat_max=90.0, lon_min=-180.0, lon_max=180.0)

# Grid cells are 1/500 of a degree wide: about 220 m by 170 m in the city.
CELLS_PER_DEGREE = 500
_CELL_ID_ROW_STRIDE = 1_000_000

# EWKT prefix for the WGS 84 coordinate system.
SRID_PREFIX = "SRID=4326;"

PointLike = Column | Point


def row_point() -> Column:
    """Return the row's ``latitude`` and ``longitude`` as a point struct."""
    return struct("latitude", "longitude")


def is_in_box(box: BoundingBox | Column, point: Column | None = None) -> Column:
    """Check whether ``point`` (default: the row's position) is in ``box``, including its edges."""
    point = row_point() if point is None else point
    return point.latitude.between(box.lat_min, box.lat_max) & point.longitude.between(
        box.lon_min, box.lon_max
    )


def bounding_box_around(
    centre: PointLike, radius_m: float, projection: PlanarProjection = CITY_PROJECTION
) -> dict[str, Column | float]:
    """Return the bounding box of a circle, padded by 1 mm to allow for rounding error."""
    lat_delta = (radius_m + 0.001) / projection.metres_per_degree_lat
    lon_delta = (radius_m + 0.001) / projection.metres_per_degree_lon
    return {
        "lat_min": centre.latitude - lat_delta,
        "lat_max": centre.latitude + lat_delta,
        "lon_min": centre.longitude - lon_delta,
        "lon_max": centre.longitude + lon_delta,
    }


def is_null_island() -> Column:
    """Check whether the row is at (0, 0), which GPS receivers report when they have no signal."""
    return (col("latitude") == 0) & (col("longitude") == 0)


def planar_distance_m(
    start: PointLike, end: PointLike, projection: PlanarProjection = CITY_PROJECTION
) -> Column:
    """Return the Euclidean distance in metres between two points under ``projection``."""
    dy = (end.latitude - start.latitude) * projection.metres_per_degree_lat
    dx = (end.longitude - start.longitude) * projection.metres_per_degree_lon
    return sqrt(dy * dy + dx * dx)


def project_on_segment(
    point: Column,
    start: Column,
    end: Column,
    projection: PlanarProjection = CITY_PROJECTION,
) -> tuple[Column, Column]:
    """Project ``point`` onto a segment; return (fraction along it, distance to it in metres)."""
    dy = (end.latitude - start.latitude) * projection.metres_per_degree_lat
    dx = (end.longitude - start.longitude) * projection.metres_per_degree_lon
    point_y = (point.latitude - start.latitude) * projection.metres_per_degree_lat
    point_x = (point.longitude - start.longitude) * projection.metres_per_degree_lon
    raw_fraction = try_divide(point_y * dy + point_x * dx, dy * dy + dx * dx)
    fraction = least(greatest(raw_fraction, lit(0.0)), lit(1.0))
    return fraction, sqrt(
        (point_y - fraction * dy) ** 2 + (point_x - fraction * dx) ** 2
    )


def haversine_distance_m(start: Column, end: Column) -> Column:
    """Return the great-circle distance in metres between two points."""
    sin_half_dlat = sin(radians(end.latitude - start.latitude) / 2)
    sin_half_dlon = sin(radians(end.longitude - start.longitude) / 2)
    cos_product = cos(radians(start.latitude)) * cos(radians(end.latitude))
    half_chord = sqrt(
        sin_half_dlat * sin_half_dlat + cos_product * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def speed_kmh(metres: Column, seconds: Column) -> Column:
    """Return the speed in km/h, or null if the elapsed time is zero."""
    return try_divide(metres, seconds) * 3.6


def to_millimetres(metres: Column) -> Column:
    """Round a distance to whole millimetres so floating-point error cannot break a tie."""
    return floor(metres * 1000 + 0.5)


def grid_cell(point: Column | None = None) -> dict[str, Column]:
    """Return the ``cell_y`` and ``cell_x`` indices of ``point`` (default: the row's position)."""
    point = row_point() if point is None else point
    return {
        "cell_y": floor(point.latitude * CELLS_PER_DEGREE),
        "cell_x": floor(point.longitude * CELLS_PER_DEGREE),
    }


def encode_cell_id(cell_y: Column, cell_x: Column) -> Column:
    """Encode grid cell indices as a single integer ID."""
    return cell_y * _CELL_ID_ROW_STRIDE + cell_x


def decode_cell_id(cell_id: Column) -> dict[str, Column]:
    """Decode an ID from ``encode_cell_id`` into ``cell_y`` and ``cell_x``."""
    cell_y = floor(cell_id / _CELL_ID_ROW_STRIDE + 0.5)
    return {"cell_y": cell_y, "cell_x": cell_id - cell_y * _CELL_ID_ROW_STRIDE}


def web_tile(zoom: int) -> dict[str, Column]:
    """Return ``tile_x`` and ``tile_y`` of the Web Mercator tile containing the row's position."""
    tiles_per_axis = 2**zoom
    lat_rad = radians("latitude")
    mercator_y = ln(tan(lat_rad) + 1 / cos(lat_rad))
    return {
        "tile_x": floor((col("longitude") + 180) / 360 * tiles_per_axis),
        "tile_y": floor((1 - mercator_y / math.pi) / 2 * tiles_per_axis),
    }


def to_ewkt_point(lon_text: Column | str, lat_text: Column | str) -> Column:
    """Format a point as EWKT, longitude first, preserving the original coordinate strings."""
    return concat(lit(f"{SRID_PREFIX}POINT("), lon_text, lit(" "), lat_text, lit(")"))


def to_ewkt_linestring(points: Column) -> Column:
    """Format an array of points as an EWKT linestring, longitude first, to six decimal places."""
    vertices = transform(
        points,
        lambda point: concat_ws(
            " ",
            point.longitude.cast("decimal(9,6)"),
            point.latitude.cast("decimal(9,6)"),
        ),
    )
    return concat(lit(f"{SRID_PREFIX}LINESTRING("), array_join(vertices, ","), lit(")"))
