"""Spatial join of points to the bounding boxes that contain them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from fleetwake.functions.geo import is_in_box
from fleetwake.workspace import broadcast_if_small

BOUNDS = ("lat_min", "lat_max", "lon_min", "lon_max")

# Grid cell sizes in degrees, from city-block to continental scale.
_FAN_OUT = 8
_CELL_SIZES = tuple(_FAN_OUT**level / 512 for level in range(6))


def filter_valid_boxes(boxes: DataFrame) -> DataFrame:
    """Drop boxes with null, NaN or inverted bounds."""
    return boxes.dropna(subset=list(BOUNDS)).filter(
        "lat_min <= lat_max AND lon_min <= lon_max"
    )


def join_points_to_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Inner join each point to every box that contains it. Bounds are inclusive.

    Each box is indexed in the finest grid where it covers at most 9 by 9 cells, so a huge box
    costs no more than a small one. Each point probes one cell per grid in use, giving an
    equi-join on cells that matches each pair once. The points are not shuffled unless the
    indexed boxes are too large to broadcast.
    """
    south, north, west, east = map(_clamp_to_grid, BOUNDS)
    extent = greatest(north - south, east - west)
    candidate_sizes = [when(extent <= size * _FAN_OUT, size) for size in _CELL_SIZES]
    sized_boxes = filter_valid_boxes(boxes).withColumn(
        "_size", coalesce(*candidate_sizes)
    )
    sizes_in_use = sorted(sized_boxes.agg(collect_set("_size")).first()[0]) or [
        _CELL_SIZES[0]
    ]

    def to_cell(degrees: Column) -> Column:
        return floor(degrees / col("_size"))

    box_cells = sized_boxes.withColumn(
        "_y", explode(sequence(to_cell(south), to_cell(north)))
    ).withColumn("_x", explode(sequence(to_cell(west), to_cell(east))))
    point_cells = points.withColumn("_size", explode(lit(sizes_in_use))).withColumns(
        {
            "_y": to_cell(_clamp_to_grid("latitude")),
            "_x": to_cell(_clamp_to_grid("longitude")),
        }
    )
    join_keys = ["_size", "_y", "_x"]
    candidate_pairs = point_cells.join(broadcast_if_small(box_cells), join_keys)
    return candidate_pairs.filter(is_in_box(struct(*BOUNDS))).drop(*join_keys)


def _clamp_to_grid(degrees: str) -> Column:
    """Clamp a coordinate to [-180, 180] so out-of-range values map to the outermost cells."""
    return least(greatest(degrees, lit(-180.0)), lit(180.0))
