"""Snap positions to the nearest point on their line, using a grid index to prune segments."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    floor,
    lead,
    size,
    struct,
    transform,
    when,
)

from fleetwake.config import CITY_PROJECTION
from fleetwake.functions.geo import row_point, project_on_segment
from fleetwake.functions.json_text import let
from fleetwake.operators.fixes import LINE
from fleetwake.operators.neighbours import grid_cell
from fleetwake.workspace import broadcast_if_small, materialize

_CELL_M = 50.0
# Cell width at each grid level, in base cells. Candidates are pruned from coarse to fine.
_GRID_LEVEL_WIDTHS = (512, 16, 1)
_LINE_CELL_KEYS = [*LINE, "_y", "_x"]


def snap_to_lines(df: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add the nearest point on each position's line, or nulls if the line has no ``vertices``.

    The point's coordinates are ``line_latitude`` and ``line_longitude``. ``along_m`` is its
    distance from the start of the line, ``offset_m`` is its distance from the input position,
    and ``line_length_m`` is the total length of the line.

    A lookup table maps each occupied grid cell of a line to its few candidate nearest segments.
    The table's size is bounded by the map extent, so ``df`` is scanned twice but rarely shuffled.
    """
    with_cells = df.withColumns(dict(zip(("_y", "_x"), grid_cell(_CELL_M))))
    cells = materialize(with_cells.select(*_LINE_CELL_KEYS).distinct())
    candidates_by_cell = _find_candidate_segments(cells, _build_segments(vertices))

    candidates = col("_shortlist")
    start = col("_segment.start")
    end = col("_segment.end")
    scored = transform(
        candidates, lambda segment: _segment_sort_key(row_point(), segment)
    )
    nearest = when(size(candidates) == 1, candidates[0]).otherwise(
        array_min(scored).segment
    )
    fraction, offset_m = project_on_segment(row_point(), start, end)
    aliases = {
        "along_m": "along_m",
        "latitude": "line_latitude",
        "longitude": "line_longitude",
    }
    point_cols = [
        (start[field] + fraction * (end[field] - start[field])).alias(name)
        for field, name in aliases.items()
    ]
    return (
        with_cells.join(broadcast_if_small(candidates_by_cell), _LINE_CELL_KEYS, "left")
        .withColumn("_segment", nearest)
        .select(
            *df.columns,
            *point_cols,
            offset_m.alias("offset_m"),
            "_segment.line_length_m"
        )
    )


def _build_segments(vertices: DataFrame) -> DataFrame:
    """Return one ``segment`` row for each pair of consecutive vertices on a line."""
    line_window = Window.partitionBy(*LINE)
    vertex = struct("along_m", "latitude", "longitude")
    segment = struct(
        vertex.alias("start"),
        lead(vertex).over(line_window.orderBy("along_m")).alias("end"),
        F.max("along_m").over(line_window).alias("line_length_m"),
    )
    return vertices.select(*LINE, segment.alias("segment")).filter(
        "segment.end IS NOT NULL"
    )


def _find_candidate_segments(cells: DataFrame, segments: DataFrame) -> DataFrame:
    """Find each cell's candidate segments (``_shortlist``) by pruning those of its parent cell."""
    candidates = segments.groupBy(*LINE).agg(
        collect_list("segment").alias("_shortlist")
    )
    join_keys = LINE
    for width, parent_width in zip(_GRID_LEVEL_WIDTHS, (None, *_GRID_LEVEL_WIDTHS)):
        level_cells = (
            cells.select(*LINE, *_parent_cell(width)).toDF(*_LINE_CELL_KEYS).distinct()
        )
        if parent_width:
            level_cells = level_cells.withColumn(
                "_outer", array(*_parent_cell(parent_width // width))
            )
            candidates = candidates.select(
                *LINE, array("_y", "_x").alias("_outer"), "_shortlist"
            )
            join_keys = [*LINE, "_outer"]
        pruned = _prune_segments(col("_shortlist"), width * _CELL_M).alias("_shortlist")
        candidates = level_cells.join(candidates, join_keys).select(
            *_LINE_CELL_KEYS, pruned
        )
    return candidates


def _parent_cell(factor: int) -> list[Column]:
    return [floor(col(axis) / factor) for axis in ("_y", "_x")]


def _prune_segments(segments: Column, cell_size_m: float) -> Column:
    """Keep segments whose distance from the cell centre is within one diagonal of the minimum."""
    centre = struct(
        ((col("_y") + 0.5) * cell_size_m / CITY_PROJECTION.metres_per_degree_lat).alias(
            "latitude"
        ),
        ((col("_x") + 0.5) * cell_size_m / CITY_PROJECTION.metres_per_degree_lon).alias(
            "longitude"
        ),
    )

    def filter_by_distance(scored: Column) -> Column:
        max_offset_m = array_min(scored.offset_m) + cell_size_m * math.sqrt(2) + 0.01
        return let(
            max_offset_m,
            lambda limit: F.filter(scored, lambda x: x.offset_m <= limit).segment,
        )

    return let(
        transform(segments, lambda segment: _segment_sort_key(centre, segment)),
        filter_by_distance,
    )


def _segment_sort_key(point: Column, segment: Column) -> Column:
    """Return a struct that orders segments by distance from ``point``, then position on the line."""
    _, offset_m = project_on_segment(point, segment.start, segment.end)
    return struct(offset_m.alias("offset_m"), segment.alias("segment"))
