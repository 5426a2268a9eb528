"""Exact DBSCAN clustering of positions that avoids pairwise comparisons in dense regions.

Uses the grid of Gan and Tao, "DBSCAN Revisited" (2015). Cells are small enough that any two
points in the same cell are neighbours. A cell with enough points therefore holds only core points,
the core points of a cell share a cluster, and clusters are connected components of cells.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
)

from fleetwake.config import Point
from fleetwake.functions.geo import row_point, planar_distance_m
from fleetwake.operators.components import connected_components
from fleetwake.operators.neighbours import grid_cell, pairs_within
from fleetwake.workspace import broadcast_if_small, materialize

# With a side of 2/3 the radius, a cell's diagonal is within the radius; cells three apart are not.
_CELLS_PER_RADIUS = 1.5
_FORWARD_NEIGHBOUR_OFFSETS = [
    (y, x) for y in range(3) for x in range(-2, 3) if (y, x) > (0, 0)
]

# Unresolved cells are subdivided by this factor along each axis, down to a few nanometres.
_FAN_OUT = 16
_LEVELS = 9

_POSITION_COLUMNS = ["latitude", "longitude"]


def run_dbscan(points: DataFrame, radius_m: float, min_points: int) -> DataFrame:
    """Return ``is_core`` and ``cluster_id`` for each ``id`` of ``points(id, latitude, longitude)``.

    A core point has at least ``min_points`` points within ``radius_m``, including itself. Core
    points within the radius of one another form a cluster, identified by their lowest id. Any
    other point takes the lowest cluster id among core points within the radius, or null (noise).
    """
    cell_size_m = radius_m / _CELLS_PER_RADIUS
    points = materialize(points.select("id", *_POSITION_COLUMNS))
    sites = materialize(_build_sites(points, cell_size_m, radius_m, min_points))

    core_sites = sites.filter("is_core")
    cells = materialize(_build_patches(core_sites, cell_size_m))
    components = connected_components(
        _find_cell_edges(core_sites, cells, cell_size_m, radius_m)
    )
    cluster_id = coalesce("component", "node").alias("cluster_id")
    cell_labels = broadcast_if_small(
        cells.join(components, "node", "left").select("y", "x", cluster_id)
    )
    core_labels = core_sites.join(cell_labels, ["y", "x"]).select(
        *_POSITION_COLUMNS, "cluster_id"
    )
    border_labels = (
        pairs_within(
            sites.filter("NOT is_core").select(*_POSITION_COLUMNS),
            core_labels,
            radius_m,
        )
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.min("other.cluster_id").alias("cluster_id"))
    )
    labels = core_labels.withColumn("is_core", lit(True)).unionByName(
        border_labels, allowMissingColumns=True
    )
    return points.join(labels, _POSITION_COLUMNS, "left").select(
        "id", col("is_core").eqNullSafe(True).alias("is_core"), "cluster_id"
    )


def _build_sites(
    points: DataFrame, cell_size_m: float, radius_m: float, min_points: int
) -> DataFrame:
    """Return the distinct positions with their lowest ``id``, cell ``y, x`` and ``is_core``."""
    sites = materialize(
        points.groupBy(*_POSITION_COLUMNS)
        .agg(F.min("id").alias("id"), count("*").alias("weight"))
        .withColumns(dict(zip("yx", grid_cell(cell_size_m))))
    )
    cells = sites.groupBy("y", "x").agg(
        (F.sum("weight") >= min_points).alias("is_core")
    )
    flagged = sites.drop("weight").join(cells, ["y", "x"])
    sparse_cell_sites = (
        pairs_within(
            flagged.filter("NOT is_core"),
            sites.select(*_POSITION_COLUMNS, "weight"),
            radius_m,
        )
        .groupBy("y", "x", *_POSITION_COLUMNS, "id")
        .agg((F.sum("other.weight") >= min_points).alias("is_core"))
    )
    return flagged.filter("is_core").unionByName(sparse_cell_sites)


def _build_patches(sites: DataFrame, cell_size_m: float) -> DataFrame:
    """Aggregate each grid cell into a patch: lowest id as ``node``, extreme sites as ``rim``."""
    y, x = grid_cell(cell_size_m)
    site = row_point()
    boundary = struct(
        min_by(site, "latitude").alias("south"),
        max_by(site, "latitude").alias("north"),
        min_by(site, "longitude").alias("west"),
        max_by(site, "longitude").alias("east"),
    )
    by_cell = sites.groupBy(y.alias("y"), x.alias("x"))
    return by_cell.agg(F.min("id").alias("node"), boundary.alias("rim"))


def _find_cell_edges(
    core_sites: DataFrame, cells: DataFrame, cell_size_m: float, radius_m: float
) -> DataFrame:
    """Return edges ``a, b`` between cells that have core sites within ``radius_m`` of each other.

    Two patches are connected if any of their boundary sites are within the radius, and pruned if
    their bounding boxes are farther apart. The few remaining pairs are subdivided and checked
    again. At the finest level, their sites are compared pairwise.
    """
    offsets = ", ".join(
        f"struct({y} AS dy, {x} AS dx)" for y, x in _FORWARD_NEIGHBOUR_OFFSETS
    )
    pairs = (
        cells.toDF("a_y", "a_x", "a", "a_rim")
        .selectExpr("*", f"inline(array({offsets}))")
        .selectExpr("*", "a_y + dy AS b_y", "a_x + dx AS b_x")
        .join(cells.toDF("b_y", "b_x", "b", "b_rim"), ["b_y", "b_x"])
    )
    boundaries = col("a_rim"), col("b_rim")
    is_candidate = _box_gap_m(*boundaries) <= radius_m
    is_linked = _boundaries_within_radius(*boundaries, radius_m).alias("linked")
    edge_dfs = []
    for level in range(1, _LEVELS + 1):
        candidates = materialize(
            pairs.filter(is_candidate).select(
                "a", "b", "a_y", "a_x", "b_y", "b_x", is_linked
            )
        )
        edge_dfs.append(candidates.filter("linked").select("a", "b"))
        unresolved = candidates.filter("NOT linked").join(
            edge_dfs[-1], ["a", "b"], "left_anti"
        )
        if unresolved.isEmpty():
            break
        nodes = unresolved.select(explode(array("a", "b")).alias("node"))
        unresolved_sites = core_sites.join(
            cells.join(nodes, "node", "left_semi"), ["y", "x"], "left_semi"
        )
        if level == _LEVELS:
            edge_dfs.append(
                _filter_pairs_by_site_distance(
                    unresolved, unresolved_sites, cell_size_m, radius_m
                )
            )
        else:
            cell_size_m /= _FAN_OUT
            patches = _build_patches(unresolved_sites, cell_size_m).drop("node")
            pairs = _subdivide_patch_pairs(
                _subdivide_patch_pairs(unresolved, patches, "a"), patches, "b"
            )
    return functools.reduce(DataFrame.union, edge_dfs)


def _filter_pairs_by_site_distance(
    pairs: DataFrame, sites: DataFrame, cell_size_m: float, radius_m: float
) -> DataFrame:
    """Keep the patch pairs that have at least one pair of sites within ``radius_m``."""
    for side in "ab":
        side_sites = sites.select(*grid_cell(cell_size_m), row_point()).toDF(
            f"{side}_y", f"{side}_x", f"{side}_site"
        )
        pairs = pairs.join(side_sites, [f"{side}_y", f"{side}_x"])
    within_radius = planar_distance_m(col("a_site"), col("b_site")) <= radius_m
    return pairs.filter(within_radius).select("a", "b").distinct()


def _subdivide_patch_pairs(
    pairs: DataFrame, patches: DataFrame, side: str
) -> DataFrame:
    """Replace the patch on one ``side`` of each pair with its child ``patches``."""
    parent_keys = {f"{side}_{axis}": floor(col(axis) / _FAN_OUT) for axis in "yx"}
    return (
        pairs.join(patches.withColumns(parent_keys), list(parent_keys))
        .drop(*parent_keys)
        .withColumnsRenamed({name: f"{side}_{name}" for name in patches.columns})
    )


def _box_gap_m(a: Column, b: Column) -> Column:
    """Return the distance in metres between the bounding boxes of two patches."""
    zero = lit(0.0)
    gap = struct(
        greatest(
            a.south.latitude - b.north.latitude,
            b.south.latitude - a.north.latitude,
            zero,
        ).alias("latitude"),
        greatest(
            a.west.longitude - b.east.longitude,
            b.west.longitude - a.east.longitude,
            zero,
        ).alias("longitude"),
    )
    return planar_distance_m(Point(0.0, 0.0), gap)


def _boundaries_within_radius(a: Column, b: Column, radius_m: float) -> Column:
    def to_array(boundary: Column) -> Column:
        return array(boundary.south, boundary.north, boundary.west, boundary.east)

    return exists(
        to_array(a),
        lambda p: exists(to_array(b), lambda q: planar_distance_m(p, q) <= radius_m),
    )
