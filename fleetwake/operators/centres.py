"""Deterministic k-means clustering of positions."""

import math
from collections.abc import Iterable

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    expr,
    struct,
    try_element_at,
)

from fleetwake.config import CITY_PROJECTION, Point
from fleetwake.functions.geo import row_point, planar_distance_m
from fleetwake.operators.neighbours import grid_cell
from fleetwake.workspace import materialize

_SEEDING_CELL_M = 50.0
_SEEDING_CELLS_PER_TASK = 100_000

# Round centres to about 0.1 mm so that floating-point summation order does not affect them.
_DECIMALS = 9
_POSITION_TOLERANCE_M = 0.001

_AXES = ("latitude", "longitude")
Position = tuple[float, float]


def find_centres(points: DataFrame, k: int, tolerance_m: float = 10.0) -> DataFrame:
    """Cluster ``points`` with k-means and return the ``k`` centres.

    Centres are numbered from south to north. Each has a count of its assigned ``points`` (at
    least one) and lies within ``tolerance_m`` of their mean. Fewer than ``k`` centres are returned
    only if there are fewer distinct positions.

    Most iterations run on a grid of point counts, whose size depends on the area rather than the
    data volume. The centres are then refined on the exact positions until they converge.
    """
    sites = materialize(points.groupBy(*_AXES).agg(count("*").alias("weight")))
    centres = _initialise_centres(sites, k)
    while centres:
        clusters = _summarise_clusters(sites, centres).collect()
        farthest = sorted((row.stray for row in clusters), reverse=True)[
            : k - len(clusters)
        ]
        new_centres = [
            site.place for site in farthest if site.distance_m > _POSITION_TOLERANCE_M
        ]
        max_shift_m = max(row.drift_m for row in clusters)
        if (
            len(clusters) == len(centres)
            and max_shift_m <= tolerance_m
            and not new_centres
        ):
            break
        centres = _normalise_positions([row.mean for row in clusters] + new_centres)
    return _summarise_clusters(sites, centres).select("centre_no", "centre.*", "points")


def _initialise_centres(sites: DataFrame, k: int) -> list[Position]:
    cell = array(*grid_cell(_SEEDING_CELL_M)).alias("cell")
    cells = materialize(sites.groupBy(cell).agg(F.sum("weight").alias("weight")))
    return _normalise_positions(
        (
            (y + 0.5) * _SEEDING_CELL_M / CITY_PROJECTION.metres_per_degree_lat,
            (x + 0.5) * _SEEDING_CELL_M / CITY_PROJECTION.metres_per_degree_lon,
        )
        for y, x in _fit_cell_centres(cells, k)[:k]
    )


def _fit_cell_centres(cells: DataFrame, k: int) -> list[Position]:
    num_cells = cells.count()
    if num_cells <= k:
        return [row.cell for row in cells.collect()]
    # Seeded initialisation is reproducible only with the same partitioning and row order.
    features = (
        cells.repartition(math.ceil(num_cells / _SEEDING_CELLS_PER_TASK), "cell")
        .sortWithinPartitions("cell")
        .select(
            array_to_vector(col("cell").cast("array<double>")).alias("features"),
            "weight",
        )
    )
    kmeans = KMeans(k=max(k, 2), weightCol="weight", seed=0, maxIter=100, tol=0.1)
    return kmeans.fit(features).clusterCenters()


def _normalise_positions(positions: Iterable[Position]) -> list[Position]:
    return sorted(
        {
            tuple(round(float(coord), _DECIMALS) for coord in point)
            for point in positions
        }
    )


def _summarise_clusters(sites: DataFrame, centres: list[Position]) -> DataFrame:
    """Return the point count, mean position and farthest site of each non-empty cluster."""
    centres_sql = ", ".join(
        f"struct({latitude!r}D, {longitude!r}D)" for latitude, longitude in centres
    )
    centre_array = expr(f"array({centres_sql})").cast(
        "array<struct<latitude: double, longitude: double>>"
    )
    site, weight = row_point(), col("weight")
    distances = array(*[planar_distance_m(Point(*centre), site) for centre in centres])
    mean = struct(
        *[(F.sum(col(axis) * weight) / F.sum(weight)).alias(axis) for axis in _AXES]
    )
    return (
        sites.withColumn("distances", distances.cast("array<double>"))
        .withColumn("distance_m", array_min("distances"))
        .groupBy(
            array_position("distances", col("distance_m"))
            .cast("int")
            .alias("centre_no")
        )
        .agg(
            F.sum(weight).alias("points"),
            mean.alias("mean"),
            F.max(struct("distance_m", site.alias("place"))).alias("stray"),
        )
        .withColumn("centre", try_element_at(centre_array, "centre_no"))
        .withColumn("drift_m", planar_distance_m(col("centre"), col("mean")))
    )
