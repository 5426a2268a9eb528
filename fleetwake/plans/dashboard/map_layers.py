"""Map layers that stay small enough to render regardless of the history table's size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    least,
    lit,
    struct,
    xxhash64,
)

from fleetwake.functions.geo import WORLD_BOUNDS, is_in_box, web_tile
from fleetwake.operators.sequences import top_n_per_key
from fleetwake.operators.traffic import aggregate_per_vehicle, traffic_measures
from fleetwake.workspace import broadcast_if_small

_MERCATOR_MAX_LAT = 85


def heatmap_tiles(
    history: DataFrame, zoom_levels: Sequence[int] = (12, 14, 16)
) -> DataFrame:
    """Aggregate pings, vehicles and average moving speed per web map tile at each zoom level.

    The history is aggregated once at the highest zoom level, then rolled up to the others.
    """
    max_zoom = max(zoom_levels)
    in_bounds = history.filter(
        col("latitude").between(-_MERCATOR_MAX_LAT, _MERCATOR_MAX_LAT)
        & (col("longitude") >= WORLD_BOUNDS.lon_min)
        & (col("longitude") < WORLD_BOUNDS.lon_max)
    )
    tile_cols = web_tile(max_zoom)
    return (
        aggregate_per_vehicle(in_bounds.withColumns(tile_cols), list(tile_cols))
        .withColumn("zoom", explode(lit(list(zoom_levels))))
        .withColumns(
            {axis: expr(f"shiftright({axis}, {max_zoom} - zoom)") for axis in tile_cols}
        )
        .groupBy("zoom", *tile_cols)
        .agg(*traffic_measures())
    )


def sample_points(
    history: DataFrame, sample_size: int = 500, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``sample_size`` positions per route, or keep all if a route has fewer.

    Rows with the lowest seeded hash of their id are selected, so the sample does not depend on
    row order. ``weight`` is the number of rows that each sampled row represents.
    """
    eligible = history.filter(is_in_box(WORLD_BOUNDS)).withColumns(
        {
            "_route": struct("route_id"),
            "_ticket": xxhash64("id", lit(seed)) / 2.0**64 + 0.5,
        }
    )
    route_counts = broadcast_if_small(
        eligible.groupBy("_route").agg(count("*").alias("_rows"))
    )
    # Filter out hashes above twice the expected cutoff to avoid sorting them. With the added
    # margin, the probability of undersampling a route is below 1e-80 for any sample size.
    is_candidate = col("_ticket") * col("_rows") <= 2 * sample_size + 300
    sampled = top_n_per_key(
        eligible.join(route_counts, "_route").filter(is_candidate),
        ["route_id"],
        ["_ticket", "id"],
        sample_size,
    )
    return sampled.select(
        "id",
        "route_id",
        "vehicle_id",
        "event_time",
        "latitude",
        "longitude",
        (col("_rows") / least("_rows", lit(sample_size))).alias("weight"),
    )
