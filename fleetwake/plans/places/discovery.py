"""Detect congestion regions, stops, slow spots and signal dead zones from position data."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    log,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from fleetwake.config import (
    CITY_CENTRE,
    SLOW_SPEED_KMH,
    HOUR,
    MINUTE,
    STATIONARY_DISTANCE_M,
    Point,
)
from fleetwake.functions.clock import period_number, seconds_between
from fleetwake.functions.geo import (
    WORLD_BOUNDS,
    is_null_island,
    row_point,
    is_in_box,
    grid_cell,
    planar_distance_m,
)
from fleetwake.operators.centres import find_centres
from fleetwake.operators.components import connected_components
from fleetwake.operators.density import run_dbscan
from fleetwake.operators.fixes import LINE, with_adjacent_fix, with_step
from fleetwake.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# (hour, row, column) offsets from a cell-hour to the adjacent ones that sort after it.
_NEIGHBOUR_OFFSETS = ((0, 0, 1), (0, 1, -1), (0, 1, 0), (0, 1, 1), (1, 0, 0))


def find_congestion_regions(moving_rows: DataFrame) -> DataFrame:
    """Return each grid cell and hour in which most pings were slow, with its congestion region.

    A region is a connected component linking adjacent cells in the same hour and consecutive hours
    of the same cell. It is identified by its smallest (hour, row, column).
    """
    cell_hour_keys = ["hour", "cell_y", "cell_x"]
    slow_cells = materialize(
        moving_rows.filter(is_in_box(WORLD_BOUNDS))
        .withColumns({"hour": period_number("event_time", HOUR), **grid_cell()})
        .groupBy(*cell_hour_keys)
        .agg(
            F.min("id").alias("node"),
            (2 * count_if(col("speed") < SLOW_SPEED_KMH) > count("*")).alias("is_slow"),
        )
        .filter("is_slow")
        .drop("is_slow")
    )
    neighbours_sql = ", ".join(
        f"hour + {dh}, cell_y + {dy}, cell_x + {dx}"
        for dh, dy, dx in _NEIGHBOUR_OFFSETS
    )
    edges = (
        slow_cells.selectExpr(
            "node AS a",
            f"stack({len(_NEIGHBOUR_OFFSETS)}, {neighbours_sql}) AS (hour, cell_y, cell_x)",
        )
        .join(slow_cells, cell_hour_keys)
        .select("a", col("node").alias("b"))
    )
    members = materialize(
        slow_cells.join(connected_components(edges), "node", "left").select(
            *cell_hour_keys, coalesce("component", "node").alias("component")
        )
    )
    regions = members.groupBy("component").agg(
        F.min(struct(*cell_hour_keys)).alias("first"), count("*").alias("region_size")
    )
    return members.join(regions, "component").select(
        timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
        "cell_y",
        "cell_x",
        timestamp_seconds(col("first.hour") * HOUR).alias("region_start"),
        col("first.cell_y").alias("region_y"),
        col("first.cell_x").alias("region_x"),
        "region_size",
    )


def cluster_stationary_fixes(
    fixes: DataFrame, radius_m: float = 25.0, min_fixes: int = 5
) -> DataFrame:
    """Cluster stationary fixes with DBSCAN to find stops, terminals and layover spots."""
    stationary_fixes = with_step(fixes).filter(col("step_m") <= STATIONARY_DISTANCE_M)
    return run_dbscan(stationary_fixes, radius_m, min_fixes)


def find_slow_spot_centres(
    moving_rows: DataFrame,
    num_centres: int = 12,
    city_centre: Point = CITY_CENTRE,
    city_radius_m: float = 50_000.0,
) -> DataFrame:
    """Cluster low-speed positions to propose centres for new delay-risk zones."""
    slow_rows = moving_rows.filter(
        (col("speed") < SLOW_SPEED_KMH)
        & (planar_distance_m(city_centre, row_point()) <= city_radius_m)
    )
    return find_centres(slow_rows, num_centres)


def find_dead_zones(
    fixes: DataFrame,
    min_gap_s: int = 3 * MINUTE,
    max_gap_s: int = 30 * MINUTE,
    min_vehicles: int = 2,
    significance_level: float = 0.01,
) -> DataFrame:
    """Find grid cells with significantly more signal dropouts than expected.

    A *dropout* is a fix followed by a reporting gap, after which the bus resumes on the same line.
    Gaps over ``max_gap_s`` count as service breaks. A cell's ``expected_dropouts`` uses the higher
    of the fleet rate and its own vehicles' rates, so faulty devices do not create a dead zone.
    A Chernoff bound limits the probability of any false positive to ``significance_level``.
    """
    gap_s = seconds_between("event_time", "next.event_time")
    is_dropout = gap_s >= min_gap_s
    cell_vehicle_stats, fleet_rate = materialize_with_metrics(
        with_adjacent_fix(fixes.filter(~is_null_island()), max_gap_s, LINE, ahead=True)
        .filter("next.route_id = route_id AND next.direction_id = direction_id")
        .withColumns(grid_cell())
        .groupBy("cell_y", "cell_x", "vehicle_id")
        .agg(
            count("*").alias("fixes"),
            count_if(is_dropout).alias("dropouts"),
            F.sum(when(is_dropout, gap_s)).alias("silence_s"),
        ),
        F.sum("dropouts") / F.sum("fixes"),
    )
    vehicle_rates = cell_vehicle_stats.groupBy("vehicle_id").agg(
        (F.sum("dropouts") / F.sum("fixes")).alias("rate")
    )
    vehicle_baseline = F.sum(expr("fixes * rate"))
    fleet_baseline = F.sum("fixes") * (fleet_rate or 0.0)
    cells, cell_count = materialize_with_count(
        cell_vehicle_stats.join(vehicle_rates, "vehicle_id")
        .groupBy("cell_y", "cell_x")
        .agg(
            F.sum("fixes").alias("fixes"),
            F.sum("dropouts").alias("dropouts"),
            count_if(col("dropouts") > 0).alias("vehicles"),
            try_divide(F.sum("silence_s"), F.sum("dropouts")).alias("avg_silence_s"),
            (F.sum("dropouts") / F.sum("fixes")).alias("dropout_share"),
            greatest(vehicle_baseline, fleet_baseline).alias("expected_dropouts"),
        )
    )
    observed = col("dropouts")
    expected = col("expected_dropouts")
    log_likelihood_ratio = when(
        observed > expected, observed * log(observed / expected) - (observed - expected)
    )
    is_significant = log_likelihood_ratio >= math.log(
        max(cell_count, 1) / significance_level
    )
    return cells.filter(is_significant & (col("vehicles") >= min_vehicles))
