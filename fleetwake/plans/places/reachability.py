"""Estimate travel times to downtown from observed bus movements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bool_or, col, when

from fleetwake.config import MAX_PLAUSIBLE_KMH
from fleetwake.functions.geo import encode_cell_id, grid_cell, decode_cell_id
from fleetwake.operators.fixes import with_step
from fleetwake.operators.shortest_paths import compute_shortest_path_costs
from fleetwake.workspace import materialize


def travel_times_to_downtown(fixes: DataFrame) -> DataFrame:
    """Compute the shortest travel time from each grid cell to any cell flagged as downtown.

    Each observed transition between two cells is a directed edge weighted by its mean duration.
    Transfers between buses add no cost.
    """
    origin = grid_cell(col("previous"))
    is_plausible_speed = col("step_kmh") <= MAX_PLAUSIBLE_KMH
    edges = materialize(
        with_step(fixes)
        .groupBy(
            when(is_plausible_speed, encode_cell_id(**origin)).alias("source"),
            encode_cell_id(**grid_cell()).alias("target"),
        )
        .agg(avg("step_s").alias("cost"), bool_or("is_delayed").alias("ends_downtown"))
    )
    path_costs = compute_shortest_path_costs(
        links=edges.filter("source != target").drop("ends_downtown"),
        goals=edges.filter("ends_downtown").select(col("target").alias("node")),
    )
    cell_cols = decode_cell_id(col("node"))
    return path_costs.withColumns(cell_cols).select(
        *cell_cols, col("total").alias("travel_s")
    )
