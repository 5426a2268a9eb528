"""Queries that build a summary table from the bus history and then read only that table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetwake.operators.sequences import compute_range_bounds
from fleetwake.plans.summaries import sketches
from fleetwake.plans.summaries.route_speed import RouteSpeedSummary
from fleetwake.sources import tables
from fleetwake.workspace import new_folder


def route_speed_incremental_merge(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Build the five-minute route speed summary by merging the history in incremental batches."""
    history = tables.bus_history(spark, data_dir)
    summary = RouteSpeedSummary(spark, new_folder(spark, "route-speeds"))
    for upper_bound in compute_range_bounds(history, "id", num_batches)[1:-1]:
        summary.catch_up(history.filter(col("id") <= upper_bound))
    summary.catch_up(history)
    return summary.read()


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed percentiles per route, by day and overall, from stored daily sketches."""
    table = sketches.sketch_table(spark, new_folder(spark, "speed-sketches"))
    sketches.store_speed_sketches(tables.bus_history(spark, data_dir), table)
    return sketches.estimate_speed_percentiles(table)


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles per route and day, with totals, from stored daily sketches."""
    table = sketches.sketch_table(spark, new_folder(spark, "vehicle-sketches"))
    sketches.store_vehicle_sketches(tables.bus_history(spark, data_dir), table)
    return sketches.estimate_active_vehicles(table)
