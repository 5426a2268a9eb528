"""Distances and speeds recomputed from the stored positions, in event-time order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from fleetwake.config import MAX_PLAUSIBLE_KMH, STATIONARY_DISTANCE_M
from fleetwake.functions.clock import seconds_between, utc_date
from fleetwake.functions.geo import haversine_distance_m, row_point, speed_kmh
from fleetwake.operators.fixes import with_step
from fleetwake.operators.sequences import time_block, with_previous


def compute_great_circle_speeds(fixes: DataFrame) -> DataFrame:
    """Compute great-circle distance and speed from a vehicle's previous fix, with no gap limit."""
    lagged_fixes = with_previous(
        fixes,
        keys=["vehicle_id"],
        order=["event_time"],
        block=time_block("event_time"),
        columns=["event_time", "latitude", "longitude"],
    )
    return lagged_fixes.select(
        "id",
        "vehicle_id",
        "event_time",
        seconds_between("previous.event_time", "event_time").alias("elapsed_s"),
        haversine_distance_m(col("previous"), row_point()).alias("distance_m"),
    ).withColumn("speed_kmh", speed_kmh(col("distance_m"), col("elapsed_s")))


def daily_mileage(fixes: DataFrame) -> DataFrame:
    """Sum distance, service time and idle time per vehicle and day, excluding gaps and jumps."""
    is_plausible = col("step_kmh") <= MAX_PLAUSIBLE_KMH

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(name)).otherwise(0.0))

    return (
        with_step(fixes)
        .groupBy("vehicle_id", utc_date("event_time").alias("event_date"))
        .agg(
            count("*").alias("fixes"),
            (sum_if("step_m", is_plausible) / 1000).alias("distance_km"),
            sum_if("step_s", is_plausible).alias("service_s"),
            sum_if(
                "step_s", is_plausible & (col("step_m") <= STATIONARY_DISTANCE_M)
            ).alias("idle_s"),
            count_if(~is_plausible).alias("jumps"),
        )
    )
