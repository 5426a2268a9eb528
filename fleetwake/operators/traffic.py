"""Standard traffic metrics over history rows, computed with a two-stage aggregation.

Pre-aggregating per vehicle reduces the data before any rollup and distributes the distinct
vehicle count of a skewed group across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, try_divide

from fleetwake.operators.fixes import moving_speed


def aggregate_per_vehicle(
    history: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Compute additive partial aggregates, grouped by ``keys`` and vehicle."""
    return history.groupBy(*keys, "vehicle_id").agg(
        count("*").alias("pings"),
        count_if("is_delayed").alias("delayed_pings"),
        count(moving_speed()).alias("moving_pings"),
        F.sum(moving_speed()).alias("moving_speed_sum"),
    )


def traffic_measures() -> list[Column]:
    """Return the expressions that roll up the output of ``aggregate_per_vehicle``.

    They compute ``pings``, ``vehicles`` (an exact distinct count) and ``avg_moving_speed``.
    """
    return [
        F.sum("pings").alias("pings"),
        count_distinct("vehicle_id").alias("vehicles"),
        try_divide(F.sum("moving_speed_sum"), F.sum("moving_pings")).alias(
            "avg_moving_speed"
        ),
    ]
