"""Measure the accuracy of the feed's arrival countdowns against actual arrivals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, isnotnull, unix_seconds, when

from fleetwake.config import MAX_TRIP_GAP_S, MINUTE
from fleetwake.operators.fixes import LINE, deduplicate_fixes, gap_s, service_trip_fixes
from fleetwake.operators.percentiles import exact_percentiles
from fleetwake.workspace import materialize

# The ping field holding the predicted minutes until the end of the trip.
COUNTDOWN_FIELD = "prdctdn"


def compute_countdown_errors(pings: DataFrame) -> DataFrame:
    """Compute the arrival error in seconds (positive if late) per route and countdown value.

    Only completed trips can be evaluated: those followed by a trip in the route's other direction.
    """
    raw_countdown = col(COUNTDOWN_FIELD)
    minutes = when(raw_countdown == "DUE", 0).when(
        raw_countdown.rlike(r"\A[0-9]{1,3}\z"), raw_countdown.try_cast("int")
    )
    column_mapping = {
        "seq": "id",
        "vid": "vehicle_id",
        "rt": "route_id",
        "rtdir": "direction_id",
    }
    fix_cols = ["id", "vehicle_id", *LINE, "event_time", "latitude", "longitude"]
    fixes = pings.withColumnsRenamed(column_mapping).select(
        *fix_cols, minutes.alias("countdown_min")
    )
    last_fix = col("run.last")
    next_fix = col("run.following")
    on_same_route = next_fix.route_id == last_fix.route_id
    has_reversed = on_same_route & (next_fix.direction_id != last_fix.direction_id)
    remaining_s = unix_seconds(last_fix.event_time) - unix_seconds("event_time")
    keys = ["rt", "countdown_min"]
    errors = materialize(
        service_trip_fixes(deduplicate_fixes(fixes), ["countdown_min"])
        .filter(
            has_reversed
            & (gap_s(last_fix, next_fix) <= MAX_TRIP_GAP_S)
            & isnotnull("countdown_min")
        )
        .withColumn("error_s", remaining_s - col("countdown_min") * MINUTE)
        .selectExpr(
            "route_id AS rt", "countdown_min", "error_s", "abs(error_s) AS abs_error_s"
        )
    )
    means = errors.groupBy(*keys).agg(
        count("*").alias("predictions"),
        avg("error_s").alias("mean_error_s"),
        avg("abs_error_s").alias("mean_abs_error_s"),
    )
    percentiles = exact_percentiles(
        errors, keys, "abs_error_s", {"p90_abs_error_s": 90}
    )
    return means.join(percentiles.select(*keys, "p90_abs_error_s"), keys)
