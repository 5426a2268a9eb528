"""Service volume and reliability metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    grouping_id,
    least,
    lit,
    min_by,
    sequence,
    stack,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from fleetwake.config import DAY, FALLBACK_CONDITION, HOUR, MINUTE
from fleetwake.functions.clock import MICROS, period_number, seconds_between, utc_date
from fleetwake.operators.fixes import gap_s, is_service_trip, trip_runs
from fleetwake.operators.percentiles import exact_percentiles
from fleetwake.operators.traffic import aggregate_per_vehicle, traffic_measures
from fleetwake.workspace import materialize


def service_rollup(history: DataFrame) -> DataFrame:
    """Aggregate traffic per date, route and direction, with subtotals.

    ``rollup_level`` counts the rolled-up columns, which distinguishes a subtotal from a null key
    in the source data.
    """
    keys = ["event_date", "route_id", "direction_id"]
    totals = (
        aggregate_per_vehicle(
            history.withColumn("event_date", utc_date("event_time")), keys
        )
        .rollup(*keys)
        .agg(
            bit_count(grouping_id()).alias("rollup_level"),
            *traffic_measures(),
            (F.sum("delayed_pings") / F.sum("pings")).alias("delayed_share"),
        )
    )
    return totals.select(
        "rollup_level", *keys, "pings", "vehicles", "avg_moving_speed", "delayed_share"
    )


def trip_reliability(fixes: DataFrame) -> DataFrame:
    """Compute trip duration percentiles per route, direction and weather at departure.

    ``buffer_index`` is the extra time, as a fraction of the median, that a rider must allow to
    arrive on time on 95% of trips.
    """
    keys = ["route_id", "direction_id", "weather_condition"]
    first_fix = col("first")
    trips = (
        trip_runs(["weather_condition"])
        .collapse(fixes)
        .filter(is_service_trip(first_fix, col("size")))
        .select(
            *[f"first.{key}" for key in keys],
            gap_s(first_fix, col("last")).alias("duration_s"),
        )
        .fillna({"weather_condition": FALLBACK_CONDITION})
    )
    durations = exact_percentiles(
        trips, keys, "duration_s", {"median_s": 50, "p95_s": 95}, count_as="trips"
    )
    return durations.withColumn("buffer_index", expr("(p95_s - median_s) / median_s"))


def daily_service(fixes: DataFrame) -> DataFrame:
    """Aggregate service trips per route and start date.

    ``peak_vehicles`` is the route's peak vehicle requirement: the maximum number of concurrent
    trips at any whole minute of the day, including trips that started the day before. ``peak_at``
    is the first time that peak is reached.
    """
    keys = ["route_id", "event_date"]
    trips = materialize(
        trip_runs()
        .collapse(fixes)
        .filter(is_service_trip(col("first"), col("size")))
        .select(
            "first.route_id",
            utc_date("first.event_time").alias("event_date"),
            "vehicle_id",
            col("first.event_time").alias("start_time"),
            col("last.event_time").alias("end_time"),
            "length",
        )
    )
    totals = trips.groupBy(*keys).agg(
        count("*").alias("trips"),
        count_distinct("vehicle_id").alias("vehicles"),
        F.min("start_time").alias("first_departure"),
        F.max("end_time").alias("last_arrival"),
        (F.sum(seconds_between("start_time", "end_time")) / HOUR).alias(
            "service_hours"
        ),
        (F.sum("length") / 1000).alias("distance_km"),
    )
    return totals.join(_peak_concurrent_trips(_split_at_midnight(trips), keys), keys)


def _split_at_midnight(trips: DataFrame) -> DataFrame:
    days = sequence(period_number("start_time", DAY), period_number("end_time", DAY))
    day_start = timestamp_seconds(col("day") * DAY)
    day_end = timestamp_micros((col("day") + 1) * DAY * MICROS - 1)
    return trips.withColumn("day", explode(days)).withColumns(
        {
            "event_date": utc_date(day_start),
            "start_time": greatest("start_time", day_start),
            "end_time": least("end_time", day_end),
        }
    )


def _peak_concurrent_trips(trips: DataFrame, keys: list[str]) -> DataFrame:
    """Return the peak number of concurrent trips per key and the first minute it occurs.

    Starts and ends are pre-aggregated per minute, so the running-sum window is bounded by the time
    range rather than the trip count.
    """
    start_minute = ceil(unix_micros("start_time") / (MINUTE * MICROS))
    end_minute_exclusive = period_number("end_time", MINUTE) + 1
    events = stack(lit(2), start_minute, lit(1), end_minute_exclusive, lit(-1))
    active_trips = col("under_way")
    minute = col("minute")
    peak_minute = min_by(when(active_trips > 0, minute), struct(-active_trips, minute))
    return (
        trips.select(*keys, events.alias("minute", "change"))
        .groupBy(*keys, "minute")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "under_way", F.sum("change").over(Window.partitionBy(*keys).orderBy(minute))
        )
        .groupBy(*keys)
        .agg(
            F.max(active_trips).alias("peak_vehicles"),
            timestamp_seconds(peak_minute * MINUTE).alias("peak_at"),
        )
    )
