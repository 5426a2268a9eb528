"""Route speed metrics: time series, hourly profiles and bottlenecks."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    try_divide,
    unix_micros,
    when,
)

from fleetwake.config import HOUR, PANEL_PERIOD_S
from fleetwake.functions.clock import (
    instant,
    is_weekend,
    period_number,
    period_start,
    utc_hour,
)
from fleetwake.functions.geo import WORLD_BOUNDS, is_in_box, grid_cell
from fleetwake.operators.fixes import LINE
from fleetwake.operators.percentiles import exact_percentiles
from fleetwake.operators.sequences import top_n_per_key

# Delays below this threshold, in seconds per kilometre, are treated as rounding noise.
_NEGLIGIBLE_DELAY = 0.001


def _aggregate_route_periods(pings: DataFrame, period_s: int) -> DataFrame:
    """Aggregate to one row per route and period, so the time range bounds per-route windows."""
    return pings.groupBy(
        "route_id", period_number("event_time", period_s).alias("period")
    ).agg(count("*").alias("pings"), F.sum("speed").alias("speed_sum"))


def build_forward_filled_series(
    history: DataFrame,
    start: datetime | str,
    end: datetime | str,
    period_s: int = PANEL_PERIOD_S,
) -> DataFrame:
    """Build a gap-free speed series per route from ``start`` (inclusive) to ``end`` (exclusive).

    ``filled_speed`` forward-fills empty periods with the last known mean. ``hour_speed`` is the
    mean over the pings in the trailing hour, including the current period.
    """
    time = col("event_time")
    pings = history.filter(
        (time >= instant(start)) & (time < instant(end)) & isnotnull("speed")
    )
    first_period = period_number(instant(start), period_s)
    last_period = period_number(
        timestamp_micros(unix_micros(instant(end)) - 1), period_s
    )

    route_window = Window.partitionBy("route_id").orderBy("period")
    period = col("period")
    fill_start = when(lag(period).over(route_window).isNull(), first_period).otherwise(
        period
    )
    fill_end = coalesce(lead(period).over(route_window) - 1, last_period)
    is_observed = col("covered") == period
    filled_periods = (
        _aggregate_route_periods(pings, period_s)
        .withColumn("covered", sequence(fill_start, fill_end))
        .withColumn("covered", explode("covered"))
        .select(
            "route_id",
            col("covered").alias("period"),
            when(is_observed, col("pings")).otherwise(0).alias("pings"),
            when(is_observed, col("speed_sum")).alias("speed_sum"),
            when(col("covered") >= period, col("speed_sum") / col("pings")).alias(
                "filled"
            ),
        )
    )
    hour_window = route_window.rowsBetween(
        1 - max(HOUR // period_s, 1), Window.currentRow
    )
    return filled_periods.select(
        "route_id",
        timestamp_seconds(period * period_s).alias("time"),
        "pings",
        col("filled").alias("filled_speed"),
        try_divide(
            F.sum("speed_sum").over(hour_window), F.sum("pings").over(hour_window)
        ).alias("hour_speed"),
    )


def detect_slowdowns(
    moving_pings: DataFrame,
    max_ratio: float = 0.6,
    min_pings: int = 3,
    min_baseline_pings: int = 10,
    period_s: int = PANEL_PERIOD_S,
) -> DataFrame:
    """Find periods where a route's speed fell below ``max_ratio`` of its preceding-hour mean."""
    baseline_window = (
        Window.partitionBy("route_id")
        .orderBy("period")
        .rangeBetween(-(HOUR // period_s), -1)
    )
    baseline_pings = F.sum("pings").over(baseline_window)
    periods = _aggregate_route_periods(
        moving_pings.filter(isnotnull("route_id")), period_s
    ).select(
        "route_id",
        timestamp_seconds(col("period") * period_s).alias("time"),
        "pings",
        (col("speed_sum") / col("pings")).alias("avg_speed"),
        baseline_pings.alias("baseline_pings"),
        (F.sum("speed_sum").over(baseline_window) / baseline_pings).alias(
            "baseline_speed"
        ),
    )
    return periods.filter(
        (col("pings") >= min_pings)
        & (col("baseline_pings") >= min_baseline_pings)
        & (col("avg_speed") < max_ratio * col("baseline_speed"))
    )


def hourly_speed_profile(moving_pings: DataFrame) -> DataFrame:
    """Compute p15, p50 and p85 speeds per route and hour, separately for weekdays and weekends."""
    time_columns = {
        "is_weekend": is_weekend("event_time"),
        "hour_of_day": utc_hour("event_time"),
    }
    return exact_percentiles(
        moving_pings.withColumns(time_columns),
        ["route_id", *time_columns],
        "speed",
        {"p15_speed": 15, "p50_speed": 50, "p85_speed": 85},
        interpolate=True,
        count_as="pings",
    )


def hourly_delay(moving_pings: DataFrame, free_flow_percentile: int = 85) -> DataFrame:
    """Compute hourly delay in seconds per kilometre, relative to each route's free-flow speed."""
    pings = moving_pings.filter(col("route_id").isNotNull())
    free_flow = exact_percentiles(
        pings,
        ["route_id"],
        "speed",
        {"free_flow_speed": free_flow_percentile},
        interpolate=True,
    )
    hourly_speeds = pings.groupBy(
        "route_id", period_start("event_time", HOUR).alias("hour_start")
    ).agg(count("*").alias("pings"), avg("speed").alias("avg_speed"))
    delay = HOUR / col("avg_speed") - HOUR / col("free_flow_speed")
    return hourly_speeds.join(
        free_flow.select("route_id", "free_flow_speed"), "route_id"
    ).withColumn(
        "delay_s_per_km", when(delay < _NEGLIGIBLE_DELAY, 0.0).otherwise(delay)
    )


def find_bottlenecks(
    moving_pings: DataFrame, top_n: int = 5, min_pings: int = 5
) -> DataFrame:
    """Rank the ``top_n`` grid cells with the lowest median speed for each route and direction."""
    cell_columns = grid_cell()
    valid_pings = (
        moving_pings.dropna(subset=LINE)
        .filter(is_in_box(WORLD_BOUNDS))
        .withColumns(cell_columns)
    )
    medians = exact_percentiles(
        valid_pings,
        [*LINE, *cell_columns],
        "speed",
        {"median_speed": 50},
        count_as="pings",
    )
    slowest_cells = top_n_per_key(
        medians.filter(col("pings") >= min_pings),
        LINE,
        ["median_speed", desc("pings"), *cell_columns],
        top_n,
        rank="slow_rank",
    )
    return slowest_cells.select(
        *LINE, "slow_rank", *cell_columns, "pings", "median_speed"
    )
