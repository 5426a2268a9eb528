"""Route reports over the bus history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetwake.operators.fixes import deduplicate_fixes, filter_moving_rows
from fleetwake.plans.routes import service, speeds, weather_effects
from fleetwake.sources import tables

# Default time range (UTC) for gap-filled chart series.
CHART_START = "2024-01-04 00:00:00"
CHART_END = "2024-01-10 18:00:00"


def _load_moving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_moving_rows(tables.bus_history(spark, data_dir))


def route_speed_filled(
    spark: SparkSession, data_dir: str, start: str = CHART_START, end: str = CHART_END
) -> DataFrame:
    """Build a forward-filled five-minute speed series per route, with a trailing one-hour mean."""
    return speeds.build_forward_filled_series(
        tables.bus_history(spark, data_dir), start, end
    )


def route_slowdown_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect five-minute periods in which a route ran much slower than in the preceding hour."""
    return speeds.detect_slowdowns(_load_moving_rows(spark, data_dir))


def route_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving speed percentiles per route and hour of day, for weekdays and weekends."""
    return speeds.hourly_speed_profile(_load_moving_rows(spark, data_dir))


def route_delay_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay per kilometre for each route and hour."""
    return speeds.hourly_delay(_load_moving_rows(spark, data_dir))


def route_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five slowest grid cells for each route and direction."""
    return speeds.find_bottlenecks(_load_moving_rows(spark, data_dir))


def route_service_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily service report by route and direction, with subtotals."""
    return service.service_rollup(tables.bus_history(spark, data_dir))


def route_daily_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trips, service hours, distance and peak vehicle requirement per route and day."""
    return service.daily_service(deduplicate_fixes(tables.bus_history(spark, data_dir)))


def trip_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip duration percentiles and the buffer index by route, direction and weather."""
    return service.trip_reliability(
        deduplicate_fixes(tables.bus_history(spark, data_dir))
    )


def weather_speed_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each weather condition slows buses, inside and outside downtown."""
    return weather_effects.speed_impact(_load_moving_rows(spark, data_dir))


def route_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one linear model per route to separate the effects of downtown, rain and snow."""
    return weather_effects.fit_route_regressions(_load_moving_rows(spark, data_dir))
