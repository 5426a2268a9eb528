"""Queries over the raw feed responses in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor

from fleetwake.functions.clock import seconds_between
from fleetwake.operators import feed, weather
from fleetwake.operators.asof import with_valid_to
from fleetwake.plans.feed import health
from fleetwake.plans.feed.rebuild import rebuild_from_responses
from fleetwake.sources import tables
from fleetwake.workspace import new_folder


def _load_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.deduplicate_polls(tables.vehicle_responses(spark, data_dir))


def vehicle_feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each poll into one raw row per reported vehicle, across all routes."""
    pings = feed.flatten(_load_polls(spark, data_dir))
    return pings.select("poll_id", "array_index", "polled_at", *feed.PING_FIELDS)


def poll_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's outcome and record count, for monitoring the publisher."""
    return health.classify_polls(_load_polls(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poller's outages (3+ consecutive polls with no vehicles) and recovery times."""
    return health.find_outages(_load_polls(spark, data_dir))


def weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid weather observation with its validity interval."""
    return with_valid_to(
        weather.build_timeline(tables.weather_responses(spark, data_dir))
    ).select(
        "fetch_id",
        "valid_from",
        "valid_to",
        "weather_condition",
        "temperature",
        "wind_speed",
    )


def weather_asof_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each raw ping with the weather as of its poll time and that observation's age."""
    timeline = weather.build_timeline(tables.weather_responses(spark, data_dir))
    polls = weather.with_weather(_load_polls(spark, data_dir), "polled_at", timeline)
    return feed.flatten(polls).select(
        "poll_id",
        "array_index",
        "vid",
        "fetch_id",
        "weather_condition",
        "temperature",
        "wind_speed",
        floor(seconds_between("fetched_at", "polled_at")).alias("weather_age_s"),
    )


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw responses and return five-minute metrics per route."""
    return rebuild_from_responses(
        tables.vehicle_responses(spark, data_dir),
        tables.weather_responses(spark, data_dir),
        new_folder(spark, "rebuild"),
    )
