"""Batch queries over the message topic dump in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetwake.operators import enrichment, messages
from fleetwake.plans.pings import countdowns, health, mending
from fleetwake.sources import stores, tables
from fleetwake.workspace import materialize, new_folder


def _load_reported_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    pings = messages.decode_valid_pings(tables.ping_messages(spark, data_dir))
    return materialize(pings.select(*enrichment.LAST_FIX.names))


def valid_pings(
    spark: SparkSession, data_dir: str, time_zone: str = "UTC"
) -> DataFrame:
    """Return the valid messages as typed pings."""
    pings = messages.decode_valid_pings(
        tables.ping_messages(spark, data_dir), time_zone
    )
    return pings.select(
        "seq",
        "vid",
        "rt",
        "rtdir",
        "des",
        "event_time",
        "latitude",
        "longitude",
        "weather_condition",
        "temperature",
        "wind_speed",
        "produced_at",
    )


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table of messages excluded from the history, with rejection reasons."""
    quarantine = stores.quarantine_table(spark, new_folder(spark, "quarantine"))
    quarantine.append(
        messages.filter_rejected(messages.decode(tables.ping_messages(spark, data_dir)))
    )
    return quarantine.read().select("seq", "msg_key", "msg_value", "reason")


def recoverable_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages rejected only for a decimal comma or timestamp seconds, as typed pings."""
    rejects = messages.filter_rejected(
        messages.decode(tables.ping_messages(spark, data_dir))
    )
    pings = mending.recover_quarantined_pings(rejects).filter(
        col("mended") & ~messages.too_long()
    )
    return pings.select("seq", "reason", "vid", "event_time", "latitude", "longitude")


def vehicle_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distance, time and speed since the vehicle's previous ping, plus the downtown flag."""
    return enrichment.enrich(_load_reported_fixes(spark, data_dir)).select(
        "seq",
        "vid",
        "event_time",
        "prev_seq",
        "distance_m",
        "elapsed_s",
        "velocity_kmh",
        "high_delay_risk",
    )


def latest_vehicle_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status of every vehicle, regardless of its age."""
    pings = messages.decode_valid_pings(tables.ping_messages(spark, data_dir))
    return enrichment.to_status_rows(enrichment.enrich_latest(pings))


def live_vehicle_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the status cache, keeping entries that had not expired as of the last message."""
    now = messages.last_arrival(tables.ping_messages(spark, data_dir))
    return latest_vehicle_status(spark, data_dir).filter(enrichment.is_live(now))


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile message fields, their types and when they were seen, to detect schema drift."""
    return health.profile_fields(tables.ping_messages(spark, data_dir))


def ping_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vehicle's duplicate and late pings, which are assigned a speed of zero."""
    return health.profile_ordering(_load_reported_fixes(spark, data_dir))


def publish_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the lag from event time to topic arrival, per hour and route."""
    pings = messages.decode_valid_pings(tables.ping_messages(spark, data_dir))
    return health.lag_percentiles(pings)


def feed_countdown_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of the feed's arrival countdowns, per route and predicted minutes."""
    raw_messages = tables.ping_messages(spark, data_dir)
    decoded = messages.decode(raw_messages, extra=[countdowns.COUNTDOWN_FIELD])
    return countdowns.compute_countdown_errors(messages.filter_valid(decoded))
