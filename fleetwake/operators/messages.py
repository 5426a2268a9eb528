"""Decoding and validation of ping messages. The transformations also support streaming."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline_outer,
    isnull,
    length,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from fleetwake import schemas
from fleetwake.config import MAX_CONDITION_LENGTH, MAX_ID_LENGTH
from fleetwake.functions.json_text import string_at_path, with_json_object
from fleetwake.functions.parsing import parse_decimal, parse_feed_time, parse_iso_time
from fleetwake.operators.feed import PING_FIELDS, RAW_PING
from fleetwake.schemas import DOUBLE, STRING, extend_schema, record

# Validation failure reasons, in the order they are checked.
REJECT_REASONS = ("malformed_json", "missing_vid", "bad_coordinate", "bad_timestamp")

_MESSAGE_VALUE_SCHEMA = extend_schema(
    RAW_PING,
    weather=record(condition=STRING, temperature=DOUBLE, wind_speed=DOUBLE),
    timestamp_produced=STRING,
)


def decode(
    messages: DataFrame, time_zone: str = "UTC", extra: Sequence[str] = ()
) -> DataFrame:
    """Parse ``msg_value`` into columns and add ``fault``, the reject reason (null if valid).

    Feed fields are kept as raw strings alongside the typed ``event_time``, ``latitude`` and
    ``longitude``. The weather fields and ``produced_at`` are optional: unparseable values become
    null without invalidating the message. ``time_zone`` is the time zone of the feed's
    timestamps. ``extra`` names additional fields to extract as strings.
    """
    schema = extend_schema(_MESSAGE_VALUE_SCHEMA, **dict.fromkeys(extra, STRING))
    # The generator blocks predicate pushdown, which would re-parse the JSON for each filter.
    return (
        with_json_object(
            messages, "_value", "msg_value", schema, verbatim=(*PING_FIELDS, *extra)
        )
        .withColumn("_typed", _typed_fields(time_zone))
        .select(*messages.columns, inline_outer("_typed"))
        .select("*", *_derived_fields(), *(f"_value.{name}" for name in extra))
        .drop("_value")
    )


@functools.cache
def _typed_fields(time_zone: str) -> Column:
    value = col("_value")
    typed = _parse_fields(value.tmstmp, value.lat, value.lon, time_zone)
    return array(struct(value, *(column.alias(name) for name, column in typed.items())))


def _parse_fields(
    tmstmp: Column, lat: Column, lon: Column, time_zone: str
) -> dict[str, Column]:
    return {
        "event_time": parse_feed_time(tmstmp, time_zone),
        "latitude": parse_decimal(lat),
        "longitude": parse_decimal(lon),
    }


def _reject_reason(is_malformed: Column, vid: Column) -> Column:
    is_missing_position = isnull("latitude") | isnull("longitude")
    checks = is_malformed, vid.isNull(), is_missing_position, isnull("event_time")
    return coalesce(*map(when, checks, REJECT_REASONS))


@functools.cache
def _derived_fields() -> tuple[Column, ...]:
    value = col("_value")
    condition = string_at_path(
        col("msg_value"), ["weather", "condition"], value.weather.condition
    )
    return (
        *[value[name].alias(name) for name in (*PING_FIELDS, "timestamp_produced")],
        condition.alias("weather_condition"),
        *[value.weather[name].alias(name) for name in ("temperature", "wind_speed")],
        parse_iso_time(value.timestamp_produced).alias("produced_at"),
        _reject_reason(value.isNull(), value.vid).alias("fault"),
    )


def revalidate(decoded: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Re-parse and revalidate decoded messages after ``tmstmp``, ``lat`` or ``lon`` changed."""
    typed = decoded.withColumns(
        _parse_fields(col("tmstmp"), col("lat"), col("lon"), time_zone)
    )
    return typed.withColumn(
        "fault", _reject_reason(col("fault") == REJECT_REASONS[0], col("vid"))
    )


def drop_unused_text(decoded: DataFrame) -> DataFrame:
    """Prune payloads and columns that no store needs, to shrink intermediate results."""
    is_rejected = col("fault").isNotNull() | too_long()
    return decoded.withColumn("msg_value", when(is_rejected, col("msg_value"))).drop(
        "timestamp_produced", "produced_at", "wind_speed"
    )


def filter_valid(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that passed validation, referred to as pings."""
    return decoded.filter(col("fault").isNull()).drop("fault", "msg_key", "msg_value")


def decode_valid_pings(messages: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Decode messages and keep the valid ones."""
    return filter_valid(decode(messages, time_zone))


def too_long() -> Column:
    """Return whether a decoded message exceeds the history table's column length limits."""
    max_id_length = greatest(length("vid"), length("rt"), length("rtdir"))
    exceeds_limit = (max_id_length > MAX_ID_LENGTH) | (
        length("weather_condition") > MAX_CONDITION_LENGTH
    )
    return exceeds_limit.eqNullSafe(True)


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the raw messages rejected from the history, with the first failure ``reason``."""
    reason = coalesce("fault", when(too_long(), "too_long"))
    return decoded.select(
        *schemas.MESSAGES_SCHEMA.names, reason.alias("reason")
    ).dropna(subset="reason")


def last_arrival(messages: DataFrame) -> Column:
    """Return the batch's latest ``received_at`` as a literal, used as the current time in replays."""
    latest_micros = messages.agg(unix_micros(F.max("received_at"))).first()[0]
    return timestamp_micros(lit(latest_micros).cast("long"))
