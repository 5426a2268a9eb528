"""UTC time arithmetic, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from fleetwake.config import DAY, HOUR, MINUTE

MICROS = 1_000_000


def as_utc(timestamp: datetime | str) -> datetime:
    """Convert a datetime or ISO string to a UTC datetime, treating naive values as UTC."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def instant(timestamp: datetime | str | Column) -> Column:
    """Convert a datetime or ISO string to a timestamp literal; return columns unchanged."""
    return timestamp if isinstance(timestamp, Column) else lit(as_utc(timestamp))


def period_number(time: Column | str, period_s: int) -> Column:
    """Return the number of whole periods between the epoch and ``time``."""
    return floor(unix_seconds(time) / period_s)


def period_start(time: Column | str, period_s: int) -> Column:
    """Floor ``time`` to the start of its epoch-aligned period."""
    return timestamp_seconds(period_number(time, period_s) * period_s)


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of ``time``."""
    return date_from_unix_date(period_number(time, DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return pmod(period_number(time, HOUR), 24).cast("int")


def is_weekend(time: Column | str) -> Column:
    """Check whether ``time`` falls on a Saturday or Sunday in UTC."""
    return weekday(utc_date(time)) >= 5


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS


def iso_text(time: Column | str) -> Column:
    """Format ``time`` as a UTC ISO 8601 string with microseconds and no time zone suffix."""
    micros = pmod(unix_micros(time), DAY * MICROS)
    return format_string(
        "%sT%02d:%02d:%02d.%06d",
        utc_date(time).cast("string"),
        floor(micros / (HOUR * MICROS)),
        floor(micros / (MINUTE * MICROS)) % 60,
        floor(micros / MICROS) % 60,
        micros % MICROS,
    )


def whole_minutes(start_micros: Column, end_micros: Column) -> Column:
    """Return the minute boundaries in an inclusive range, in epoch microseconds; null if none."""
    step = MINUTE * MICROS
    first_minute = start_micros + pmod(-start_micros, step)
    return when(
        first_minute <= end_micros,
        sequence(first_minute, end_micros, lit(step).cast("long")),
    )
