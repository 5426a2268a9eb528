"""Strict parsers for feed numbers and timestamps. Invalid input returns null and never raises.

Each parser validates the format first, because Spark's casts also accept strings such as ``1d``,
``nan`` or a bare year.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    substring,
    substring_index,
    try_make_timestamp_ltz,
    when,
)

DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_FEED_TIME_PATTERN = r"\A(?!0000)\d{8} \d\d?:\d\d?\z"
_ISO_MINUTE_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_ISO_TIME_PATTERN = rf"{_ISO_MINUTE_PATTERN}:\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)\z"


def is_finite(number: Column | str) -> Column:
    """Check that a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, allowing a sign, an exponent and surrounding whitespace."""
    number = text.try_cast("double")
    return when(
        text.rlike(rf"\A\s*+{DECIMAL_PATTERN}\s*+\z") & is_finite(number), number
    )


def parse_feed_time(text: Column, time_zone: str) -> Column:
    """Parse a valid 24-hour ``yyyyMMdd H:m`` timestamp as local time in ``time_zone``."""
    time_of_day = substring(text, 10, 5)
    fields = (
        substring(text, 1, 4),
        substring(text, 5, 2),
        substring(text, 7, 2),
        substring_index(time_of_day, ":", 1),
        substring_index(time_of_day, ":", -1),
    )
    components = [field.try_cast("int") for field in fields]
    return when(
        text.rlike(_FEED_TIME_PATTERN),
        try_make_timestamp_ltz(*components, lit(0), lit(time_zone)),
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with optional seconds, fraction and offset (default: UTC)."""
    with_seconds = regexp_replace(text, _ISO_MINUTE_PATTERN, "$0:00")
    with_offset = (
        when(text.rlike(rf"{_ISO_TIME_PATTERN}\z"), concat(text, lit("Z")))
        .when(text.rlike(_ISO_TIME_PATTERN + _OFFSET_PATTERN), text)
        .when(text.rlike(rf"{_ISO_MINUTE_PATTERN}\z"), concat(with_seconds, lit("Z")))
        .when(text.rlike(_ISO_MINUTE_PATTERN + _OFFSET_PATTERN), with_seconds)
    )
    return with_offset.try_cast("timestamp_ltz")
