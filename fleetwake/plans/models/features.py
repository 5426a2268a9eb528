"""Ping features shared by several models. All features are non-null."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, trim

from fleetwake.config import FALLBACK_CONDITION
from fleetwake.functions.clock import is_weekend, utc_hour


def hour_slot(timestamp: Column | str) -> Column:
    """Encode the UTC hour of day as 0 to 23 on weekdays and 24 to 47 on weekends."""
    return utc_hour(timestamp) + 24 * is_weekend(timestamp).cast("int")


def normalized_weather_condition() -> Column:
    """Trim and lowercase the weather condition, since stored values vary in padding and case."""
    return lower(trim(coalesce("weather_condition", lit(FALLBACK_CONDITION))))
