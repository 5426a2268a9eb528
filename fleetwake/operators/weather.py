"""Parse raw weather responses into a timeline of observations for as-of joins."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, desc, get, inline, lit, struct

from fleetwake.config import FALLBACK_CONDITION, FALLBACK_TEMPERATURE
from fleetwake.functions.json_text import (
    let,
    extract_raw_objects,
    only_text,
    parse_strict,
    with_json_object,
)
from fleetwake.operators.asof import asof_join
from fleetwake.operators.sequences import top_n_per_key
from fleetwake.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, VARIANT, record

TIMELINE_SCHEMA = record(
    fetch_id=BIGINT,
    valid_from=TIMESTAMP,
    weather_condition=STRING,
    temperature=DOUBLE,
    wind_speed=DOUBLE,
)
_MEASUREMENTS_SCHEMA = record(main=record(temp=DOUBLE), wind=record(speed=DOUBLE))


@functools.cache
def _first_condition() -> Column:
    entry = parse_strict(
        get(extract_raw_objects(col("body"), ["weather"]), 0), record(main=VARIANT)
    )
    return let(entry.main, only_text)


def parse_valid_responses(responses: DataFrame) -> DataFrame:
    """Parse the condition, temperature and wind speed from successful responses.

    Responses missing any of the three are dropped. Only the first listed condition is used.
    Also supports streaming DataFrames.
    """
    observation = struct(
        _first_condition().alias("weather_condition"),
        col("measured.main.temp").alias("temperature"),
        col("measured.wind.speed").alias("wind_speed"),
    )
    return (
        with_json_object(
            responses.filter(col("http_status") == 200),
            "measured",
            "body",
            _MEASUREMENTS_SCHEMA,
        )
        .select(
            "fetch_id",
            col("fetched_at").alias("valid_from"),
            inline(array(observation)),
        )
        .dropna()
    )


def build_timeline(responses: DataFrame) -> DataFrame:
    """Build the weather timeline, where each row is valid from ``valid_from`` until the next row.

    Valid responses are deduplicated by timestamp, keeping the highest ``fetch_id``.
    """
    return top_n_per_key(
        parse_valid_responses(responses), ["valid_from"], [desc("fetch_id")]
    )


def weather_or_fallback(
    condition: Column | str, temperature: Column | str
) -> dict[str, Column]:
    """Return ``weather_condition`` and ``temperature`` with nulls replaced by fallback values."""
    return {
        "weather_condition": coalesce(condition, lit(FALLBACK_CONDITION)),
        "temperature": coalesce(temperature, lit(FALLBACK_TEMPERATURE)),
    }


def with_weather(df: DataFrame, time_col: str, timeline: DataFrame) -> DataFrame:
    """Add the latest weather as of ``time_col``, regardless of age, or the fallback if none exists.

    The new columns are ``fetch_id``, ``fetched_at``, ``weather_condition``, ``temperature`` and
    ``wind_speed``.
    """
    observation = col("_observed")
    return (
        asof_join(df, time_col, timeline, "_observed")
        .withColumns(
            {
                "fetch_id": observation.fetch_id,
                "fetched_at": observation.valid_from,
                **weather_or_fallback(
                    observation.weather_condition, observation.temperature
                ),
                "wind_speed": observation.wind_speed,
            }
        )
        .drop("_observed")
    )
