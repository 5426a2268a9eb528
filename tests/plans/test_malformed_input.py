"""Tests for payloads that only resemble a single JSON object. All corruption is synthetic."""

import json

import pytest

from fleetwake import schemas
from fleetwake.operators import feed, messages, weather
from fleetwake.plans.feed.health import classify_polls
from fleetwake.plans.pings.health import profile_fields
from tests.support.rows import (
    at,
    column,
    create_df,
    message,
    ping,
    collect_sorted_tuples,
    vehicle_response,
    weather_response,
)

MALFORMED_SUFFIXES = [
    "",
    '],"x":[1',
    '],"closed":true}',
    ",{}",
    ",{}]}",
    "]}",
    '],"values":[{}',
]


def topic(spark, payloads):
    return create_df(
        spark,
        [message(seq, payload) for seq, payload in enumerate(payloads)],
        schemas.MESSAGES_SCHEMA,
    )


def make_malformed_responses(response_factory):
    rows = map(response_factory, range(len(MALFORMED_SUFFIXES)))
    return [
        row | {"body": row["body"] + suffix}
        for row, suffix in zip(rows, MALFORMED_SUFFIXES)
    ]


def test_rejects_message_with_trailing_content(spark):
    messages_df = topic(
        spark, [json.dumps(ping()) + suffix for suffix in MALFORMED_SUFFIXES]
    )
    assert (
        column(messages.decode(messages_df), "fault", "seq")
        == [None] + ["malformed_json"] * 6
    )
    assert set(column(profile_fields(messages_df), "messages")) == {1}


def test_rejects_vehicle_response_with_trailing_content(spark):
    polls_df = create_df(
        spark,
        make_malformed_responses(lambda n: vehicle_response(n, [ping()])),
        schemas.VEHICLE_RESPONSES_SCHEMA,
    )
    assert (
        column(classify_polls(polls_df), "outcome", "poll_id")
        == ["ok"] + ["malformed"] * 6
    )
    assert column(feed.flatten(polls_df), "poll_id") == [0]


def test_rejects_weather_response_with_trailing_content(spark):
    rows = make_malformed_responses(lambda n: weather_response(n, "Rain", at(n)))
    timeline_df = weather.build_timeline(
        create_df(spark, rows, schemas.WEATHER_RESPONSES_SCHEMA)
    )
    assert column(timeline_df, "fetch_id") == [0]


def test_preserves_numeric_literal_when_nested_field_has_same_name(spark):
    payload = json.dumps(ping(lat="LAT", stop={"lat": "41.875"})).replace(
        '"LAT"', "41.8750"
    )
    assert column(messages.decode(topic(spark, [payload])), "lat") == ["41.8750"]


def test_dotted_and_nested_keys_count_as_one_field(spark):
    profile_df = profile_fields(
        topic(spark, ['{"weather.condition": "a", "weather": {"condition": "b"}}'])
    )
    assert collect_sorted_tuples(profile_df, "field_path", "messages") == [
        ("weather", 1),
        ("weather.condition", 1),
    ]


@pytest.mark.parametrize("stamp", ["2024-01-05T11:00", "2024-01-05T12:30+01:30"])
def test_parses_produced_timestamp_without_seconds(spark, stamp):
    messages_df = topic(spark, [json.dumps(ping(timestamp_produced=stamp))])
    assert column(messages.decode(messages_df), "produced_at") == [at()]
