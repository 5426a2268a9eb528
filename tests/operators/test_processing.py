"""Tests for processing API responses into store rows. Malformed payloads are synthetic."""

import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, floor

from fleetwake import schemas
from fleetwake.config import DEFAULT_RULES, BoundingBox, PlanarProjection
from fleetwake.operators import enrichment, feed, messages, weather
from tests.support.rows import (
    at,
    create_df,
    message,
    ping,
    records,
    vehicle_response,
    weather_response,
)

# (vehicle ID, minute, latitude, longitude, expected speed, expected risk flag)
JOURNEY = [
    ("1001", 0, "41.8700", "-87.6300", 0.0, False),
    ("1001", 1, "41.8750", "-87.6300", 33.3, True),
    ("1001", 1, "41.8760", "-87.6300", 0.0, True),
    ("1001", 2, "41.8760", "-87.6200", 51.0, True),
    ("1001", 3, "n/a", "-87.6200", None, None),
    ("1001", 4, "41.8900", "-87.6150", 48.33, True),
    ("1001", 3, "41.8800", "-87.6150", 0.0, True),
    ("1001", 5, "41.8901", "-87.6150", 33.63, False),
    ("1001", 125, "41.8901", "-87.6350", 0.85, False),
    ("1002", 1, "41.8800", "-87.6350", 0.0, True),
]


def decode(spark, *payloads):
    return messages.decode(
        create_df(
            spark, map(message, range(len(payloads)), payloads), schemas.MESSAGES_SCHEMA
        )
    )


@pytest.fixture(scope="module")
def journey(spark):
    payloads = [
        ping(vid, minute, lat=lat, lon=lon) for vid, minute, lat, lon, *_ in JOURNEY
    ]
    return messages.filter_valid(decode(spark, *payloads))


@pytest.mark.parametrize("width", [1, 4, 100])
def test_speed_uses_previous_valid_ping_in_arrival_order(journey, width, monkeypatch):
    monkeypatch.setattr(
        enrichment, "balanced_block", lambda *_: floor(col("seq") / width)
    )
    enriched_rows = records(enrichment.enrich(journey), "seq")
    assert [(row["velocity_kmh"], row["high_delay_risk"]) for row in enriched_rows] == [
        (speed, risk) for *_, speed, risk in JOURNEY if speed is not None
    ]


def test_enrich_uses_custom_projection_and_risk_zone(journey):
    rules = replace(
        DEFAULT_RULES,
        plane=PlanarProjection(222_000, 1),
        risk_zone=BoundingBox(41, 41.87, -88, -87),
    )
    first, second = records(enrichment.enrich(journey, rules=rules), "seq")[:2]
    assert first["high_delay_risk"] and not second["high_delay_risk"]
    assert second["velocity_kmh"] == 66.6


def test_late_ping_overwrites_status(journey):
    [status] = records(
        enrichment.to_status_rows(enrichment.enrich_latest(journey.filter("seq <= 6")))
    )
    assert status == {
        "status_key": "bus:1001",
        "route": "9",
        "dest": "Depot",
        "velocity": 0.0,
        "risk": "True",
        "last_updated": "20240105 11:03",
        "seq": 6,
        "written_at": at(),
    }


def test_status_expires_after_exactly_five_minutes(spark):
    status_df = create_df(spark, [{"written_at": at()}], schemas.STATUS_SCHEMA)
    as_of_times = [at(seconds=299.999999), at(seconds=300), None]
    assert status_df.select(*map(enrichment.is_live, as_of_times)).first() == (
        True,
        False,
        False,
    )


def test_history_preserves_coordinate_text_and_defaults_missing_weather(spark):
    payload = '{"vid": 7, "tmstmp": "20240105 13:5", "lat": 41.8700, "lon": "-87.6300"}'
    enriched_df = enrichment.enrich(messages.filter_valid(decode(spark, payload)))
    [row] = records(enrichment.history_rows(enriched_df))
    assert row["geom"] == "SRID=4326;POINT(-87.6300 41.8700)"
    assert (row["vehicle_id"], row["route_id"], row["event_time"]) == (
        "7",
        None,
        at(125),
    )
    assert (row["weather_condition"], row["temperature"]) == ("Unknown", 0.0)


def test_rejected_message_has_first_failure_reason_and_raw_payload(spark):
    cases = [
        *(
            (text, "malformed_json")
            for text in (None, "", "null", "[1]", "{bad", '{"vid": "1"} x')
        ),
        (ping(None, lat="n/a"), "missing_vid"),
        (ping(lon=None, tmstmp="bad"), "bad_coordinate"),
        (ping("v" * 51, tmstmp="20240230 10:00"), "bad_timestamp"),
        (ping(rtdir="é" * 51), "too_long"),
        (ping(weather={"condition": "c" * 101}), "too_long"),
        (ping("", rtdir="🚌" * 50, weather="none", timestamp_produced=[]), None),
    ]
    decoded_df = messages.drop_unused_text(
        decode(spark, *[payload for payload, _ in cases])
    )
    assert records(messages.filter_rejected(decoded_df), "seq") == [
        message(seq, payload) | {"reason": reason}
        for seq, (payload, reason) in enumerate(cases)
        if reason
    ]


@pytest.fixture(scope="module")
def timeline(spark):
    responses = [
        weather_response(2, "Snow", at(10)),
        weather_response(1, "Rain", at(10)),
        weather_response(3, "Mist", at(20), http_status=500),
        weather_response(4, "Haze", at(30), temp=None),
        weather_response(5, "Clear", at(days=400)),
    ]
    return weather.build_timeline(
        create_df(spark, responses * 2, schemas.WEATHER_RESPONSES_SCHEMA)
    )


def test_latest_valid_weather_is_forward_filled_without_expiry(spark, timeline):
    cases = {
        None: "Unknown",
        at(days=-700_000): "Unknown",
        at(10, -0.000001): "Unknown",
        at(10): "Snow",
        at(days=399): "Snow",
        at(days=400): "Clear",
        at(days=2_000_000): "Clear",
    }
    timestamps_df = create_df(
        spark, [{"time": time} for time in cases], "time timestamp"
    )
    actual = records(weather.with_weather(timestamps_df, "time", timeline))
    assert len(actual) == len(cases)
    assert {row["time"]: row["weather_condition"] for row in actual} == cases


@pytest.mark.parametrize("destination", ["Depot", "}{", "{", "{}"])
def test_braces_in_strings_do_not_truncate_messages(spark, timeline, destination):
    pings = [ping("a", des=destination), ping("b")]
    polls_df = create_df(
        spark, [vehicle_response(1, pings)], schemas.VEHICLE_RESPONSES_SCHEMA
    )
    message_rows = records(feed.build_batch_messages(polls_df, timeline), "seq")
    payloads = [json.loads(row["msg_value"]) for row in message_rows]
    assert [
        {field: payload[field] for field in pings[0]} for payload in payloads
    ] == pings


def test_message_preserves_all_feed_fields(spark, timeline):
    extended_ping = ping(
        hdg=90, crowding={"level": [1, 2]}, des='Zé "Depot"', lat="LAT"
    )
    keyless_ping = {"rt": "66"}
    first_poll = vehicle_response(
        1, [ping(rt="22"), "no object", keyless_ping], at(0, 0.25)
    )
    second_poll = vehicle_response(2, [extended_ping, ping(rt=" 9")], at(15))
    second_poll["body"] = second_poll["body"].replace('"LAT"', "41.8700")
    polls_df = create_df(
        spark, [first_poll, second_poll], schemas.VEHICLE_RESPONSES_SCHEMA
    )

    first, second = records(feed.build_batch_messages(polls_df, timeline), "poll_id")
    assert (first["array_index"], first["msg_key"]) == (2, str(int(at().timestamp())))
    assert json.loads(first["msg_value"]) == keyless_ping | {
        "weather": {"condition": "Unknown", "temperature": 0.0},
        "timestamp_produced": "2024-01-05T11:00:00.250000",
    }
    assert second["msg_key"] == "1001"
    assert '"lat":41.8700' in second["msg_value"]
    assert json.loads(second["msg_value"]) == extended_ping | {
        "lat": 41.87,
        "weather": {"condition": "Snow", "temperature": 1.5, "wind_speed": 4.0},
        "timestamp_produced": "2024-01-05T11:15:00.000000",
    }


def test_non_string_weather_condition_decodes_to_null(spark):
    strings = [
        "Snow",
        "",
        "5",
        "-1.50",
        "true",
        '{"a":1}',
        "[1]",
        '"quoted"',
        "Infinity",
        "null",
    ]
    non_strings = ["5", "-1.50", "1e999", "true", "false", '{"a":1}', "[1]", "null"]
    template = json.dumps(ping(weather={"condition": "?"}))
    payloads = [
        template.replace('"?"', value)
        for value in [*map(json.dumps, strings), *non_strings]
    ]
    actual = records(decode(spark, *payloads), "seq")
    assert [row["weather_condition"] for row in actual] == strings + [None] * len(
        non_strings
    )
    assert {row["fault"] for row in actual} == {None}
