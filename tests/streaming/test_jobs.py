"""Test streaming jobs batch by batch, across restarts, with arrival orders a replay never has."""

import json
import random

import pytest

from fleetwake import schemas
from fleetwake.functions.clock import instant
from fleetwake.sources import stores
from fleetwake.sources.database import HistoryDatabase
from fleetwake.sources.load_folder import LoadFolder
from fleetwake.sources.stores import ProcessorStores
from fleetwake.streaming import queries, sessions, stalls, weather_join
from fleetwake.streaming.job import StreamJob
from fleetwake.streaming.processor import processor
from fleetwake.streaming.publisher import publisher
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.rows import (
    at,
    column,
    list_data_files,
    land_batch,
    message,
    ping,
    place,
    records,
    vehicle_response,
    weather_response,
    write_tables,
)


@pytest.fixture
def topic(spark, tmp_path):
    return stores.message_folder(spark, str(tmp_path / "topic"))


@pytest.fixture
def polls(spark, tmp_path):
    return LoadFolder(spark, str(tmp_path / "polls"), schemas.VEHICLE_RESPONSES_SCHEMA)


@pytest.fixture
def fetches(spark, tmp_path):
    return LoadFolder(
        spark, str(tmp_path / "fetches"), schemas.WEATHER_RESPONSES_SCHEMA
    )


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


def test_running_publisher_refreshes_weather_and_drops_late_duplicates(
    polls, fetches, topic, checkpoint
):
    first_poll = vehicle_response(5, [ping("a"), ping("b")], at(1))
    land_batch(fetches, weather_response(1, "Rain", at(0)))
    land_batch(polls, first_poll)
    query = publisher(
        polls.stream(), fetches.path, topic, checkpoint, ["9", "X1"]
    ).start()
    try:
        query.processAllAvailable()
        land_batch(polls, first_poll)
        query.processAllAvailable()
        land_batch(fetches, weather_response(2, "Snow", at(2)))
        land_batch(
            polls,
            vehicle_response(3, [ping("c", rt="X1"), ping("d", rt="66")], at(3)),
            first_poll,
        )
        query.processAllAvailable()
    finally:
        query.stop()
    published = [
        (row["msg_key"], json.loads(row["msg_value"])["weather"]["condition"])
        for row in records(topic.read(), "seq")
    ]
    assert published == [("a", "Rain"), ("b", "Rain"), ("c", "Snow")]
    assert topic.read().select("seq").distinct().count() == 3


def test_processor_writes_to_database_and_is_noop_without_input(
    spark, tmp_path, topic, checkpoint
):
    parquet_stores = ProcessorStores.under(spark, str(tmp_path / "stores"))
    database = HistoryDatabase.embedded(spark).create_if_absent()
    job = processor(
        topic.stream(),
        ProcessorStores(database, parquet_stores.status, parquet_stores.quarantine),
        checkpoint,
    )
    land_batch(topic, message(1, ping(rtdir="d" * 51)))
    job.catch_up()
    land_batch(topic, message(2, ping(minute=1, lat="41.8750")))
    job.catch_up()
    files_before = list_data_files(tmp_path)
    job.catch_up()
    assert list_data_files(tmp_path) == files_before
    assert database.read().select("id", "speed").collect() == [(2, 33.3)]
    assert parquet_stores.status.read().select("seq", "velocity").collect() == [
        (2, 33.3)
    ]
    assert parquet_stores.quarantine.read().select("seq", "reason").collect() == [
        (1, "too_long")
    ]


def test_job_does_not_modify_caller_spark_conf(spark, topic, checkpoint):
    land_batch(topic, message(1, ping()))
    batches, original_conf = [], spark.conf.getAll
    StreamJob(topic.stream(), batches.append, checkpoint).catch_up()
    assert [batch.may_be_replay for batch in batches] == [True]
    assert spark.conf.getAll == original_conf


def test_late_arriving_weather_reassigns_matching_pings(
    spark, tmp_path, polls, fetches, checkpoint
):
    service = weather_join.service_table(spark, str(tmp_path / "service"))
    job = weather_join.build_weather_join_job(
        polls.stream(), fetches.stream(), service, checkpoint
    )

    def run_and_get_ping_counts():
        job.catch_up()
        return dict(service.read().select("weather_condition", "pings").collect())

    responses = [vehicle_response(n, [ping()] * n, at(10 * n)) for n in (1, 2, 4)]
    land_batch(polls, *responses)
    land_batch(fetches, weather_response(5, "Rain", at(20)))
    assert run_and_get_ping_counts() == {"Unknown": 1, "Rain": 6}
    land_batch(polls, responses[2])
    land_batch(fetches, weather_response(7, "Snow", at(30)))
    assert run_and_get_ping_counts() == {"Unknown": 1, "Rain": 2, "Snow": 4}
    land_batch(
        fetches,
        weather_response(6, "Mist", at(20)),
        weather_response(1, "Clear", at(days=-3)),
    )
    assert run_and_get_ping_counts() == {"Clear": 1, "Mist": 2, "Snow": 4}


def test_late_message_merges_two_sessions(spark, tmp_path, topic, checkpoint):
    table = sessions.session_table(spark, str(tmp_path / "sessions"))
    job = sessions.session_tracker(topic.stream(), table, checkpoint)
    for minutes in ([10, 18, 23], [14, 6]):
        land_batch(topic, *[message(minute, ping(), at(minute)) for minute in minutes])
        job.catch_up()
    actual = records(
        sessions.sessions_as_of(table, instant(at(23))).drop("vid"), "started_at"
    )
    assert [tuple(row.values()) for row in actual] == [
        (at(6), at(23), 4, True),
        (at(23), at(28), 1, False),
    ]


def test_stall_spanning_batches_alerts_once(spark, tmp_path, topic, checkpoint):
    def make_message(minute, north_m):
        position = place(north_m, 0)
        return message(
            minute,
            ping(lat=position["latitude"], lon=position["longitude"]),
            at(minute),
        )

    alerts = stalls.alert_table(spark, str(tmp_path / "alerts"))
    job = stalls.stall_watcher(topic.stream(), alerts, checkpoint)
    # The position jitters around one anchor, then moves just far enough to start a second stall.
    for batch in (
        {0: 0, 4: 29},
        {8: -29, 10: 29},
        {14: 0, 16: 31, 20: 31, 24: 60, 26: 31, 30: 31},
    ):
        land_batch(topic, *map(make_message, batch, batch.values()))
        job.catch_up()
    assert sorted(alerts.read().select("anchor_seq", "seq").collect()) == [
        (0, 10),
        (16, 26),
    ]
    assert column(alerts.read(), "stalled_since") == [at(0), at(16)]


def test_stall_alerts_match_reference_sql_with_out_of_order_messages(spark, tmp_path):
    rng = random.Random(15)
    rows, north_m = [], dict.fromkeys("ab", 0)
    for seq in range(4000):
        vid = rng.choice("aaab")
        north_m[vid] += rng.choice([-20, 20, 35, 90]) if rng.random() < 0.02 else 0
        received_at = at(seconds=10 * seq + rng.choice([0, 0, 0, -120, 120]))
        rows.append(
            message(seq, ping(vid, lat=place(north_m[vid], 0)["latitude"]), received_at)
        )
    data_dir = write_tables(tmp_path, ping_messages=rows)
    expected = run_reference_sql("stream_stall_alerts", data_dir)
    assert expected.num_rows > 20
    assert_same_rows(queries.stream_stall_alerts(spark, data_dir), expected)
