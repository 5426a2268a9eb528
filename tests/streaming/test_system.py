"""Publisher and processor integration tests: topics, backlogs, heartbeats and quarantine replay."""

import logging
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from fleetwake import schemas
from fleetwake.plans.pings.mending import replay_quarantine
from fleetwake.sources import stores, tables
from fleetwake.sources.kafka import KafkaTopic, RecordFolder
from fleetwake.sources.load_folder import LoadFolder
from fleetwake.sources.stores import ProcessorStores
from fleetwake.streaming.processor import last_fix_table, processor
from fleetwake.streaming.publisher import publisher
from fleetwake.streaming.replay import Replay
from fleetwake.streaming.system import build_live_system
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.fake_broker import make_fake_data_source
from tests.support.rows import (
    at,
    column,
    list_data_files,
    land_batch,
    message,
    ping,
    collect_sorted_tuples,
    vehicle_response,
    weather_response,
)


@pytest.fixture
def polls(spark, tmp_path):
    return LoadFolder(spark, str(tmp_path / "polls"), schemas.VEHICLE_RESPONSES_SCHEMA)


@pytest.fixture
def weather_path(spark, tmp_path):
    weather_source = LoadFolder(
        spark, str(tmp_path / "fetches"), schemas.WEATHER_RESPONSES_SCHEMA
    )
    land_batch(weather_source, weather_response(1, "Rain", at(0)))
    return weather_source.path


@pytest.fixture
def into(spark, tmp_path):
    return ProcessorStores.under(spark, str(tmp_path / "stores"))


def make_moving_ping(minute, **fields):
    """Build a ping for a bus travelling north at 33.3 km/h."""
    return ping(minute=minute, **{"lat": f"{41.87 + minute * 0.005:.4f}", **fields})


def make_poll_response(minute):
    return vehicle_response(
        minute, [make_moving_ping(minute), ping("parked", minute)], at(minute)
    )


def test_messages_round_trip_through_kafka_connector(
    spark, tmp_path, polls, weather_path, into
):
    spark.dataSource.register(connector := make_fake_data_source())
    topic = KafkaTopic(spark, str(tmp_path), connector=connector.name())
    system = build_live_system(
        polls.stream(), weather_path, topic, into, str(tmp_path / "state")
    )
    land_batch(
        polls, make_poll_response(2), make_poll_response(0), make_poll_response(1)
    )
    system.publisher.catch_up()
    running_system = system.start()
    running_system.processAllAvailable()
    running_system.stop()
    history_df = into.history.read().filter(
        "vehicle_id = '1001' AND weather_condition = 'Rain'"
    )
    assert column(history_df, "speed", "id") == [0, 33.3, 33.3]
    assert into.history.read().count() == 6


@pytest.mark.parametrize("partitions", [1, 5])
def test_processor_failure_stops_publisher_and_system_recovers(
    spark, tmp_path, polls, weather_path, into, partitions
):
    topic = RecordFolder(spark, str(tmp_path / "topic"), partitions)
    system = build_live_system(
        polls.stream(), weather_path, topic, into, str(tmp_path / "state")
    )

    def process_and_crash(batch):
        system.processor.step(batch)
        raise RuntimeError("crash made up for the test")

    land_batch(polls, make_poll_response(0), make_poll_response(1))
    running_system = replace(
        system, processor=replace(system.processor, step=process_and_crash)
    ).start()
    with pytest.raises(StreamingQueryException, match="made up"):
        running_system.awaitTermination()
    assert not running_system.publishing.isActive
    land_batch(polls, make_poll_response(1), make_poll_response(2))
    system.catch_up()
    assert column(into.history.read(), "speed", "vehicle_id", "id") == [
        0,
        33.3,
        33.3,
        0,
        0,
        0,
    ]
    assert column(into.status.read(), "velocity", "status_key") == [33.3, 0]


def test_backlog_is_split_into_multiple_micro_batches(
    spark, tmp_path, sample_dir, into
):
    replay = Replay(tables.ping_messages(spark, sample_dir), "seq", loads=10)
    while replay.land_next():
        pass
    processor(
        replay.stream(batch_bytes=200_000), into, str(tmp_path / "state")
    ).catch_up()
    assert 2 < len(into.status.tags()) < 10
    assert_same_rows(
        into.history.read(), run_reference_sql("processed_history", sample_dir)
    )


def test_published_file_modification_times_follow_message_order(
    spark, tmp_path, sample_dir
):
    replay = Replay(tables.vehicle_responses(spark, sample_dir), "poll_id", loads=1)
    replay.land_next()
    topic = stores.message_folder(spark, str(tmp_path / "topic"))
    weather_path = tables.get_table_path(sample_dir, "weather_responses")
    publisher(replay.stream(), weather_path, topic, str(tmp_path / "state")).catch_up()
    mtimes_df = topic.read().selectExpr(
        "seq", "_metadata.file_modification_time AS stamp"
    )
    assert len(set(column(mtimes_df, "stamp"))) > 1
    assert column(mtimes_df, "seq", "stamp", "seq") == list(
        range(1, mtimes_df.count() + 1)
    )


def test_batch_of_failed_polls_writes_heartbeats_and_logs_warning(
    spark, tmp_path, polls, weather_path, caplog
):
    land_batch(polls, vehicle_response(1, [], http_status=503), vehicle_response(2, []))
    topic = stores.message_folder(spark, str(tmp_path / "topic"))
    path = str(tmp_path / "beats")
    job = publisher(
        polls.stream(), weather_path, topic, str(tmp_path / "state"), ["9"], path
    )
    with caplog.at_level(logging.WARNING, "fleetwake"):
        job.catch_up()
    assert "Published 0 messages" in caplog.text
    assert collect_sorted_tuples(
        stores.heartbeat_table(spark, path).read(), "poll_id", "outcome", "records"
    ) == [(1, "http_error", 0), (2, "no_vehicles", 0)]


def test_quarantine_replay_upserts_repaired_messages_idempotently(
    spark, tmp_path, into
):
    topic = stores.message_folder(spark, str(tmp_path / "topic"))
    state_dir = str(tmp_path / "state")
    payloads = [
        make_moving_ping(0),
        make_moving_ping(1, lat="41,8800"),
        make_moving_ping(2),
        make_moving_ping(3, lat="n/a"),
        make_moving_ping(4, lat="41,8900", rtdir="d" * 51),
        ping("parked", 0, lat="41,8750"),
        ping("parked", 1),
    ]
    land_batch(topic, *map(message, range(len(payloads)), payloads))
    job = processor(topic.stream(), into, state_dir)
    job.catch_up()

    changes_df = replay_quarantine(into, last_fixes=last_fix_table(spark, state_dir))
    assert dict(changes_df.collect()) == {
        1: "inserted",
        2: "corrected",
        5: "inserted",
        6: "corrected",
    }
    assert column(into.history.read(), "speed", "id") == [0, 66.6, 0, 0, 33.3]
    assert collect_sorted_tuples(into.status.read(), "seq", "velocity") == [
        (4, 33.3),
        (6, 33.3),
    ]
    assert column(into.quarantine.read(), "seq") == [3, 4]

    files_before = list_data_files(tmp_path)
    assert (
        replay_quarantine(into, last_fixes=last_fix_table(spark, state_dir)).count()
        == 0
    )
    assert list_data_files(tmp_path) == files_before

    land_batch(topic, message(7, make_moving_ping(5, lat="41.8900")))
    job.catch_up()
    assert column(into.history.read().filter("id = 7"), "speed") == [0]
