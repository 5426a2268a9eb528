"""Tests for conversions to and from Kafka records. No broker is required."""

import pytest

from fleetwake import schemas
from fleetwake.sources import kafka
from tests.support.rows import at, create_df, message, records

KAFKA_RECORDS_SCHEMA = (
    "key binary, value binary, partition int, offset long, timestamp timestamp"
)


def test_sequence_numbers_are_unique_and_increase_within_partition(spark):
    rows = [
        {
            "key": b"7",
            "value": "é".encode(),
            "partition": p,
            "offset": offset,
            "timestamp": at(),
        }
        for offset in (0, 1)
        for p in (0, 4095)
    ]
    messages = records(
        kafka.messages_from_records(create_df(spark, rows, KAFKA_RECORDS_SCHEMA)), "seq"
    )
    assert [row["seq"] for row in messages] == [0, 4095, 4096, 8191]
    assert messages[0] == {
        "seq": 0,
        "msg_key": "7",
        "msg_value": "é",
        "received_at": at(),
    }


def test_raises_when_partition_limit_is_exceeded(spark):
    records_df = create_df(
        spark, [{"partition": 4096, "offset": 0}], KAFKA_RECORDS_SCHEMA
    )
    with pytest.raises(Exception, match="more than 4096 partitions"):
        kafka.messages_from_records(records_df).collect()


def test_output_records_are_ordered_per_key(spark):
    rows = [
        message(seq, f"{seq:03d}") | {"msg_key": str(seq % 3)}
        for seq in range(99, -1, -1)
    ]
    kafka_records = records(
        kafka.records_from_messages(create_df(spark, rows, schemas.MESSAGES_SCHEMA))
    )
    for key in "012":
        values = [row["value"] for row in kafka_records if row["key"] == key]
        assert values == sorted(values)
    assert len(kafka_records) == 100


def test_parses_servers_topic_and_options_from_url(spark):
    # Dummy hostnames; no connection is opened.
    topic = kafka.KafkaTopic.at(
        spark, "kafka://a:9092,b:9092/pings?maxOffsetsPerTrigger=5"
    )
    assert (topic.bootstrap_servers, topic.name) == ("a:9092,b:9092", "pings")
    assert topic.options == {"maxOffsetsPerTrigger": "5"}
    assert kafka.KafkaTopic.at(spark, "kafka://a:9092").name == kafka.DEFAULT_TOPIC
