"""Kafka source and sink for ping messages. Requires the ``spark-sql-kafka`` package."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, raise_error, when

from fleetwake.schemas import BIGINT, BINARY, INT, TIMESTAMP, record
from fleetwake.sources.load_folder import LoadFolder

DEFAULT_TOPIC = "raw_bus_locations"

# Offsets are interleaved into one sequence number, which supports up to this many partitions.
MAX_PARTITIONS = 4096

# Default per-core limit on messages in a micro-batch. The topic's options can override it.
_BATCH_MESSAGES_PER_CORE = 500_000

RECORDS_SCHEMA = record(
    key=BINARY, value=BINARY, partition=INT, offset=BIGINT, timestamp=TIMESTAMP
)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options`` are passed through to the ``connector`` data source."""

    spark: SparkSession
    bootstrap_servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    @classmethod
    def at(cls, spark: SparkSession, url: str) -> "KafkaTopic":
        """Build a topic from ``kafka://SERVERS/TOPIC?OPTION=VALUE``; only servers are required."""
        parts = urlsplit(url)
        name = parts.path.strip("/") or DEFAULT_TOPIC
        return cls(spark, parts.netloc, name, dict(parse_qsl(parts.query)))

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offsets, unless resuming from a checkpoint."""
        cores = self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.format(self.connector).options(
            subscribe=self.name,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=_BATCH_MESSAGES_PER_CORE * cores,
        )
        return messages_from_records(reader.options(**self._settings()).load())

    def publish(self, messages: DataFrame, tag: str) -> None:
        """Publish messages with at-least-once delivery; the broker does not deduplicate by tag."""
        writer = (
            records_from_messages(messages).write.format(self.connector).mode("append")
        )
        writer.options(topic=self.name, **self._settings()).save()

    def last_seq(self) -> int:
        """Always return 0, because the broker assigns offsets itself."""
        return 0

    def _settings(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}


@dataclass(frozen=True)
class RecordFolder:
    """A file-backed partitioned topic that stores Kafka records exactly once, without a broker.

    A key always maps to the same partition. Offsets increase with gaps, as in a compacted topic.
    """

    spark: SparkSession
    path: str
    partitions: int = 8

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offsets, unless resuming from a checkpoint."""
        return messages_from_records(self._folder.stream())

    def publish(self, messages: DataFrame, tag: str) -> None:
        """Append a batch of messages, unless a batch with this tag already exists."""
        records = messages.select(
            col("msg_key").cast("binary").alias("key"),
            col("msg_value").cast("binary").alias("value"),
            pmod(F.hash("msg_key"), lit(self.partitions)).alias("partition"),
            col("seq").alias("offset"),
            col("received_at").alias("timestamp"),
        )
        self._folder.add(records, tag)

    def last_seq(self) -> int:
        """Return the last published sequence number, which new messages must exceed."""
        return self._folder.last_value("offset")

    @property
    def _folder(self) -> LoadFolder:
        return LoadFolder(self.spark, self.path, RECORDS_SCHEMA)


def messages_from_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``seq`` is unique and increases within each partition."""
    partition = when(col("partition") < MAX_PARTITIONS, col("partition")).otherwise(
        raise_error(f"The topic has more than {MAX_PARTITIONS} partitions.")
    )
    return records.select(
        (col("offset") * MAX_PARTITIONS + partition).alias("seq"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        col("timestamp").alias("received_at"),
    )


def records_from_messages(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records.

    Kafka only preserves per-key ordering within a single producer, so all of a key's messages in a
    micro-batch go to one task. The batch size bounds the resulting skew.
    """
    return (
        messages.repartition("msg_key")
        .sortWithinPartitions("seq")
        .select(col("msg_key").alias("key"), col("msg_value").alias("value"))
    )
