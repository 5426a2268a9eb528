"""Output stores of the ping processor: history, live status and quarantine."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetwake import schemas
from fleetwake.sources import storage
from fleetwake.sources.database import HistoryDatabase
from fleetwake.sources.dated_table import DatedTable
from fleetwake.sources.kafka import KafkaTopic, RecordFolder
from fleetwake.sources.keyed_table import KeyedTable
from fleetwake.sources.load_folder import LoadFolder


def history_table(spark: SparkSession, path: str) -> DatedTable:
    """Get or create the append-only table of processed pings."""
    # The feed is polled faster than it updates, so most positions are stored several times.
    position_cols = ("latitude", "longitude", "vehicle_id")
    table = DatedTable(
        spark, path, schemas.HISTORY_SCHEMA, "event_time", ("id",), alike=position_cols
    )
    return table.create_if_absent()


def quarantine_table(spark: SparkSession, path: str) -> DatedTable:
    """Get or create the table of messages rejected from the history."""
    return DatedTable(
        spark, path, schemas.QUARANTINE_SCHEMA, "received_at", ("seq",)
    ).create_if_absent()


def status_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table holding the latest status of each vehicle."""
    return KeyedTable(spark, path, schemas.STATUS_SCHEMA, ("status_key",), "seq")


def heartbeat_table(spark: SparkSession, path: str) -> DatedTable:
    """Get or create the table that records every poll seen by the publisher."""
    key_cols = ("poll_id", "polled_at")
    return DatedTable(
        spark, path, schemas.HEARTBEATS_SCHEMA, "polled_at", key_cols
    ).create_if_absent()


class MessageFolder(LoadFolder):
    """A file-based topic of ping messages with exactly-once writes."""

    def publish(self, messages_df: DataFrame, tag: str) -> None:
        """Append a batch of messages, unless a batch with this tag was already written."""
        self.add(messages_df, tag)

    def last_seq(self) -> int:
        """Return the last published sequence number, which new messages must follow."""
        return self.last_value("seq")


def message_folder(spark: SparkSession, path: str) -> MessageFolder:
    """Return the file-based topic at ``path``."""
    return MessageFolder(spark, path, schemas.PUBLISHED_MESSAGES_SCHEMA)


Topic = MessageFolder | KafkaTopic | RecordFolder


def superseded_paths(spark: SparkSession, path: str) -> list[str]:
    """List the directories eligible for cleanup in the store at ``path``, for any store type.

    The backup from the latest rewrite is excluded because crash recovery may need it.
    """
    backup_root = f"{path}/{storage.PREVIOUS_VERSIONS_DIR}"
    old_backups = [
        f"{backup_root}/{version}"
        for version in storage.list_child_names(spark, backup_root)[:-1]
    ]
    return (
        old_backups
        + KeyedTable(spark, path, schemas.record(), key=()).superseded_paths()
    )


@dataclass(frozen=True)
class ProcessorStores:
    """The processor's sinks. Every message is written to either history or quarantine."""

    history: DatedTable | HistoryDatabase
    status: KeyedTable
    quarantine: DatedTable

    @classmethod
    def under(cls, spark: SparkSession, base_dir: str) -> "ProcessorStores":
        """Get or create the Parquet stores as subdirectories of ``base_dir``."""
        return cls(
            history_table(spark, f"{base_dir}/history"),
            status_table(spark, f"{base_dir}/status"),
            quarantine_table(spark, f"{base_dir}/quarantine"),
        )
