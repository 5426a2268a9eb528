"""Stall alerts for vehicles that keep reporting but remain stationary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_micros

from fleetwake.concurrency import run_concurrently
from fleetwake.config import DEFAULT_RULES, PingRules
from fleetwake.operators import messages
from fleetwake.operators.anchors import ANCHORED_PING, StallRule, find_stalls
from fleetwake.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, record
from fleetwake.sources.dated_table import DatedTable
from fleetwake.sources.keyed_table import KeyedTable
from fleetwake.streaming.job import MicroBatch, StreamJob

_ALERTS_SCHEMA = record(
    seq=BIGINT,
    vid=STRING,
    alerted_at=TIMESTAMP,
    anchor_seq=BIGINT,
    stalled_since=TIMESTAMP,
    latitude=DOUBLE,
    longitude=DOUBLE,
)


def alert_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the table of stall alerts, creating it if it does not exist."""
    return DatedTable(
        spark, path, _ALERTS_SCHEMA, "alerted_at", ("seq",)
    ).create_if_absent()


def stall_watcher(
    source: DataFrame,
    alerts: DatedTable,
    checkpoint: str,
    rules: PingRules = DEFAULT_RULES,
    stall: StallRule = StallRule(),
) -> StreamJob:
    """Build a job that emits one alert per stall, on the first message that meets the stall rule.

    The alert references the stall's anchor: the vehicle's first message from that location.
    """
    spark = source.sparkSession
    anchors = KeyedTable(spark, f"{checkpoint}/anchors", ANCHORED_PING, ("vid",))
    timestamp_cols = {
        "alerted_at": timestamp_micros("received"),
        "stalled_since": timestamp_micros("since"),
    }

    def process_batch(batch: MicroBatch) -> None:
        previous_state_df = anchors.read_keys_of(batch.rows, before=batch.tag)
        stalls_df, state_df = find_stalls(
            batch.rows, previous_state_df, stall, rules.plane
        )
        run_concurrently(
            spark,
            lambda: alerts.append_batch(
                stalls_df.withColumns(timestamp_cols), batch.may_be_replay
            ),
            lambda: anchors.upsert(state_df, batch.tag),
        )

    pings_df = messages.decode_valid_pings(source, rules.time_zone)
    positions_df = pings_df.select("vid", "seq", "received_at", "latitude", "longitude")
    return StreamJob(positions_df, process_batch, checkpoint)
