"""Jobs that extract events from the message stream and append them to a table exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fleetwake.concurrency import run_concurrently
from fleetwake.config import DEFAULT_RULES, PingRules
from fleetwake.functions.geo import is_in_box
from fleetwake.operators import enrichment, messages
from fleetwake.operators.sequences import top_n_per_key
from fleetwake.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, extend_schema, record
from fleetwake.sources.dated_table import DatedTable
from fleetwake.streaming.job import MicroBatch, StreamJob
from fleetwake.streaming.processor import last_fix_table
from fleetwake.workspace import persisted

_EVENT_SCHEMA = record(seq=BIGINT, vid=STRING, rt=STRING, event_time=TIMESTAMP)
_REPORTS_SCHEMA = extend_schema(_EVENT_SCHEMA, latitude=DOUBLE, longitude=DOUBLE)
_TRANSITIONS_SCHEMA = extend_schema(_EVENT_SCHEMA, transition=STRING)


def report_table(spark: SparkSession, path: str) -> DatedTable:
    """Get or create the table of deduplicated position reports."""
    key_cols = ("event_time", "vid", "latitude", "longitude")
    return DatedTable(
        spark, path, _REPORTS_SCHEMA, "event_time", key_cols
    ).create_if_absent()


def transition_table(spark: SparkSession, path: str) -> DatedTable:
    """Get or create the table of risk zone entry and exit events."""
    return DatedTable(
        spark, path, _TRANSITIONS_SCHEMA, "event_time", ("seq",)
    ).create_if_absent()


def deduplicator(
    source: DataFrame,
    reports: DatedTable,
    checkpoint: str,
    rules: PingRules = DEFAULT_RULES,
) -> StreamJob:
    """Deduplicate reports by vehicle, event time and position, keeping the first message.

    The output table serves as the deduplication state. Each batch is checked against the stored
    reports for its event times, so arbitrarily late duplicates are dropped and no state
    accumulates on the executors.
    """

    def deduplicate_batch(batch: MicroBatch) -> None:
        with persisted(
            top_n_per_key(batch.rows, reports.key, ["seq"])
        ) as deduplicated_df:
            reports.append(deduplicated_df, skip_stored=True)

    return StreamJob(_decode_positions(source, rules), deduplicate_batch, checkpoint)


def geofence_watcher(
    source: DataFrame,
    transitions: DatedTable,
    checkpoint: str,
    rules: PingRules = DEFAULT_RULES,
) -> StreamJob:
    """Record each risk zone entry and exit. Vehicles are assumed to start outside the zone."""
    last_fixes = last_fix_table(source.sparkSession, checkpoint)
    is_inside = is_in_box(rules.risk_zone)
    is_transition = is_inside != is_in_box(rules.risk_zone, col("previous")).eqNullSafe(
        True
    )
    transition_type = when(is_inside, "enter").otherwise("exit")

    def record_transitions(batch: MicroBatch) -> None:
        previous_fixes_df = last_fixes.read_keys_of(batch.rows, before=batch.tag)
        with_previous_df = enrichment.with_previous_ping(batch.rows, previous_fixes_df)
        events_df = with_previous_df.filter(is_transition).withColumn(
            "transition", transition_type
        )
        run_concurrently(
            source.sparkSession,
            lambda: transitions.append_batch(events_df, batch.may_be_replay),
            lambda: last_fixes.upsert(enrichment.get_last_fixes(batch.rows), batch.tag),
        )

    return StreamJob(_decode_positions(source, rules), record_transitions, checkpoint)


def _decode_positions(source: DataFrame, rules: PingRules) -> DataFrame:
    return messages.decode_valid_pings(source, rules.time_zone).select(
        *_REPORTS_SCHEMA.names
    )
