"""Sessionize pings to track when each vehicle came online and when its live status expired."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from fleetwake.config import DEFAULT_RULES, STATUS_TTL_S, PingRules
from fleetwake.functions.clock import MICROS, period_number, utc_date
from fleetwake.operators import messages
from fleetwake.schemas import BIGINT, STRING, TIMESTAMP, record
from fleetwake.sources.keyed_table import KeyedTable
from fleetwake.streaming.job import MicroBatch, StreamJob

# A session is stored as one fragment per ping date, so a batch reads only its own date partitions.
# A fragment merged into an earlier one by a late message remains as a tombstone with zero pings.
_SESSIONS_SCHEMA = record(
    vid=STRING, started_at=TIMESTAMP, expires_at=TIMESTAMP, pings=BIGINT
)


def session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of session fragments. Use ``sessions_as_of`` to read whole sessions."""
    return KeyedTable(
        spark, path, _SESSIONS_SCHEMA, ("vid", "started_at"), time_column="started_at"
    )


def sessions_as_of(sessions: KeyedTable, as_of: Column) -> DataFrame:
    """Return all sessions, with an ``expired`` flag evaluated at ``as_of``."""
    fragments_df = _with_session(
        sessions.read().filter("pings > 0"), ["vid"], ["started_at"]
    )
    merged_df = _merge_spans(fragments_df.withColumn("started_at", col("session")))
    return merged_df.withColumn("expired", col("expires_at") <= as_of)


def session_tracker(
    source: DataFrame,
    sessions: KeyedTable,
    checkpoint: str,
    rules: PingRules = DEFAULT_RULES,
    ttl_s: int = STATUS_TTL_S,
) -> StreamJob:
    """Build a job that sessionizes each vehicle's pings with an inactivity timeout of ``ttl_s``.

    Messages may arrive out of order: a late message extends a session it overlaps, or merges two.
    """

    def upsert_sessions(batch: MicroBatch) -> None:
        # Pings in the same TTL-sized time bucket always belong to the same session.
        bucket_cols = period_number("received_at", ttl_s), utc_date("received_at")
        fragments_df = batch.rows.groupBy("vid", *bucket_cols).agg(
            F.min("received_at").alias("started_at"),
            timestamp_micros(unix_micros(F.max("received_at")) + ttl_s * MICROS).alias(
                "expires_at"
            ),
            count("*").alias("pings"),
        )
        earliest_micros = batch.rows.agg(F.min(unix_micros("received_at"))).first()[0]
        if earliest_micros is not None:
            stored_df = sessions.read_dates_of(
                batch.rows.withColumnRenamed("received_at", "started_at"),
                where=f"expires_at > timestamp_micros({earliest_micros})",
            )
            updates_df = _merge_session_fragments(
                stored_df.filter("pings > 0"),
                fragments_df.select(*_SESSIONS_SCHEMA.names),
            )
            sessions.upsert(updates_df, batch.tag)

    pings_df = messages.decode_valid_pings(source, rules.time_zone)
    return StreamJob(pings_df.select("vid", "received_at"), upsert_sessions, checkpoint)


def _with_session(
    spans_df: DataFrame, partition_cols: list[Column | str], order_cols: list[str]
) -> DataFrame:
    """Add a ``session`` column holding the start time of each chain of overlapping spans.

    A vehicle has at most two spans per TTL interval, regardless of its ping volume.
    """
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    previous_expiry = F.max("expires_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = col("started_at")
    flagged_df = spans_df.withColumn(
        "opens", ~(start < previous_expiry).eqNullSafe(True)
    )
    return flagged_df.withColumn(
        "session", F.max(when(col("opens"), start)).over(window)
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    agg_exprs = F.max("expires_at").alias("expires_at"), F.sum("pings").alias("pings")
    return spans_df.groupBy("vid", "started_at").agg(*agg_exprs)


def _merge_session_fragments(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Merge incoming and stored fragments per vehicle and date, and return the rows to upsert."""
    combined_df = stored_df.withColumn("is_stored", lit(True)).unionByName(
        incoming_df.withColumn("is_stored", lit(False))
    )
    dated_df = combined_df.withColumn("date", utc_date("started_at"))
    spans_df = _with_session(dated_df, ["vid", "date"], ["started_at", "is_stored"])
    increment = struct(col("session").alias("started_at"), "pings")
    tombstone = struct("started_at", lit(0).cast("long").alias("pings"))
    entries = when(col("is_stored"), array(increment, tombstone)).otherwise(
        array(increment)
    )
    return _merge_spans(spans_df.select("vid", "expires_at", inline(entries)))
