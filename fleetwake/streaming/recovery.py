"""Fault injection to verify that the processor recovers from clean stops and crashes."""

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substr, zeroifnull

from fleetwake.config import STATUS_KEY_PREFIX
from fleetwake.sources.stores import ProcessorStores
from fleetwake.streaming.processor import processor
from fleetwake.streaming.replay import Replay, run_to_end


class _FailingStatusStore:
    """A stub that simulates a status store outage."""

    was_tried = False

    def upsert(self, df: DataFrame, tag: str) -> None:
        self.was_tried = True
        raise ConnectionError(
            f"Recovery drill: the status store is down for batch {tag}."
        )


def simulate_crash_recovery(
    replay: Replay, sinks: ProcessorStores, checkpoint: str
) -> None:
    """Process a full replay, with a clean stop after one batch and a crash during the next.

    The crash leaves the batch written to the history but not to the status store. After recovery,
    the stores must match an uninterrupted run, and another restart must write nothing.
    """
    job = processor(replay.stream(), sinks, checkpoint)
    replay.land_next()
    job.catch_up()

    replay.land_next()
    failing_store = _FailingStatusStore()
    try:
        processor(
            replay.stream(), replace(sinks, status=failing_store), checkpoint
        ).catch_up()
    except StreamingQueryException:
        if not failing_store.was_tried:
            raise

    run_to_end(job, replay)
    tags_before_restart = sinks.status.tags()
    job.catch_up()
    if sinks.status.tags() != tags_before_restart:
        raise RuntimeError("A restart without new input wrote to the stores.")


def compute_store_totals(sinks: ProcessorStores) -> DataFrame:
    """Compute per-vehicle history and status totals for detecting lost or duplicate rows."""
    history_by_vehicle = sinks.history.read().groupBy(col("vehicle_id").alias("vid"))
    totals_df = history_by_vehicle.agg(
        count("*").alias("history_rows"), F.sum("speed").alias("speed_sum")
    )
    status_df = sinks.status.read().select(
        substr("status_key", lit(len(STATUS_KEY_PREFIX) + 1)).alias("vid"),
        col("seq").alias("status_seq"),
        col("velocity").alias("status_velocity"),
    )
    return (
        totals_df.join(status_df, "vid", "full")
        .withColumn("history_rows", zeroifnull("history_rows"))
        .withColumn("speed_sum", zeroifnull("speed_sum"))
    )
