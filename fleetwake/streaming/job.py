"""Common structure of all streaming jobs: a stream, a micro-batch handler and a checkpoint."""

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetwake.operators.sequences import (
    Blocks,
    build_quantile_blocks,
    get_target_block_count,
)
from fleetwake.sources import storage
from fleetwake.workspace import persisted

# Cached micro-batch data is short-lived, so it is not worth compressing, and it is often small
# enough for a few tasks. Each stream has its own session, so these settings affect nothing else.
_CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": False,
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True,
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch, plus the metadata needed to write them exactly once.

    ``tag`` is an idempotency key: it is stable across replays and differs between checkpoints.
    ``may_be_replay`` is true only for the first batch after a start, so only that batch has to
    check for rows that were already written.
    """

    rows: DataFrame
    tag: str
    may_be_replay: bool
    max_tasks: int

    def plan_ahead(self, order_col: str, rows_per_task: int) -> Blocks:
        """Split the batch into quantile blocks by ``order_col``, with as many shuffle partitions.

        This disables adaptive query execution (AQE), because replanning after every shuffle
        dominates the cost of a small batch. Spark's skew join handling is disabled with it, so the
        batch handler must distribute skewed join keys itself.
        """
        self.rows.sparkSession.conf.set("spark.sql.adaptive.enabled", False)
        blocks = build_quantile_blocks(
            self.rows,
            order_col,
            lambda row_count: min(self.max_tasks, row_count // rows_per_task),
        )
        self.rows.sparkSession.conf.set("spark.sql.shuffle.partitions", blocks.count)
        return blocks


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that is defined but not yet running."""

    stream: DataFrame
    step: Callable[[MicroBatch], None]
    checkpoint: str
    output_mode: str = "append"

    def start(self, trigger_interval: str = "0 seconds") -> StreamingQuery:
        """Start the query with a processing-time trigger. It runs until stopped."""
        return self._writer().trigger(processingTime=trigger_interval).start()

    def catch_up(self) -> None:
        """Process all currently available input, then stop."""
        self._writer().trigger(availableNow=True).start().awaitTermination()

    def _writer(self) -> DataStreamWriter:
        spark = self.stream.sparkSession
        stream_id = storage.write_if_absent(
            spark, f"{self.checkpoint}/stream-id", uuid.uuid4().hex
        )
        is_first_batch = True

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal is_first_batch
            start_time = time.monotonic()
            for name, value in _CACHE_SETTINGS.items():
                batch_df.sparkSession.conf.set(name, value)
            with persisted(batch_df):
                if self.output_mode != "append":
                    # Force evaluation to commit aggregation state; a replay may not read the batch.
                    batch_df.count()
                tag = f"{stream_id}-{batch_id}"
                self.step(
                    MicroBatch(
                        batch_df, tag, is_first_batch, get_target_block_count(spark)
                    )
                )
            is_first_batch = False
            elapsed_s = time.monotonic() - start_time
            _log.info(
                "Stored batch %d of %s in %.1f s.", batch_id, self.checkpoint, elapsed_s
            )

        return (
            self.stream.writeStream.foreachBatch(process_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.checkpoint}/progress")
        )
