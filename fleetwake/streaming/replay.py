"""Replay a stored table as a stream, to backfill or test a streaming job."""

from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor

from fleetwake.operators.sequences import build_quantile_blocks
from fleetwake.sources import storage
from fleetwake.sources.load_folder import LoadFolder
from fleetwake.streaming.job import StreamJob
from fleetwake.streaming.system import LiveSystem
from fleetwake.workspace import new_folder

# A micro-batch reads whole files, so files must stay small regardless of table size.
_ROWS_PER_FILE = 250_000

# A scan cannot split a row group, and parsing even a small one is CPU-intensive.
_ROW_GROUP_BYTES = 1024 * 1024


class Replay:
    """Replays all rows of a table unchanged, split into loads that land in ascending ``order``."""

    def __init__(self, rows: DataFrame, order: str, loads: int = 3):
        spark = rows.sparkSession
        min_files = loads * spark.sparkContext.defaultParallelism
        blocks = build_quantile_blocks(
            rows, order, lambda row_count: max(min_files, row_count // _ROWS_PER_FILE)
        )
        root = new_folder(spark, "replay")
        partitioned_df = rows.repartitionById(blocks.count, blocks.number)
        loads_df = partitioned_df.withColumn(
            "load", floor(blocks.number * loads / blocks.count)
        )
        writer = loads_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        # Each small row group would build a payload dictionary, then fall back to plain encoding.
        writer.option("parquet.enable.dictionary", False)
        writer.partitionBy("load").parquet(f"{root}/waiting")
        written_dirs = set(storage.list_child_names(spark, f"{root}/waiting"))
        load_dirs = (f"load={load_id}" for load_id in range(loads))
        self._waiting = deque(
            f"{root}/waiting/{name}" for name in load_dirs if name in written_dirs
        )
        self._landed = LoadFolder(spark, f"{root}/landed", rows.schema)

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream the landed rows in micro-batches of at most ``batch_bytes``."""
        return self._landed.stream(batch_bytes)

    def land_next(self) -> bool:
        """Move the next load into the landing directory. Return False if none remain."""
        if not self._waiting:
            return False
        self._landed.adopt(self._waiting.popleft(), "replayed")
        return True


def run_to_end(job: StreamJob | LiveSystem, *replays: Replay) -> None:
    """Run ``job`` over the remaining loads, landing one load from each replay at a time."""

    def land_next_loads() -> bool:
        return any([replay.land_next() for replay in replays])

    land_next_loads()
    query = job.start()
    try:
        query.processAllAvailable()
        while land_next_loads():
            query.processAllAvailable()
    finally:
        query.stop()
