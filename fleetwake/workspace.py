"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import functools
import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, struct, to_json

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Maximum size of a broadcast table, measured as serialized JSON.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Sorting this many rows of a few hundred bytes each takes about 100 MB of memory.
ROWS_PER_SORT = 250_000


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="fleetwake-", ignore_cleanup_errors=True)


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share."
        )
    return f"file://{_get_local_temp_dir().name}"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_root(spark))
    return rows.checkpoint()


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Partitions are recomputed if an executor is lost."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize_with_metrics(rows: DataFrame, *metrics: Column) -> tuple:
    """Materialize ``rows`` and return the DataFrame followed by metrics from the same pass."""
    observation = Observation()
    aliased_metrics = [metric.alias(str(index)) for index, metric in enumerate(metrics)]
    rows = materialize(rows.observe(observation, *aliased_metrics))
    return rows, *(observation.get[str(index)] for index in range(len(metrics)))


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the DataFrame with its row count."""
    return materialize_with_metrics(rows, count("*"))


def estimate_sort_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count that uses all cores, with at most about ``ROWS_PER_SORT`` rows each.

    Spark sizes tasks by compressed bytes, which are a poor estimate of the memory a sort needs.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_SORT))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if its measured size is small.

    Until it starts shuffling both sides, Spark can only estimate the size of a computed table,
    and the estimate ignores exploded rows. A side that is too large therefore gets a sort-merge
    join hint, which lets Spark split skewed partitions.
    """
    rows, size_bytes = materialize_with_metrics(
        rows, F.sum(octet_length(to_json(struct("*"))))
    )
    return rows.hint(
        "broadcast" if (size_bytes or 0) <= MAX_BROADCAST_BYTES else "merge"
    )
