"""An append-only folder of atomic, numbered loads that can substitute for a message topic."""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwake.sources import storage

_LOAD_NAME_PATTERN = re.compile(r"(\d{12})-(.+)")

# Micro-batches are cached uncompressed, so they take up many times their Parquet size.
_BATCH_BYTES_PER_CORE = 16 * 1024 * 1024


@dataclass(frozen=True)
class Load:
    """A committed load: its sequence number, writer-assigned tag and path."""

    number: int
    tag: str
    path: str


@dataclass(frozen=True)
class LoadFolder:
    """A sequence of Parquet loads, each committed atomically.

    A load is written to a hidden staging folder and then renamed, so the file system must support
    atomic folder renames, as HDFS and POSIX file systems do. Only one job may write at a time.

    A stream reads the loads in order, and the partitions of each load in order. If row order
    matters, the partition order must match it.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def loads(self) -> list[Load]:
        """List the committed loads, oldest first."""
        matches = map(
            _LOAD_NAME_PATTERN.fullmatch,
            storage.list_child_names(self.spark, self.path),
        )
        return [Load(int(m[1]), m[2], f"{self.path}/{m[0]}") for m in matches if m]

    def add(self, df: DataFrame, tag: str) -> None:
        """Write ``df`` as the next load, unless a load with this tag already exists."""
        if any(load.tag == tag for load in self.loads()):
            return
        staging_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
        df.select(*self.schema.names).write.parquet(staging_path)
        self.adopt(staging_path, tag)

    def adopt(self, staging_path: str, tag: str) -> None:
        """Commit a folder of fully written Parquet files as the next load."""
        loads = self.loads()
        number = loads[-1].number + 1 if loads else 0
        storage.set_sequential_mtimes(self.spark, staging_path)
        storage.make_folder(self.spark, self.path)
        storage.rename(self.spark, staging_path, f"{self.path}/{number:012d}-{tag}")

    def read(self, loads: Sequence[Load] | None = None) -> DataFrame:
        """Read the given loads, or all loads by default."""
        paths = [load.path for load in (self.loads() if loads is None else loads)]
        return storage.read_folders(self.spark, paths, self.schema)

    def last_value(self, column: str) -> int:
        """Return the max of ``column``, which must increase across loads, or 0 if there is none."""
        dfs_newest_first = (self.read([load]) for load in reversed(self.loads()))
        max_values = (df.agg(F.max(column)).first()[0] for df in dfs_newest_first)
        return next((value for value in max_values if value is not None), 0)

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream the rows. Files beyond ``batch_bytes`` are deferred to the next micro-batch."""
        storage.make_folder(self.spark, self.path)
        limit = (
            batch_bytes
            or _BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        reader = self.spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", limit
        )
        return reader.parquet(self.path, recursiveFileLookup=True)
