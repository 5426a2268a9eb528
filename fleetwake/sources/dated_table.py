"""A Parquet table partitioned by UTC date, for rows that accumulate over time."""

import dataclasses
import secrets
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, unix_micros, xxhash64
from pyspark.sql.types import StructType

from fleetwake.config import DAY, HOUR
from fleetwake.functions.clock import as_utc, instant, period_number, utc_date
from fleetwake.schemas import DATE, extend_schema
from fleetwake.sources import storage

DATE_COLUMN = "event_date"
SCHEMA_FILE = "_schema.json"

# Spark's partition name for rows with a null date.
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maximum number of time-range predicates per scan; above this, whole partitions are read.
_MAX_RANGES = 32

# Compact a partition when its bytes per excess file (beyond one per time bucket) fall below this.
_SMALL_FILE_BYTES = 4 * 1024 * 1024


@dataclasses.dataclass(frozen=True)
class DatedTable:
    """A table partitioned by the date of ``time_column`` and keyed by the ``key`` columns.

    Rows with a null timestamp go to the null partition. Only one job may write at a time. Each
    write produces at most ``writers_per_span`` files per ``file_span_s`` time bucket, unless the
    data volume requires more. Within a file, rows are sorted by timestamp and then by the
    ``alike`` columns to improve compression.
    """

    spark: SparkSession
    path: str
    schema: StructType
    time_column: str
    key: tuple[str, ...]
    file_span_s: int = HOUR
    writers_per_span: int = 16
    alike: tuple[str, ...] = ()

    def create_if_absent(self) -> "DatedTable":
        """Write the schema file if it is missing; otherwise validate the schema against it."""
        expected = self.schema.json()
        if (
            storage.write_if_absent(self.spark, f"{self.path}/{SCHEMA_FILE}", expected)
            != expected
        ):
            raise ValueError(f"{self.path} holds a table with another schema.")
        return self

    def register(self, name: str) -> None:
        """Register the table and its current partitions in the catalog as ``name``."""
        if not self.spark.catalog.tableExists(name):
            columns = extend_schema(self.schema, **{DATE_COLUMN: DATE}).toDDL()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns}) USING parquet "
                f"PARTITIONED BY ({DATE_COLUMN}) LOCATION :path",
                args={"name": name, "path": self.path},
            )
        self.spark.catalog.recoverPartitions(name)

    def scan(self) -> DataFrame:
        """Read all rows, including ``event_date``. Filtering on that column prunes partitions."""
        partitioned_schema = extend_schema(self.schema, **{DATE_COLUMN: DATE})
        return self.spark.read.schema(partitioned_schema).parquet(self.path)

    def read(self) -> DataFrame:
        """Read all rows with the declared schema."""
        return self.scan().drop(DATE_COLUMN)

    def read_between(self, start: datetime | str, end: datetime | str) -> DataFrame:
        """Read the rows from ``start`` to ``end`` inclusive, scanning only partitions in range."""
        first, last = (as_utc(bound).date().isoformat() for bound in (start, end))
        df = self._read_dates(date for date in self._dates() if first <= date <= last)
        return df.filter(col(self.time_column).between(instant(start), instant(end)))

    def read_from(self, start: datetime | str) -> DataFrame:
        """Read the rows at or after ``start``, without listing files in earlier partitions."""
        first = as_utc(start).date().isoformat()
        df = self._read_dates(
            date for date in self._dates() if first <= date != _NULL_DATE_PARTITION
        )
        return df.filter(col(self.time_column) >= instant(start))

    def read_dates_of(self, df: DataFrame) -> DataFrame:
        """Read the date partitions that match the ``time_column`` values in ``df``."""
        return self._read_dates(self._stored_spans_of(df))

    def read_times_of(self, df: DataFrame) -> DataFrame:
        """Read the rows within each date's time range in ``df``. May return extra rows."""
        time_ranges = self._stored_spans_of(
            df.filter(col(self.time_column).isNotNull())
        )
        filters = [
            f"{self.time_column} BETWEEN timestamp_micros({first}) AND timestamp_micros({last})"
            for first, last in time_ranges.values()
        ]
        stored = self._read_dates(time_ranges)
        return (
            stored.filter(" OR ".join(filters))
            if 0 < len(filters) <= _MAX_RANGES
            else stored
        )

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table.

        If the timestamp is part of the key, only the time ranges in ``df`` are scanned. Otherwise
        a range filter on the first key column lets Parquet statistics skip most of the table.
        """
        if not self._dates():
            return df
        if self.time_column in self.key:
            stored = self.read_times_of(df)
        else:
            low, high = df.agg(F.min(self.key[0]), F.max(self.key[0])).first()
            stored = self.read().filter(col(self.key[0]).between(low, high))
        return df.join(stored.select(*self.key), list(self.key), "left_anti")

    def append(self, df: DataFrame, *, skip_stored: bool = False) -> None:
        """Append ``df``. ``skip_stored`` skips existing keys, making the append idempotent."""
        writer = self._writer(self.missing(df) if skip_stored else df)
        # With the default attempt id, the commit would also publish files staged by a killed job.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        writer.save(self.path, mode="append")

    def append_batch(self, df: DataFrame, may_be_replay: bool) -> None:
        """Append a micro-batch. Replays keep their timestamps, so only those dates are checked."""
        if may_be_replay and self._dates():
            stored_keys = self.read_dates_of(df).select(*self.key)
            df = df.join(stored_keys, list(self.key), "left_anti")
        self.append(df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which may be derived from this table."""
        with storage.replacing(
            self.spark, self.path, all_of=DATE_COLUMN
        ) as staging_path:
            self._writer(df).save(staging_path)

    def replace_dates(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in ``df``, which may be derived from this table."""
        with storage.replacing(self.spark, self.path) as staging_path:
            self._writer(df).save(staging_path)

    def merge_small_files(self) -> list[str]:
        """Compact the partitions fragmented by many small appends, and return their dates."""
        storage.recover_interrupted_replace(self.spark, self.path)
        fragmented_dates = [date for date in self._dates() if self._is_scattered(date)]
        if fragmented_dates:
            compaction_table = dataclasses.replace(self, writers_per_span=1)
            compaction_table.replace_dates(self._read_dates(fragmented_dates))
        return fragmented_dates

    def _is_scattered(self, date: str) -> bool:
        folder = self._folder_of(date)
        file_count = sum(
            name.endswith(".parquet")
            for name in storage.list_child_names(self.spark, folder)
        )
        excess_files = file_count - DAY // self.file_span_s
        return excess_files * _SMALL_FILE_BYTES > storage.size_in_bytes(
            self.spark, folder
        )

    def _folder_of(self, date: str) -> str:
        return f"{self.path}/{DATE_COLUMN}={date}"

    def _dates(self) -> list[str]:
        prefix = f"{DATE_COLUMN}="
        names = storage.list_child_names(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _stored_spans_of(self, df: DataFrame) -> dict[str, tuple[int, int]]:
        """Return the min and max epoch microseconds in ``df`` for each date also in the table."""
        date = coalesce(
            utc_date(self.time_column).cast("string"), lit(_NULL_DATE_PARTITION)
        )
        micros = unix_micros(self.time_column)
        stored_dates = set(self._dates())
        ranges = (
            df.groupBy(date).agg(F.min(micros), F.max(micros)).collect()
            if stored_dates
            else []
        )
        return {
            date: (first, last) for date, first, last in ranges if date in stored_dates
        }

    def _read_dates(self, dates: Iterable[str]) -> DataFrame:
        """Read the given partitions. Unlike filtering ``scan``, this avoids listing the others."""
        folders = [self._folder_of(date) for date in sorted(dates)]
        return storage.read_folders(self.spark, folders, self.schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a writer that rebalances to coalesce small time buckets and split large ones."""
        time_bucket = period_number(self.time_column, self.file_span_s).alias("_span")
        salt = pmod(xxhash64(*self.key), self.writers_per_span).alias("_salt")
        return (
            df.select(*self.schema.names, time_bucket, salt)
            .hint("rebalance", "_span", "_salt")
            .select(*self.schema.names, utc_date(self.time_column).alias(DATE_COLUMN))
            .sortWithinPartitions(DATE_COLUMN, self.time_column, *self.alike)
            .write.format("parquet")
            .partitionBy(DATE_COLUMN)
        )
