"""The history table in a relational database, for dashboards that query over JDBC."""

import logging
import time
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetwake import schemas
from fleetwake.config import MAX_CONDITION_LENGTH, MAX_ID_LENGTH
from fleetwake.functions.clock import instant
from fleetwake.workspace import materialize, new_folder

SETTINGS_PREFIX = "spark.fleetwake.database."

# Rows per insert batch, and the retry limit for a failed insert.
INSERT_BATCH_ROWS = 200
MAX_RETRIES = 5

_COLUMNS_DDL = """
    "id" BIGINT PRIMARY KEY,
    "vehicle_id" {name} NOT NULL,
    "route_id" {name},
    "direction_id" {name},
    "event_time" {instant},
    "latitude" DOUBLE PRECISION,
    "longitude" DOUBLE PRECISION,
    "geom" {text},
    "speed" DOUBLE PRECISION,
    "is_delayed" BOOLEAN,
    "weather_condition" {condition},
    "temperature" DOUBLE PRECISION
"""
_STANDARD_TYPES = {
    "name": f"VARCHAR({MAX_ID_LENGTH})",
    "condition": f"VARCHAR({MAX_CONDITION_LENGTH})",
    "text": "TEXT",
    "instant": "TIMESTAMP WITH TIME ZONE",
}
# Spark binds strings as CLOB for Derby, which rejects a null CLOB in any other column type.
_DERBY_TYPES = {
    "name": "CLOB",
    "condition": "CLOB",
    "text": "CLOB",
    "instant": "TIMESTAMP",
}

# SQLSTATE codes for "table already exists" in Derby and PostgreSQL.
_TABLE_EXISTS_SQL_STATES = ("X0Y32", "42P07")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HistoryDatabase:
    """A JDBC history table. ``properties`` holds connection properties, e.g. user and password."""

    spark: SparkSession
    url: str
    table: str = "bus_history"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    retry_pause_s: float = 0.5

    @classmethod
    def configured(cls, spark: SparkSession) -> "HistoryDatabase | None":
        """Return the database configured by ``spark.fleetwake.database.*`` settings, if any.

        ``url`` is required. ``table`` and ``connections`` are optional, and any other setting
        becomes a connection property.
        """
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            return None
        url = settings.pop("url")
        table = settings.pop("table", cls.table)
        connections = int(settings.pop("connections", cls.connections))
        return cls(spark, url, table, settings, connections)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "HistoryDatabase":
        """Return a new in-process Derby database, for trying the sink without a server."""
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                f"Executors cannot reach an embedded database. Set {SETTINGS_PREFIX}url."
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        folder = urlparse(new_folder(spark, "database"))
        backend = "directory" if folder.scheme in ("", "file") else "memory"
        return cls(spark, f"jdbc:derby:{backend}:{folder.path};create=true")

    def table_definition(self) -> str:
        """Return the ``CREATE TABLE`` statement."""
        types = _DERBY_TYPES if self.url.startswith("jdbc:derby:") else _STANDARD_TYPES
        return f"CREATE TABLE {self.table} ({_COLUMNS_DDL.format(**types)})"

    def create_if_absent(self) -> "HistoryDatabase":
        """Create the table with its primary key, which Spark's JDBC writer cannot declare."""
        self.define(self.table_definition())
        return self

    def define(self, statement: str) -> None:
        """Execute DDL that creates a table, view or index, ignoring "already exists" errors."""
        with closing(self._connect()) as connection:
            try:
                connection.createStatement().executeUpdate(statement)
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() not in _TABLE_EXISTS_SQL_STATES:
                    raise

    def has_type(self, type_name: str) -> bool:
        """Return whether the database supports a column type, given its lower-case name."""
        with closing(self._connect()) as connection:
            types = connection.getMetaData().getTypeInfo()
            return type_name in [
                types.getString(1).lower() for _ in iter(types.next, False)
            ]

    def read(
        self, columns: Sequence[str] = tuple(schemas.HISTORY_SCHEMA.names)
    ) -> DataFrame:
        """Read all rows over parallel connections. Filters are pushed down to the database."""
        bounds_query = f'SELECT MIN("id") AS low, MAX("id") AS high FROM {self.table}'
        low, high = self._reader().option("query", bounds_query).load().first()
        return self._read_split(low or 0, high or 0).select(*columns)

    def read_between(self, start: datetime | str, end: datetime | str) -> DataFrame:
        """Read the rows from ``start`` to ``end`` inclusive."""
        return self.read().filter(
            col("event_time").between(instant(start), instant(end))
        )

    def append(self, df: DataFrame, *, skip_stored: bool = False) -> None:
        """Insert ``df``, which should be persisted, retrying failures with exponential backoff.

        Partitions commit independently, so each retry filters out the ids already inserted. With
        ``skip_stored``, the first attempt does too. The primary key guarantees that readers
        never see duplicate ids.
        """
        for attempt in range(MAX_RETRIES + 1):
            try:
                self._insert(self._missing(df) if skip_stored or attempt else df)
                return
            except (Py4JJavaError, PySparkException):
                if attempt == MAX_RETRIES:
                    raise
                _log.warning(
                    "Inserting into %s failed; trying again.", self.table, exc_info=True
                )
                time.sleep(self.retry_pause_s * 2**attempt)

    def append_batch(self, df: DataFrame, may_be_replay: bool) -> None:
        """Insert a micro-batch, skipping existing rows if it may be a replay."""
        self.append(df, skip_stored=may_be_replay)

    def _insert(self, df: DataFrame) -> None:
        writer = df.select(*schemas.HISTORY_SCHEMA.names).write.options(
            batchsize=INSERT_BATCH_ROWS, numPartitions=self.connections
        )
        writer.jdbc(self.url, self.table, "append", dict(self.properties))

    def _missing(self, df: DataFrame) -> DataFrame:
        low, high = df.agg(F.min("id"), F.max("id")).first()
        if low is None:
            return df
        stored_ids = (
            self._read_split(low, high)
            .filter(col("id").between(low, high))
            .select("id")
        )
        # Materialize the ids first so that the read does not block on locks held by the inserts.
        return df.join(materialize(stored_ids), "id", "left_anti")

    def _read_split(self, low: int, high: int) -> DataFrame:
        """Read the whole table. The bounds only control partitioning and do not filter rows."""
        return self._reader().load(
            dbtable=self.table,
            partitionColumn="id",
            lowerBound=low,
            upperBound=high,
            numPartitions=self.connections,
            fetchsize=10_000,
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(url=self.url, **self.properties)

    def _connect(self) -> JavaObject:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return jvm.java.sql.DriverManager.getConnection(self.url, properties)
