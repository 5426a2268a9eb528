"""A stored five-minute speed summary per route, updated incrementally."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from fleetwake.config import PANEL_PERIOD_S
from fleetwake.functions.clock import period_start
from fleetwake.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, record
from fleetwake.sources.keyed_table import KeyedTable

_KEY_COLUMNS = ("time", "route_id")
_TOTALS_SCHEMA = record(
    time=TIMESTAMP,
    route_id=STRING,
    pings=BIGINT,
    speeds=BIGINT,
    speed_sum=DOUBLE,
    last_id=BIGINT,
)


@dataclass(frozen=True)
class RouteSpeedSummary:
    """Totals per period and route. They are additive, so late data can be merged at any time.

    Populate a summary with either ``catch_up`` or ``add``; do not mix the two.
    """

    spark: SparkSession
    path: str
    period_s: int = PANEL_PERIOD_S

    def read(self) -> DataFrame:
        """Return ``pings``, ``avg_speed`` and the max merged id per ``time`` and ``route_id``."""
        return self._table.read().select(
            *_KEY_COLUMNS,
            "pings",
            try_divide("speed_sum", "speeds").alias("avg_speed"),
            "last_id"
        )

    def last_merged_id(self) -> int | None:
        """Return the high-water mark of ``catch_up``, or None if nothing has been merged.

        The mark is stored as the tag of each upsert, so it is committed atomically with the data.
        """
        tags = self._table.tags()
        return int(tags[-1]) if tags else None

    def catch_up(self, history: DataFrame) -> None:
        """Merge the history rows with ids above the high-water mark."""
        last_id = self.last_merged_id()
        new_rows = history if last_id is None else history.filter(col("id") > last_id)
        max_id = new_rows.agg(F.max("id")).first()[0]
        if max_id is not None:
            self.add(new_rows.filter(col("id") <= max_id), tag=str(max_id))

    def add(self, batch: DataFrame, tag: str) -> None:
        """Merge ``batch(id, event_time, route_id, speed)`` into the totals. Idempotent per tag."""
        changes = batch.filter(col("event_time").isNotNull()).select(
            period_start("event_time", self.period_s).alias("time"),
            "route_id",
            lit(1).alias("pings"),
            col("speed").isNotNull().cast("int").alias("speeds"),
            col("speed").alias("speed_sum"),
            col("id").alias("last_id"),
        )
        aggregations = {
            "pings": F.sum,
            "speeds": F.sum,
            "speed_sum": F.sum,
            "last_id": F.max,
        }
        self._table.accumulate(changes, aggregations, tag)

    @cached_property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path, _TOTALS_SCHEMA, _KEY_COLUMNS, time_column="time"
        )
