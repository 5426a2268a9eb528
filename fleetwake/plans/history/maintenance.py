"""Idempotent history maintenance jobs. Each rewrites only the affected date partitions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, min_by, struct

from fleetwake import schemas
from fleetwake.config import DAY, FALLBACK_CONDITION, PANEL_PERIOD_S
from fleetwake.functions.clock import as_utc, instant, period_number
from fleetwake.operators.asof import asof_join
from fleetwake.operators.sequences import top_n_per_key
from fleetwake.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, extend_schema, record
from fleetwake.sources import storage, stores
from fleetwake.sources.dated_table import DATE_COLUMN, DatedTable
from fleetwake.workspace import (
    broadcast_if_small,
    materialize,
    estimate_sort_partitions,
)

COMPACT_HISTORY_SCHEMA = extend_schema(schemas.HISTORY_SCHEMA, copies=BIGINT)
WEATHER_REPAIRS_SCHEMA = record(
    id=BIGINT, event_time=TIMESTAMP, new_condition=STRING, new_temperature=DOUBLE
)


def compact(history: DataFrame, output_path: str) -> DatedTable:
    """Deduplicate the history and write it to ``output_path``, overwriting any existing output.

    Frequent polling produces duplicates with the same vehicle, event time and position. The row
    with the lowest id is kept unchanged, and ``copies`` holds the number of rows in its group.
    """
    # Each task sorts all its rows to aggregate them, and a scan task may hold millions. Range
    # partitioning by id stays balanced no matter how many duplicates a report has.
    repartitioned = history.repartitionByRange(
        estimate_sort_partitions(history.sparkSession, history.count()), "id"
    )
    deduplicated = repartitioned.groupBy(
        "event_time", "vehicle_id", "latitude", "longitude"
    ).agg(
        min_by(struct(*schemas.HISTORY_SCHEMA.names), "id").alias("first"),
        count("*").alias("copies"),
    )
    output_table = DatedTable(
        history.sparkSession,
        output_path,
        COMPACT_HISTORY_SCHEMA,
        time_column="event_time",
        key=("id",),
        file_span_s=DAY,
        writers_per_span=1,
    )
    output_table.create_if_absent().replace(deduplicated.select("first.*", "copies"))
    return output_table


def repair_weather(
    history: DatedTable, timeline: DataFrame, log_path: str
) -> DatedTable:
    """Backfill null or fallback weather with the observation valid as of each row's event time.

    The corrections are logged at ``log_path`` first and then merged into the table by id.
    Returns the repair log table.
    """
    storage.recover_interrupted_replace(history.spark, history.path)
    condition = col("weather_condition")
    observed = col("observed")
    is_weather_missing = condition.isNull() | (condition == FALLBACK_CONDITION)
    corrections = materialize(
        asof_join(
            history.read().filter(is_weather_missing),
            "event_time",
            timeline,
            "observed",
        )
        .filter(observed.isNotNull())
        .select(
            "id",
            "event_time",
            observed.weather_condition.alias("new_condition"),
            observed.temperature.alias("new_temperature"),
        )
    )
    repair_log = DatedTable(
        history.spark, log_path, WEATHER_REPAIRS_SCHEMA, "event_time", ("id",)
    )
    repair_log.create_if_absent().append(corrections, skip_stored=True)

    affected_partitions = history.read_dates_of(corrections)
    corrections_by_id = broadcast_if_small(corrections.drop("event_time"))
    # Rows with valid weather need no correction, so exclude them from the join and its shuffle.
    merged = (
        affected_partitions.filter(is_weather_missing)
        .join(corrections_by_id, "id", "left")
        .withColumns(
            {
                "weather_condition": coalesce("new_condition", "weather_condition"),
                "temperature": coalesce("new_temperature", "temperature"),
            }
        )
        .select(*affected_partitions.columns)
    )
    history.replace_dates(
        affected_partitions.filter(~is_weather_missing).unionByName(merged)
    )
    return repair_log


def downsample_old_rows(
    history: DatedTable,
    cutoff: datetime | str,
    archive_path: str,
    period_s: int = PANEL_PERIOD_S,
) -> DatedTable:
    """Downsample rows before ``cutoff`` to the latest per vehicle and period. Returns the archive.

    Rows are archived before they are deleted, so a failure between the two steps loses no data.
    """
    storage.recover_interrupted_replace(history.spark, history.path)
    is_old = col("event_time") < instant(cutoff)
    group_keys = [period_number("event_time", period_s), "vehicle_id"]

    def downsample(df: DataFrame) -> DataFrame:
        return top_n_per_key(df.filter(is_old), group_keys, [desc("event_time"), "id"])

    old_rows = (
        history.scan().filter(col(DATE_COLUMN) <= as_utc(cutoff).date()).filter(is_old)
    )
    to_archive = materialize(
        old_rows.join(downsample(old_rows).select("id"), "id", "left_anti")
    )

    archive = stores.history_table(history.spark, archive_path)
    archive.append(to_archive, skip_stored=True)
    affected_partitions = history.read_dates_of(to_archive)
    history.replace_dates(
        downsample(affected_partitions).unionByName(affected_partitions.filter(~is_old))
    )
    return archive
