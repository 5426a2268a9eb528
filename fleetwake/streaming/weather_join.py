"""Join the live vehicle and weather feeds to count pings per weather observation and route.

An observation is valid for an unknown duration and may arrive after the polls it covers, so no
watermark could bound a stream-stream join. Instead, both feeds are summarized and stored. Each
batch recomputes the join and overwrites the result only from the earliest time it could affect.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, unix_micros

from fleetwake.config import PUBLISHED_ROUTES
from fleetwake.operators import feed, weather
from fleetwake.schemas import BIGINT, STRING, TIMESTAMP, record
from fleetwake.sources.dated_table import DatedTable
from fleetwake.sources.keyed_table import KeyedTable
from fleetwake.streaming.job import MicroBatch, StreamJob
from fleetwake.workspace import persisted

_PING_COUNTS_SCHEMA = record(
    poll_id=BIGINT, polled_at=TIMESTAMP, rt=STRING, pings=BIGINT
)
_SERVICE_SCHEMA = record(
    fetch_id=BIGINT,
    fetched_at=TIMESTAMP,
    rt=STRING,
    weather_condition=STRING,
    pings=BIGINT,
    last_polled_at=TIMESTAMP,
)


def service_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of ping counts per weather observation and route."""
    key_cols = ("fetch_id", "fetched_at", "rt")
    return KeyedTable(spark, path, _SERVICE_SCHEMA, key_cols, time_column="fetched_at")


def build_weather_join_job(
    vehicle_responses_df: DataFrame,
    weather_responses_df: DataFrame,
    service: KeyedTable,
    checkpoint: str,
    routes: Sequence[str] = PUBLISHED_ROUTES,
) -> StreamJob:
    """Build a job that updates ``service`` from both streams, handling late and duplicate data."""
    spark = vehicle_responses_df.sparkSession
    ping_counts = DatedTable(
        spark,
        f"{checkpoint}/tallies",
        _PING_COUNTS_SCHEMA,
        "polled_at",
        ("poll_id", "polled_at", "rt"),
    ).create_if_absent()
    timeline = KeyedTable(
        spark,
        f"{checkpoint}/timeline",
        weather.TIMELINE_SCHEMA,
        ("valid_from",),
        "fetch_id",
    )

    def process_batch(batch: MicroBatch) -> None:
        polls_df = feed.deduplicate_polls(batch.rows.filter(col("poll_id").isNotNull()))
        pings_df = feed.filter_by_routes(feed.flatten(polls_df), routes)
        with persisted(
            pings_df.groupBy(*ping_counts.key).agg(count("*").alias("pings"))
        ) as counts_df:
            ping_counts.append(counts_df, skip_stored=True)
        fetches_df = batch.rows.filter(col("fetch_id").isNotNull())
        timeline.upsert(weather.build_timeline(fetches_df), batch.tag)
        timeline_df = timeline.read()
        if cutoff := _last_observation_before(batch.rows, timeline_df):
            service.replace_from(
                cutoff,
                _aggregate_service(ping_counts.read_from(cutoff), timeline_df),
                batch.tag,
            )
        else:
            service.replace(
                _aggregate_service(ping_counts.read(), timeline_df), batch.tag
            )

    combined_df = vehicle_responses_df.unionByName(
        weather_responses_df, allowMissingColumns=True
    )
    return StreamJob(combined_df, process_batch, checkpoint)


def _last_observation_before(
    batch_df: DataFrame, timeline_df: DataFrame
) -> datetime | None:
    """Return the last observation time before the batch, if any. Earlier results are unaffected."""
    batch_start = batch_df.agg(F.min(coalesce("polled_at", "fetched_at"))).scalar()
    preceding_df = timeline_df.filter(col("valid_from") < batch_start)
    micros = preceding_df.agg(F.max(unix_micros("valid_from"))).first()[0]
    if micros is None:
        return None
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)


def _aggregate_service(counts_df: DataFrame, timeline_df: DataFrame) -> DataFrame:
    return (
        weather.with_weather(counts_df, "polled_at", timeline_df)
        .groupBy("fetch_id", "fetched_at", "rt", "weather_condition")
        .agg(F.sum("pings").alias("pings"), F.max("polled_at").alias("last_polled_at"))
    )
