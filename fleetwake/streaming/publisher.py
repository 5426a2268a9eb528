"""The publisher: convert raw vehicle responses into keyed ping messages enriched with weather."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from fleetwake import schemas
from fleetwake.config import PUBLISHED_ROUTES
from fleetwake.operators import feed, weather
from fleetwake.sources import storage, stores
from fleetwake.streaming.job import MicroBatch, StreamJob
from fleetwake.workspace import materialize, persisted

_log = logging.getLogger(__name__)


def publisher(
    responses_df: DataFrame,
    weather_path: str,
    topic: stores.Topic,
    checkpoint: str,
    routes: Sequence[str] = PUBLISHED_ROUTES,
    heartbeat_path: str | None = None,
) -> StreamJob:
    """Publish one message per ping on ``routes`` from a stream of vehicle responses.

    Every poll, even a failed or empty one, is recorded in the heartbeat table at ``heartbeat_path``
    (under the checkpoint by default). That table also serves as the deduplication state: a poll is
    published once, however late a duplicate arrives. Late polls are sequenced after those already
    published.

    Each micro-batch uses the weather responses available at ``weather_path`` when it runs. Delivery
    is exactly-once for a file-based topic; Kafka may receive a batch again after a failure.
    """
    spark = responses_df.sparkSession
    heartbeats = stores.heartbeat_table(
        spark, heartbeat_path or f"{checkpoint}/heartbeats"
    )
    read_timeline = _make_cached_timeline_reader(weather_path)
    last_seq = 0

    def publish_batch(batch: MicroBatch) -> None:
        nonlocal last_seq
        if batch.may_be_replay:
            last_seq = topic.last_seq()
        blocks = batch.plan_ahead("poll_id", feed.POLLS_PER_TASK)
        published_df = heartbeats.read_times_of(batch.rows)
        timeline_df = read_timeline(batch.rows.sparkSession)
        polls_df = feed.prepare_polls(
            batch.rows, timeline_df, routes, blocks, published_df
        )
        with persisted(polls_df):
            poll_stats = feed.tally(polls_df)
            topic.publish(
                feed.build_messages(polls_df, poll_stats, last_seq), batch.tag
            )
            heartbeats.append(polls_df)
        last_seq += sum(row.records for row in poll_stats)
        _log_heartbeat(poll_stats)

    return StreamJob(responses_df, publish_batch, checkpoint)


def _log_heartbeat(poll_stats: Sequence[Row]) -> None:
    """Log poll counts by outcome, at warning level if every poll in a non-empty batch failed."""
    outcome_counts = Counter()
    for row in poll_stats:
        outcome_counts[row.outcome] += row.polls
    level = (
        logging.WARNING
        if outcome_counts and "ok" not in outcome_counts
        else logging.INFO
    )
    message_count = sum(row.records for row in poll_stats)
    _log.log(
        level,
        "Published %d messages. Polls by outcome: %s",
        message_count,
        dict(outcome_counts),
    )


def _make_cached_timeline_reader(
    weather_path: str,
) -> Callable[[SparkSession], DataFrame]:
    """Return a reader that caches the weather timeline until its set of input files changes."""
    cached_files, timeline_df = None, None

    def read_timeline(spark: SparkSession) -> DataFrame:
        nonlocal cached_files, timeline_df
        weather_df = storage.read_folders(
            spark, [weather_path], schemas.WEATHER_RESPONSES_SCHEMA
        )
        input_files = set(weather_df.inputFiles())
        if input_files != cached_files:
            cached_files, timeline_df = input_files, materialize(
                weather.build_timeline(weather_df)
            )
        return timeline_df

    return read_timeline
