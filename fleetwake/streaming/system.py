"""The end-to-end live pipeline: publisher and processor streams connected by a topic."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetwake.config import DEFAULT_RULES, PUBLISHED_ROUTES, PingRules
from fleetwake.sources.stores import ProcessorStores, Topic
from fleetwake.streaming.job import StreamJob
from fleetwake.streaming.processor import processor
from fleetwake.streaming.publisher import publisher

DEFAULT_FLUSH_INTERVAL = "1 second"


class RunningSystem(NamedTuple):
    """Both running queries, upstream first, with ``StreamingQuery``-style control methods."""

    publishing: StreamingQuery
    processing: StreamingQuery

    def processAllAvailable(self) -> None:
        """Block until all landed responses have been processed and written to the stores."""
        for query in self:
            query.processAllAvailable()

    def awaitTermination(self) -> None:
        """Block until either query terminates, stop the other, and propagate any failure."""
        try:
            while not any(query.awaitTermination(1) for query in self):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop both queries. On restart, each resumes from its own checkpoint."""
        for query in self:
            query.stop()


@dataclass(frozen=True)
class LiveSystem:
    """Two jobs that share only the topic, so either can also be stopped or run independently."""

    publisher: StreamJob
    processor: StreamJob
    flush_every: str

    def start(self, trigger_interval: str = "0 seconds") -> RunningSystem:
        """Start both jobs, checking for new responses every ``trigger_interval`` until stopped."""
        return RunningSystem(
            self.publisher.start(trigger_interval),
            self.processor.start(self.flush_every),
        )

    def catch_up(self) -> None:
        """Process all currently available responses into the stores, then stop."""
        self.publisher.catch_up()
        self.processor.catch_up()


def build_live_system(
    responses_df: DataFrame,
    weather_path: str,
    topic: Topic,
    stores: ProcessorStores,
    checkpoint: str,
    routes: Sequence[str] = PUBLISHED_ROUTES,
    rules: PingRules = DEFAULT_RULES,
    flush_every: str = DEFAULT_FLUSH_INTERVAL,
) -> LiveSystem:
    """Build the pipeline from responses to ``stores``, writing at most once per ``flush_every``."""
    return LiveSystem(
        publisher(responses_df, weather_path, topic, f"{checkpoint}/publisher", routes),
        processor(topic.stream(), stores, f"{checkpoint}/processor", rules),
        flush_every,
    )
