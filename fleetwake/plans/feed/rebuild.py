"""The end-to-end pipeline as a single batch job, from raw responses to dashboard metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if

from fleetwake.concurrency import run_concurrently
from fleetwake.config import DEFAULT_RULES, PANEL_PERIOD_S, PUBLISHED_ROUTES, PingRules
from fleetwake.functions.clock import period_start
from fleetwake.operators import enrichment, feed, messages, weather
from fleetwake.sources import storage, stores
from fleetwake.sources.stores import ProcessorStores
from fleetwake.workspace import materialize, persisted

_REBUILD_TAG = "rebuilt"


def rebuild_from_responses(
    vehicle_responses: DataFrame,
    weather_responses: DataFrame,
    output_dir: str,
    routes: Sequence[str] = PUBLISHED_ROUTES,
    rules: PingRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish and process the responses, and return route panel metrics for the rebuilt history.

    Writes ``messages``, ``quarantine``, ``history`` and ``status`` under ``output_dir``,
    overwriting the output of any previous run.
    """
    spark = vehicle_responses.sparkSession
    timeline = materialize(weather.build_timeline(weather_responses))
    batch_messages = feed.build_batch_messages(vehicle_responses, timeline, routes)
    with storage.replacing(spark, output_dir) as staging_dir:
        topic = stores.message_folder(spark, f"{staging_dir}/messages")
        topic.add(batch_messages, _REBUILD_TAG)
        _process_topic(topic.read(), ProcessorStores.under(spark, staging_dir), rules)
    return (
        ProcessorStores.under(spark, output_dir)
        .history.read()
        .groupBy(period_start("event_time", PANEL_PERIOD_S).alias("time"), "route_id")
        .agg(
            count("*").alias("pings"),
            avg("speed").alias("avg_speed"),
            count_if("is_delayed").alias("delayed_pings"),
            F.min("temperature").alias("min_temperature"),
        )
    )


def _process_topic(topic: DataFrame, sinks: ProcessorStores, rules: PingRules) -> None:
    decoded = materialize(
        messages.drop_unused_text(messages.decode(topic, rules.time_zone))
    )
    with persisted(
        enrichment.enrich(messages.filter_valid(decoded), rules=rules)
    ) as enriched:
        run_concurrently(
            topic.sparkSession,
            lambda: sinks.history.append(enrichment.history_rows(enriched)),
            lambda: sinks.status.upsert(
                enrichment.to_status_rows(enriched.filter("is_newest")), _REBUILD_TAG
            ),
            lambda: sinks.quarantine.append(messages.filter_rejected(decoded)),
        )
