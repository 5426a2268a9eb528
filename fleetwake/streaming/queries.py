"""Queries that replay input tables through a streaming job and return the job's stored output."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from fleetwake.operators import enrichment, messages
from fleetwake.operators.fixes import deduplicate_fixes
from fleetwake.operators.sequences import with_row_number
from fleetwake.plans.models import arrival_board, arrival_times, delay_risk
from fleetwake.plans.pings import mending
from fleetwake.plans.summaries.route_speed import RouteSpeedSummary
from fleetwake.sources import stores, tables
from fleetwake.sources.kafka import RecordFolder
from fleetwake.sources.stores import ProcessorStores
from fleetwake.streaming import (
    events,
    panels,
    recovery,
    scoring,
    sessions,
    stalls,
    weather_join,
)
from fleetwake.streaming.job import StreamJob
from fleetwake.streaming.processor import processor, status_updater
from fleetwake.streaming.publisher import publisher
from fleetwake.streaming.replay import Replay, run_to_end
from fleetwake.streaming.system import DEFAULT_FLUSH_INTERVAL, build_live_system
from fleetwake.workspace import new_folder

Store = TypeVar("Store")


def _replay_messages(
    spark: SparkSession,
    data_dir: str,
    define_job: Callable[[DataFrame, Store, str], StreamJob],
    store: Store,
) -> Store:
    replay = Replay(tables.ping_messages(spark, data_dir), "seq")
    run_to_end(
        define_job(replay.stream(), store, new_folder(spark, "checkpoint")), replay
    )
    return store


def _read_history_with_status_flag(sinks: ProcessorStores) -> DataFrame:
    status_flags_df = sinks.status.read().selectExpr("seq AS id", "true AS in_status")
    return (
        sinks.history.read()
        .join(status_flags_df, "id", "left")
        .fillna({"in_status": False})
    )


def feed_publish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the publisher on the raw responses and return the published messages, decoded."""
    replay = Replay(tables.vehicle_responses(spark, data_dir), "poll_id")
    topic = stores.message_folder(spark, new_folder(spark, "topic"))
    weather_path = tables.get_table_path(data_dir, "weather_responses")
    job = publisher(
        replay.stream(), weather_path, topic, new_folder(spark, "checkpoint")
    )
    run_to_end(job, replay)
    return messages.decode(topic.read()).select(
        "poll_id",
        "array_index",
        "msg_key",
        "vid",
        "rt",
        "tmstmp",
        "lat",
        "lon",
        "weather_condition",
        "temperature",
        "wind_speed",
        "timestamp_produced",
    )


def ping_processor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the processor and return its history, flagging rows that are also in the live status."""
    sinks = ProcessorStores.under(spark, new_folder(spark, "stores"))
    return _read_history_with_status_flag(
        _replay_messages(spark, data_dir, processor, sinks)
    )


def feed_to_stores_stream(
    spark: SparkSession,
    data_dir: str,
    partitions: int = 8,
    flush_every: str = DEFAULT_FLUSH_INTERVAL,
) -> DataFrame:
    """Run the publisher and processor end to end and return the history, numbered per vehicle."""
    replay = Replay(tables.vehicle_responses(spark, data_dir), "poll_id")
    sinks = ProcessorStores.under(spark, new_folder(spark, "stores"))
    system = build_live_system(
        replay.stream(),
        tables.get_table_path(data_dir, "weather_responses"),
        RecordFolder(spark, new_folder(spark, "topic"), partitions),
        sinks,
        new_folder(spark, "checkpoint"),
        flush_every=flush_every,
    )
    run_to_end(system, replay)
    numbered_df = with_row_number(
        _read_history_with_status_flag(sinks).drop("geom"),
        "vehicle_id",
        "id",
        "ping_no",
    )
    key_cols = ["vehicle_id", "ping_no"]
    return numbered_df.select(*key_cols, *numbered_df.drop("id", *key_cols).columns)


def stream_poll_heartbeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the publisher with a mid-stream restart and return the recorded outcome of each poll."""
    replay = Replay(tables.vehicle_responses(spark, data_dir), "poll_id")
    heartbeat_path = new_folder(spark, "heartbeats")
    job = publisher(
        replay.stream(),
        tables.get_table_path(data_dir, "weather_responses"),
        stores.message_folder(spark, new_folder(spark, "topic")),
        new_folder(spark, "checkpoint"),
        heartbeat_path=heartbeat_path,
    )
    replay.land_next()
    job.catch_up()
    run_to_end(job, replay)
    return stores.heartbeat_table(spark, heartbeat_path).read()


def quarantine_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processor's history after replaying repaired messages from quarantine."""
    sinks = ProcessorStores.under(spark, new_folder(spark, "stores"))
    effects_df = mending.replay_quarantine(
        _replay_messages(spark, data_dir, processor, sinks)
    )
    output_cols = [
        "id",
        "vehicle_id",
        "event_time",
        "latitude",
        "longitude",
        "geom",
        "speed",
        "in_status",
    ]
    effect = coalesce("replay_effect", lit("kept")).alias("replay_effect")
    return (
        _read_history_with_status_flag(sinks)
        .join(effects_df, "id", "left")
        .select(*output_cols, effect)
    )


def ping_processor_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-vehicle history and status totals after a processor stop, crash and restart."""
    sinks = ProcessorStores.under(spark, new_folder(spark, "stores"))
    replay = Replay(tables.ping_messages(spark, data_dir), "seq")
    recovery.simulate_crash_recovery(replay, sinks, new_folder(spark, "checkpoint"))
    return recovery.compute_store_totals(sinks)


def live_status_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the messages into a copy of the existing status store and flag the live entries."""
    status = stores.status_table(spark, new_folder(spark, "status"))
    status.upsert(tables.vehicle_status(spark, data_dir), "initial")
    _replay_messages(spark, data_dir, status_updater, status)
    as_of = messages.last_arrival(tables.ping_messages(spark, data_dir))
    return status.read().withColumn("is_live", enrichment.is_live(as_of))


def stream_dedup_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return position reports without the duplicates caused by fast polling and send retries."""
    reports = events.report_table(spark, new_folder(spark, "reports"))
    return _replay_messages(spark, data_dir, events.deduplicator, reports).read()


def stream_geofence_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one event for each time a vehicle entered or exited downtown."""
    transitions = events.transition_table(spark, new_folder(spark, "transitions"))
    return _replay_messages(
        spark, data_dir, events.geofence_watcher, transitions
    ).read()


def stream_stall_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each time a reporting vehicle was stationary for ten minutes."""
    alerts = stalls.alert_table(spark, new_folder(spark, "alerts"))
    return _replay_messages(spark, data_dir, stalls.stall_watcher, alerts).read()


def stream_live_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's sessions, from coming online until its live status expired."""
    table = sessions.session_table(spark, new_folder(spark, "sessions"))
    _replay_messages(spark, data_dir, sessions.session_tracker, table)
    return sessions.sessions_as_of(
        table, messages.last_arrival(tables.ping_messages(spark, data_dir))
    )


def stream_route_speed_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute route speed panel, updated incrementally from the messages."""
    summary = RouteSpeedSummary(spark, new_folder(spark, "route-speeds"))
    _replay_messages(spark, data_dir, panels.route_speed_updater, summary)
    return summary.read().drop("last_id")


def stream_downtown_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return downtown vehicle and route counts over a 15-minute sliding window."""
    occupancy = panels.occupancy_table(spark, new_folder(spark, "occupancy"))
    return _replay_messages(spark, data_dir, panels.occupancy_counter, occupancy).read()


def stream_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's message counts, reject counts and reject rate per five-minute period."""
    counts = panels.reject_rate_table(spark, new_folder(spark, "reject-rates"))
    return panels.reject_rates(
        _replay_messages(spark, data_dir, panels.reject_monitor, counts)
    )


def stream_busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid cells that account for at least 0.5% of all pings."""
    rankings = panels.ranking_table(spark, new_folder(spark, "busiest-cells"))
    return _replay_messages(
        spark, data_dir, panels.busiest_cell_tracker, rankings
    ).read()


def stream_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ping counts per weather observation and route, reading both feeds as streams."""
    vehicle_replay = Replay(tables.vehicle_responses(spark, data_dir), "poll_id")
    weather_replay = Replay(tables.weather_responses(spark, data_dir), "fetch_id")
    service = weather_join.service_table(spark, new_folder(spark, "service"))
    job = weather_join.build_weather_join_job(
        vehicle_replay.stream(),
        weather_replay.stream(),
        service,
        new_folder(spark, "checkpoint"),
    )
    run_to_end(job, vehicle_replay, weather_replay)
    return service.read().drop("fetched_at")


def stream_delay_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a delay-risk model on the full stored history and score every ping."""
    model_path = new_folder(spark, "delay-risk-model")
    training_df = delay_risk.examples(tables.bus_history(spark, data_dir))
    delay_risk.DelayRiskModel.fit(training_df).save(model_path)

    replay = Replay(tables.ping_messages(spark, data_dir), "seq")
    scores = scoring.score_table(spark, new_folder(spark, "scores"))
    job = scoring.risk_scorer(
        replay.stream(), model_path, scores, new_folder(spark, "checkpoint")
    )
    run_to_end(job, replay)
    return scores.read().drop("received_at")


def stream_arrival_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live bus's ETA at its destination, updated incrementally from the messages."""
    model = arrival_times.ArrivalModel(spark, new_folder(spark, "arrival-model"))
    model.fit(
        arrival_times.build_training_examples(
            deduplicate_fixes(tables.bus_history(spark, data_dir))
        )
    )

    messages_df = tables.ping_messages(spark, data_dir)
    replay = Replay(messages_df, "seq")
    arrivals = scoring.arrival_table(spark, new_folder(spark, "arrivals"))
    checkpoint = new_folder(spark, "checkpoint")
    run_to_end(
        scoring.arrival_predictor(replay.stream(), model.path, arrivals, checkpoint),
        replay,
    )
    return arrival_board.filter_live_arrivals(
        arrivals.read(), messages.last_arrival(messages_df)
    )
