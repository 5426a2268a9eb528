"""The command line: ``python -m fleetwake <command>``, or the same through ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetwake import schemas
from fleetwake.catalog import named_queries
from fleetwake.config import PUBLISHED_ROUTES, STATUS_KEY_PREFIX, PingRules
from fleetwake.functions.clock import as_utc
from fleetwake.operators import enrichment, weather
from fleetwake.operators.fixes import deduplicate_narrow_fixes, deduplicate_fixes
from fleetwake.plans.dashboard import panels as dashboard
from fleetwake.plans.feed.rebuild import rebuild_from_responses
from fleetwake.plans.history import loading, maintenance
from fleetwake.plans.models import arrival_times, delay_risk
from fleetwake.plans.pings import mending
from fleetwake.plans.summaries.route_speed import RouteSpeedSummary
from fleetwake.plans.tracks.drawing import export_day_tracks
from fleetwake.session import build_session
from fleetwake.sources import storage, stores
from fleetwake.sources.dashboard_view import DashboardView
from fleetwake.sources.database import SETTINGS_PREFIX, HistoryDatabase
from fleetwake.sources.dated_table import SCHEMA_FILE, DatedTable
from fleetwake.sources.kafka import KafkaTopic
from fleetwake.sources.load_folder import LoadFolder
from fleetwake.sources.stores import ProcessorStores
from fleetwake.streaming import events, panels, scoring, sessions, stalls, weather_join
from fleetwake.streaming.job import StreamJob
from fleetwake.streaming.processor import last_fix_table, processor, status_updater
from fleetwake.streaming.publisher import publisher
from fleetwake.streaming.system import (
    DEFAULT_FLUSH_INTERVAL,
    LiveSystem,
    build_live_system,
)

# The jobs that follow the message topic into one store: how to open the store, and the job.
CONSUMERS = {
    "status": (stores.status_table, status_updater),
    "reports": (events.report_table, events.deduplicator),
    "transitions": (events.transition_table, events.geofence_watcher),
    "stalls": (stalls.alert_table, stalls.stall_watcher),
    "sessions": (sessions.session_table, sessions.session_tracker),
    "route-speeds": (RouteSpeedSummary, panels.route_speed_updater),
    "occupancy": (panels.occupancy_table, panels.occupancy_counter),
    "reject-rates": (panels.reject_rate_table, panels.reject_monitor),
    "busiest-cells": (panels.ranking_table, panels.busiest_cell_tracker),
}

PANELS = {
    "route-speeds": dashboard.route_speeds,
    "recent-positions": dashboard.recent_positions,
    "geometry-track": dashboard.geometry_track,
}

Options = argparse.Namespace


def publish(spark: SparkSession, options: Options) -> None:
    """Turn landed vehicle responses into ping messages."""
    responses = LoadFolder(
        spark, options.responses, schemas.VEHICLE_RESPONSES_SCHEMA
    ).stream()
    topic = _open_topic(spark, options.topic)
    routes = options.routes
    job = publisher(
        responses,
        options.weather,
        topic,
        options.checkpoint,
        routes,
        options.heartbeats,
    )
    _run(job, options)


def process(spark: SparkSession, options: Options) -> None:
    """Process ping messages into the history, the live status and the quarantine."""
    source = _open_topic(spark, options.topic).stream()
    into = _build_processor_stores(spark, options)
    _run(
        processor(source, into, options.checkpoint, _build_ping_rules(options)), options
    )


def run_live(spark: SparkSession, options: Options) -> None:
    """Run the publisher and the processor together, from landed responses to the stores."""
    system = build_live_system(
        LoadFolder(spark, options.responses, schemas.VEHICLE_RESPONSES_SCHEMA).stream(),
        options.weather,
        _open_topic(spark, options.topic),
        _build_processor_stores(spark, options),
        options.checkpoint,
        options.routes,
        _build_ping_rules(options),
        options.flush_every,
    )
    _run(system, options)


def follow(spark: SparkSession, options: Options) -> None:
    """Keep one live table current from the ping messages."""
    open_store, define_job = CONSUMERS[options.job]
    source = _open_topic(spark, options.topic).stream()
    store = open_store(spark, options.output)
    _run(
        define_job(source, store, options.checkpoint, _build_ping_rules(options)),
        options,
    )


def join_weather(spark: SparkSession, options: Options) -> None:
    """Count the pings under each weather observation, from both landed feeds."""
    job = weather_join.build_weather_join_job(
        LoadFolder(spark, options.responses, schemas.VEHICLE_RESPONSES_SCHEMA).stream(),
        LoadFolder(spark, options.weather, schemas.WEATHER_RESPONSES_SCHEMA).stream(),
        weather_join.service_table(spark, options.output),
        options.checkpoint,
        options.routes,
    )
    _run(job, options)


def train_risk(spark: SparkSession, options: Options) -> None:
    """Fit a delay-risk model on the whole history and save it."""
    examples = delay_risk.examples(
        _read_input(spark, options.history, schemas.HISTORY_SCHEMA)
    )
    delay_risk.DelayRiskModel.fit(examples).save(options.model)


def score_risk(spark: SparkSession, options: Options) -> None:
    """Score the ping messages with a saved delay-risk model."""
    source = _open_topic(spark, options.topic).stream()
    scores = scoring.score_table(spark, options.output)
    job = scoring.risk_scorer(
        source, options.model, scores, options.checkpoint, _build_ping_rules(options)
    )
    _run(job, options)


def train_arrivals(spark: SparkSession, options: Options) -> None:
    """Fit an arrival-time model on the whole history and save it."""
    fixes = deduplicate_fixes(
        _read_input(spark, options.history, schemas.HISTORY_SCHEMA)
    )
    arrival_times.ArrivalModel(spark, options.model).fit(
        arrival_times.build_training_examples(fixes)
    )


def predict_arrivals(spark: SparkSession, options: Options) -> None:
    """Keep each vehicle's arrival time current from the ping messages, with a saved model."""
    source = _open_topic(spark, options.topic).stream()
    rules = _build_ping_rules(options)
    arrivals = scoring.arrival_table(spark, options.output)
    job = scoring.arrival_predictor(
        source, options.model, arrivals, options.checkpoint, rules
    )
    _run(job, options)


def rebuild(spark: SparkSession, options: Options) -> None:
    """Run landed responses through every stage in one batch."""
    rebuild_from_responses(
        _read_input(spark, options.responses, schemas.VEHICLE_RESPONSES_SCHEMA),
        _read_input(spark, options.weather, schemas.WEATHER_RESPONSES_SCHEMA),
        options.output,
        options.routes,
        _build_ping_rules(options),
    ).orderBy("time", "route_id").show()


def load_history(spark: SparkSession, options: Options) -> None:
    """Bulk-load history rows into the history table."""
    rows = _read_input(spark, options.rows, schemas.HISTORY_SCHEMA)
    loading.load_history(rows, options.history, options.refused)


def append_backlog(spark: SparkSession, options: Options) -> None:
    """Process stored messages into the history table in one batch."""
    backlog = _read_input(spark, options.messages, schemas.MESSAGES_SCHEMA)
    loading.append_backlog(
        backlog, options.history, options.quarantine, _build_ping_rules(options)
    )


def recover_rejects(spark: SparkSession, options: Options) -> None:
    """Replay the quarantined messages that can be mended into the history and the live status."""
    into = ProcessorStores(
        _open_history_table(spark, options),
        stores.status_table(spark, options.status),
        stores.quarantine_table(
            spark, _require_existing_table(spark, options.quarantine)
        ),
    )
    last_fixes = (
        last_fix_table(spark, options.checkpoint) if options.checkpoint else None
    )
    effects = mending.replay_quarantine(into, _build_ping_rules(options), last_fixes)
    effects.groupBy("replay_effect").count().show()


def load_dashboards(spark: SparkSession, options: Options) -> None:
    """Load history rows into the database, under the table and column names that dashboards use."""
    view = DashboardView.over(_get_configured_database(spark)).create_if_absent()
    loading.load_database(
        _read_input(spark, options.rows, schemas.HISTORY_SCHEMA),
        view.stored,
        options.refused,
    )


def merge_files(spark: SparkSession, options: Options) -> None:
    """Merge the small files that streaming leaves in the history table."""
    dates = _open_history_table(spark, options).merge_small_files()
    print(f"Merged the files of {len(dates)} dates.")


def compact(spark: SparkSession, options: Options) -> None:
    """Write a copy of the history without repeated reports."""
    maintenance.compact(
        _read_input(spark, options.history, schemas.HISTORY_SCHEMA), options.output
    )


def repair_weather(spark: SparkSession, options: Options) -> None:
    """Replace fallback weather in the history table with landed observations."""
    timeline = weather.build_timeline(
        _read_input(spark, options.weather, schemas.WEATHER_RESPONSES_SCHEMA)
    )
    maintenance.repair_weather(
        _open_history_table(spark, options), timeline, options.log
    )


def thin(spark: SparkSession, options: Options) -> None:
    """Thin the history table before a cutoff time, archiving what is removed."""
    history = _open_history_table(spark, options)
    maintenance.downsample_old_rows(history, options.cutoff, options.archive)


def summarise(spark: SparkSession, options: Options) -> None:
    """Merge new history rows into the five-minute route speed summary."""
    history = _read_input(spark, options.history, schemas.HISTORY_SCHEMA)
    RouteSpeedSummary(spark, options.output).catch_up(history)


def export_tracks(spark: SparkSession, options: Options) -> None:
    """Export each vehicle's daily path as line geometry."""
    fixes = deduplicate_narrow_fixes(
        _read_input(spark, options.history, schemas.HISTORY_SCHEMA)
    )
    export_day_tracks(fixes, options.output)


def panel(spark: SparkSession, options: Options) -> None:
    """Compute a dashboard panel from the history, by default over the last hour."""
    now = as_utc(options.now or datetime.now(timezone.utc))
    end = as_utc(options.end or now)
    start = options.start or end - timedelta(hours=1)
    history = _get_optional_database(spark, options) or _open_history_table(
        spark, options
    )
    clock = {"now": now} if options.name == "recent-positions" else {}
    _write_or_show(
        PANELS[options.name](history.read_between(start, end), start, end, **clock),
        options,
    )


def status(spark: SparkSession, options: Options) -> None:
    """Look up the status entries that have not expired, of all vehicles or of some."""
    entries = stores.status_table(spark, options.status).read()
    if options.vehicles:
        keys = [STATUS_KEY_PREFIX + vehicle for vehicle in options.vehicles]
        entries = entries.filter(entries.status_key.isin(keys))
    _write_or_show(entries.filter(enrichment.is_live(options.now)), options)


def superseded(spark: SparkSession, options: Options) -> None:
    """List the folders of a store that no job or reader needs any more."""
    for path in stores.superseded_paths(spark, options.store):
        print(path)


def query(spark: SparkSession, options: Options) -> None:
    """Run a named query on a data folder, and show or store its result."""
    function = named_queries()[options.name]
    parameters = inspect.signature(function).parameters
    arguments = {}
    for name, text in options.set:
        if name not in list(parameters)[2:]:
            raise SystemExit(f"{options.name} has no parameter {name}.")
        kind = parameters[name].annotation
        arguments[name] = kind(text) if kind in (int, float) else text
    _write_or_show(function(spark, options.data, **arguments), options)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that ``arguments``, by default those of the process, ask for."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, function in named_queries().items():
            print(f"{name:32}{inspect.getdoc(function)}")
        return
    logging.basicConfig()
    logging.getLogger("fleetwake").setLevel(logging.INFO)
    options.run(build_session(options.master, dict(options.conf)), options)


def _read_input(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return storage.read_folders(spark, [path], schema)


def _require_existing_table(spark: SparkSession, path: str) -> str:
    """``path`` if it holds a dated table, so that a mistyped one does not become an empty table."""
    if SCHEMA_FILE not in storage.list_child_names(spark, path):
        raise SystemExit(f"There is no table at {path}.")
    return path


def _open_history_table(spark: SparkSession, options: Options) -> DatedTable:
    return stores.history_table(spark, _require_existing_table(spark, options.history))


def _get_optional_database(
    spark: SparkSession, options: Options
) -> HistoryDatabase | None:
    """The configured database, if the options ask for it in place of a history folder."""
    return _get_configured_database(spark) if options.history == "database" else None


def _get_configured_database(spark: SparkSession) -> HistoryDatabase:
    database = HistoryDatabase.configured(spark)
    if database is None:
        raise SystemExit(f"Set {SETTINGS_PREFIX}url to keep the history in a database.")
    return database


def _build_processor_stores(spark: SparkSession, options: Options) -> ProcessorStores:
    database = _get_optional_database(spark, options)
    return ProcessorStores(
        (
            database.create_if_absent()
            if database
            else stores.history_table(spark, options.history)
        ),
        stores.status_table(spark, options.status),
        stores.quarantine_table(spark, options.quarantine),
    )


def _open_topic(spark: SparkSession, address: str) -> stores.Topic:
    if address.startswith("kafka://"):
        return KafkaTopic.at(spark, address)
    return stores.message_folder(spark, address)


def _build_ping_rules(options: Options) -> PingRules:
    return PingRules(time_zone=options.time_zone)


def _run(job: StreamJob | LiveSystem, options: Options) -> None:
    if options.once:
        job.catch_up()
    else:
        job.start(options.every).awaitTermination()


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    assignments = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser = argparse.ArgumentParser(
        "fleetwake", description="Bus position analytics on Spark."
    )
    parser.add_argument("--master", help="where Spark runs, unless spark-submit says")
    parser.add_argument("--conf", help="a Spark setting", **assignments)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    commands.add_parser("list", help="List the named queries.")

    live, topic, zone, routes = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    live.add_argument(
        "--checkpoint", required=True, help="where the job keeps progress and state"
    )
    live.add_argument(
        "--every", default="15 seconds", help="the time between micro-batches"
    )
    live.add_argument(
        "--once", action="store_true", help="stop after the input that is there"
    )
    topic.add_argument(
        "--topic", required=True, help="a message folder, or kafka://SERVERS/TOPIC"
    )
    zone.add_argument(
        "--time-zone", default="UTC", help="the time zone of the feed's clock"
    )
    routes.add_argument(
        "--routes", nargs="+", default=PUBLISHED_ROUTES, help="the routes to use"
    )

    history, clock, result = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    history.add_argument("--history", required=True, help="a folder, or 'database'")
    clock.add_argument("--now", help="a UTC time to use in place of the present")
    result.add_argument("--output", help="a new folder for the result, as Parquet")

    def add(
        run: Callable[[SparkSession, Options], None],
        required: Sequence[str],
        *shared: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        summary = inspect.getdoc(run)
        command = commands.add_parser(
            name, help=summary, description=summary, parents=shared
        )
        command.set_defaults(run=run)
        for option in required:
            command.add_argument(f"--{option}", required=True)
        return command

    published = add(publish, ["responses", "weather"], topic, live, routes)
    published.add_argument(
        "--heartbeats", help="where polls are recorded, if not in the checkpoint"
    )
    folders = ["responses", "weather", "status", "quarantine"]
    whole = add(run_live, folders, history, topic, live, routes, zone)
    whole.add_argument(
        "--flush-every", default=DEFAULT_FLUSH_INTERVAL, help="between store writes"
    )
    add(process, ["status", "quarantine"], history, topic, live, zone)
    add(follow, ["output"], topic, live, zone).add_argument("job", choices=CONSUMERS)
    add(join_weather, ["responses", "weather", "output"], live, routes)
    add(train_risk, ["history", "model"])
    add(score_risk, ["model", "output"], topic, live, zone)
    add(train_arrivals, ["history", "model"])
    add(predict_arrivals, ["model", "output"], topic, live, zone)
    add(rebuild, ["responses", "weather", "output"], routes, zone)
    add(load_history, ["rows", "history", "refused"])
    add(append_backlog, ["messages", "history", "quarantine"], zone)
    add(load_dashboards, ["rows", "refused"])
    recovered = add(recover_rejects, ["quarantine", "history", "status"], zone)
    recovered.add_argument(
        "--checkpoint", help="that of the stopped processor, to keep it in step"
    )
    add(merge_files, ["history"])
    add(compact, ["history", "output"])
    add(repair_weather, ["history", "weather", "log"])
    add(thin, ["history", "cutoff", "archive"])
    add(summarise, ["history", "output"])
    add(export_tracks, ["history", "output"])
    add(superseded, ["store"])
    add(status, ["status"], clock, result).add_argument(
        "--vehicles", nargs="+", metavar="ID"
    )

    shown = add(panel, [], history, clock, result)
    shown.add_argument("name", choices=PANELS)
    shown.add_argument("--start", help="the first UTC time of the range")
    shown.add_argument("--end", help="the last UTC time of the range")

    named = add(query, ["data"], result)
    named.add_argument(
        "name", choices=named_queries(), metavar="name", help="see the list command"
    )
    named.add_argument("--set", help="a parameter of the query", **assignments)
    return parser
