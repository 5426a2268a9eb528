"""Jobs that update dashboard metrics directly from the message stream.

Allowed lateness is unbounded: a message is counted in its period no matter when it arrives.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, inline, lit

from fleetwake.concurrency import run_concurrently
from fleetwake.config import DEFAULT_RULES, PANEL_PERIOD_S, PingRules
from fleetwake.functions.clock import period_start
from fleetwake.functions.geo import (
    WORLD_BOUNDS,
    encode_cell_id,
    is_in_box,
    grid_cell,
    decode_cell_id,
)
from fleetwake.operators import enrichment, messages
from fleetwake.plans.summaries.route_speed import RouteSpeedSummary
from fleetwake.schemas import BIGINT, STRING, TIMESTAMP, record
from fleetwake.sources.dated_table import DatedTable
from fleetwake.sources.keyed_table import KeyedTable
from fleetwake.streaming.job import MicroBatch, StreamJob
from fleetwake.streaming.processor import last_fix_table
from fleetwake.workspace import persisted

_REJECT_COUNTS_SCHEMA = record(
    time=TIMESTAMP, messages=BIGINT, **dict.fromkeys(messages.REJECT_REASONS, BIGINT)
)
_PRESENCE_SCHEMA = record(
    seq=BIGINT, period=TIMESTAMP, vid=STRING, rt=STRING, pings=BIGINT
)
_OCCUPANCY_SCHEMA = record(
    window_start=TIMESTAMP, pings=BIGINT, vehicles=BIGINT, routes=BIGINT
)
_BUSIEST_CELLS_SCHEMA = record(
    cell_y=BIGINT, cell_x=BIGINT, pings=BIGINT, total_pings=BIGINT
)


def reject_rate_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of message and reject counts per arrival period; see ``reject_rates``."""
    return KeyedTable(spark, path, _REJECT_COUNTS_SCHEMA, ("time",), time_column="time")


def reject_rates(counts: KeyedTable) -> DataFrame:
    """Return each period's counts, with the fraction of its messages that were rejected."""
    reject_count = sum(col(reason) for reason in messages.REJECT_REASONS)
    return counts.read().withColumn("reject_share", reject_count / col("messages"))


def occupancy_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of risk zone ping, vehicle and route counts per sliding window."""
    return KeyedTable(
        spark, path, _OCCUPANCY_SCHEMA, ("window_start",), time_column="window_start"
    )


def ranking_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of grid cells with the most pings so far."""
    return KeyedTable(spark, path, _BUSIEST_CELLS_SCHEMA, ("cell_y", "cell_x"))


def route_speed_updater(
    source: DataFrame,
    summary: RouteSpeedSummary,
    checkpoint: str,
    rules: PingRules = DEFAULT_RULES,
) -> StreamJob:
    """Compute each ping's speed and aggregate it into ``summary`` by route and period."""
    last_fixes = last_fix_table(source.sparkSession, checkpoint)

    def update_summary(batch: MicroBatch) -> None:
        previous_fixes_df = last_fixes.read_keys_of(batch.rows, before=batch.tag)
        enriched_df = enrichment.enrich(batch.rows, previous_fixes_df, rules)
        speeds_df = enriched_df.withColumnsRenamed(
            {"seq": "id", "rt": "route_id", "velocity_kmh": "speed"}
        )
        run_concurrently(
            source.sparkSession,
            lambda: summary.add(speeds_df, batch.tag),
            lambda: last_fixes.upsert(enrichment.get_last_fixes(batch.rows), batch.tag),
        )

    pings_df = messages.decode_valid_pings(source, rules.time_zone)
    return StreamJob(
        pings_df.select(*enrichment.LAST_FIX.names, "rt"), update_summary, checkpoint
    )


def reject_monitor(
    source: DataFrame,
    counts: KeyedTable,
    checkpoint: str,
    rules: PingRules = DEFAULT_RULES,
) -> StreamJob:
    """Accumulate message totals and rejects by reason into ``counts``, per arrival period."""
    increments_df = messages.decode(source, rules.time_zone).select(
        period_start("received_at", PANEL_PERIOD_S).alias("time"),
        lit(1).alias("messages"),
        *[
            col("fault").eqNullSafe(reason).cast("int").alias(reason)
            for reason in messages.REJECT_REASONS
        ],
    )
    aggregations = dict.fromkeys(["messages", *messages.REJECT_REASONS], F.sum)

    def update_counts(batch: MicroBatch) -> None:
        counts.accumulate(batch.rows, aggregations, batch.tag)

    return StreamJob(increments_df, update_counts, checkpoint)


def occupancy_counter(
    source: DataFrame,
    occupancy: KeyedTable,
    checkpoint: str,
    rules: PingRules = DEFAULT_RULES,
    periods_per_window: int = 3,
) -> StreamJob:
    """Compute exact distinct counts of vehicles and routes in the risk zone per sliding window.

    Windows slide by one period. Vehicle presence per period is logged to a date-partitioned table,
    and the windows affected by a batch are recomputed from that log. This keeps the counts exact
    for late messages without holding state in executor memory.
    """
    presence_log = DatedTable(
        source.sparkSession,
        f"{checkpoint}/presence",
        _PRESENCE_SCHEMA,
        "period",
        ("seq",),
    )
    presence_log.create_if_absent()
    duration = f"{periods_per_window * PANEL_PERIOD_S} seconds"
    slide = f"{PANEL_PERIOD_S} seconds"
    window = F.window("period", duration, slide).alias("window")

    def update_occupancy(batch: MicroBatch) -> None:
        presence_df = batch.rows.groupBy("period", "vid", "rt").agg(
            F.min("seq").alias("seq"), count("*").alias("pings")
        )
        presence_log.append_batch(presence_df, batch.may_be_replay)
        with persisted(batch.rows.select(window).distinct()) as affected_windows_df:
            periods_expr = f"explode(sequence(window.start, window.end, INTERVAL {slide})) AS period"
            counts_df = (
                presence_log.read_times_of(affected_windows_df.selectExpr(periods_expr))
                .select("*", window)
                .join(affected_windows_df, "window", "left_semi")
                .groupBy(col("window.start").alias("window_start"))
                .agg(
                    F.sum("pings").alias("pings"),
                    count_distinct("vid").alias("vehicles"),
                    count_distinct("rt").alias("routes"),
                )
            )
            occupancy.upsert(counts_df, batch.tag)

    in_zone_df = (
        messages.decode_valid_pings(source, rules.time_zone)
        .filter(is_in_box(rules.risk_zone))
        .select(
            "seq",
            period_start("event_time", PANEL_PERIOD_S).alias("period"),
            "vid",
            "rt",
        )
    )
    return StreamJob(in_zone_df, update_occupancy, checkpoint)


def busiest_cell_tracker(
    source: DataFrame,
    rankings: KeyedTable,
    checkpoint: str,
    rules: PingRules = DEFAULT_RULES,
    min_share: float = 0.005,
    max_error: float = 0.0005,
) -> StreamJob:
    """Track every grid cell with at least ``min_share`` of all pings, and its approximate count.

    The only state is a fixed-size frequent-items sketch. Its error is at most ``max_error`` of all
    pings, so cells up to ``2 * max_error`` below ``min_share`` may also be included.
    """
    threshold = min_share - max_error
    top_k = math.ceil(1 / (threshold - max_error))
    max_items_tracked = math.ceil(4 / max_error)
    top_k_df = (
        messages.decode_valid_pings(source, rules.time_zone)
        .filter(is_in_box(WORLD_BOUNDS))
        .select(encode_cell_id(**grid_cell()).alias("cell"))
        .agg(
            expr(f"approx_top_k(cell, {top_k}, {max_items_tracked})").alias("leaders"),
            count("*").alias("total_pings"),
        )
    )
    busiest_df = (
        top_k_df.select("total_pings", inline("leaders").alias("cell", "pings"))
        .filter(col("pings") >= threshold * col("total_pings"))
        .withColumns(decode_cell_id(col("cell")))
    )
    return StreamJob(
        busiest_df,
        lambda batch: rankings.replace(batch.rows, batch.tag),
        checkpoint,
        "complete",
    )
