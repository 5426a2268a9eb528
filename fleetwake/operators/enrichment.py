"""Enrich pings with speed and a delay-risk flag, and map them to history and status rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    desc,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from fleetwake.config import DEFAULT_RULES, STATUS_KEY_PREFIX, STATUS_TTL_S, PingRules
from fleetwake.functions.clock import instant, seconds_between
from fleetwake.functions.geo import (
    row_point,
    is_in_box,
    speed_kmh,
    planar_distance_m,
    to_ewkt_point,
)
from fleetwake.operators.messages import too_long
from fleetwake.operators.sequences import balanced_block, top_n_per_key
from fleetwake.operators.weather import weather_or_fallback
from fleetwake.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, record

# Per-vehicle state needed to compute the speed of the next ping.
LAST_FIX = record(
    vid=STRING, seq=BIGINT, event_time=TIMESTAMP, latitude=DOUBLE, longitude=DOUBLE
)
_FIX_COLUMNS = LAST_FIX.names[1:]


def get_last_fixes(pings: DataFrame) -> DataFrame:
    """Return each vehicle's latest fix by ``seq``, in the ``LAST_FIX`` schema."""
    return pings.groupBy("vid").agg(
        *[max_by(name, "seq").alias(name) for name in _FIX_COLUMNS]
    )


def with_previous_ping(
    pings: DataFrame, last_fixes: DataFrame | None = None, block: Column | None = None
) -> DataFrame:
    """Add the vehicle's preceding fix as ``previous`` and flag its latest ping as ``is_newest``.

    Pings are ordered by arrival, including late and duplicate ones, and ``last_fixes`` sort
    first. Each vehicle's pings are windowed in blocks of ``seq``, and only the first and last row
    of each block enter the cross-block window. Without ``block``, ``pings`` is scanned twice.
    """
    fix, order = struct(*_FIX_COLUMNS), col("seq")
    block_window = Window.partitionBy("vid", "_block").orderBy(order)
    vehicle_window = Window.partitionBy("vid").orderBy("_block", order)
    block_pings = pings.withColumn(
        "_block", balanced_block(pings, "seq") if block is None else block
    )
    lagged = block_pings.withColumns(
        {
            "previous": lag(fix).over(block_window),
            "is_newest": lead(order).over(block_window).isNull(),
        }
    )
    is_boundary = col("previous").isNull() | col("is_newest")
    boundary_rows = _union_last_fixes(
        last_fixes, lagged.filter(is_boundary)
    ).withColumns(
        {
            "previous": coalesce("previous", lag(fix).over(vehicle_window)),
            "is_newest": lead(order).over(vehicle_window).isNull(),
        }
    )
    return (
        lagged.filter(~is_boundary)
        .unionByName(boundary_rows.filter("_block >= 0"))
        .drop("_block")
    )


def _union_last_fixes(
    last_fixes: DataFrame | None, block_pings: DataFrame
) -> DataFrame:
    if last_fixes is None:
        return block_pings
    state_rows = last_fixes.select(*LAST_FIX.names, lit(-1).alias("_block"))
    return block_pings.unionByName(state_rows, allowMissingColumns=True)


def with_speed_and_risk(
    pings: DataFrame, rules: PingRules = DEFAULT_RULES
) -> DataFrame:
    """Derive distance, elapsed time and speed from ``previous``, and flag pings in the risk zone.

    Speed is 0 for a vehicle's first ping and whenever its event time did not advance. It is
    rounded to two decimals and never capped.
    """
    previous = col("previous")
    distance = planar_distance_m(previous, row_point(), rules.plane)
    elapsed = seconds_between(previous.event_time, "event_time")
    return pings.withColumns(
        {
            "prev_seq": previous.seq,
            "distance_m": distance,
            "elapsed_s": elapsed.cast("long"),
            "velocity_kmh": when(
                elapsed > 0, F.round(speed_kmh(distance, elapsed), 2)
            ).otherwise(0.0),
            "high_delay_risk": is_in_box(rules.risk_zone),
        }
    ).drop("previous")


def enrich(
    pings: DataFrame,
    last_fixes: DataFrame | None = None,
    rules: PingRules = DEFAULT_RULES,
    block: Column | None = None,
) -> DataFrame:
    """Add speed and the risk flag; see ``with_previous_ping`` and ``with_speed_and_risk``."""
    return with_speed_and_risk(with_previous_ping(pings, last_fixes, block), rules)


def enrich_latest(
    pings: DataFrame,
    last_fixes: DataFrame | None = None,
    rules: PingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each vehicle's latest ping by arrival, enriched. Needs only two rows per vehicle."""
    newest_first = [desc("_block"), desc("seq")]
    combined = _union_last_fixes(last_fixes, pings.withColumn("_block", lit(0)))
    previous = lead(struct(*_FIX_COLUMNS)).over(
        Window.partitionBy("vid").orderBy(*newest_first)
    )
    latest_pings = (
        top_n_per_key(combined, ["vid"], newest_first, 2, rank="_age")
        .withColumn("previous", previous)
        .filter("_age = 1 AND _block = 0")
    )
    return with_speed_and_risk(latest_pings.drop("_age", "_block"), rules)


def history_rows(enriched: DataFrame) -> DataFrame:
    """Map enriched pings to the history schema, dropping rows that exceed its length limits."""
    weather = weather_or_fallback("weather_condition", "temperature")
    return enriched.filter(~too_long()).select(
        col("seq").alias("id"),
        col("vid").alias("vehicle_id"),
        col("rt").alias("route_id"),
        col("rtdir").alias("direction_id"),
        "event_time",
        "latitude",
        "longitude",
        to_ewkt_point("lon", "lat").alias("geom"),
        col("velocity_kmh").alias("speed"),
        col("high_delay_risk").alias("is_delayed"),
        *[value.alias(name) for name, value in weather.items()],
    )


def status_key(vehicle: Column | str) -> Column:
    """Build the status store key for a vehicle."""
    return concat(lit(STATUS_KEY_PREFIX), vehicle)


def to_status_rows(enriched: DataFrame) -> DataFrame:
    """Map enriched pings to status store entries.

    ``written_at`` is the time the message was received, so processing a backlog does not make
    stale pings look live.
    """
    return enriched.select(
        status_key("vid").alias("status_key"),
        col("rt").alias("route"),
        col("des").alias("dest"),
        col("velocity_kmh").alias("velocity"),
        when(col("high_delay_risk"), "True").otherwise("False").alias("risk"),
        col("tmstmp").alias("last_updated"),
        "seq",
        col("received_at").alias("written_at"),
    )


def is_live(
    now: datetime | str | Column | None = None, ttl_s: int = STATUS_TTL_S
) -> Column:
    """Check whether a status entry is within its TTL at ``now`` (default: the current time)."""
    now = current_timestamp() if now is None else instant(now)
    return seconds_between("written_at", now) < ttl_s
