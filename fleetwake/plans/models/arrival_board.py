"""Estimated time of arrival (ETA) of each live bus at its destination, based on recent pings.

``basis`` gives the source of the estimate: the bus's grid ``cell`` on its line, or only its
``line``. The ETA is null if it is ``shared_id``, ``no_line``, ``no_position`` or ``unknown_line``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    get,
    inline,
    isnotnull,
    isnull,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.types import ArrayType

from fleetwake.config import DAY, MAX_PLAUSIBLE_KMH, MAX_TRIP_GAP_S, MINUTE
from fleetwake.functions.clock import seconds_between
from fleetwake.functions.geo import (
    WORLD_BOUNDS,
    is_null_island,
    is_in_box,
    speed_kmh,
    planar_distance_m,
)
from fleetwake.operators.enrichment import is_live
from fleetwake.operators.sequences import top_n_per_key
from fleetwake.plans.models.arrival_times import ArrivalModel
from fleetwake.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, TIMESTAMP, record

_RECENT_PING_SCHEMA = record(
    seq=BIGINT,
    received_at=TIMESTAMP,
    event_time=TIMESTAMP,
    has_line=BOOLEAN,
    has_position=BOOLEAN,
    rt=STRING,
    rtdir=STRING,
    des=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    weather_condition=STRING,
)
ARRIVAL_SCHEMA = record(
    vid=STRING,
    route_id=STRING,
    direction_id=STRING,
    des=STRING,
    event_time=TIMESTAMP,
    predicted_s=DOUBLE,
    due_at=TIMESTAMP,
    basis=STRING,
    seq=BIGINT,
    written_at=TIMESTAMP,
    recent=ArrayType(_RECENT_PING_SCHEMA),
)

# A single GPS outlier causes two implausible steps, one out and one back. More than that within
# this many consecutive positions means that several buses share one vehicle id.
_POSITIONS_COMPARED = 8
_MAX_IMPLAUSIBLE_STEPS = 2


def predict_arrivals(
    model: ArrivalModel, pings: DataFrame, previous_arrivals: DataFrame | None = None
) -> DataFrame:
    """Return an ``ARRIVAL_SCHEMA`` row per vehicle from ``pings`` and any ``previous_arrivals``.

    The last known line and valid position are carried forward for up to ``MAX_TRIP_GAP_S``.
    If the bus's clock is ahead or has been reset, ``received_at`` is used as the event time.
    """
    latest_ping = col("recent")[0]

    def is_fresh(ping: Column) -> Column:
        return (
            seconds_between(ping.event_time, latest_ping.received_at) <= MAX_TRIP_GAP_S
        )

    fresh_pings = F.filter("recent", is_fresh)
    latest_position = get("positions", 0)
    vehicle_state = (
        _collect_recent_pings(pings, previous_arrivals)
        .withColumn("line", get(F.filter(fresh_pings, lambda ping: ping.has_line), 0))
        .withColumn("positions", F.filter(fresh_pings, lambda ping: ping.has_position))
        .select(
            "vid",
            "recent",
            col("line.rt").alias("route_id"),
            col("line.rtdir").alias("direction_id"),
            "line.des",
            *(
                latest_position[name].alias(name)
                for name in ("event_time", "latitude", "longitude", "weather_condition")
            ),
            _is_shared_id(F.slice("positions", 1, _POSITIONS_COMPARED)).alias(
                "is_shared"
            ),
            latest_ping.seq.alias("seq"),
            latest_ping.received_at.alias("written_at"),
        )
    )
    no_eta_reason = (
        when(col("is_shared"), "shared_id")
        .when(isnull("route_id"), "no_line")
        .when(isnull("event_time"), "no_position")
        .when(col("basis") == "fleet", "unknown_line")
    )
    due_at = timestamp_seconds(unix_seconds("event_time") + F.round("predicted_s"))
    return (
        model.predict(vehicle_state)
        .withColumn("predicted_s", when(no_eta_reason.isNull(), col("predicted_s")))
        .withColumn("basis", coalesce(no_eta_reason, "basis"))
        .withColumn("due_at", due_at)
        .select(*ARRIVAL_SCHEMA.names)
    )


def filter_live_arrivals(arrivals: DataFrame, now: Column) -> DataFrame:
    """Return the arrivals still live at ``now``, using the same TTL as status entries."""
    return arrivals.filter(is_live(now)).drop("seq", "written_at", "recent")


def _collect_recent_pings(
    pings: DataFrame, previous_arrivals: DataFrame | None
) -> DataFrame:
    """Collect each vehicle's latest pings per (has_line, has_position) group, newest first."""
    age_s = seconds_between("event_time", "received_at")
    is_clock_valid = age_s.between(-MAX_TRIP_GAP_S, DAY)
    is_fresh = age_s <= MAX_TRIP_GAP_S
    corrected_time = when(is_clock_valid, col("event_time")).otherwise(
        col("received_at")
    )
    candidates = (
        pings.withColumn("event_time", corrected_time)
        .withColumn("has_line", is_fresh & isnotnull("rt") & isnotnull("rtdir"))
        .withColumn(
            "has_position", is_fresh & is_in_box(WORLD_BOUNDS) & ~is_null_island()
        )
        .select("vid", *_RECENT_PING_SCHEMA.names)
    )
    if previous_arrivals is not None:
        candidates = candidates.unionByName(
            previous_arrivals.select("vid", inline("recent"))
        )
    group_keys = ["vid", "has_line", "has_position"]
    sorted_pings = sort_array(
        collect_list(struct(*_RECENT_PING_SCHEMA.names)), asc=False
    )
    recent_pings = top_n_per_key(
        candidates, group_keys, [desc("seq")], _POSITIONS_COMPARED
    )
    return recent_pings.groupBy("vid").agg(sorted_pings.alias("recent"))


def _is_shared_id(positions: Column) -> Column:
    def is_implausible_step(position: Column, index: Column) -> Column:
        previous = get(positions, index + 1)
        # Feed timestamps have minute precision, so up to one extra minute may have elapsed.
        elapsed_s = (
            F.abs(seconds_between(previous.event_time, position.event_time)) + MINUTE
        )
        return (
            speed_kmh(planar_distance_m(previous, position), elapsed_s)
            > MAX_PLAUSIBLE_KMH
        )

    return size(F.filter(positions, is_implausible_step)) > _MAX_IMPLAUSIBLE_STEPS
