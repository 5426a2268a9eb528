"""Data quality checks on the stored history, for issues that per-message validation misses."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    struct,
    when,
    zeroifnull,
)

from fleetwake.config import FALLBACK_CONDITION, MAX_PLAUSIBLE_KMH
from fleetwake.functions.clock import utc_date
from fleetwake.functions.geo import (
    WORLD_BOUNDS,
    SRID_PREFIX,
    is_null_island,
    is_in_box,
    planar_distance_m,
)
from fleetwake.functions.parsing import DECIMAL_PATTERN
from fleetwake.operators.enrichment import status_key
from fleetwake.operators.fixes import located
from fleetwake.operators.sequences import balanced_block
from fleetwake.workspace import broadcast_if_small, materialize

_POINT_PATTERN = rf"\A{SRID_PREFIX}POINT\(({DECIMAL_PATTERN}) ({DECIMAL_PATTERN})\)\z"
_GEOM_TOLERANCE_DEGREES = 1e-7


def count_daily_faults(history: DataFrame) -> DataFrame:
    """Count the total rows and the rows failing each data quality check, per date."""
    has_position = col("latitude").isNotNull() & col("longitude").isNotNull()
    fault_conditions = {
        "no_position": ~has_position,
        "out_of_range": has_position & ~is_in_box(WORLD_BOUNDS),
        "zero_position": is_null_island(),
        "geom_mismatch": has_position & ~_geom_matches_position(),
        "bad_speed": ~col("speed").between(0, MAX_PLAUSIBLE_KMH).eqNullSafe(True),
        "no_route": coalesce(col("route_id") == "", lit(True)),
        "no_weather": coalesce(
            col("weather_condition") == FALLBACK_CONDITION, lit(True)
        ),
    }
    return history.groupBy(utc_date("event_time").alias("event_date")).agg(
        count("*").alias("row_count"),
        *[
            count_if(condition).alias(name)
            for name, condition in fault_conditions.items()
        ],
    )


def _geom_matches_position() -> Column:
    def coordinate_matches(group_index: int, coordinate_col: str) -> Column:
        geom_value = regexp_extract("geom", _POINT_PATTERN, group_index).try_cast(
            "double"
        )
        return F.abs(geom_value - col(coordinate_col)) <= _GEOM_TOLERANCE_DEGREES

    return (
        coordinate_matches(1, "longitude") & coordinate_matches(2, "latitude")
    ).eqNullSafe(True)


def find_shared_ids(history: DataFrame, max_spread_m: float = 2000.0) -> DataFrame:
    """Find vehicle ids whose positions at a single event time span more than ``max_spread_m``."""

    def bbox_corner(agg_func: Callable[[str], Column]) -> Column:
        return struct(
            *[agg_func(axis).alias(axis) for axis in ("latitude", "longitude")]
        )

    conflict_time = when(col("spread_m") > max_spread_m, col("event_time"))
    return (
        located(history)
        .filter(~is_null_island())
        .groupBy("vehicle_id", "event_time")
        .agg(
            planar_distance_m(bbox_corner(F.min), bbox_corner(F.max)).alias("spread_m")
        )
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("report_times"),
            count(conflict_time).alias("conflicts"),
            F.max("spread_m").alias("max_spread_m"),
            F.min(conflict_time).alias("first_conflict"),
            F.max(conflict_time).alias("last_conflict"),
        )
        .filter("conflicts > 0")
    )


def reconcile(history: DataFrame, status: DataFrame) -> DataFrame:
    """Report whether each vehicle's status entry matches, lags or leads its latest history row.

    ``missed_rows`` counts the history rows newer than the status entry. To avoid join skew from
    high-volume vehicles, the history is pre-aggregated by vehicle and id range, and only the
    range containing the entry's sequence number is joined at row level.
    """
    history_ids = history.select(
        status_key("vehicle_id").alias("status_key"),
        balanced_block(history, "id").alias("block"),
        "id",
    )
    status_entries = status.select("status_key", col("seq").alias("status_seq"))
    id_ranges = materialize(
        history_ids.groupBy("status_key", "block")
        .agg(
            F.min("id").alias("low"),
            F.max("id").alias("high"),
            count("*").alias("size"),
        )
        .join(status_entries, "status_key", "full")
    )
    seq = col("status_seq")
    latest_id = col("history_id")
    full_range_counts = id_ranges.groupBy("status_key", "status_seq").agg(
        F.max("high").alias("history_id"),
        F.sum(when(seq.isNull() | (seq < col("low")), col("size"))).alias("whole"),
    )
    partial_ranges = broadcast_if_small(
        id_ranges.filter((col("low") <= seq) & (seq < col("high")))
    )
    partial_range_counts = (
        history_ids.join(partial_ranges, ["status_key", "block"])
        .groupBy("status_key")
        .agg(count_if(col("id") > seq).alias("part"))
    )
    verdict = (
        when(seq.isNull(), "no_status")
        .when(latest_id.isNull(), "no_history")
        .when(seq == latest_id, "match")
        .when(seq < latest_id, "status_behind")
        .otherwise("status_ahead")
    )
    return full_range_counts.join(partial_range_counts, "status_key", "left").select(
        "status_key",
        "status_seq",
        "history_id",
        verdict.alias("verdict"),
        (zeroifnull("whole") + zeroifnull("part")).alias("missed_rows"),
    )
