"""Anomaly detection for trips that deviate from their line's typical path or pace."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, try_divide, when

from fleetwake.functions.clock import seconds_between
from fleetwake.operators.fixes import LINE, gap_s
from fleetwake.operators.percentiles import exact_percentiles
from fleetwake.operators.snapping import snap_to_lines
from fleetwake.workspace import materialize


@dataclass(frozen=True)
class TripThresholds:
    """Thresholds for flagging a trip as abnormal."""

    # A diversion needs min_diverted_fixes outside the corridor. Fixes beyond jump_m are GPS errors.
    corridor_m: float = 100.0
    jump_m: float = 1500.0
    min_diverted_fixes: int = 2
    # A short turn reverses direction within turn_s, before reaching full_run_share of the line.
    turn_s: int = 120
    full_run_share: float = 0.8
    # Pace is measured over at least min_paced_m, excluding fixes within terminal_m of a terminal.
    min_paced_m: float = 1000.0
    terminal_m: float = 50.0
    # Pace outliers lie more than pace_fence interquartile ranges outside the quartiles (Tukey's
    # fences). Only lines with at least min_paced_trips measured trips are checked.
    pace_fence: float = 2.0
    min_paced_trips: int = 10


def flag_trips(
    trip_fixes: DataFrame,
    vertices: DataFrame,
    thresholds: TripThresholds = TripThresholds(),
) -> DataFrame:
    """Return one row per trip with its metrics, a flag per anomaly type, and ``is_abnormal``.

    A trip that ends early because the vehicle left service or stopped reporting is not a short turn.
    """
    trips = materialize(_measure_trips(trip_fixes, vertices, thresholds))
    pace = col("pace_s_per_km")
    pace_quartiles = exact_percentiles(
        trips.filter(pace.isNotNull()),
        LINE,
        "pace_s_per_km",
        {"low": 25, "usual_pace_s_per_km": 50, "high": 75},
    ).filter(col("count") >= thresholds.min_paced_trips)
    # Pace varies multiplicatively, so compute the outlier fences on a log scale.
    fence_factor = F.pow(col("high") / col("low"), thresholds.pace_fence)
    anomaly_flags = {
        "is_diverted": col("off_line_fixes") >= thresholds.min_diverted_fixes,
        "is_short_turn": col("turned_back")
        & (col("end_share") < thresholds.full_run_share),
        "is_slow": pace > col("high") * fence_factor,
        "is_fast": pace < col("low") / fence_factor,
    }
    return (
        trips.join(pace_quartiles, LINE, "left")
        .withColumns(
            {name: flag.eqNullSafe(True) for name, flag in anomaly_flags.items()}
        )
        .select(
            *[name for name in trips.columns if name != "turned_back"],
            "usual_pace_s_per_km",
            *anomaly_flags,
            greatest(*anomaly_flags).alias("is_abnormal"),
        )
    )


def _measure_trips(
    trip_fixes: DataFrame, vertices: DataFrame, thresholds: TripThresholds
) -> DataFrame:
    last_fix = col("run.last")
    next_fix = col("run.following")
    turned_back = (
        (next_fix.route_id == last_fix.route_id)
        & (next_fix.direction_id != last_fix.direction_id)
        & (gap_s(last_fix, next_fix) <= thresholds.turn_s)
    )
    trip_keys = ["vehicle_id", "start_time", "end_time", *LINE, "turned_back"]
    fixes = trip_fixes.withColumns(
        {
            "start_time": col("run.first.event_time"),
            "end_time": last_fix.event_time,
            "turned_back": turned_back,
        }
    ).select(*trip_keys, "id", "event_time", "latitude", "longitude")

    along_m = col("along_m")
    offset_m = col("offset_m")
    length_m = col("line_length_m")
    is_on_line = offset_m <= thresholds.corridor_m
    is_plausible = offset_m <= thresholds.jump_m
    line_fraction = when(is_on_line, try_divide(along_m, length_m))
    is_en_route = is_on_line & along_m.between(
        thresholds.terminal_m, length_m - thresholds.terminal_m
    )
    en_route_time = when(is_en_route, col("event_time"))
    en_route_m = when(is_en_route, along_m)
    distance_m = F.max(en_route_m) - F.min(en_route_m)
    duration_s = seconds_between(F.min(en_route_time), F.max(en_route_time))
    return (
        snap_to_lines(fixes, vertices)
        .groupBy(*trip_keys)
        .agg(
            count("*").alias("fixes"),
            F.min(line_fraction).alias("start_share"),
            F.max(line_fraction).alias("end_share"),
            count_if(is_plausible & ~is_on_line).alias("off_line_fixes"),
            F.max(when(is_plausible, offset_m)).alias("max_offset_m"),
            when(
                distance_m >= thresholds.min_paced_m, 1000 * duration_s / distance_m
            ).alias("pace_s_per_km"),
        )
    )
