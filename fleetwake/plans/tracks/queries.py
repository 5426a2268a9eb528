"""Per-vehicle queries over the bus history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetwake.operators.fixes import deduplicate_narrow_fixes, deduplicate_fixes
from fleetwake.operators.jumps import filter_jumps
from fleetwake.plans.tracks import drawing, episodes, motion, untangling
from fleetwake.sources import tables
from fleetwake.workspace import new_folder


def _load_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_fixes(tables.bus_history(spark, data_dir))


def _load_bare_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_narrow_fixes(tables.bus_history(spark, data_dir))


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's positions into one-way trips."""
    return episodes.trips(_load_fixes(spark, data_dir))


def route_assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 table of each vehicle's route assignments."""
    return episodes.build_route_assignments(tables.bus_history(spark, data_dir))


def dwell_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where vehicles were stationary for at least three minutes."""
    return episodes.find_dwell_episodes(_load_fixes(spark, data_dir))


def downtown_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle visit to the congestion zone, with entry and exit times."""
    return episodes.find_downtown_visits(_load_fixes(spark, data_dir))


def history_speed_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute speeds from deduplicated fixes in event-time order, using great-circle distance."""
    return motion.compute_great_circle_speeds(_load_bare_fixes(spark, data_dir))


def vehicle_daily_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, service time and idle time per vehicle and day."""
    return motion.daily_mileage(_load_bare_fixes(spark, data_dir))


def track_jump_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect implausible position jumps without flagging the valid fix that follows a jump."""
    return filter_jumps(_load_bare_fixes(spark, data_dir))


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each vehicle's track to one-minute intervals."""
    return drawing.resample(_load_bare_fixes(spark, data_dir))


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify vehicle tracks for rendering, with a tolerance of 25 metres."""
    return drawing.simplify(_load_bare_fixes(spark, data_dir))


def vehicle_day_track_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each vehicle's daily track as a single linestring."""
    return drawing.export_day_tracks(
        _load_bare_fixes(spark, data_dir), new_folder(spark, "tracks")
    )


def shared_id_track_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split positions into one track per physical bus, so shared vehicle ids give usable speeds."""
    return untangling.split_tracks(tables.bus_history(spark, data_dir))
