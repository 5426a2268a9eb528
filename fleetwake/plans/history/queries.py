"""History jobs over the tables in a data directory. Jobs that write operate on a fresh copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetwake.config import CITY_CENTRE, Point
from fleetwake.operators import weather
from fleetwake.plans.history import audit, maintenance
from fleetwake.plans.history.spatial_copy import SpatialCopy
from fleetwake.sources import stores, tables
from fleetwake.sources.database import HistoryDatabase
from fleetwake.sources.dated_table import DatedTable
from fleetwake.workspace import new_folder

RETENTION_CUTOFF = "2024-01-08 00:00:00"


def _create_working_copy(spark: SparkSession, data_dir: str) -> DatedTable:
    history = stores.history_table(spark, new_folder(spark, "history"))
    history.append(tables.bus_history(spark, data_dir))
    return history


def history_dedup_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compacted history, with duplicate position reports removed."""
    history = tables.bus_history(spark, data_dir)
    return maintenance.compact(history, new_folder(spark, "compact")).read()


def history_weather_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's weather after backfilling fallback values from ingested observations."""
    history = _create_working_copy(spark, data_dir)
    timeline = weather.build_timeline(tables.weather_responses(spark, data_dir))
    repair_log = maintenance.repair_weather(
        history, timeline, new_folder(spark, "repairs")
    )
    return (
        history.read()
        .join(repair_log.read().select("id", lit(True).alias("repaired")), "id", "left")
        .select("id", "weather_condition", "temperature", "repaired")
        .fillna({"repaired": False})
    )


def history_retention_thinning(
    spark: SparkSession, data_dir: str, cutoff: str = RETENTION_CUTOFF
) -> DataFrame:
    """Return the history with old rows downsampled to one per vehicle per five-minute period."""
    history = _create_working_copy(spark, data_dir)
    maintenance.downsample_old_rows(history, cutoff, new_folder(spark, "archive"))
    return history.read().select(
        "id", "vehicle_id", "route_id", "event_time", "latitude", "longitude", "speed"
    )


def history_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of stored rows with quality issues that the processor does not reject."""
    return audit.count_daily_faults(tables.bus_history(spark, data_dir))


def shared_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicle ids reported at distant positions at once, a sign of shared ids or bad GPS."""
    return audit.find_shared_ids(tables.bus_history(spark, data_dir))


def status_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the status store and history, which can diverge as no transaction spans both."""
    return audit.reconcile(
        tables.bus_history(spark, data_dir), tables.vehicle_status(spark, data_dir)
    )


def radius_search(
    spark: SparkSession,
    data_dir: str,
    latitude: float = CITY_CENTRE.latitude,
    longitude: float = CITY_CENTRE.longitude,
    radius_m: float = 500.0,
) -> DataFrame:
    """Find all pings within ``radius_m`` of a point, using a spatially partitioned history copy."""
    spatial_copy = SpatialCopy(spark, new_folder(spark, "by-place"))
    spatial_copy.write(tables.bus_history(spark, data_dir))
    return spatial_copy.near(Point(latitude, longitude), radius_m).select(
        "id", "vehicle_id", "route_id", "event_time", "distance_m"
    )
