"""Readers for the six input tables, each stored as ``<name>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetwake import schemas


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def vehicle_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw vehicle feed responses, one row per poll."""
    return _read_parquet(
        spark,
        get_table_path(data_dir, "vehicle_responses"),
        schemas.VEHICLE_RESPONSES_SCHEMA,
    )


def weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw weather service responses, one row per request."""
    return _read_parquet(
        spark,
        get_table_path(data_dir, "weather_responses"),
        schemas.WEATHER_RESPONSES_SCHEMA,
    )


def ping_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message topic dump, one row per raw ping message."""
    return _read_parquet(
        spark, get_table_path(data_dir, "ping_messages"), schemas.MESSAGES_SCHEMA
    )


def bus_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history table, one row per processed ping."""
    return _read_parquet(
        spark, get_table_path(data_dir, "bus_history"), schemas.HISTORY_SCHEMA
    )


def vehicle_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot of the live status store, one row per vehicle."""
    return _read_parquet(
        spark, get_table_path(data_dir, "vehicle_status"), schemas.STATUS_SCHEMA
    )


def geofences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the named bounding boxes of terminals, junctions, corridors and districts."""
    return _read_parquet(
        spark, get_table_path(data_dir, "geofences"), schemas.GEOFENCES_SCHEMA
    )
