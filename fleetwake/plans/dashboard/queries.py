"""Dashboard queries over the history table in a data directory."""

import functools
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.clock import as_utc
from fleetwake.operators.fixes import deduplicate_fixes
from fleetwake.plans.dashboard import map_layers
from fleetwake.sources import tables
from fleetwake.sources.database import HistoryDatabase
from fleetwake.workspace import new_folder

# The dashboard's default time range and current time, in UTC.
RANGE_START = "2024-01-04 00:05:00"
RANGE_END = "2024-01-10 17:55:00"
NOW = "2024-01-10 18:00:00"


def speed_heatmap_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a density and speed heatmap as web map tiles at three zoom levels."""
    return map_layers.heatmap_tiles(tables.bus_history(spark, data_dir))


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform, deterministic sample of up to 500 positions per route."""
    return map_layers.sample_points(tables.bus_history(spark, data_dir))
