"""Daily sketches per route: a few kilobytes each, and mergeable over any date range."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    xxhash64,
)

from fleetwake.config import DAY
from fleetwake.functions.clock import period_start
from fleetwake.operators.fixes import filter_moving_rows
from fleetwake.schemas import BIGINT, BINARY, STRING, TIMESTAMP, record
from fleetwake.sources.dated_table import DatedTable

_SKETCHES_SCHEMA = record(route_id=STRING, day=TIMESTAMP, pings=BIGINT, sketch=BINARY)

# A KLL sketch of this size has a rank error of at most about 0.3%.
_KLL_SIZE = 1024
# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

_PERCENTILES = {"p10_speed": 0.1, "p50_speed": 0.5, "p90_speed": 0.9}


def sketch_table(spark: SparkSession, path: str) -> DatedTable:
    """Return a table for one type of daily sketch, creating it if it does not exist."""
    return DatedTable(
        spark, path, _SKETCHES_SCHEMA, "day", ("day", "route_id")
    ).create_if_absent()


def store_speed_sketches(history: DataFrame, table: DatedTable) -> None:
    """Write KLL sketches of moving speeds for the dates in ``history``, overwriting those dates."""
    table.replace_dates(
        filter_moving_rows(history)
        .groupBy("route_id", period_start("event_time", DAY).alias("day"))
        .agg(
            count("*").alias("pings"),
            kll_sketch_agg_double("speed", _KLL_SIZE).alias("sketch"),
        )
    )


def estimate_speed_percentiles(
    table: DatedTable, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Estimate speed percentiles per route and date. A null date covers the whole date range."""
    merged = (
        _span(table, first, last)
        .groupingSets(
            [["route_id", "event_date"], ["route_id"]], "route_id", "event_date"
        )
        .agg(
            F.sum("pings").alias("pings"),
            kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
        )
    )
    return merged.withColumns(
        {
            name: kll_sketch_get_quantile_double("sketch", lit(quantile))
            for name, quantile in _PERCENTILES.items()
        }
    ).drop("sketch")


def store_vehicle_sketches(history: DataFrame, table: DatedTable) -> None:
    """Write HLL sketches of vehicle ids for the dates in ``history``, overwriting those dates."""
    table.replace_dates(
        history.filter(col("event_time").isNotNull() & col("route_id").isNotNull())
        .groupBy("route_id", period_start("event_time", DAY).alias("day"))
        .agg(
            count("*").alias("pings"),
            # Hash the ids first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("vehicle_id"), _HLL_LOG_REGISTERS).alias("sketch"),
        )
    )


def estimate_active_vehicles(
    table: DatedTable, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Estimate distinct vehicles per route and date. A null key marks the total over that key."""
    return (
        _span(table, first, last)
        .cube("route_id", "event_date")
        .agg(
            F.sum("pings").alias("pings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("vehicles"),
        )
    )


def _span(table: DatedTable, first: date, last: date) -> DataFrame:
    return table.scan().filter(
        col("event_date").between(first.isoformat(), last.isoformat())
    )
