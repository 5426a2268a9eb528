"""Exact percentiles per group, without shuffling all of a group's values to one partition.

Value counts are pre-aggregated before the shuffle. A histogram of a few hundred *buckets* then
locates each target rank, and only the buckets that contain one are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exists,
    floor,
    greatest,
    lit,
    log1p,
    signum,
    struct,
    when,
)

# Buckets have equal width on a log scale, each spanning about 1.5% of its value.
_BUCKETS_PER_LOG_UNIT = 64


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *,
    interpolate: bool = False,
    count_as: str = "count",
    tallies: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Group by ``keys`` and return the row count plus one column per entry in ``percentiles``.

    By default, percentile p of n values is the value at rank ceil(p * n) (nearest rank). With
    ``interpolate``, it is linearly interpolated at the 0-based position p * (n - 1).
    ``tallies`` maps output column names to predicates on ``value_col`` for additional conditional
    counts. Values must not be null; keys may be.
    """
    tallies = tallies or {}
    bucket = floor(signum(value_col) * log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT)
    value_counts = (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
        # Non-nullable join keys avoid an inferred null filter, so both branches reuse one shuffle.
        .withColumns({"_group": struct(*keys), "_band": coalesce(bucket, lit(0))})
        .drop(*keys)
    )
    bucket_counts = value_counts.groupBy("_group", "_band").agg(
        F.sum("_rows").alias("_band_rows"),
        *[
            F.sum(when(condition, col("_rows")).otherwise(0)).alias(name)
            for name, condition in tallies.items()
        ],
    )
    group_window = Window.partitionBy("_group")
    ranks = {
        name: _percentile_ranks(percent, col(count_as), interpolate)
        for name, percent in percentiles.items()
    }
    target_ranks = array(
        *[rank for rank_bounds in ranks.values() for rank in rank_bounds]
    )
    target_buckets = bucket_counts.withColumns(
        {
            "_below": F.sum("_band_rows").over(group_window.orderBy("_band"))
            - col("_band_rows"),
            count_as: F.sum("_band_rows").over(group_window),
            **{name: F.sum(name).over(group_window) for name in tallies},
        }
    ).filter(exists(target_ranks, lambda rank: _contains_rank(rank, "_band_rows")))

    running_count = F.sum("_rows").over(
        Window.partitionBy("_group", "_band").orderBy(value_col)
    )
    ranked = value_counts.join(target_buckets, ["_group", "_band"]).withColumn(
        "_below", col("_below") + running_count - col("_rows")
    )

    def build_percentile_expr(name: str) -> Column:
        values = [
            F.max(when(_contains_rank(rank, "_rows"), col(value_col)))
            for rank in ranks[name]
        ]
        if not interpolate:
            return values[0]
        fraction = (col(count_as) - 1) * percentiles[name] % 100 / 100
        return values[0] + (values[1] - values[0]) * fraction

    return (
        ranked.groupBy("_group", count_as, *tallies)
        .agg(*[build_percentile_expr(name).alias(name) for name in percentiles])
        .select("_group.*", count_as, *percentiles, *tallies)
    )


def _percentile_ranks(
    percent: int, row_count: Column, interpolate: bool
) -> list[Column]:
    """Return the 1-based rank of a percentile, or the two ranks to interpolate between."""
    if not interpolate:
        return [greatest(ceil(row_count * percent / 100), lit(1))]
    position = (row_count - 1) * percent / 100
    return [floor(position) + 1, ceil(position) + 1]


def _contains_rank(rank: Column, count_col: str) -> Column:
    """Return whether ``rank`` is between ``_below + 1`` and ``_below + count_col``, inclusive."""
    return (rank - col("_below")).between(1, col(count_col))
