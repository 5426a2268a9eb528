"""Skew-resistant window operations (lag, lead, ranking) over ordered rows.

A window partitioned by vehicle sorts all its rows in one task, and one hot key can hold a third
of the table. These operators range-partition each key's rows into *blocks*, apply the window
within each block, and then correct only the rows at block boundaries.

A ``block`` is a non-null integer expression that is non-decreasing in the sort order.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from fleetwake.config import HOUR
from fleetwake.functions.clock import period_number, seconds_between

BLOCK_S = 4 * HOUR

# With more ranges, the generated binary search would exceed the JVM's JIT method size limit.
_MAX_MEASURED_RANGES = 32
_QUANTILES = 512


class Blocks(NamedTuple):
    """A block assignment: ``number`` is each row's block index, in the range ``[0, count)``."""

    number: Column
    count: int


def time_block(time: Column | str) -> Column:
    """Return the index of a ``BLOCK_S`` time block. Suits keys with few rows per timestamp."""
    return period_number(time, BLOCK_S)


def compute_range_bounds(rows: DataFrame, column: str, num_ranges: int) -> list[int]:
    """Return ascending bounds that split an integer column into up to ``num_ranges`` balanced ranges.

    The bounds are approximate. They only affect how work is distributed, never the result.
    """
    return _bounds_from_quantiles(
        _compute_count_and_quantiles(rows, column)[1], num_ranges
    )


def _compute_count_and_quantiles(rows: DataFrame, column: str) -> tuple[int, list[int]]:
    """Compute the row count and evenly spaced approximate quantiles of a column in one pass."""
    probabilities = ", ".join(f"{i / _QUANTILES}D" for i in range(_QUANTILES + 1))
    quantiles_expr = (
        f"percentile_approx({column}, array({probabilities}), {2 * _QUANTILES})"
    )
    row_count, quantiles = rows.selectExpr("count(*)", quantiles_expr).first()
    return row_count, quantiles or [0]


def _bounds_from_quantiles(quantiles: Sequence[int], num_ranges: int) -> list[int]:
    return sorted(
        {
            quantiles[(len(quantiles) - 1) * i // num_ranges]
            for i in range(num_ranges + 1)
        }
    )


def range_number(column: str, bounds: Sequence[int], num_splits: int = 1) -> Column:
    """Return the 0-based index of the range containing a value, by binary search over ``bounds``.

    Each range is divided into ``num_splits`` equal-width subranges. Out-of-bounds values are
    clamped to the first or last range.
    """

    def build_search_sql(left: int, right: int) -> str:
        if right - left <= 1:
            return str(left)
        mid = (left + right) // 2
        return f"IF({column} < {bounds[mid]}L, {build_search_sql(left, mid)}, {build_search_sql(mid, right)})"

    index = expr(build_search_sql(0, len(bounds) - 1))
    if num_splits == 1:
        return index
    edges = expr(f"array({', '.join(f'{bound}D' for bound in bounds)})")
    low = get(edges, index)
    high = get(edges, index + 1)
    split = try_divide(col(column) - low, high - low) * num_splits
    return index * num_splits + least(
        greatest(split, lit(0)), lit(num_splits - 1)
    ).cast("int")


def get_target_block_count(spark: SparkSession) -> int:
    """Return the number of blocks needed to distribute one key across the whole cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, 4 * spark.sparkContext.defaultParallelism)


def build_quantile_blocks(
    rows: DataFrame, column: str, block_count_fn: Callable[[int], int]
) -> Blocks:
    """Split ``rows`` on an integer column into up to ``block_count_fn(row_count)`` balanced blocks.

    Arrival sequence numbers can have arbitrary gaps, so the bounds are derived from quantiles,
    which requires a scan of the column.
    """
    row_count, quantiles = _compute_count_and_quantiles(rows, column)
    num_blocks = max(block_count_fn(row_count), 1)
    num_ranges = min(num_blocks, _MAX_MEASURED_RANGES)
    bounds = _bounds_from_quantiles(quantiles, num_ranges)
    num_splits = num_blocks // num_ranges
    return Blocks(
        range_number(column, bounds, num_splits), max(len(bounds) - 1, 1) * num_splits
    )


def balanced_block(
    rows: DataFrame, column: str, num_blocks: int | None = None
) -> Column:
    """Return the block index from ``build_quantile_blocks``.

    Defaults to enough blocks to distribute one key across the cluster.
    """
    target_count = num_blocks or get_target_block_count(rows.sparkSession)
    return build_quantile_blocks(rows, column, lambda _: target_count).number


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    n: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows per key, with the row number in a ``rank`` column if specified.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows
    for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = rows.withColumn("_rank", row_number).filter(col("_rank") <= n)
    return top_rows.withColumnRenamed("_rank", rank) if rank else top_rows.drop("_rank")


def with_previous(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    columns: Sequence[str],
    name: str = "previous",
) -> DataFrame:
    """Add a struct of ``columns`` from the key's previous row (unbounded lookback), or null."""
    lag_struct = struct(*columns)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    key_window = Window.partitionBy(*keys).orderBy("_block", *order)
    lagged = rows.withColumn("_block", block).withColumns(
        {
            name: lag(lag_struct).over(block_window),
            "_ends_block": lead("_block").over(block_window).isNull(),
        }
    )
    is_block_start = col(name).isNull()
    # Both union branches reuse the same shuffle output. Only two rows per block are reshuffled.
    block_starts = (
        lagged.filter(is_block_start | col("_ends_block"))
        .withColumn("_across", lag(lag_struct).over(key_window))
        .filter(is_block_start)
        .withColumn(name, col("_across"))
        .drop("_across")
    )
    return (
        lagged.filter(~is_block_start)
        .unionByName(block_starts)
        .drop("_block", "_ends_block")
    )


def with_next(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    order: str,
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``next``, a struct of ``columns`` from the key's next row, or null for its last row."""
    return with_previous(
        rows, keys=keys, order=[desc(order)], block=-block, columns=columns, name="next"
    )


def overlapping_blocks(time: Column | str, offset_s: int) -> Column:
    """Return the time blocks from ``time`` to ``time + offset_s``. The offset may be negative."""
    return sequence(time_block(time), floor((unix_seconds(time) + offset_s) / BLOCK_S))


def with_adjacent(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    time: str,
    within_s: int,
    columns: Sequence[str],
    ahead: bool = False,
) -> DataFrame:
    """Add the ``previous`` row (``next`` if ``ahead``) if it is within ``within_s`` seconds.

    The struct contains ``time`` and ``columns``. Timestamps must be unique per key. Since the gap
    is bounded, replicating rows near a boundary into the adjacent block allows a single pass.
    """
    name, window_fn, offset_s = (
        ("next", lead, -within_s) if ahead else ("previous", lag, within_s)
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(time)
    is_within_tolerance = F.abs(seconds_between(f"{name}.{time}", time)) <= within_s
    return (
        rows.withColumn("_block", explode(overlapping_blocks(time, offset_s)))
        .withColumn(name, window_fn(struct(time, *columns)).over(block_window))
        .filter(col("_block") == time_block(time))
        .withColumn(name, when(is_within_tolerance, col(name)))
        .drop("_block")
    )


def with_row_number(rows: DataFrame, key: str, order: str, name: str) -> DataFrame:
    """Add a 1-based row number per key, ordered by an integer column. Scans ``rows`` three times."""
    with_blocks = rows.withColumn("_block", balanced_block(rows, order))
    offset = F.sum("count").over(Window.partitionBy(key).orderBy("_block")) - col(
        "count"
    )
    offsets = (
        with_blocks.groupBy(key, "_block")
        .count()
        .select(key, "_block", offset.alias("_before"))
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(key, "_block").orderBy(order)
    )
    row_number = (col("_before") + block_row_number).alias(name)
    return with_blocks.join(offsets, [key, "_block"]).select(*rows.columns, row_number)
