"""Sessionization into maximal runs of consecutive rows: trips, visits, standstills, outages.

Runs are first detected within blocks (see ``sequences``), producing *partial runs*. Only a block's
first and last partial run can cross a boundary, so only those are merged across blocks per key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from fleetwake.workspace import broadcast_if_small, materialize

PairRule = Callable[[Column, Column], Column]


@dataclass(frozen=True, eq=False)
class RunSegmenter:
    """Split each key's rows into runs (gaps and islands).

    ``continues`` and ``step`` receive two consecutive rows as structs of ``columns``.
    ``continues`` returns whether they belong to the same run (null is treated as false). The
    optional ``step`` returns the distance between them. Keys must not be null.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column
    columns: Sequence[str]
    continues: PairRule
    step: PairRule | None = None

    def collapse(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per run.

        The output has the keys, the run's ``first`` and ``last`` rows, the ``following`` row (null
        for a key's last run), ``size`` (the row count) and ``length`` (the sum of its steps).
        """
        sort_key = struct("_block", "_piece")
        return (
            self._stitch(self._cut(df))
            .groupBy(*self.keys, "_lane", "_run")
            .agg(
                min_by("first", sort_key).alias("first"),
                max_by("last", sort_key).alias("last"),
                max_by("following", sort_key).alias("following"),
                F.sum("size").alias("size"),
                F.sum("length").alias("length"),
            )
            .drop("_lane", "_run")
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add a ``run`` struct to each row, with the same aggregates that ``collapse`` returns."""
        segmented = materialize(self._cut(df).drop("_before"))
        run_window = (
            Window.partitionBy(*self.keys, "_lane", "_run")
            .orderBy("_block", "_piece")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        run = struct(
            first("first").over(run_window).alias("first"),
            last("last").over(run_window).alias("last"),
            last("following").over(run_window).alias("following"),
            F.sum("size").over(run_window).alias("size"),
            F.sum("length").over(run_window).alias("length"),
        )
        join_keys = [*self.keys, "_block", "_piece"]
        runs = self._stitch(segmented).select(*join_keys, run.alias("run"))
        return segmented.join(broadcast_if_small(runs), join_keys).select(
            *df.columns, "run"
        )

    def _cut(self, df: DataFrame) -> DataFrame:
        """Number each block's partial runs from 1 and add ``_covered``, its running sum of steps."""
        row = struct(*self.columns)
        prev_row = col("_before")
        block_window = self._in_block()
        return (
            df.withColumn("_block", self.block)
            .withColumns(
                {
                    "_before": lag(row).over(block_window),
                    "_place": row_number().over(block_window),
                }
            )
            .withColumn("_joined", self._joined(prev_row, row))
            .withColumns(
                {
                    "_piece": _count_run_starts(block_window),
                    "_goes_on": lead("_joined", default=False).over(block_window),
                    "_covered": F.sum(self._step(prev_row, row)).over(
                        _cumulative_window(block_window)
                    ),
                }
            )
        )

    def _stitch(self, segmented: DataFrame) -> DataFrame:
        """Return one row per partial run; the keys, ``_lane`` and ``_run`` identify its full run."""
        row = struct(*self.columns)
        # Only a partial run's endpoints matter, so drop interior rows before the costly aggregation.
        endpoints = segmented.filter("NOT (_joined AND _goes_on)")
        partial_runs = (
            endpoints.withColumn("_after", lead(row).over(self._in_block()))
            .groupBy(*self.keys, "_block", "_piece")
            .agg(
                min_by(row, "_place").alias("first"),
                max_by(row, "_place").alias("last"),
                max_by("_after", "_place").alias("following"),
                (F.max("_place") - F.min("_place") + 1).alias("size"),
                (max_by("_covered", "_place") - min_by("_covered", "_place")).alias(
                    "length"
                ),
            )
        )
        is_block_start = col("_piece") == 1
        is_complete = ~is_block_start & col("following").isNotNull()
        # Complete runs stay partitioned by block; a key's boundary runs share the null ``_lane``.
        merge_window = Window.partitionBy(*self.keys, "_lane").orderBy(
            "_block", "_piece"
        )
        prev_row = col("_before")
        first_row = col("first")
        return (
            partial_runs.withColumn("_lane", when(is_complete, col("_block")))
            .withColumns(
                {
                    "_before": lag("last").over(merge_window),
                    "following": coalesce(
                        "following", lead("first").over(merge_window)
                    ),
                }
            )
            .withColumn("_joined", is_block_start & self._joined(prev_row, first_row))
            .withColumns(
                {
                    "_run": _count_run_starts(merge_window),
                    "length": col("length") + self._step(prev_row, first_row),
                }
            )
        )

    def _in_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_block").orderBy(*self.order)

    def _joined(self, prev_row: Column, row: Column) -> Column:
        return prev_row.isNotNull() & self.continues(prev_row, row).eqNullSafe(True)

    def _step(self, prev_row: Column, row: Column) -> Column:
        if self.step is None:
            return lit(0.0)
        return coalesce(when(col("_joined"), self.step(prev_row, row)), lit(0.0))


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _count_run_starts(window: WindowSpec) -> Column:
    return count_if(~col("_joined")).over(_cumulative_window(window))
