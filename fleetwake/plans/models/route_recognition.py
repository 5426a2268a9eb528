"""Infer a bus's line (route and direction) from its GPS trajectory alone.

The model stores the distribution of lines observed for each grid cell and heading, and each fix
casts weighted votes for those lines. Routes share streets, so the route is scored over a 30-minute
window. Buses reverse at every terminal, so the direction is scored over only a few minutes.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_union,
    atan2,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    degrees,
    desc,
    explode,
    inline_outer,
    isnotnull,
    isnull,
    last,
    lit,
    log,
    pmod,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.types import ArrayType

from fleetwake.config import MAX_PLAUSIBLE_KMH, MINUTE, STATIONARY_DISTANCE_M
from fleetwake.functions.clock import instant
from fleetwake.functions.geo import is_null_island, encode_cell_id, grid_cell
from fleetwake.operators.fixes import LINE, with_step
from fleetwake.operators.sequences import top_n_per_key, overlapping_blocks, time_block
from fleetwake.plans.models.quality import EvaluationMetric
from fleetwake.schemas import BIGINT, STRING, extend_schema, record
from fleetwake.workspace import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    estimate_sort_partitions,
)

_LINES_SCHEMA = record(route_id=STRING, direction_id=STRING)
_VOTES_SCHEMA = record(
    cell=BIGINT,
    heading=BIGINT,
    ballot=ArrayType(extend_schema(_LINES_SCHEMA, votes=BIGINT)),
)

_NUM_HEADINGS = 8
_STANDING, _ANY_HEADING = -1, -2

# A line below this fraction of the fixes for a cell and heading is noise and gets no votes.
_NOISE_FRACTION = 0.01

_ROUTE_WINDOW_S = 15 * MINUTE
_DIRECTION_WINDOWS_S = (MINUTE, 3 * MINUTE)


@dataclass(frozen=True)
class RouteModel:
    """Vote weights and the most frequent line, stored at ``path``. Size is bounded by the grid."""

    spark: SparkSession
    path: str

    def fit(self, labelled_fixes: DataFrame) -> None:
        """Fit on labelled fixes from ``with_cell_and_heading``. No model may exist at ``path``."""
        counts = materialize(labelled_fixes.groupBy("cell", "heading", *LINE).count())
        line_counts = counts.groupBy(*LINE).agg(F.sum("count").alias("count"))
        line_counts.orderBy(desc("count"), *LINE).limit(1).write.parquet(
            f"{self.path}/commonest"
        )

        share = col("count") / F.sum("count").over(
            Window.partitionBy("cell", "heading")
        )
        # Integer sums do not depend on order, which keeps the result deterministic.
        votes = F.round(1000 * log(share / _NOISE_FRACTION)).cast("long")
        (
            counts.dropna(subset="cell")
            .withColumn("heading", explode(array("heading", lit(_ANY_HEADING))))
            .groupBy("cell", "heading", *LINE)
            .agg(F.sum("count").alias("count"))
            .withColumn("votes", votes)
            .filter("votes > 0")
            .groupBy("cell", "heading")
            .agg(collect_list(struct(*LINE, "votes")).alias("ballot"))
            .write.parquet(f"{self.path}/ballots")
        )

    def recognise(self, fixes: DataFrame) -> DataFrame:
        """Add the ``inferred`` line to fixes from ``with_cell_and_heading``, ignoring their labels.

        A fix in an unseen cell is forward-filled from earlier fixes, falling back to the most
        frequent line.
        """
        time_col = "event_time"
        partition_keys = ["vehicle_id", "_block"]
        blocks = (
            overlapping_blocks(time_col, sign * _ROUTE_WINDOW_S) for sign in (-1, 1)
        )
        fixes_with_votes = self._with_ballot(fixes.withColumn("_fix", struct("*")))
        # Each fix explodes to one row per candidate line after the shuffle, so size the partitions
        # by the exploded row count.
        [candidate_count] = fixes_with_votes.agg(
            F.sum(coalesce(array_size("ballot"), lit(1)))
        ).first()
        partitioned_fixes = (
            fixes_with_votes.select("vehicle_id", time_col, "_fix", "ballot")
            .withColumn("_block", explode(array_union(*blocks)))
            .repartition(
                estimate_sort_partitions(self.spark, candidate_count or 0),
                *partition_keys,
            )
        )

        def sum_votes(candidate_keys: list[str], half_window_s: int) -> Column:
            window = Window.partitionBy(*partition_keys, *candidate_keys).orderBy(
                unix_seconds(time_col)
            )
            return F.sum("votes").over(
                window.rangeBetween(-half_window_s, half_window_s)
            )

        direction_score = sum(
            sum_votes(LINE, half_window_s) for half_window_s in _DIRECTION_WINDOWS_S
        )
        candidates = partitioned_fixes.select(
            *partition_keys, time_col, "_fix", inline_outer("ballot")
        ).withColumn(
            "tally", direction_score + sum_votes(["route_id"], _ROUTE_WINDOW_S)
        )
        line = when(isnotnull("route_id"), struct(*LINE))
        last_known_line = last(line, ignorenulls=True).over(
            Window.partitionBy(*partition_keys).orderBy(time_col)
        )
        return (
            top_n_per_key(
                candidates, [*partition_keys, time_col], [desc("tally"), *LINE]
            )
            .withColumn("inferred", coalesce(last_known_line, self.commonest_line()))
            .filter(col("_block") == time_block(time_col))
            .select("_fix.*", "inferred")
        )

    def commonest_line(self) -> Column:
        """Return the line with the most training fixes, with null fields if there were none."""
        row = (
            self.spark.read.schema(_LINES_SCHEMA)
            .parquet(f"{self.path}/commonest")
            .first()
        )
        return struct(
            *(lit(row and row[name]).cast("string").alias(name) for name in LINE)
        )

    def _with_ballot(self, fixes: DataFrame) -> DataFrame:
        """Join the votes per line (``ballot``) on cell and heading, falling back to cell alone."""
        votes = self.spark.read.schema(_VOTES_SCHEMA).parquet(f"{self.path}/ballots")
        cell_votes = votes.filter(col("heading") == _ANY_HEADING).selectExpr(
            "cell", "ballot AS rough"
        )
        return (
            fixes.join(broadcast_if_small(votes), ["cell", "heading"], "left")
            .join(broadcast_if_small(cell_votes), "cell", "left")
            .withColumn("ballot", coalesce("ballot", "rough"))
        )


def with_cell_and_heading(fixes: DataFrame) -> DataFrame:
    """Add each fix's grid ``cell`` and its ``heading`` from the previous fix."""
    delta_lat, delta_lon = (
        col(axis) - col("previous")[axis] for axis in ("latitude", "longitude")
    )
    sector = F.round(degrees(atan2(delta_lon, delta_lat)) * _NUM_HEADINGS / 360).cast(
        "long"
    )
    is_valid_move = (col("step_m") > STATIONARY_DISTANCE_M) & (
        col("step_kmh") <= MAX_PLAUSIBLE_KMH
    )
    return with_step(fixes).select(
        *fixes.columns,
        when(~is_null_island(), encode_cell_id(**grid_cell())).alias("cell"),
        when(is_valid_move, pmod(sector, _NUM_HEADINGS))
        .otherwise(_STANDING)
        .alias("heading"),
    )


def train_and_test(
    fixes: DataFrame, split_time: datetime | str, model_path: str
) -> tuple[DataFrame, EvaluationMetric]:
    """Fit and save a model on labelled fixes before ``split_time``, then predict all the others."""
    input_fixes = fixes.select(
        "id", "vehicle_id", "event_time", *LINE, "latitude", "longitude"
    )
    is_unlabelled = isnull("route_id") | isnull("direction_id")
    features = materialize(
        with_cell_and_heading(input_fixes).drop("latitude", "longitude")
    )
    is_training = ~is_unlabelled & (col("event_time") < instant(split_time))
    model = RouteModel(fixes.sparkSession, model_path)
    model.fit(features.filter(is_training))

    def accuracy(prediction: Column) -> Column:
        return avg(when(~is_unlabelled, prediction == struct(*LINE)).cast("int"))

    predictions, *metric_values = materialize_with_metrics(
        model.recognise(features).filter(~is_training),
        count_if(~is_unlabelled),
        accuracy(col("inferred")),
        accuracy(model.commonest_line()),
    )
    metric = EvaluationMetric("accuracy", *metric_values)
    metric.report(fixes.sparkSession, model_path)
    inferred_cols = (col("inferred")[name].alias(f"inferred_{name}") for name in LINE)
    return (
        predictions.select("id", is_unlabelled.alias("unlabelled"), *inferred_cols),
        metric,
    )
