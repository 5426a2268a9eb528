"""As-of join: match each row to the version of a single timeline in effect at its timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from fleetwake.config import DAY, HOUR
from fleetwake.functions.clock import period_number
from fleetwake.operators.sequences import with_next
from fleetwake.workspace import broadcast_if_small


def with_valid_to(versions: DataFrame) -> DataFrame:
    """Add ``valid_to``, the next of the distinct ``valid_from`` times; null for the last."""
    block = period_number("valid_from", DAY)
    linked = with_next(
        versions, keys=[], order="valid_from", block=block, columns=["valid_from"]
    )
    return linked.withColumn("valid_to", col("next.valid_from")).drop("next")


def asof_join(
    df: DataFrame, time_col: str, versions: DataFrame, output_col: str
) -> DataFrame:
    """Add the latest version with ``valid_from`` <= ``time_col`` as the struct ``output_col``.

    The struct is null before the first version and where ``time_col`` is null. No rows are
    dropped or duplicated.

    Each version is exploded into the hourly buckets it covers, limited to the time range of
    ``df``, which turns the range join into a hash join. If the bucketed versions are small enough
    to broadcast, ``df`` is not shuffled. Its time column is scanned twice.
    """
    hour = period_number(time_col, HOUR)
    start_hour = period_number("valid_from", HOUR)
    first, last = _hour_bucket_range(df.select(hour), versions.select(start_hour))
    lower = greatest(start_hour, first)
    upper = least(period_number("valid_to", HOUR), last)
    bucketed = with_valid_to(versions).select(
        explode(when(lower <= upper, sequence(lower, upper))).alias("_hour"),
        struct(*versions.columns).alias(output_col),
        col("valid_to").alias("_end"),
    )
    has_started = col(output_col).valid_from <= col(time_col)
    has_ended = (col("_end") <= col(time_col)).eqNullSafe(True)
    join_condition = (least(hour, last) == col("_hour")) & has_started & ~has_ended
    return df.join(broadcast_if_small(bucketed), join_condition, "left").drop(
        "_hour", "_end"
    )


def _hour_bucket_range(
    row_hours: DataFrame, start_hours: DataFrame
) -> tuple[Column, Column]:
    """Return the rows' first and last hour buckets, ending early once no newer version starts."""
    hours = row_hours.toDF("asked").unionByName(
        start_hours.toDF("begun"), allowMissingColumns=True
    )
    bounds = hours.selectExpr(
        "min(asked)", "greatest(min(asked), least(max(asked), max(begun)))"
    )
    first, last = (lit(hour).cast("long") for hour in bounds.first())
    return first, last
