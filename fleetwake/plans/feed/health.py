"""Poll outcomes and outage detection for the vehicle feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, coalesce, col, inline, lit, struct

from fleetwake.config import PUBLISHED_ROUTES
from fleetwake.functions.clock import period_number
from fleetwake.functions.json_text import let
from fleetwake.operators.feed import outcome, reported_pings
from fleetwake.operators.runs import RunSegmenter

_POLL_BLOCK_S = 900


def classify_polls(
    polls: DataFrame, routes: Sequence[str] = PUBLISHED_ROUTES
) -> DataFrame:
    """Return each poll's ``outcome`` and count of ``records`` on ``routes``, valid or not."""

    def summarise(pings: Column) -> Column:
        record_count = array_size(F.filter(pings, lambda ping: ping.rt.isin(*routes)))
        return struct(
            outcome(pings).alias("outcome"),
            coalesce(record_count, lit(0)).cast("long").alias("records"),
        )

    summary = let(reported_pings(), summarise)
    return polls.select("poll_id", "poller_id", "polled_at", inline(array(summary)))


def find_outages(polls: DataFrame, min_polls: int = 3) -> DataFrame:
    """Find each poller's runs of at least ``min_polls`` consecutive polls with no vehicles."""
    runs = RunSegmenter(
        keys=["poller_id"],
        order=["polled_at", "poll_id"],
        block=period_number("polled_at", _POLL_BLOCK_S),
        columns=["poll_id", "polled_at", "failed"],
        continues=lambda prev_row, row: prev_row.failed == row.failed,
    ).collapse(classify_polls(polls).withColumn("failed", col("outcome") != "ok"))
    return runs.filter(col("first.failed") & (col("size") >= min_polls)).select(
        "poller_id",
        col("first.poll_id").alias("first_poll_id"),
        col("first.polled_at").alias("started_at"),
        col("last.polled_at").alias("last_failed_at"),
        col("size").alias("failed_polls"),
        col("following.polled_at").alias("recovered_at"),
    )
