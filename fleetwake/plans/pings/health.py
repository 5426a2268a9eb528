"""Profile the message topic's fields, event ordering and lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    flatten,
    greatest,
    inline,
    lit,
    struct,
    transform,
    unix_seconds,
    when,
)

from fleetwake.config import HOUR, STATUS_TTL_S
from fleetwake.functions.clock import period_start
from fleetwake.functions.json_text import (
    partial_json_shape,
    json_shape,
    json_shape_fields,
)
from fleetwake.operators.enrichment import with_previous_ping
from fleetwake.operators.percentiles import exact_percentiles


def profile_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last seen times per field and JSON type.

    Covers top-level keys and keys nested one level deep, as ``parent.child``. Messages are
    pre-aggregated by JSON shape, so only the few distinct shapes need to be parsed.
    """
    shape_counts = messages.groupBy(
        partial_json_shape(col("msg_value")).alias("layout")
    ).agg(
        count("*").alias("messages"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )

    def build_entry(path: Column, field: Column) -> Column:
        return struct(path.alias("field_path"), field.json_type.alias("json_type"))

    def flatten_field(parent: Column) -> Column:
        children = transform(
            json_shape_fields(
                when(parent.json_type == "object", parent.value).otherwise("{}")
            ),
            lambda child: build_entry(
                concat_ws(".", parent["name"], child["name"]), child
            ),
        )
        return concat(array(build_entry(parent["name"], parent)), children)

    # Entries need deduplicating, as a key containing a dot can have the same path as a nested key.
    entries = flatten(
        transform(json_shape_fields(json_shape(col("layout"))), flatten_field)
    )
    return (
        shape_counts.select("*", inline(array_distinct(entries)))
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def profile_ordering(pings: DataFrame) -> DataFrame:
    """Count pings per vehicle that are in order, duplicated, moved at the same time, or late."""
    previous = col("previous")
    elapsed_s = unix_seconds("event_time") - unix_seconds(previous.event_time)
    is_same_position = (previous.latitude == col("latitude")) & (
        previous.longitude == col("longitude")
    )
    return (
        with_previous_ping(pings)
        .groupBy("vid")
        .agg(
            count("*").alias("pings"),
            count_if(elapsed_s > 0).alias("advanced"),
            count_if((elapsed_s == 0) & is_same_position).alias("repeated"),
            count_if((elapsed_s == 0) & ~is_same_position).alias("moved_same_minute"),
            count_if(elapsed_s < 0).alias("late"),
            greatest(F.max(-elapsed_s), lit(0)).alias("max_rewind_s"),
        )
    )


def lag_percentiles(pings: DataFrame, stale_s: int = STATUS_TTL_S) -> DataFrame:
    """Compute percentiles of event-to-arrival lag in seconds, per arrival hour and route."""
    lags = pings.select(
        period_start("received_at", HOUR).alias("hour_start"),
        "rt",
        (unix_seconds("received_at") - unix_seconds("event_time")).alias("lag_s"),
    )
    return exact_percentiles(
        lags,
        ["hour_start", "rt"],
        "lag_s",
        {"p50_lag_s": 50, "p95_lag_s": 95, "max_lag_s": 100},
        count_as="pings",
        tallies={"stale_pings": col("lag_s") >= stale_s},
    )
