"""Parse landed vehicle responses into raw pings and build keyed JSON messages."""

import functools
import itertools
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    exists,
    expr,
    forall,
    inline,
    lag,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
    struct,
    substr,
    to_json,
    transform,
    unix_seconds,
    when,
)
from pyspark.sql.types import ArrayType

from fleetwake.config import PUBLISHED_ROUTES
from fleetwake.functions.clock import iso_text
from fleetwake.functions.json_text import (
    is_object,
    let,
    extract_raw_objects,
    quote_numbers,
    parse_strict,
    parse_at_path,
)
from fleetwake.operators.sequences import (
    Blocks,
    build_quantile_blocks,
    get_target_block_count,
)
from fleetwake.operators.weather import with_weather
from fleetwake.schemas import STRING, record
from fleetwake.workspace import materialize

# JSON path to the ping array in a response body, and the ping fields that the jobs read.
VEHICLE_ARRAY_PATH = ("bustime-response", "vehicle")
PING_FIELDS = ("vid", "tmstmp", "lat", "lon", "rt", "rtdir", "des")

RAW_PING = record(**dict.fromkeys(PING_FIELDS, STRING))

# Minimum number of polls that justifies the overhead of a separate task.
POLLS_PER_TASK = 400


def deduplicate_polls(responses: DataFrame) -> DataFrame:
    """Deduplicate landed responses by ``poll_id``."""
    return responses.dropDuplicates(["poll_id"])


@functools.cache
def reported_pings() -> Column:
    """Parse a response body into an array of raw pings, with null for non-object elements.

    The result is null if the poll failed, any of the body is malformed, or the array is missing.
    """
    body = quote_numbers(col("body"), PING_FIELDS)
    parsed_array = parse_at_path(body, VEHICLE_ARRAY_PATH, ArrayType(RAW_PING))
    parsed_elements = transform(
        extract_raw_objects(body, VEHICLE_ARRAY_PATH),
        lambda ping: parse_strict(ping, RAW_PING),
    )
    return when(col("http_status") == 200, coalesce(parsed_array, parsed_elements))


def flatten(polls: DataFrame) -> DataFrame:
    """Explode polls into one row per ping: poll columns, ``array_index`` and fields as strings.

    Performs no validation. Also supports streaming DataFrames.
    """
    return (
        polls.select("*", posexplode(reported_pings()).alias("array_index", "_ping"))
        .filter(col("_ping").isNotNull())
        .select("*", "_ping.*")
        .drop("body", "_ping")
    )


def filter_by_routes(
    pings: DataFrame, routes: Sequence[str] = PUBLISHED_ROUTES
) -> DataFrame:
    """Keep pings whose ``rt`` exactly matches one of ``routes``."""
    return pings.filter(col("rt").isin(*routes))


def outcome(pings: Column) -> Column:
    """Classify the poll outcome of a response row, given its ``reported_pings``."""
    return (
        when(col("http_status").isNull(), "no_response")
        .when(col("http_status") != 200, "http_error")
        .when(exists(pings, lambda ping: ping.isNotNull()), "ok")
        .when(is_object(col("body")), "no_vehicles")
        .otherwise("malformed")
    )


def prepare_polls(
    responses: DataFrame,
    weather_timeline: DataFrame,
    routes: Sequence[str],
    blocks: Blocks,
    published: DataFrame | None = None,
) -> DataFrame:
    """Return deduplicated, unpublished polls with their ``outcome`` and ``records`` on ``routes``.

    Each of the poll id ``blocks`` becomes one partition, in order. This single shuffle is used to
    deduplicate the polls, parallelise parsing and assign message sequence numbers.
    """
    body = when(col("http_status") == 200, col("body"))
    polls = with_weather(responses, "polled_at", weather_timeline).withColumns(
        {"body": body, "is_new": lit(True)}
    )
    if published is not None:
        polls = polls.unionByName(published.select("poll_id"), allowMissingColumns=True)
    window = Window.partitionBy("block").orderBy("poll_id", "is_new")
    is_duplicate = lag("poll_id").over(window).eqNullSafe(col("poll_id"))
    return (
        polls.withColumn("block", blocks.number)
        .repartitionById(blocks.count, "block")
        .withColumn("is_copy", is_duplicate)
        .filter("is_new AND NOT is_copy")
        .select(
            "block",
            "poll_id",
            "poller_id",
            "polled_at",
            *_parse_poll_contents(tuple(routes)),
        )
        .withColumn(
            "before", F.sum("records").over(window.orderBy("poll_id")) - col("records")
        )
    )


def tally(prepared: DataFrame) -> list[Row]:
    """Count ``polls`` and ``records`` from ``prepare_polls`` by ``block`` and ``outcome``."""
    totals = F.count("*").alias("polls"), F.sum("records").alias("records")
    return prepared.groupBy("block", "outcome").agg(*totals).collect()


def build_messages(
    prepared: DataFrame, counts: Sequence[Row], last_seq: int = 0
) -> DataFrame:
    """Build one message per record from ``prepare_polls``, using the ``counts`` from ``tally``.

    ``msg_value`` is the feed's original JSON object, including unknown fields, followed by the
    ``weather`` as of the poll and ``timestamp_produced``. ``msg_key`` is the vehicle id, falling
    back to the poll's epoch second. ``seq`` continues from ``last_seq``, ordered by poll and then
    by position within the poll. ``received_at`` is the poll time, so that republishing produces
    identical messages.
    """
    block_sizes = Counter()
    for row in counts:
        block_sizes[row.block] += row.records
    offsets = itertools.accumulate(
        map(block_sizes.__getitem__, range(max(block_sizes, default=0))), initial=1
    )
    start_seq = expr(
        f"array({', '.join(f'{last_seq + offset}L' for offset in offsets)})[block]"
    )
    return prepared.select("*", posexplode("pings").alias("place", "ping")).select(
        (start_seq + col("before") + col("place")).alias("seq"),
        coalesce("ping.vid", unix_seconds("polled_at").cast("string")).alias("msg_key"),
        _merge_objects(col("ping.text"), col("additions")).alias("msg_value"),
        col("polled_at").alias("received_at"),
        "poll_id",
        "ping.array_index",
    )


def build_batch_messages(
    responses: DataFrame,
    weather_timeline: DataFrame,
    routes: Sequence[str] = PUBLISHED_ROUTES,
) -> DataFrame:
    """Run ``build_messages`` on all polls in ``responses`` as a single batch."""
    max_blocks = get_target_block_count(responses.sparkSession)
    blocks = build_quantile_blocks(
        responses,
        "poll_id",
        lambda poll_count: min(max_blocks, poll_count // POLLS_PER_TASK),
    )
    prepared = materialize(prepare_polls(responses, weather_timeline, routes, blocks))
    return build_messages(prepared, tally(prepared))


@functools.cache
def _parse_poll_contents(routes: tuple[str, ...]) -> tuple[Column, Column]:
    """Return ``additions``, plus ``outcome``, ``records`` and ``pings`` from a single parse."""

    def summarise(items: Column) -> Column:
        def build_entry(item: Column, index: Column) -> Column:
            fields = (
                index.alias("array_index"),
                item.ping.vid.alias("vid"),
                item.text.alias("text"),
            )
            return when(item.ping.rt.isin(*routes), struct(*fields))

        def build_summary(pings: Column) -> Column:
            count = coalesce(array_size(pings), lit(0)).cast("long")
            return struct(
                outcome(items.ping).alias("outcome"),
                count.alias("records"),
                pings.alias("pings"),
            )

        return let(array_compact(transform(items, build_entry)), build_summary)

    contents = let(_pings_with_raw_json(), summarise)
    return _added_fields().alias("additions"), inline(array(contents))


@functools.cache
def _added_fields() -> Column:
    """Serialise the fields that the publisher adds to each ping of a poll as a JSON object."""
    weather = struct(
        col("weather_condition").alias("condition"), "temperature", "wind_speed"
    )
    produced_at = iso_text("polled_at")
    return to_json(
        struct(weather.alias("weather"), produced_at.alias("timestamp_produced"))
    )


@functools.cache
def _pings_with_raw_json() -> Column:
    """Zip each parsed ``ping`` from ``reported_pings`` with its raw JSON ``text``."""
    body = col("body")

    def zip_with_raw_json(pings: Column) -> Column:
        # If the pings and their enclosing objects account for every brace, regex extraction is safe.
        object_count = array_size(pings) + len(VEHICLE_ARRAY_PATH)
        is_flat = forall(pings, lambda ping: ping.isNotNull())
        for brace in "{}":
            stripped_length = octet_length(replace(body, lit(brace)))
            is_flat &= octet_length(body) - stripped_length == object_count
        raw_json = when(
            is_flat, regexp_extract_all(body, lit(r"\{[^{}]*\}"), 0)
        ).otherwise(extract_raw_objects(body, VEHICLE_ARRAY_PATH))
        return arrays_zip(pings.alias("ping"), raw_json.alias("text"))

    return let(reported_pings(), zip_with_raw_json)


def _merge_objects(first: Column, second: Column) -> Column:
    """Concatenate the fields of two non-empty JSON object strings into one object."""
    return concat(left(first, length(first) - 1), lit(","), substr(second, lit(2)))
