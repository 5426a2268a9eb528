"""Compare block-wise sequence operators with plain Python loops across several block sizes."""

import bisect
import itertools
import random
from collections import Counter

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor

from fleetwake.operators import sequences
from fleetwake.operators.runs import RunSegmenter
from tests.support.rows import at, column, create_df, records

SCHEMA = "key string, n long, value long"
BLOCK_WIDTHS = [1, 7, 10_000]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    keys = ["hot", "hot", "a", "b"]
    values = [1, 1, 1, 2, None]
    return [
        {"key": rng.choice(keys), "n": n, "value": rng.choice(values)}
        for n in sorted(rng.sample(range(-200, 400), 250))
    ] + [{"key": "single", "n": 0, "value": 1}]


def group_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (row["key"], row["n"]))
    return [
        list(group)
        for _, group in itertools.groupby(sorted_rows, lambda row: row["key"])
    ]


def get_carried_fields(row):
    return row and {"n": row["n"], "value": row["value"]}


@pytest.mark.parametrize("width", BLOCK_WIDTHS)
def test_previous_and_next_cross_block_boundaries(spark, rows, width):
    kwargs = {
        "keys": ["key"],
        "block": floor(col("n") / width),
        "columns": ["n", "value"],
    }
    df = create_df(spark, rows, SCHEMA)
    previous_rows = column(
        sequences.with_previous(df, order=["n"], **kwargs), "previous", "key", "n"
    )
    next_rows = column(sequences.with_next(df, order="n", **kwargs), "next", "key", "n")
    assert previous_rows == [
        get_carried_fields(row)
        for group in group_by_key(rows)
        for row in [None, *group[:-1]]
    ]
    assert next_rows == [
        get_carried_fields(row)
        for group in group_by_key(rows)
        for row in [*group[1:], None]
    ]


@pytest.mark.parametrize("within_s", [600, 3 * sequences.BLOCK_S])
@pytest.mark.parametrize("ahead", [False, True])
def test_adjacent_row_time_limit_is_inclusive(spark, within_s, ahead):
    rng = random.Random(3)
    gaps = [rng.choice([0.5, 60, within_s, within_s + 0.000001]) for _ in range(300)]
    times = [at(seconds=elapsed_s) for elapsed_s in itertools.accumulate(gaps)]
    df = create_df(
        spark,
        [{"key": "a", "time": time} for time in times],
        "key string, time timestamp",
    )
    result_df = sequences.with_adjacent(
        df, keys=["key"], time="time", within_s=within_s, columns=[], ahead=ahead
    )
    adjacent_times = [*times[1:], None] if ahead else [None, *times[:-1]]
    assert column(result_df, "next" if ahead else "previous", "time") == [
        (
            {"time": adjacent}
            if adjacent and abs(adjacent - time).total_seconds() <= within_s
            else None
        )
        for time, adjacent in zip(times, adjacent_times)
    ]


@pytest.mark.parametrize("width", BLOCK_WIDTHS)
def test_runs_are_merged_across_blocks(spark, rows, width):
    expected = []
    for group in group_by_key(rows):
        run_starts = [0] + [
            i
            for i in range(1, len(group))
            if not group[i]["value"] or group[i]["value"] != group[i - 1]["value"]
        ]
        for start, end in zip(run_starts, [*run_starts[1:], len(group)]):
            first = group[start]
            last = group[end - 1]
            following = [*group, None][end]
            boundaries = {
                "first": get_carried_fields(first),
                "last": get_carried_fields(last),
                "following": get_carried_fields(following),
            }
            expected.append(
                boundaries | {"size": end - start, "length": last["n"] - first["n"]}
            )

    segmenter = RunSegmenter(
        keys=["key"],
        order=["n"],
        block=floor(col("n") / width),
        columns=["n", "value"],
        continues=lambda prev, curr: prev.value == curr.value,
        step=lambda prev, curr: curr.n - prev.n,
    )
    df = create_df(spark, rows, SCHEMA)
    assert (
        records(segmenter.collapse(df).orderBy("key", "first.n").drop("key"))
        == expected
    )
    labels = column(segmenter.label(df), "run", "key", "n")
    assert labels == [run for run in expected for _ in range(run["size"])]


@given(bounds=st.sets(st.integers(-50, 50), min_size=1).map(sorted))
@example(bounds=[3])
@example(bounds=list(range(-48, 49, 3)))
def test_range_numbers_are_monotonic_and_change_at_bounds(spark, bounds):
    numbered_df = spark.range(-52, 53).withColumn(
        "range", sequences.range_number("id", bounds, 3)
    )
    numbers = column(numbered_df, "range", "id")
    assert numbers == sorted(numbers)
    assert [n // 3 for n in numbers] == [
        bisect.bisect(bounds[1:-1], n) for n in range(-52, 53)
    ]


def test_blocks_are_balanced_for_skewed_data(spark):
    skewed_df = spark.range(20_000).selectExpr(
        "IF(id < 19000, id, id * id * id * id) AS n"
    )
    blocks_df = skewed_df.select(
        sequences.balanced_block(skewed_df, "n", 10).alias("block")
    )
    block_sizes = Counter(column(blocks_df, "block"))
    assert sorted(block_sizes) == list(range(10))
    assert max(block_sizes.values()) < 4000


@pytest.mark.parametrize("size", [0, 1, 5, 9000])
def test_quantile_block_count_scales_with_row_count(spark, size):
    df = spark.range(size)
    blocks = sequences.build_quantile_blocks(
        df, "id", lambda row_count: row_count // 100
    )
    assert blocks.count == (64 if size == 9000 else 1)
    block_ids = set(column(df.select(blocks.number.alias("block")), "block"))
    assert block_ids == set(range(min(size, blocks.count)))
