import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from fleetwake.llm import queries
from fleetwake.llm.knn_join import (
    TilingConfig,
    quantize,
    route_to_tiles,
    top_inner_products,
)
from tests.llm.corpus import run_reference_sql, with_clashing_columns
from tests.support.compare import assert_same_rows
from tests.support.rows import column, create_df

SMALL_TILES = TilingConfig(queries=10, vectors=60)


def table(spark, pairs):
    rows = [{"vec_id": vec_id, "vector": vector} for vec_id, vector in pairs]
    return with_clashing_columns(
        create_df(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force_knn(query_vectors, candidates, k):
    for query_id, query in sorted(query_vectors.items()):
        scores = {
            n: sum(a * b for a, b in zip(query, v)) for n, v in candidates.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda n: (-scores[n], n))[:k]
        yield from ((query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1))


def assert_matches_brute_force(spark, query_vectors, candidates, k):
    input_dfs = table(spark, query_vectors.items()), table(spark, candidates.items())
    actual = top_inner_products(*input_dfs, k, SMALL_TILES).collect()
    assert sorted(map(tuple, actual)) == list(
        brute_force_knn(query_vectors, candidates, k)
    )


def test_clustered_vectors_are_routed_only_to_relevant_groups(spark):
    rng = np.random.default_rng(1)
    points = 1000 * np.eye(8, dtype=int)[rng.integers(8, size=1600)]
    candidates = dict(enumerate((points + rng.integers(-9, 9, points.shape)).tolist()))
    query_vectors = {n: vector for n, vector in candidates.items() if n % 20 == 0}
    assert_matches_brute_force(spark, query_vectors, candidates, 5)
    _, routed_df = route_to_tiles(
        table(spark, query_vectors.items()),
        table(spark, candidates.items()),
        5,
        SMALL_TILES,
    )
    assert (
        routed_df.count()
        < 0.3 * len(candidates) * routed_df.select("group").distinct().count()
    )


def test_handles_ties_zero_vectors_mismatched_dimensions_and_skew(spark):
    rng = np.random.default_rng(2)
    points = (rng.integers(-3, 4, (600, 2)) * rng.choice([1, 1, 4], (600, 1))).tolist()
    candidates = {n: vector if n % 3 else [9, 9] for n, vector in enumerate(points)}
    query_vectors = {n: vector for n, vector in candidates.items() if n % 5 == 0}
    assert_matches_brute_force(
        spark,
        query_vectors | {-1: [0, 0], -2: [1, 0, 50], -3: [], -4: [-1]},
        candidates,
        7,
    )


def test_zero_vector_queries_return_smallest_ids_with_many_zero_candidates(spark):
    rng = np.random.default_rng(3)
    points = 1000 * np.eye(8, dtype=int)[rng.integers(8, size=600)] + rng.integers(
        -9, 9, (600, 8)
    )
    candidates = {
        n: vector if n % 3 else [0] * 8 for n, vector in enumerate(points.tolist())
    }
    query_vectors = {n: vector for n, vector in candidates.items() if n % 5 == 0}
    assert_matches_brute_force(
        spark, query_vectors | {-1: [], -2: [0] * 8 + [7]}, candidates, 5
    )


def test_scores_are_exact_beyond_double_precision(spark):
    vectors = {n: [2**30 + n % 3, 2**30 - n] for n in range(12)}
    assert_matches_brute_force(spark, vectors, vectors, 3)


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [1]),
        (1, [1]),
        (2, [1]),
        (2, [3]),
        (3, None),
        (4, [None]),
        (None, [9]),
        (5, [2**40]),
    ]
    actual = top_inner_products(table(spark, rows), table(spark, rows), 5).collect()
    assert sorted(map(tuple, actual)) == [(1, 1, 2, 3), (2, 1, 1, 3)]


@pytest.mark.parametrize(
    ("asking", "offered"), [({}, {1: [1]}), ({1: [1]}, {}), ({1: [0]},) * 2]
)
def test_empty_input_or_self_match_returns_no_rows(spark, asking, offered):
    assert_matches_brute_force(spark, asking, offered, 5)


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.001], [math.nan], [-math.inf], [1.0, None], None]
    df = create_df(
        spark,
        [{"n": n, "v": v} for n, v in enumerate(vectors)],
        "n int, v array<float>",
    )
    assert column(df.withColumn("v", quantize(col("v"))), "v", "n") == [
        [128, -1],
        *[None] * 4,
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql("nearest_embeddings", "embeddings", sample_dir)
    assert_same_rows(queries.nearest_embeddings(spark, sample_dir), expected)
