"""Exact top-k inner product search, implemented as a Voronoi kNN join.

Follows Lu, Shen, Chen and Ooi, "Efficient Processing of k Nearest Neighbor Joins using MapReduce"
(2012). Both sides are partitioned into cells by nearest pivot. Cell statistics bound the distance
from a query group to its neighbours, so a vector is replicated only to groups where it could match.

The bounds require a metric, so they are computed on the unit sphere. Queries are normalised and the
other vectors are projected onto it with an extra coordinate, so the nearest neighbour has the
highest inner product. A zero query has no direction and ties with every vector, so distance bounds
do not apply. Its matches are the smallest ids, which are therefore replicated to every group.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from fleetwake.llm.text import iter_slices
from fleetwake.workspace import materialize, materialize_with_metrics

# Below these squared norms, an inner product fits in a long and is exact as a double, respectively.
_LONG_LIMIT = 2.0**63 - 2.0**20
_DOUBLE_LIMIT = 2.0**52
# Bounds are widened by far more than their rounding error, so ties are never pruned.
_DISTANCE_TOLERANCE = 1e-5
# Oversampling factor for pivot selection. The choice of pivots affects performance, not results.
_CANDIDATES_PER_PIVOT = 8
_QUERY_BATCH_SIZE = 256
_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)
_ROUTING_SCHEMA = pa.schema(
    {"cell": pa.int64(), "has_queries": pa.bool_(), "min_distance": pa.float64()}
    | dict.fromkeys(["first_group", "groups", "slices"], pa.int64())
)


class TilingConfig(NamedTuple):
    """The maximum number of pivots and the target numbers of queries and vectors per task."""

    max_pivots: int = 512
    queries: int = 4096
    vectors: int = 8192


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    is_finite = forall(embedding, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Find the top ``k`` vectors per query; both inputs are ``(vec_id, vector)`` of integers.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id,
    and a query never matches its own id. Short vectors are zero-padded. Rows are deduplicated by
    id, keeping the greatest vector. Rows are dropped if the id, the vector or a component is null,
    or if the squared norm would overflow a long. Other columns are ignored. The result is empty if
    either input is empty.
    """
    routed_queries, routed_vectors = route_to_tiles(queries, vectors, k, tiling)

    def search(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        return _search_tile(tile_queries, tile_vectors, k)

    tiles = routed_queries.groupBy("group", "slice").cogroup(
        routed_vectors.groupBy("group", "slice")
    )
    score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        tiles.applyInArrow(search, "query_id long, vec_id long, score long")
        .select(
            "query_id", row_number().over(score_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def route_to_tiles(
    queries: DataFrame, vectors: DataFrame, k: int, tiling: TilingConfig
) -> tuple[DataFrame, DataFrame]:
    """Replicate both sides by ``group`` and ``slice`` to co-locate each query with its top k."""
    vectors, num_vectors, num_dims, max_squared_norm = materialize_with_metrics(
        _clean_vectors(vectors),
        F.count("*"),
        F.max(size("vector")),
        F.max(_squared_norm()),
    )
    radius = math.sqrt(max_squared_norm or 1)
    num_pivots = min(tiling.max_pivots, math.isqrt(num_vectors))
    pivot_candidates = vectors.orderBy(xxhash64("vec_id")).limit(
        num_pivots * _CANDIDATES_PER_PIVOT
    )
    sample = _to_matrix(
        pivot_candidates.toArrow()["vector"].combine_chunks(), num_dims or 0
    )
    pivots = _sample_farthest_points(
        _project_to_unit_sphere(sample if num_vectors else np.zeros((1, 0)), radius),
        num_pivots,
    )

    queries = materialize(_with_cell(_clean_vectors(queries), pivots, radius=None))
    vectors = materialize(_with_cell(vectors, pivots, radius))
    distance_window = Window.partitionBy("cell").orderBy("distance", "vec_id")
    ranked = vectors.select(
        "cell", "distance", row_number().over(distance_window).alias("place")
    )
    routes = _plan_routes(
        _pairwise_distances(pivots, pivots),
        _summarise_cells(queries, len(pivots)),
        _summarise_cells(vectors, len(pivots)),
        ranked.filter(col("place") <= k + 1).toArrow(),
        k,
        tiling,
    )
    # Small enough to broadcast: there is at most one route per pair of pivots.
    routes = broadcast(vectors.sparkSession.createDataFrame(routes))
    id_hash = xxhash64("vec_id", lit(1))
    first_group = col("first_group")
    routed_queries = queries.join(routes.filter("has_queries"), "cell").select(
        "vec_id",
        "vector",
        (first_group + pmod(id_hash, "groups")).alias("group"),
        explode(sequence(lit(0), col("slices") - 1)).alias("slice"),
    )
    # Take k + 1 because a zero query's own id may be among the smallest.
    smallest_id_rows = vectors.select("vec_id").orderBy("vec_id").take(k + 1)
    wins_ties = col("vec_id").isin([row.vec_id for row in smallest_id_rows])
    all_groups = broadcast(routes.select("first_group", "groups", "slices").distinct())
    global_candidates = vectors.filter(wins_ties).crossJoin(all_groups)
    nearby_candidates = (
        vectors.filter(~wins_ties)
        .join(routes, "cell")
        .filter("distance >= min_distance")
    )
    routed_vectors = nearby_candidates.unionByName(
        global_candidates, allowMissingColumns=True
    ).select(
        "vec_id",
        "vector",
        explode(sequence(first_group, first_group + col("groups") - 1)).alias("group"),
        pmod(id_hash, "slices").alias("slice"),
    )
    return routed_queries, routed_vectors


def _squared_norm() -> Column:
    return aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _clean_vectors(df: DataFrame) -> DataFrame:
    return (
        df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
        .filter(col("vec_id").isNotNull() & (_squared_norm() < _LONG_LIMIT))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _to_matrix(vectors: pa.Array, num_dims: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating them to ``num_dims`` columns.

    Truncation is safe because the dropped components would only be multiplied by zero.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=num_dims)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :num_dims]


def _project_to_unit_sphere(matrix: np.ndarray, radius: float | None) -> np.ndarray:
    """Divide rows by ``radius`` or their own norm, then append a coordinate to reach unit norm."""
    scaled = matrix / (radius or np.linalg.norm(matrix, axis=1, keepdims=True).clip(1))
    return np.column_stack([scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(0))])


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt((2 - 2 * points @ pivots.T).clip(0))


def _sample_farthest_points(points: np.ndarray, max_points: int) -> np.ndarray:
    """Pick up to ``max_points`` distinct points, farthest first, so that no cluster is missed."""
    selected = [0]
    min_distances = _pairwise_distances(points, points[0])
    while len(selected) < max_points and min_distances.max() > _DISTANCE_TOLERANCE:
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _pairwise_distances(points, points[selected[-1]])
        )
    return points[selected]


def _with_cell(df: DataFrame, pivots: np.ndarray, radius: float | None) -> DataFrame:
    """Add the nearest pivot as ``cell``, and the ``distance`` to it."""

    def assign_cells(vectors: pa.Array) -> pa.Array:
        assignments = []
        for chunk in iter_slices(vectors, 1024 * 1024):
            distances = _pairwise_distances(
                _project_to_unit_sphere(_to_matrix(chunk, pivots.shape[1] - 1), radius),
                pivots,
            )
            fields = [distances.argmin(axis=1), distances.min(axis=1)]
            assignments.append(pa.StructArray.from_arrays(fields, ["cell", "distance"]))
        return pa.concat_arrays(assignments)

    nearest_cell = arrow_udf(assign_cells, "cell long, distance double")("vector")
    return df.withColumn("located", nearest_cell).select(
        "vec_id", "vector", "located.*"
    )


def _summarise_cells(df: DataFrame, num_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's row count and maximum distance from its pivot."""
    counts = np.zeros(num_cells, np.int64)
    radii = np.zeros(num_cells)
    for cell, count, radius in (
        df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = count, radius
    return counts, radii


def _plan_routes(
    pivot_distances: np.ndarray,
    query_stats: tuple[np.ndarray, np.ndarray],
    vector_stats: tuple[np.ndarray, np.ndarray],
    nearest: pa.Table,
    k: int,
    tiling: TilingConfig,
) -> pa.Table:
    """Plan routes by applying the triangle inequality to pivot distances and cell statistics.

    Queries in neighbouring cells form one group, while an oversized cell is split into several
    ``groups``. Each group receives the vectors of a ``cell`` that are at least ``min_distance``
    from that cell's pivot, partitioned into ``slices``.
    """
    (query_counts, query_radii), (vector_counts, vector_radii) = (
        query_stats,
        vector_stats,
    )
    # Every query in a cell has k vectors other than itself within that cell's kNN bound.
    path_lengths = (
        pivot_distances[:, nearest["cell"].to_numpy()] + nearest["distance"].to_numpy()
    )
    knn_bounds = query_radii + (
        np.sort(path_lengths)[:, k] if nearest.num_rows > k else np.inf
    )
    min_distances = pivot_distances - query_radii - knn_bounds - _DISTANCE_TOLERANCE

    routes = []
    first_group = 0
    cells = np.arange(len(pivot_distances))
    for query_cells in _group_cells(pivot_distances, query_counts, tiling.queries):
        min_distance = min_distances[:, query_cells].min(axis=1)
        has_candidates = vector_radii >= min_distance
        num_groups = math.ceil(query_counts[query_cells].sum() / tiling.queries)
        num_slices = max(
            1, math.ceil(vector_counts[has_candidates].sum() / tiling.vectors)
        )
        columns = (
            cells,
            np.isin(cells, query_cells),
            min_distance,
            first_group,
            num_groups,
            num_slices,
        )
        arrays = [column[has_candidates] for column in np.broadcast_arrays(*columns)]
        routes.append(pa.record_batch(arrays, schema=_ROUTING_SCHEMA))
        first_group += num_groups
    return pa.Table.from_batches(routes, _ROUTING_SCHEMA)


def _group_cells(
    pivot_distances: np.ndarray, counts: np.ndarray, max_queries: int
) -> list[np.ndarray]:
    """Group neighbouring cells up to ``max_queries`` queries; a larger cell gets its own group."""
    groups, remaining = [], np.flatnonzero(counts)
    while len(remaining):
        remaining = remaining[
            np.argsort(pivot_distances[remaining[-1], remaining], kind="stable")
        ]
        num_cells = max(
            1, np.searchsorted(counts[remaining].cumsum(), max_queries, side="right")
        )
        groups.append(remaining[:num_cells])
        remaining = remaining[num_cells:]
    return groups


def _search_tile(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    if not queries.num_rows or not vectors.num_rows:
        return _MATCH_SCHEMA.empty_table()
    # Sort by id so that argmax breaks ties in favour of the smallest id.
    vectors = vectors.sort_by("vec_id")
    vector_ids = vectors["vec_id"].to_numpy()
    vector_lists = vectors["vector"].combine_chunks()
    vector_matrix = _to_matrix(
        vector_lists, vector_lists.value_lengths().to_numpy().max()
    )
    float_matrix = vector_matrix.astype(np.float64)
    max_norm = np.linalg.norm(float_matrix, axis=1).max()
    masked_score = np.iinfo(np.int64).min

    matches = []
    for batch in queries.to_batches(_QUERY_BATCH_SIZE):
        query_ids = batch["vec_id"].to_numpy()
        query_matrix = _to_matrix(batch["vector"], vector_matrix.shape[1])
        is_float_exact = (
            np.linalg.norm(query_matrix, axis=1).max() * max_norm < _DOUBLE_LIMIT
        )
        scores = (
            query_matrix @ (float_matrix if is_float_exact else vector_matrix).T
        ).astype(np.int64)
        scores[query_ids[:, None] == vector_ids] = masked_score
        rows = np.arange(len(query_matrix))
        for _ in range(min(k, len(vector_ids))):
            best = scores.argmax(axis=1)
            ranked = pa.record_batch(
                [query_ids, vector_ids[best], scores[rows, best]], schema=_MATCH_SCHEMA
            )
            matches.append(ranked.filter(scores[rows, best] != masked_score))
            scores[rows, best] = masked_score
    return pa.Table.from_batches(matches, _MATCH_SCHEMA)
