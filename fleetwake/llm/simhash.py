"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): two fingerprints
within the Hamming radius agree on all bits of at least one mask, so no matching pair is missed.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    xxhash64,
)

from fleetwake.llm.survivors import identity, filter_kept_documents
from fleetwake.llm.text import as_bytes, iter_slices
from fleetwake.operators.components import connected_components
from fleetwake.workspace import broadcast_if_small, materialize, materialize_with_count

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
# Sampling this many fingerprints from a full bucket is enough to detect that it is full.
_WITNESSES = 64


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Cluster ``docs(doc_id, text)`` by transitively linking fingerprints within ``radius`` bits.

    Returns one row per input row: ``doc_id``, the hex ``fingerprint``, ``component_id`` (the
    smallest id in the cluster), ``kept`` (true for exactly one row with that id), and the
    ``identity`` key used by ``filter_kept_documents``. Null and blank texts have fingerprint zero
    and are matched like any other. A null id represents a cluster only if it has no other id.
    Other columns are ignored, and empty input produces empty output.
    """
    # Row numbers only break ties between duplicate rows. Materializing keeps them stable.
    row_key = struct(
        isnull("doc_id").alias("nameless"),
        identity(),
        monotonically_increasing_id().alias("number"),
    )
    fingerprint_col = fingerprint(col("text"), shingle_words)
    rows = materialize(docs.select(fingerprint_col.alias("node"), row_key.alias("row")))
    nodes = materialize(rows.groupBy("node").agg(F.min("row").alias("first")))

    components = connected_components(find_spanning_edges(nodes.select("node"), radius))
    members = materialize(
        nodes.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    leaders = materialize(
        members.groupBy("component").agg(F.min("first").alias("leader"))
    )
    node_leaders = members.join(leaders.hint("merge"), "component").select(
        "node", "leader"
    )
    return rows.join(node_leaders.hint("merge"), "node").select(
        "row.identity.doc_id",
        lower(lpad(F.hex("node"), _BITS // 4, "0")).alias("fingerprint"),
        col("leader.identity.doc_id").alias("component_id"),
        (col("row.number") == col("leader.number")).alias("kept"),
        "row.identity",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep one row of ``docs`` per ``near_duplicates`` cluster, preserving all columns."""
    return filter_kept_documents(docs, near_duplicates(docs, shingle_words, radius))


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash from the bits set in over half of a text's XXH64 shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(text, shingle_words) for text in as_bytes(texts)), pa.int64()
        )

    return arrow_udf(simhash, "long")(text)


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build signed masks extending ``base_mask`` so that some mask omits any ``radius`` other bits.

    Each remaining bit is assigned a non-zero ``radius + 1``-dimensional vector over GF(2). Each
    non-zero vector defines a mask of the bits with which its dot product is odd. ``radius`` vectors
    cannot span that space, so some vector is orthogonal to all of them.
    """
    # With this ordering even a few bits span the space, and each mask gets about half of them.
    vectors = sorted(
        range(1, 2 ** (radius + 1)), key=lambda v: (~v.bit_count() % 2, v.bit_count())
    )
    vector_cycle = itertools.cycle(vectors)
    bit_vectors = [
        None if base_mask >> bit & 1 else next(vector_cycle) for bit in range(_BITS)
    ]
    return [
        _pack_bits([v is None or (v & vector).bit_count() % 2 for v in bit_vectors])
        for vector in vectors
    ]


def assign_covering_buckets(
    nodes: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Assign several ``bucket`` keys to ``nodes(node)`` so that pairs within ``radius`` share one.

    Buckets larger than about ``bucket_size`` are split with a new covering of the bits on which
    their members can still differ. Each round halves those bits, so at radius 4 the third covering
    leaves at most 256 members, however skewed the corpus is. Bucket sizes are estimated from a
    sample, since they only affect load balancing.
    """
    sample_modulus = max(1, bucket_size // _WITNESSES)
    is_sampled = pmod(xxhash64("node"), lit(sample_modulus)) == 0
    is_oversized = col("count") > max(bucket_size // sample_modulus, 2**radius)
    # Two buckets can produce the same refined mask, so the key includes the parent bucket.
    bucket = xxhash64("bucket", "mask", col("node").bitwiseAND(col("mask"))).alias(
        "bucket"
    )
    exploded_mask = explode(array_distinct(col("masks").cast("array<long>"))).alias(
        "mask"
    )

    @arrow_udf("array<long>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        child_masks = [
            covering_masks(radius, mask) for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(child_masks, pa.list_(pa.int64())).take(encoded.indices)

    pending = nodes.withColumns(
        {"bucket": lit(0), "masks": lit(covering_masks(radius))}
    )
    finalized = []
    while True:
        entries = pending.select("bucket", exploded_mask, "node").select(
            bucket, "mask", "node"
        )
        oversized, oversized_count = materialize_with_count(
            entries.filter(is_sampled)
            .groupBy("bucket", "mask")
            .count()
            .filter(is_oversized)
        )
        if not oversized_count:
            return functools.reduce(DataFrame.union, finalized, entries).drop("mask")
        refined = broadcast_if_small(
            oversized.withColumn("masks", refine_masks("mask"))
        )
        finalized.append(entries.join(refined, ["bucket", "mask"], "left_anti"))
        pending = entries.join(refined, ["bucket", "mask"])


def find_spanning_edges(
    nodes: DataFrame, radius: int, bucket_size: int = 4096
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``radius``.

    Expects distinct ``nodes(node)``. Tasks emit spanning forests of their buckets rather than the
    pairs they compared.
    """
    buckets = (
        assign_covering_buckets(nodes, radius, bucket_size)
        .repartition("bucket")
        .groupBy("bucket")
        .agg(collect_list("node").alias("nodes"))
        .filter(size("nodes") > 1)
    )

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket_slice in iter_slices(batch["nodes"]):
                yield _spanning_forest(bucket_slice, radius)

    return buckets.select("nodes").mapInArrow(build_forests, "a long, b long")


def _pack_bits(bits: list[int] | np.ndarray) -> int:
    return int.from_bytes(
        np.packbits(bits, bitorder="little").tobytes(), "little", signed=True
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(itertools.islice(words, i, None) for i in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    shingle_count = 0
    while len(
        batch := np.fromiter(itertools.islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")
    ):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        shingle_count += len(batch)
    return _pack_bits(2 * bit_counts > shingle_count)


def _spanning_forest(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Build a spanning forest with union-find, comparing pairs in a bucket one offset at a time."""
    fingerprints = buckets.flatten().to_numpy()
    lengths = buckets.value_lengths().to_numpy()
    bucket_end = np.repeat(lengths.cumsum(), lengths)
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    bits = fingerprints.view(np.uint64)
    root = np.arange(len(nodes))
    indices = np.arange(len(fingerprints))
    for offset in range(1, lengths.max(initial=0)):
        indices = indices[indices + offset < bucket_end[indices]]
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= radius
        ]
        a = node_indices[matches]
        b = node_indices[matches + offset]
        while not np.array_equal(root[a], root[b]):
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while not np.array_equal(root, root[root]):
                root = root[root]
    has_parent = nodes != nodes[root]
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[root][has_parent]})
