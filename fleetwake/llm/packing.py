"""Best-fit packing of documents into training sequences, subject to conflict constraints.

As in Ding et al., "Fewer Truncations Improve Language Modeling" (2024), only documents longer than
a sequence are split, and pieces are placed longest first. Each goes into the fullest sequence that
has enough remaining capacity and contains no conflicting piece.
"""

import bisect
import functools
import math
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    lower,
    pmod,
    sequence,
    xxhash64,
)

from fleetwake.llm.simhash import fingerprint, find_spanning_edges
from fleetwake.llm.tokens import token_count
from fleetwake.operators.components import connected_components
from fleetwake.workspace import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

_COPY_BATCH_SIZE = 65_536
_PIECE_COLUMNS = ["doc_id", "copy", "source", "cluster_id", "token_start", "n_tokens"]
_PLACEMENT_SCHEMA = (
    "doc_id long, copy long, source string, cluster_id long, token_start long, n_tokens long, "
    "sequence_id long, sequence_offset long, room long"
)


class PackingRules(NamedTuple):
    """Per-sequence constraints, in addition to the limit of one piece per duplicate cluster.

    At most ``capacity`` tokens from at most ``max_sources`` distinct sources, and never both
    sources of a pair in ``rival_sources``. A source paired with itself may appear only once.
    """

    capacity: int = 2048
    max_sources: int = 4
    rival_sources: Sequence[tuple[str | None, str | None]] = ()


class _Bin(NamedTuple):
    room: int
    number: int
    sources: int
    clusters: int


def pack_documents(
    docs: DataFrame, rules: PackingRules = PackingRules(), vocabulary: str | None = None
) -> DataFrame:
    """Run ``pack_sequences`` on ``docs(doc_id, source, text)``, tokenized by a BPE ``vocabulary``.

    Texts that match case-insensitively form a cluster. Null text is treated as empty.
    """
    return pack_sequences(_select_packing_input(docs, vocabulary), rules)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    vocabulary: str | None = None,
) -> DataFrame:
    """Cluster near-duplicates in ``docs(doc_id, source, text)`` as input for ``pack_sequences``.

    A cluster is a connected component of texts that match case-insensitively or whose fingerprints
    are within Hamming distance ``radius``. Returns one row per input row, even if ids are null or
    duplicated.
    """
    text_fingerprint = fingerprint(col("text"), shingle_words)
    hashed = materialize(
        _select_packing_input(docs, vocabulary, text_fingerprint.alias("node"))
    )
    # Fingerprints only fold ASCII case, so other case variants need explicit edges.
    variants = hashed.select("cluster_id", col("node").alias("a")).distinct()
    roots = variants.groupBy("cluster_id").agg(
        F.min("a").alias("b"), count("*").alias("count")
    )
    case_edges = variants.join(
        broadcast_if_small(roots.filter("count > 1")), "cluster_id"
    )
    simhash_edges = find_spanning_edges(
        materialize(hashed.select("node").distinct()), radius
    )
    components = connected_components(simhash_edges.union(case_edges.select("a", "b")))
    return hashed.join(broadcast_if_small(components), "node", "left").select(
        "doc_id",
        "source",
        coalesce("component", "node").alias("cluster_id"),
        "n_tokens",
    )


def pack_sequences(
    docs: DataFrame, rules: PackingRules = PackingRules(), shard_pieces: int = 2048
) -> DataFrame:
    """Assign every token of ``docs(doc_id, source, cluster_id, n_tokens)`` to one sequence.

    Pieces are hashed into shards of about ``shard_pieces``, each packed by one task. This spreads a
    large source or cluster across all shards, among documents it can share sequences with.
    Underfilled sequences from all shards are then resharded and repacked, followed by another pass
    over those with more than 1% unused capacity. Repacking never increases the sequence count.

    Returns one row per piece: its document's ``doc_id``, ``copy``, ``source`` and ``cluster_id``;
    the ``token_start`` and ``n_tokens`` of the piece in the document; and its ``sequence_id`` and
    ``sequence_offset``. Duplicate rows are all packed, numbered by ``copy`` from 0. A null source
    counts as a source, a null cluster never conflicts, and null ids are preserved. A document with
    no tokens yields one row with a null sequence. Other columns are ignored, and empty input yields
    empty output. Ties are broken by value, so the result does not depend on input order.
    """
    if min(rules.capacity, rules.max_sources, shard_pieces) < 1:
        raise ValueError("The capacity, max_sources and shard_pieces must be positive.")
    doc_counts = docs.groupBy(
        col("doc_id").cast("long").alias("doc_id"),
        col("source").cast("string").alias("source"),
        col("cluster_id").cast("long").alias("cluster_id"),
        greatest(col("n_tokens").cast("long"), lit(0)).alias("length"),
    ).agg(count("*").alias("copies"))
    doc_counts, piece_count = materialize_with_metrics(
        doc_counts, F.sum(col("copies") * (floor(col("length") / rules.capacity) + 1))
    )
    initial_shards = num_shards = max(1, math.ceil((piece_count or 0) / shard_pieces))

    def pack_shard(pieces: pa.Table) -> pa.Table:
        ids = range(
            pieces["shard"][0].as_py(), len(pieces) * initial_shards, initial_shards
        )
        return _place(pieces, ids, rules)

    def repack_shard(packed: pa.Table) -> pa.Table:
        reduced_ids = sorted(packed["sequence_id"].unique().to_pylist())[:-1]
        repacked = _place(packed, reduced_ids, rules)
        return packed.drop_columns("shard") if repacked is None else repacked

    pieces = _cut(doc_counts, rules.capacity)
    packed = _group_by_shard(pieces, _PIECE_COLUMNS, num_shards).applyInArrow(
        pack_shard, _PLACEMENT_SCHEMA
    )
    completed = []
    for max_unused in (0, rules.capacity // 100):
        if num_shards == 1:
            break
        is_underfilled = col("room") > max_unused
        packed, repack_count = materialize_with_metrics(
            packed, count_if(is_underfilled)
        )
        completed.append(packed.filter(~is_underfilled))
        num_shards = max(1, math.ceil(repack_count / shard_pieces))
        resharded = _group_by_shard(
            packed.filter(is_underfilled), ["sequence_id"], num_shards
        )
        packed = resharded.applyInArrow(repack_shard, _PLACEMENT_SCHEMA)
    return functools.reduce(DataFrame.union, completed, packed).drop("room")


def pack_best_fit(
    lengths: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    rules: PackingRules,
) -> Iterator[tuple[int, int] | tuple[None, None]]:
    """Yield ``(bin, offset)`` for each piece in order, or ``(None, None)`` for an empty piece.

    Open bins are sorted by remaining capacity and track their sources and clusters as bitmasks.
    The search starts at the first bin with enough capacity and scans forward to the first
    compatible one.
    """
    source_bits = _assign_bit_masks(sources)
    cluster_bits = _assign_bit_masks(clusters) | {None: 0}
    conflict_masks = defaultdict(int)
    for left, right in rules.rival_sources:
        conflict_masks[left] |= source_bits.get(right, 0)
        conflict_masks[right] |= source_bits.get(left, 0)

    open_bins: list[_Bin] = []
    bin_count = 0
    for length, source, cluster in zip(lengths, sources, clusters):
        if not length:
            yield None, None
            continue
        source_bit = source_bits[source]
        cluster_bit = cluster_bits[cluster]
        for index in range(bisect.bisect_left(open_bins, (length,)), len(open_bins)):
            remaining, bin_id, source_mask, cluster_mask = open_bins[index]
            conflicts = (
                cluster_mask & cluster_bit or source_mask & conflict_masks[source]
            )
            if (
                not conflicts
                and (source_mask | source_bit).bit_count() <= rules.max_sources
            ):
                del open_bins[index]
                break
        else:
            remaining = rules.capacity
            bin_id = bin_count
            source_mask = 0
            cluster_mask = 0
            bin_count += 1
        yield bin_id, rules.capacity - remaining
        if remaining > length:
            updated_bin = _Bin(
                remaining - length,
                bin_id,
                source_mask | source_bit,
                cluster_mask | cluster_bit,
            )
            bisect.insort(open_bins, updated_bin)


def _select_packing_input(
    docs: DataFrame, vocabulary: str | None, *extra_cols: Column
) -> DataFrame:
    text = col("text")
    cluster_id = xxhash64(lower(text))
    n_tokens = token_count(text, vocabulary)
    return docs.select(
        "doc_id",
        "source",
        cluster_id.alias("cluster_id"),
        n_tokens.alias("n_tokens"),
        *extra_cols,
    )


def _group_by_shard(df: DataFrame, keys: Sequence[str], num_shards: int) -> GroupedData:
    return df.withColumn("shard", pmod(xxhash64(*keys), lit(num_shards))).groupBy(
        "shard"
    )


def _place(
    pieces: pa.Table, sequence_ids: Sequence[int], rules: PackingRules
) -> pa.Table | None:
    """Pack into ``sequence_ids``, with unused capacity in ``room``; return None if ids run out."""
    tiebreakers = [(name, "ascending") for name in _PIECE_COLUMNS]
    pieces = pieces.select(_PIECE_COLUMNS).sort_by(
        [("n_tokens", "descending"), *tiebreakers]
    )
    lengths, *attrs = (
        pieces[name].to_pylist() for name in ("n_tokens", "source", "cluster_id")
    )
    bin_ids, offsets = zip(*pack_best_fit(lengths, *attrs, rules))
    used = {
        b: offset + length
        for b, offset, length in zip(bin_ids, offsets, lengths)
        if length
    }
    if len(used) > len(sequence_ids):
        return None
    placement_columns = {
        "sequence_id": [
            None if bin_id is None else sequence_ids[bin_id] for bin_id in bin_ids
        ],
        "sequence_offset": offsets,
        "room": [
            0 if bin_id is None else rules.capacity - used[bin_id] for bin_id in bin_ids
        ],
    }
    for name, values in placement_columns.items():
        pieces = pieces.append_column(name, pa.array(values, pa.int64()))
    return pieces


def _assign_bit_masks(values: Sequence[Hashable]) -> dict[Hashable, int]:
    return {value: 1 << index for index, value in enumerate(dict.fromkeys(values))}


def _cut(doc_counts: DataFrame, capacity: int) -> DataFrame:
    """Return one row per piece per copy. Copies are exploded in two steps to keep arrays small."""

    def explode_range(start: Column, stop: Column, step: int) -> Column:
        return explode(sequence(start, greatest(stop - 1, start), lit(step)))

    batch_end = least(col("run") + _COPY_BATCH_SIZE, "copies")
    return (
        doc_counts.withColumn(
            "run", explode_range(lit(0), col("copies"), _COPY_BATCH_SIZE)
        )
        .withColumn("copy", explode_range(col("run"), batch_end, 1))
        .withColumn("token_start", explode_range(lit(0), col("length"), capacity))
        .withColumn(
            "n_tokens", least(col("length") - col("token_start"), lit(capacity))
        )
        .select(*_PIECE_COLUMNS)
    )
