"""Incremental exact deduplication of a corpus, one batch at a time.

Each batch's new documents are written as an immutable snapshot: the texts bucketed by digest, plus
a binary fuse filter per bucket. Later batches probe the filters using only their digests. The few
filter hits are joined to the buckets, which are never shuffled, and compared byte by byte.
Duplicates within a batch are grouped separately, by SHA-256.

Texts are equal if they are identical after ASCII lowercasing. Null text is treated as empty.
"""

import functools
import hashlib
import itertools
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fleetwake.llm.fuse_filter import FuseFilter, build_filter
from fleetwake.llm.survivors import identity, filter_kept_documents
from fleetwake.llm.text import as_bytes, ascii_lower
from fleetwake.workspace import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    new_folder,
)

# Target number of keys per task when building or probing a filter.
KEYS_PER_TASK = 500_000


@dataclass(frozen=True)
class Snapshot:
    """An immutable set of deduplicated documents stored in ``folder``."""

    spark: SparkSession
    folder: str

    def seal(self, docs: DataFrame, expected_rows: int) -> "Snapshot":
        """Write ``docs(doc_id, text)`` and their filters; the folder must be unused."""
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = max(num_partitions, math.ceil(expected_rows / KEYS_PER_TASK))
        keyed_docs = docs.select(
            _key(_text_sha256()), col("doc_id").cast("long"), "text"
        )
        with self._catalog_entry() as table:
            writer = (
                keyed_docs.repartition(num_buckets, "key")
                .write.bucketBy(num_buckets, "key")
                .sortBy("key")
            )
            writer.saveAsTable(table, format="parquet", path=f"{self.folder}/buckets")
        filters = (
            self._buckets(num_buckets)
            .select("key", _bucket(num_buckets))
            .groupBy("bucket")
            .applyInArrow(
                _build_filter_row,
                "bucket int, seed long, segment_length long, slots binary",
            )
        )
        filters.withColumn("buckets", lit(num_buckets)).write.parquet(
            f"{self.folder}/filters"
        )
        return self

    def positives(self, texts: DataFrame, rows: int) -> DataFrame:
        """Return the rows of ``texts(key, ...)`` that pass the filters, including false positives.

        ``rows`` is the row count of ``texts``, used to size the tasks.
        """
        num_slices = max(1, math.ceil(rows / (self.bucket_count * KEYS_PER_TASK)))
        filters = self._filters().withColumn(
            "slice", explode(sequence(lit(0), lit(num_slices - 1)))
        )
        slice_id = pmod("key", lit(num_slices)).cast("int").alias("slice")
        return (
            texts.select("*", _bucket(self.bucket_count), slice_id)
            .groupBy("bucket", "slice")
            .cogroup(filters.groupBy("bucket", "slice"))
            .applyInArrow(_probe_filter, texts.schema)
        )

    def matches(self, batch: DataFrame, texts: DataFrame, rows: int) -> DataFrame:
        """Look up ``texts(key, digest, identity)`` in the snapshot.

        Returns each candidate ``digest`` with its ``stored`` duplicate, null if the texts differ.
        """
        positives = broadcast_if_small(self.positives(texts, rows))
        candidates = (
            batch.select(identity(), "text")
            .join(positives, "identity")
            .select("key", "digest", _normalised_text().alias("suspect"))
        )
        stored_match = when(_normalised_text() == col("suspect"), struct("doc_id"))
        pairs = candidates.join(self._buckets(self.bucket_count).hint("merge"), "key")
        return pairs.select("digest", stored_match.alias("stored"))

    @functools.cached_property
    def bucket_count(self) -> int:
        """The number of buckets that the snapshot was written with."""
        metadata = self._filters().select("buckets").first()
        return metadata.buckets if metadata else 1

    def _filters(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/filters")

    def _buckets(self, num_buckets: int) -> DataFrame:
        with self._catalog_entry() as table:
            self.spark.sql(
                f"CREATE TABLE {table} (key long, doc_id long, text string) USING parquet "
                f"CLUSTERED BY (key) SORTED BY (key) INTO {num_buckets} BUCKETS LOCATION {{path}}",
                path=f"{self.folder}/buckets",
            )
            return self.spark.table(table)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary external table name, as Spark tracks bucketing only in its catalog."""
        table = f"snapshot_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def flag_batch_duplicates(batch: DataFrame, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Flag duplicates in ``batch(doc_id, text)``, both within it and against the snapshots.

    Returns ``doc_id``, ``keep_id``, ``kept``, ``text_sha256`` and the ``identity`` used by
    ``filter_kept_documents``. A stored document is always kept; among new duplicates, the largest
    id is kept. Null ids sort lowest, and exactly one copy of a repeated row is kept. Other columns
    are ignored.
    """
    # Row numbers only break ties between identical rows; materializing keeps them stable.
    row_key = struct(identity(), monotonically_increasing_id().alias("number"))
    hashed_rows = materialize(
        batch.select(_text_sha256().alias("digest"), row_key.alias("row"))
    )
    groups, num_groups = materialize_with_count(
        hashed_rows.groupBy("digest").agg(F.max("row").alias("best"))
    )

    texts = groups.select(_key(col("digest")), "digest", "best.identity")
    group_matches = groups.withColumn("stored", lit(None).cast("struct<doc_id: long>"))
    for snapshot in snapshots:
        matches = snapshot.matches(batch, texts, num_groups)
        group_matches = group_matches.unionByName(matches, allowMissingColumns=True)
    if snapshots:
        aggregations = [F.max(name).alias(name) for name in ("best", "stored")]
        group_matches = materialize(group_matches.groupBy("digest").agg(*aggregations))

    is_new = col("stored").isNull()
    keep_id = when(is_new, col("best.identity.doc_id")).otherwise(col("stored.doc_id"))
    return hashed_rows.join(group_matches.hint("merge"), "digest").select(
        "row.identity.doc_id",
        keep_id.alias("keep_id"),
        (is_new & (col("row.number") == col("best.number"))).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "row.identity",
    )


def find_copies(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Run ``flag_batch_duplicates`` on a whole corpus and add each row's duplicate ``group_size``.

    The corpus is processed in ``batches`` id ranges, highest first, so the largest id among
    duplicates is kept regardless of the batch count. Each range is checked against the snapshots of
    earlier ranges, which are written to the shared folder. Empty input produces empty output.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    *earlier_batches, last_batch = [
        docs.filter(in_range) for in_range in _descending_id_ranges(docs, batches)
    ]
    snapshots, earlier_flags = [], []
    for batch in earlier_batches:
        flags, num_rows = materialize_with_count(
            flag_batch_duplicates(batch, snapshots)
        )
        snapshot = Snapshot(spark, new_folder(spark, "snapshot"))
        snapshots.append(snapshot.seal(filter_kept_documents(batch, flags), num_rows))
        earlier_flags.append(flags)

    flags = materialize(flag_batch_duplicates(last_batch, snapshots))
    for batch_flags in earlier_flags:
        flags = flags.union(batch_flags)
    group_sizes = materialize(flags.groupBy("text_sha256").count().filter("count > 1"))
    return flags.join(group_sizes.hint("merge"), "text_sha256", "left").select(
        "doc_id",
        "keep_id",
        coalesce("count", lit(1)).alias("group_size"),
        "kept",
        "text_sha256",
        "identity",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` using ``find_copies``, preserving all columns."""
    return filter_kept_documents(docs, find_copies(docs))


def _descending_id_ranges(docs: DataFrame, count: int) -> list[Column]:
    """Build predicates that split the rows into similar-sized ranges; null ids go in the last."""
    percentiles = [i / count for i in range(1, count)]
    quantiles = (
        docs.agg(percentile_approx("doc_id", percentiles)).first()[0]
        if percentiles
        else None
    )
    above_bounds = [
        col("doc_id") > bound for bound in sorted(set(quantiles or ()), reverse=True)
    ]
    cumulative = [lit(False), *above_bounds, lit(True)]
    return [
        curr & ~coalesce(prev, lit(False))
        for prev, curr in itertools.pairwise(cumulative)
    ]


def _text_sha256() -> Column:
    def sha256(texts: pa.Array) -> pa.Array:
        digests = (hashlib.sha256(text.lower()).digest() for text in as_bytes(texts))
        return pa.array(digests, pa.binary())

    return arrow_udf(sha256, "binary")("text")


def _normalised_text() -> Column:
    return ascii_lower(coalesce("text", lit("")))


def _key(digest: Column) -> Column:
    return xxhash64(digest).alias("key")


def _bucket(num_buckets: int) -> Column:
    return pmod(F.hash("key"), lit(num_buckets)).alias("bucket")


def _build_filter_row(keys: pa.Table) -> pa.Table:
    filter_row = pa.Table.from_pylist([build_filter(keys["key"].to_numpy())._asdict()])
    return filter_row.add_column(0, "bucket", keys["bucket"][:1])


def _probe_filter(texts: pa.Table, filters: pa.Table) -> pa.Table:
    texts = texts.drop_columns(["bucket", "slice"])
    if not filters.num_rows:
        return texts.schema.empty_table()
    [fields] = filters.select(FuseFilter._fields).to_pylist()
    return texts.filter(FuseFilter(**fields).might_hold(texts["key"].to_numpy()))
