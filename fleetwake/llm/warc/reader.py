"""Read WARC archives, reassemble segmented records across files, and validate payloads."""

import itertools
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    length,
    lit,
    lower,
    max_by,
    min_by,
    regexp_extract,
    struct,
    upper,
    when,
    xxhash64,
)

from fleetwake.llm.text import as_bytes
from fleetwake.llm.warc.framing import (
    BLANK_LINE,
    payload_digest,
    extract_http_body,
    parse_records,
)
from fleetwake.workspace import broadcast_if_small, materialize

_BATCH_BYTES = 4 * 1024 * 1024
_BATCH_RECORDS = 4096

# Maps column names to the WARC header fields that hold record metadata.
_METADATA_FIELDS = {
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "content_type": "content-type",
    "refers_to_record": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_FIELDS = {
    "record_id": "warc-record-id",
    **_METADATA_FIELDS,
    "origin_id": "warc-segment-origin-id",
    "segment_number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's header fields and ``block`` from the ``.warc.gz`` files under ``folder``.

    Each file is streamed by a single task, so it does not need to fit in memory. The block is null
    if its length does not match the ``Content-Length`` header.
    """
    parts = spark.read.text(
        folder,
        lineSep=BLANK_LINE.decode(),
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    ).select(xxhash64("_metadata.file_path").alias("file"), col("value").cast("binary"))
    header_schema = ", ".join(f"{name} string" for name in _FIELDS)
    numeric_columns = ("page_id", "segment_number", "total_length")
    return parts.mapInArrow(_parse_files, f"{header_schema}, block binary").withColumns(
        {name: col(name).try_cast("long") for name in numeric_columns}
    )


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Reassemble the segments from ``read_records`` into complete records, each with a ``status``.

    The status is ``ok``, ``truncated``, ``missing_segment`` or ``length_mismatch``. The block is
    null unless the status is ``ok``. Segments are deduplicated, and only segmented records are
    shuffled. Segment numbers and lengths are validated first, so blocks are collected only when
    they form exactly one complete record, however many segments reference the same origin.
    """
    is_segment = col("segment_number").isNotNull()
    unsegmented = records.filter(~is_segment).withColumn(
        "status", when(isnull("block"), "truncated").otherwise("ok")
    )
    segment = struct(
        "block", "total_length", struct(*_METADATA_FIELDS).alias("description")
    )
    segments = materialize(
        records.filter(is_segment)
        .groupBy(
            coalesce("origin_id", "record_id").alias("record_id"), "segment_number"
        )
        .agg(F.max(segment).alias("copy"))
        .select("record_id", "segment_number", "copy.*")
    )
    metadata = min_by("description", "segment_number").alias("description")
    statuses = segments.groupBy("record_id").agg(
        metadata, _segments_status().alias("status")
    )
    invalid_records = materialize(statuses.filter("status != 'ok'"))
    invalid_ids = broadcast_if_small(
        invalid_records.select(col("record_id").alias("faulty_id"))
    )

    sorted_blocks = array_sort(collect_list(struct("segment_number", "block")))["block"]
    merged_block = array_join(sorted_blocks.cast("array<string>"), "").cast("binary")
    reassembled = (
        segments.join(invalid_ids, expr("record_id <=> faulty_id"), "left_anti")
        .groupBy("record_id")
        .agg(metadata, merged_block.alias("block"), lit("ok").alias("status"))
        .unionByName(invalid_records, allowMissingColumns=True)
    )
    return unsegmented.select("record_id", *_METADATA_FIELDS, "block", "status").union(
        reassembled.select("record_id", "description.*", "block", "status")
    )


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read reassembled records with their ``payload``, ``payload_bytes`` and ``payload_digest``.

    HTTP headers and chunk framing are stripped. In addition to the values from
    ``reassemble_segments``, ``status`` may be ``bad_framing`` or ``digest_mismatch``. Revisit
    records have no payload of their own.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    is_http = lower("content_type").startswith("application/http")
    decode_udf = arrow_udf(_decode_blocks, "payload binary, payload_digest string")
    expected_sha1 = regexp_extract(upper("stated_digest"), "^SHA1:([A-Z2-7]{32})$", 1)
    status = (
        when(is_revisit | (col("status") != "ok"), col("status"))
        .when(isnull("payload"), "bad_framing")
        .when(
            (expected_sha1 != "") & (expected_sha1 != col("payload_digest")),
            "digest_mismatch",
        )
        .otherwise("ok")
    )
    return (
        reassemble_segments(read_records(spark, folder))
        .withColumn("decoded", decode_udf(when(~is_revisit, col("block")), is_http))
        .select("record_id", *_METADATA_FIELDS, "status", "decoded.*")
        .withColumns(
            {"status": status, "payload_bytes": length("payload").cast("long")}
        )
    )


def list_captures(payloads: DataFrame) -> DataFrame:
    """Return one row per distinct response or revisit record from ``read_payloads``.

    For a revisit, ``refers_to`` is the page id of the original response, which also supplies the
    payload size, digest and status. If no archive has it, the status is ``missing_original``.
    """
    payload_cols = ("payload_bytes", "payload_digest", "status")
    captures = materialize(
        payloads.filter(col("record_type").isin("response", "revisit", "continuation"))
        .select(
            "record_id",
            "record_type",
            "page_id",
            "url",
            "refers_to_record",
            *payload_cols,
        )
        .distinct()
    )
    is_revisit = col("record_type") == "revisit"
    responses = captures.filter(~is_revisit)
    best_copy = max_by(
        struct("page_id", *payload_cols), struct(col("status") == "ok", "status")
    )
    originals = materialize(
        responses.groupBy("record_id").agg(best_copy.alias("original"))
    )
    revisits = (
        captures.filter(is_revisit)
        .join(
            originals.toDF("refers_to_record", "original"), "refers_to_record", "left"
        )
        .withColumns({name: col("original")[name] for name in payload_cols})
        .withColumn("refers_to", col("original.page_id"))
        .fillna({"status": "missing_original"})
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "status",
    )


def _segments_status() -> Column:
    """Build an aggregate expression that derives a record's status from its distinct segments."""
    has_all_segments = (
        (F.min("segment_number") == 1)
        & (F.max("segment_number") == count("*"))
        & max_by("total_length", "segment_number").isNotNull()
    )
    return (
        when(~has_all_segments, "missing_segment")
        .when(count("block") < count("*"), "truncated")
        .when(F.sum(length("block")) != F.max("total_length"), "length_mismatch")
        .otherwise("ok")
    )


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = itertools.chain.from_iterable(
        zip(batch["file"].to_numpy(), as_bytes(batch["value"])) for batch in batches
    )
    schema = pa.schema(
        [*((name, pa.string()) for name in _FIELDS), ("block", pa.binary())]
    )
    rows, buffered_bytes = [], 0
    for _, file_parts in itertools.groupby(parts, itemgetter(0)):
        for fields, block in parse_records(map(itemgetter(1), file_parts)):
            rows.append((*map(fields.get, _FIELDS.values()), block))
            buffered_bytes += len(block or b"")
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=schema)


def _decode_blocks(blocks: pa.Array, are_http: pa.Array) -> pa.Array:
    payloads = [
        extract_http_body(block) if is_http and block is not None else block
        for block, is_http in zip(blocks.to_pylist(), are_http.to_pylist())
    ]
    digests = [
        None if payload is None else payload_digest(payload) for payload in payloads
    ]
    return pa.StructArray.from_arrays(
        [pa.array(payloads, pa.binary()), pa.array(digests, pa.string())],
        ["payload", "payload_digest"],
    )
