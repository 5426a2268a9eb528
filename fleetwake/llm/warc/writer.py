"""Write pages to compressed WARC archives, deduplicating identical payloads."""

import gzip
import string
import urllib.parse
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    sha2,
    struct,
)

from fleetwake.llm.text import iter_slices
from fleetwake.llm.warc.framing import (
    serialise_record,
    encode_chunked_response,
    payload_digest,
)
from fleetwake.sources import storage
from fleetwake.workspace import broadcast_if_small

# Standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_TERMINATOR = b"\0"
_MAX_CONCURRENT_RENAMES = 16


class ArchiveLayout(NamedTuple):
    """Size limits in bytes for an HTTP chunk, a record block and all blocks in a file.

    Payloads smaller than ``min_revisit_bytes`` are not deduplicated.
    """

    chunk_bytes: int = 8 * 1024
    segment_bytes: int = 16 * 1024
    file_bytes: int = 1024**3
    min_revisit_bytes: int = 0


def write_archives(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write a WARC record for each row of ``pages(page_id, url, html)`` to a new folder.

    Among pages with identical payloads, the one with the smallest id is written as a response and
    the rest as revisits. Large responses are split into segments, which may span files. A null
    ``html`` is treated as empty, a null ``url`` becomes ``about:blank``, and a null id sorts last
    and is omitted from the header. Duplicate rows produce duplicate records. Other columns are
    ignored, and empty input produces no records.
    """
    payload = coalesce("html", lit("")).cast("binary")
    rows = pages.select(
        struct(isnull("page_id").alias("nameless"), "page_id", "url").alias("page"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    originals = (
        rows.filter(length("payload") >= layout.min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch.to_struct_array()):
                records = (
                    r
                    for row in chunk.to_pylist()
                    for r in _build_records(date, layout, **row)
                )
                yield pa.record_batch(
                    {"member": pa.array(map(_encode_gzip_member, records), pa.binary())}
                )

    gzip_members = rows.join(
        broadcast_if_small(originals), "content", "left"
    ).mapInArrow(encode_batches, "member binary")
    # Spark's text writer preserves raw bytes and commits each file once, even with task retries.
    writer = gzip_members.select(col("member").cast("string")).write
    writer.option(
        "maxRecordsPerFile", max(1, layout.file_bytes // layout.segment_bytes)
    )
    writer.text(folder, compression="none", lineSep=_TERMINATOR.decode())
    _rename_part_files(pages.sparkSession, folder)


def _rename_part_files(spark: SparkSession, folder: str) -> None:
    def rename(name: str) -> None:
        storage.rename(
            spark, f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}.warc.gz"
        )

    part_files = [
        name
        for name in storage.list_child_names(spark, folder)
        if name.endswith(".txt")
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, part_files))


def _encode_gzip_member(record: bytes) -> bytes:
    """Gzip a record and strip the final zero byte, which the writer restores as the line separator.

    A gzip member ends with the most significant byte of the uncompressed length. If that byte is
    not zero, an empty member is appended first.
    """
    member = gzip.compress(record, compresslevel=1, mtime=0)
    if not member.endswith(_TERMINATOR):
        member += gzip.compress(b"", mtime=0)
    return member.removesuffix(_TERMINATOR)


def _record_id(page: dict, content_hash: str, segment_number: int = 1) -> str:
    name = repr((page["page_id"], page["url"], content_hash, segment_number))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return urllib.parse.quote(page["url"] or "about:blank", safe=string.punctuation)


def _build_records(
    date: str,
    layout: ArchiveLayout,
    content: str,
    page: dict,
    payload: bytes,
    original: dict | None,
) -> Iterator[bytes]:
    common_fields = {"WARC-Date": date, "WARC-Target-URI": _target_uri(page)}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, content),
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Page-ID": page["page_id"],
    }
    if original not in (None, page):
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, content),
            "WARC-Refers-To-Target-URI": _target_uri(original),
        }
        yield serialise_record(fields | revisit_fields, b"")
        return

    block = encode_chunked_response(payload, layout.chunk_bytes)
    size = layout.segment_bytes
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["WARC-Segment-Number"] = 1 if len(block) > size else None
    yield serialise_record(fields, block[:size])
    for segment_number, start in enumerate(range(size, len(block), size), 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page, content, segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + size >= len(block) else None
            ),
        }
        yield serialise_record(continuation_fields, block[start : start + size])
