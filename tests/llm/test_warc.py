"""Test WARC round trips and reading of synthetic, deliberately corrupted archives."""

import base64
import gzip
import hashlib
import random

from fleetwake.llm import queries
from fleetwake.llm.warc import framing, reader, writer
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support.rows import create_df, records

TINY_LAYOUT = writer.ArchiveLayout(chunk_bytes=37, segment_bytes=101, file_bytes=30_000)
CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"


def pages(spark, rows):
    rows = [dict(zip(("page_id", "url", "html"), row)) for row in rows]
    return with_clashing_columns(
        create_df(spark, rows, "page_id long, url string, html string")
    )


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_captures(rows):
    first_id_by_payload = {}
    for page_id, _, html in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), sha1(payload), *type_and_reference, "ok"


def captures(captures_df):
    return [tuple(row.values()) for row in records(captures_df.drop("url"), "page_id")]


def make_segments(record_id, block, split_offsets):
    boundaries = [0, *split_offsets, len(block)]
    for segment_number, (start, end) in enumerate(zip(boundaries, boundaries[1:]), 1):
        headers = {
            "WARC-Type": "response" if segment_number == 1 else "continuation",
            "WARC-Record-ID": (
                record_id if segment_number == 1 else f"{record_id} {segment_number}"
            ),
            "content-type": (
                "application/http;msgtype=response" if segment_number == 1 else None
            ),
            "WARC-Segment-Origin-ID": None if segment_number == 1 else record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": len(block) if end == len(block) else None,
        }
        yield framing.serialise_record(headers, block[start:end])


def test_edge_case_payloads_round_trip_across_chunk_segment_and_file_boundaries(
    spark, tmp_path
):
    rng = random.Random(4)
    fragments = [
        "\r",
        "\n",
        "\r\n",
        "\r\n\r\n",
        "0",
        "é🚌",
        "\0",
        "WARC/1.1\r\nContent-Length: 5",
    ]
    rows = [
        (n, f"http://a.example/{n}", "".join(rng.choices(fragments, k=n)))
        for n in range(150)
    ]
    rows += [(n, "http://b.example/\r\nx: é", "same") for n in range(200, 290)]
    rows += [
        (300, None, None),
        (None, "", "same"),
        (301, "u", generate_text(1, 20_000)),
        rows[140],
    ]
    archive_dir = tmp_path / "archives"
    writer.write_archives(pages(spark, rows), str(archive_dir), TINY_LAYOUT)

    archives = [
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    ]
    assert all(
        archive.startswith(b"WARC/1.1\r\n") and archive.endswith(b"\r\n\r\n")
        for archive in archives
    )
    assert any(
        archive.startswith(b"WARC/1.1\r\nWARC-Type: continuation")
        for archive in archives
    )
    payloads = reader.read_payloads(spark, str(archive_dir))
    assert captures(reader.list_captures(payloads)) == list(expected_captures(rows))
    html_by_page_id = {page_id: html or "" for page_id, _, html in rows}
    for row in records(payloads.filter("record_type = 'response'")):
        assert row["payload"].decode() == html_by_page_id[row["page_id"]]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "a", "x"), (2, "b", "x"), (3, "c", "xy"), (4, "d", "xy")]
    layout = writer.ArchiveLayout(min_revisit_bytes=2)
    writer.write_archives(pages(spark, rows), str(tmp_path / "out"), layout)
    captures_df = reader.list_captures(
        reader.read_payloads(spark, str(tmp_path / "out"))
    )
    assert [row[4] for row in captures(captures_df)] == [None, None, None, 3]


def test_reassembles_out_of_order_segments_and_reports_corruption(spark, tmp_path):
    block = (
        CHUNKED_RESPONSE_HEADERS
        + b"5;note=1\r\nhello\r\nA\r\n, archive!\r\n0\r\nExpires: never\r\n\r\n"
    )
    split_offsets = range(7, 80, 7)
    valid, gap, incomplete = (
        list(make_segments(record_id, block, split_offsets))
        for record_id in ("good", "gap", "open")
    )
    short = list(make_segments("short", block, split_offsets))
    short[1] = list(make_segments("short", block, [7, 13]))[1]
    warc_headers = {"WARC-Type": "response", "Content-Type": "application/http"}
    unsegmented_cases = {
        "plain": (
            warc_headers | {"WARC-Payload-Digest": f"sha1:{sha1(b'hi')}"},
            b"HTTP/1.0 200\r\n\r\nhi",
        ),
        "altered": (
            warc_headers | {"WARC-Payload-Digest": f"sha1:{sha1(b'hi')}"},
            block,
        ),
        "unframed": (
            warc_headers,
            CHUNKED_RESPONSE_HEADERS + b"6\r\nhello\r\n0\r\n\r\n",
        ),
        "orphan": (
            {"WARC-Type": "revisit", "WARC-Refers-To": "lost", "Page-ID": 7},
            b"",
        ),
        "cut": (warc_headers, block),
    }
    unsegmented_records = [
        framing.serialise_record(headers | {"WARC-Record-ID": record_id}, body)
        for record_id, (headers, body) in unsegmented_cases.items()
    ]
    segments = [
        *valid,
        valid[3],
        *gap[:4],
        *gap[5:],
        *incomplete[:-1],
        *short,
        b"junk\r\n\r\n",
    ]
    random.Random(5).shuffle(segments)
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, segments[::2])))
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(b"".join(segments[1::2] + unsegmented_records)[:-30])
    )

    payloads = reader.read_payloads(spark, str(tmp_path))
    assert {
        row["record_id"]: (row["status"], row["payload"]) for row in records(payloads)
    } == {
        "good": ("ok", b"hello, archive!"),
        "gap": ("missing_segment", None),
        "open": ("missing_segment", None),
        "short": ("length_mismatch", None),
        "plain": ("ok", b"hi"),
        "altered": ("digest_mismatch", b"hello, archive!"),
        "unframed": ("bad_framing", None),
        "orphan": ("ok", None),
        "cut": ("truncated", None),
    }
    assert captures(reader.list_captures(payloads))[0][-1] == "missing_original"


def test_small_and_large_records_encode_to_valid_gzip_members():
    for record in (b"small", bytes(2**24)):
        assert gzip.decompress(writer._encode_gzip_member(record) + b"\0") == record


def test_empty_input_returns_no_captures(spark, tmp_path):
    writer.write_archives(pages(spark, []), str(tmp_path / "out"))
    assert (
        reader.list_captures(reader.read_payloads(spark, str(tmp_path / "out"))).count()
        == 0
    )


def test_query_round_trips_every_page(spark, sample_dir):
    rows = [
        tuple(row) for row in queries.read_table(spark, sample_dir, "pages").collect()
    ]
    assert captures(queries.archived_pages(spark, sample_dir)) == list(
        expected_captures(rows)
    )
