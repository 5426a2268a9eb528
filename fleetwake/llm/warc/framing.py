"""Serialisation and parsing of WARC records and the HTTP messages they contain."""

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping

CRLF = b"\r\n"
BLANK_LINE = CRLF * 2

_CHUNK_HEAD = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, as written after ``sha1:`` in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting header ``fields`` whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def parse_records(
    parts: Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield the header fields and block of each record in a file split on blank lines.

    Field names are lowercased. Blocks are reassembled using ``Content-Length``, so they may contain
    arbitrary bytes, including another archive. A block that does not match its declared length is
    returned as ``None``, and parsing resumes at the next header.
    """
    parts = iter(parts)
    for part in parts:
        header = part.lstrip(CRLF)
        if not header.startswith(b"WARC/"):
            continue
        lines = _HEADER_FOLD.sub(" ", header.decode(errors="replace")).split("\r\n")[1:]
        pairs = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip() for name, _, value in pairs}
        declared_length = fields.get("content-length", "")
        if not declared_length.isdecimal():
            yield fields, None
            continue
        length, buffer = int(declared_length), bytearray()
        while len(buffer) < length and (next_part := next(parts, None)) is not None:
            buffer += next_part
            buffer += BLANK_LINE
        is_valid_length = len(buffer) >= length and not buffer[length:].strip(CRLF)
        yield fields, bytes(buffer[:length]) if is_valid_length else None


def encode_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode ``payload`` as an HTTP response with chunked transfer encoding."""
    fields = b"Content-Type: text/html; charset=utf-8", b"Transfer-Encoding: chunked"
    header = CRLF.join([b"HTTP/1.1 200 OK", *fields])
    chunks = [payload[i : i + chunk_bytes] for i in range(0, len(payload), chunk_bytes)]
    encoded_chunks = (b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])
    return b"".join([header, BLANK_LINE, *encoded_chunks])


def extract_http_body(message: bytes) -> bytes | None:
    """Return the HTTP body with any chunk framing removed, or ``None`` if the framing is invalid.

    Chunk extensions and trailers are ignored. Any content encoding is left undecoded, since it is
    part of the payload.
    """
    header, separator, body = message.partition(BLANK_LINE)
    if not separator:
        return None
    if not _CHUNKED.search(header):
        return body
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEAD.match(body, offset):
        size = int(chunk_header[1], 16)
        if not size:
            return b"".join(chunks)
        end = chunk_header.end() + size
        if body[end : end + len(CRLF)] != CRLF:
            break
        chunks.append(body[chunk_header.end() : end])
        offset = end + len(CRLF)
    return None
