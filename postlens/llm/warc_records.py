"""Serialize and parse individual WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

CRLF = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_LEVEL = 1
HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
# Non-alphanumeric characters allowed in a URI.
URI_SAFE_CHARS = "%-._~:/?#[]@!$&'()*+,;="


class CorruptRecordError(ValueError):
    """Raised when a record, or the remainder of a file, cannot be parsed."""


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"".join(
        (b"WARC/1.1", CRLF, header_lines.encode(), CRLF, block, CRLF, CRLF)
    )
    return zlib.compress(record, GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield `(headers, block)` per record of a plain or gzipped file, lowercasing header names."""
    stream = io.BytesIO(content)
    if content.startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise CorruptRecordError("not a WARC record")
            headers = _parse_headers(iter(lambda: stream.readline().rstrip(CRLF), b""))
            content_length = number(headers, "content-length")
            block = stream.read(content_length or 0)
            if len(block) != content_length:
                raise CorruptRecordError("truncated record")
            yield headers, block
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptRecordError("damaged gzip stream") from error


def number(headers: Mapping[str, str], name: str) -> int | None:
    """Parse a header as a signed 64-bit integer, or return None if it is absent."""
    try:
        value = int(headers[name]) if name in headers else None
    except ValueError as error:
        raise CorruptRecordError(f"bad {name}") from error
    if value is not None and not -(2**63) <= value < 2**63:
        raise CorruptRecordError(f"bad {name}")
    return value


def encode_header_uri(url: str | None) -> str:
    """Percent-encode any characters in the URL that could break a header line."""
    return quote(url, safe=URI_SAFE_CHARS) if url else "about:blank"


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for `payload` using chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return HTTP_HEAD + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_http_payload(response: bytes) -> bytes:
    """Return the body of an HTTP response, decoding chunked transfer encoding if present."""
    head, separator, body = response.partition(CRLF + CRLF)
    if not separator:
        raise CorruptRecordError("bad HTTP header")
    transfer_encoding = _parse_headers(head.split(CRLF)[1:]).get(
        "transfer-encoding", ""
    )
    return (
        _decode_chunked_body(body)
        if transfer_encoding.lower().endswith("chunked")
        else body
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, ignoring chunk extensions and trailer fields."""
    chunks, position = [], 0
    while (line_end := body.find(CRLF, position)) >= 0:
        size_hex = body[position:line_end].partition(b";")[0].strip()
        if not size_hex or size_hex.strip(b"0123456789abcdefABCDEF"):
            break
        start = line_end + len(CRLF)
        size = int(size_hex, 16)
        if size == 0:
            return b"".join(chunks)
        position = start + size + len(CRLF)
        if body[start + size : position] != CRLF:
            break
        chunks.append(body[start : start + size])
    raise CorruptRecordError("bad chunk framing")


def _parse_headers(lines: Iterator[bytes] | list[bytes]) -> dict[str, str]:
    headers: dict[str, str] = {}
    name = ""
    for line in lines:
        text = line.decode(errors="replace")
        if text.startswith((" ", "\t")) and name:
            headers[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    return headers
