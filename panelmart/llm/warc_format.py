"""Serialize and parse individual WARC (ISO 28500) records."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

# Standard WARC profile for revisits whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
UNKNOWN_URI = "about:blank"


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or contains malformed records."""


def compute_warc_digest(content: bytes) -> str:
    """Compute the SHA-1 digest of `content` in WARC header format."""
    return format_digest(hashlib.sha1(content).digest())


def format_digest(sha1: bytes) -> str:
    """Format a raw SHA-1 digest as a `sha1:<base32>` header value."""
    return "sha1:" + base64.b32encode(sha1).decode()


def escape_header_uri(url: str | None) -> str:
    """Percent-encode whitespace and control characters so the URL is safe in a header line."""
    return (
        re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url)
        if url
        else UNKNOWN_URI
    )


def format_http_headers(payload_bytes: int) -> bytes:
    """Build the status line and headers of an HTTP 200 response with an HTML body."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and content length and omitting fields that are None."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_warc_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (with lowercase names) and block, holding one record in memory at a time."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"expected a record, found {line[:40]!r}")
        fields = _parse_fields(stream)
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise CorruptArchiveError(
                f"record {fields.get('warc-record-id')} is cut off"
            )
        yield fields, block


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return the HTTP body of a block, or the whole block if it is not an HTTP message."""
    if not fields.get("content-type", "").startswith("application/http"):
        return block
    blank_line = re.search(rb"\r?\n\r?\n", block)
    return block[blank_line.end() :] if blank_line else b""


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields
