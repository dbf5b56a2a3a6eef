"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"


def http_head(content_length: int) -> bytes:
    """Build the HTTP status line and headers for an HTML payload of the given size."""
    headers = (
        f"Content-Type: text/html; charset=utf-8\r\nContent-Length: {content_length}"
    )
    return f"HTTP/1.1 200 OK\r\n{headers}".encode() + _BLANK_LINE


def http_payload(block: bytes) -> bytes:
    """Return the body of an HTTP message."""
    return block.partition(_BLANK_LINE)[2]


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting fields set to None and adding the block digest and length."""
    block_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    headers = {**fields, **block_fields}.items()
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (keyed by lowercase name) and content block.

    Raises ValueError if a record is malformed or truncated.
    """
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {line[:40]!r}")
        fields = {}
        while field := stream.readline().rstrip(b"\r\n"):
            name, _, value = field.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip(" \t")
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        yield fields, block
