"""Encode and decode individual WARC 1.1 (ISO 28500) records."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"


def encode_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's digest and length and omitting header fields that are None."""
    fields = fields | {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(("\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE))


def decode_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its block. Raise ValueError if malformed."""
    for version_line in stream:
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version_line[:20]!r}")
        fields, name = {}, ""
        while (line := stream.readline().decode(errors="replace")).strip():
            if line[0] in " \t":
                fields[name] = f"{fields.get(name, '')} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        length = fields.get("content-length", "")
        if not length.isdigit() or len(block := stream.read(int(length))) < int(length):
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def build_http_headers(payload_bytes: int) -> bytes:
    """Build the HTTP status line and response headers for an HTML page."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def extract_payload(fields: dict[str, str], block: bytes) -> bytes:
    """Strip the HTTP headers from a block, if present. Transfer and content encodings are not decoded."""
    return (
        block.partition(_BLANK_LINE)[2]
        if fields.get("content-type", "").startswith("application/http")
        else block
    )
