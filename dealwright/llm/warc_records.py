"""Serialise and parse individual WARC 1.1 records."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_HEADER_TERMINATOR = b"\r\n\r\n"
_CHUNK_BYTES = 2**20
_MAX_HEADER_BYTES = 16 * 2**20


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, omitting null header fields and percent-encoding control characters in header values."""
    values = {name: str(value) for name, value in fields.items() if value is not None}
    lines = [
        f"{name}: {value if value.isprintable() else _escape_control_chars(value)}"
        for name, value in values.items()
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR


def read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including the terminating blank line. Return empty bytes at EOF."""
    header = b""
    while line := stream.readline(_MAX_HEADER_BYTES - len(header)):
        if line.isspace():
            if header:
                return header + line
        elif header or line.startswith(b"WARC/"):
            header += line
        else:
            raise ValueError("a record does not start with a WARC version")
    if header:
        raise ValueError("a record's header does not end")
    return b""


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield the content block in chunks, then the two terminating CRLFs. Call this right after ``read_header``."""
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")
    remaining_bytes = int(fields["content-length"])
    while remaining_bytes:
        chunk = stream.read(min(remaining_bytes, _CHUNK_BYTES))
        if not chunk:
            raise ValueError("a record is cut off")
        remaining_bytes -= len(chunk)
        yield chunk
    yield _HEADER_TERMINATOR


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name, skipping the first line."""
    parts = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip() for name, colon, value in parts if colon}


def split_http(block: bytes) -> tuple[dict[str, str], bytes]:
    """Split an HTTP message into its header fields and payload."""
    header, _, payload = block.partition(_HEADER_TERMINATOR)
    return parse_header_fields(header), payload


def _escape_control_chars(value: str) -> str:
    return re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), value)
