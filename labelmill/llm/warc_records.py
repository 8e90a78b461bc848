"""Serialize and parse WARC 1.1 records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
# Selects the gzip container format. zlib omits the timestamp and file name from the header.
_GZIP_WBITS = 31
_READ_BYTES = 2**14


def labelled_digest(content: bytes) -> str:
    """Return a digest in WARC header format: ``sha1:`` followed by uppercase Base32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_id(name: str) -> str:
    """Return a deterministic record id (a UUIDv5 URN) derived from ``name``."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def build_message(start_line: str, headers: Mapping[str, object], body: bytes) -> bytes:
    """Serialize a WARC or HTTP message: start line, headers, blank line and body."""
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def split_message(content: bytes) -> tuple[dict[str, str], bytes]:
    """Parse the output of ``build_message`` into headers and body."""
    head, _, body = content.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def build_compressed_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Build a gzip-compressed record, adding the block's digest and length to the headers."""
    block_headers = {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    return zlib.compress(
        build_message(_VERSION, {**headers, **block_headers}, block + _BLANK_LINE),
        6,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Yield each record's offset, headers and block. Raise ``ValueError`` on a corrupt record."""
    for offset, content in _gzip_members(stream):
        headers, body = split_message(content)
        block = body[: int(headers["Content-Length"])]
        is_complete = body[len(block) :] == _BLANK_LINE
        if not is_complete or labelled_digest(block) != headers["WARC-Block-Digest"]:
            raise ValueError(
                f"The record at byte {offset} doesn't match its length or digest"
            )
        yield offset, headers, block


def _gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        input_bytes = 0
        while not decompressor.eof:
            chunk = buffer or stream.read(_READ_BYTES)
            buffer = b""
            if not chunk:
                raise ValueError(f"The archive ends inside the record at byte {offset}")
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise ValueError(f"The record at byte {offset} is damaged") from error
            input_bytes += len(chunk)
        yield offset, b"".join(parts)
        buffer = decompressor.unused_data
        offset += input_bytes - len(buffer)
