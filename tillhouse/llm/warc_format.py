"""Serialize and parse WARC/1.1 records (ISO 28500) and the HTTP responses inside them (RFC 9112)."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_VERSION_BYTES = 32
_READ_BYTES = 1 << 20
# Some servers end their header lines with a bare line feed.
_END_OF_HEADERS = re.compile(rb"\n\r?\n")
_CHUNK_SIZE_LINE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_IS_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\r\n]*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)

HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting header fields whose value is ``None``."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` per record, with lowercase field names. Raise ``ValueError`` on invalid framing."""
    while version := stream.readline(_VERSION_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/1."):
            raise ValueError("a record does not start with a WARC version")
        fields: dict[str, str] = {}
        name = ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and fields:
                fields[name] += " " + line.strip()
            else:
                raw_name, _, value = line.partition(":")
                fields[name := raw_name.lower()] = value.strip()
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no length")
        yield fields, _read_block(stream, int(fields["content-length"]))


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP body without chunk sizes, extensions or trailers, or ``None`` if the framing is invalid."""
    if not (blank_line := _END_OF_HEADERS.search(message)):
        return None
    headers = message[: blank_line.start()]
    body = message[blank_line.end() :]
    if not _IS_CHUNKED.search(headers):
        return body
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE_LINE.match(body, offset):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_line.end() : end])
        offset = end + 2
    return None


def labelled_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in bounded chunks, so a corrupt length cannot trigger a huge up-front allocation."""
    chunks = []
    while length:
        if not (chunk := stream.read(min(length, _READ_BYTES))):
            raise ValueError("the file ends inside a record")
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
