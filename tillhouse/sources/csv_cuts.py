"""Find record boundaries in an open CSV file in bounded memory, using the quoting rules of ``functions.csv``."""

from __future__ import annotations

import re

import pyarrow as pa

_READ_BYTES = 64 * 1024
_INSIDE_QUOTES = re.compile(rb'(?:[^"]++|"")*+')
# Matches a quoted field, including one that is unterminated at the end of the buffer.
_QUOTED = re.compile(rb'"(?<![^,\r\n]")(?:[^"]++|"")*+(?:"(?![^,\r\n])|(?P<open>\Z))')
_WITHIN_LINE = re.compile(rb"[^\r\n]*+")
_EMPTY_LINES = re.compile(rb"[\r\n]*+")
_BYTE_ORDER_MARKS = re.compile(rb"(?:\xef\xbb\xbf)*+")


def find_header_end(file: pa.NativeFile) -> int:
    """Return the end offset of the first record."""
    start = _skip_pattern(file, _EMPTY_LINES, _skip_pattern(file, _BYTE_ORDER_MARKS, 0))
    return find_record_end(file, start, start)


def find_line_end(file: pa.NativeFile, offset: int) -> int:
    """Return the offset of the first line break at or after ``offset``, or of EOF if there is none."""
    return _skip_pattern(file, _WITHIN_LINE, offset)


def find_record_end(file: pa.NativeFile, start: int, target: int) -> int:
    """Return the offset of the first unquoted line break at or after ``target``. ``start`` must be outside quotes."""
    while True:
        end = find_line_end(file, max(start, target))
        if all(
            match["open"] is None
            for match in _QUOTED.finditer(read_range(file, start, end))
        ):
            return end
        quote_offset = _skip_pattern(file, _INSIDE_QUOTES, end)
        if read_range(file, quote_offset, quote_offset + 2) not in (
            b'"',
            b'",',
            b'"\r',
            b'"\n',
        ):
            # Treat a quote that is never properly closed as literal text.
            return end
        start = quote_offset + 1


def read_range(file: pa.NativeFile, start: int, end: int | None) -> bytes:
    """Read bytes from ``start`` up to ``end`` or EOF, whichever comes first."""
    length = (file.size() if end is None else min(end, file.size())) - start
    return file.read_at(length, start) if length > 0 else b""


def _skip_pattern(file: pa.NativeFile, pattern: re.Pattern, offset: int) -> int:
    """Return the end offset of the ``pattern`` match that starts at ``offset``.

    The pattern repeats tokens of up to three bytes, which may span a buffer boundary.
    """
    while True:
        buffer = read_range(file, offset, offset + _READ_BYTES)
        match_length = pattern.match(buffer).end()
        offset += match_length
        if len(buffer) < _READ_BYTES or match_length < len(buffer) - 2:
            return offset
