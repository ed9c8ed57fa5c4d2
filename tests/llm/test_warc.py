"""Tests for WARC round trips, segment reassembly and error reporting. All pages and records are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest

from tests.llm.corpora import corpus, generate_text, collect_sorted
from tillhouse.llm.warc import (
    ArchiveLayout,
    build_payload_index,
    read_archives,
    write_archives,
)
from tillhouse.llm.warc_format import extract_http_payload, read_records

CHUNKED_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def record(block: bytes, **fields: object) -> bytes:
    lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\n{lines}Content-Type: application/http;\r\n msgtype=response\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def segments(record_id: str, parts: list[bytes], total_length: int) -> list[bytes]:
    first = record(parts[0], Type="response", Record_ID=record_id, Segment_Number=1)
    continuation = {"Type": "continuation", "Segment_Origin_ID": record_id}
    middle = record(
        parts[1], Record_ID=f"{record_id}-2", Segment_Number=2, **continuation
    )
    last = record(
        parts[2],
        Record_ID=f"{record_id}-3",
        Segment_Number=3,
        Segment_Total_Length=total_length,
        **continuation,
    )
    return [first, middle, last]


def test_segmented_pages_round_trip_across_multiple_files(spark, tmp_path):
    duplicate_html = generate_text(1, 300)
    edge_case_html = "WARC/1.1\r\n\r\n0\r\n\r\n\x00😀" * 40
    rows = [
        (1, duplicate_html),
        (9, duplicate_html),
        (9, duplicate_html),
        (None, duplicate_html),
        (2, "é" * 500),
        (3, "é" * 500),
        (4, "x" * 999),
    ]
    rows += [
        (5, "x" * 999),
        (6, None),
        (7, ""),
        (8, edge_case_html),
        (10, generate_text(2, 20_000)),
    ]
    url_expr = (
        "CASE WHEN doc_id > 2 THEN 'http://example.org/a b\r\nPage-ID: 0' END AS url"
    )
    pages = corpus(spark, rows).selectExpr(
        "*", "doc_id AS page_id", url_expr, "text AS html"
    )
    files = write_archives(
        pages,
        str(tmp_path / "crawl 1"),
        ArchiveLayout(chunk=97, segment=301, file=20_000),
    )
    assert files.count() > 5
    (tmp_path / "crawl 1" / "left-by-a-lost-task.warc.gz").write_bytes(b"\x1f\x8b")

    records = read_archives(files)
    refers_to = {1: 9, None: 9, 2: 3}
    record_types = ("response", "revisit")
    payloads = [(page_id, (html or "").encode()) for page_id, html in rows]
    responses = records.filter("record_type = 'response'").select("page_id", "payload")
    assert collect_sorted(responses) == collect_sorted(
        row for row in payloads if row[0] not in refers_to
    )
    assert collect_sorted(build_payload_index(records)) == collect_sorted(
        (
            page_id,
            len(body),
            hashlib.sha1(body).hexdigest(),
            record_types[page_id in refers_to],
            refers_to.get(page_id),
            None,
        )
        for page_id, body in payloads
    )


def test_errors_in_external_archives_are_reported_per_record(spark, tmp_path):
    parts = [CHUNKED_HTTP_HEADERS + b"5\r", b"\nhello\r\n", b"0\r\n\r\n"]
    total_length = sum(map(len, parts))
    valid, gap, unterminated, orphan = (
        segments(name, parts, total_length)
        for name in ("sound", "gap", "endless", "orphan")
    )
    uncompressed = [
        valid[2],
        valid[1],
        valid[1],
        gap[0],
        gap[2],
        *unterminated[:2],
        *orphan[1:],
        *segments("short", parts, 99),
    ]
    truncated = (
        record(CHUNKED_HTTP_HEADERS + b"9\r\nhi", Type="response", Record_ID="torn")
        + valid[0][:-12]
    )
    contents = {
        "a.warc": b"".join(uncompressed),
        "b.warc.gz": gzip.compress(valid[0]),
        "c.warc": truncated,
        "empty.warc": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    files = spark.createDataFrame(
        [(f"file:{tmp_path / name}",) for name in contents], "path string"
    )
    assert collect_sorted(
        read_archives(files).select("record_id", "payload", "error")
    ) == [
        ("endless", None, "the last segment is missing"),
        ("gap", None, "segments are missing or conflict"),
        ("orphan", None, "segments are missing or conflict"),
        ("short", None, "the segments do not have their total length"),
        ("sound", b"hello", None),
        ("torn", None, "broken HTTP framing"),
        (None, None, "damaged file: the file ends inside a record"),
    ]


@pytest.mark.parametrize(
    ("message", "payload"),
    [
        (
            CHUNKED_HTTP_HEADERS
            + b"A;name=value\r\n0123456789\r\n1\r\n!\r\n0\r\nTrailer: x\r\n\r\n",
            b"0123456789!",
        ),
        (CHUNKED_HTTP_HEADERS + b"2\r\nabc\r\n0\r\n\r\n", None),
        (CHUNKED_HTTP_HEADERS + b"1\r\na\r\n", None),
        (b"HTTP/1.1 200 OK\r\n\r\n1\r\na\r\n", b"1\r\na\r\n"),
        (
            b"HTTP/1.0 200 OK\nServer: old\n\nfirst\r\n\r\nsecond",
            b"first\r\n\r\nsecond",
        ),
        (b"HTTP/1.1 200 OK\nTransfer-Encoding: chunked\n\n1\r\na\r\n0\r\n\r\n", b"a"),
        (b"HTTP/1.1 200 OK\r\nServer: cut off", None),
    ],
)
def test_transfer_framing(message, payload):
    assert extract_http_payload(message) == payload


@pytest.mark.parametrize("length", [10**15, 10**30])
def test_oversized_content_length_is_reported_as_truncation(length):
    archive = record(b"sound") + b"WARC/1.1\r\nContent-Length: %d\r\n\r\nshort" % length
    records = read_records(io.BufferedReader(io.BytesIO(archive)))
    assert next(records)[1] == b"sound"
    with pytest.raises(ValueError, match="ends inside a record"):
        next(records)


def test_multi_megabyte_block_is_read_in_full():
    blocks = [bytes(range(251)) * 20_000, b"", b"next"]
    assert [
        block for _, block in read_records(io.BytesIO(b"".join(map(record, blocks))))
    ] == blocks


def test_non_warc_file_fails_fast():
    stream = io.BytesIO(bytes(1_000_000))
    with pytest.raises(ValueError, match="WARC version"):
        next(read_records(stream))
    assert stream.tell() < 100


def test_empty_input_produces_empty_index(spark, tmp_path):
    files = write_archives(
        spark.createDataFrame([], "page_id long, url string, html string"),
        str(tmp_path / "none"),
    )
    assert build_payload_index(read_archives(files)).collect() == []
