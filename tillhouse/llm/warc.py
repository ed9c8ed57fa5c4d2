"""Write web pages to WARC archives, and read archives back with their segmented records reassembled.

Tasks stream the files, holding one batch of records in memory at a time. A record's segments may be spread across
files in any order: Spark groups them by origin ID, sorts them by segment number and validates their total length.
Unsegmented records are never shuffled.
"""

from __future__ import annotations

import gzip
import io
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import text_or_empty
from tillhouse.llm.warc_format import (
    HTTP_HEADERS,
    encode_chunked,
    extract_http_payload,
    labelled_digest,
    read_records,
    serialize_record,
)
from tillhouse.operators.skew import salted_join
from tillhouse.session import limit_arrow_batch_size
from tillhouse.storage.files import FileSystemResolver
from tillhouse.storage.folder import Folder
from tillhouse.storage.scratch import materialize, scratch_tables

# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class ArchiveLayout:
    """Size settings for writing archives, in bytes.

    Attributes:
        min_revisit: Minimum payload size for deduplication through revisit records.
        chunk: Chunk size for HTTP chunked transfer encoding.
        segment: Maximum block size per record. Longer blocks are split into continuation records.
        file: File size that triggers rollover to a new file, even between two segments of a record.
    """

    min_revisit: int = 1_000
    chunk: int = 4_096
    segment: int = 16_384
    file: int = 128 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``.warc.gz`` files in a new folder.

    Among pages with identical payloads, the one with the largest ID is written as the response and the rest as
    revisits. Null html becomes an empty payload, a null url is written as ``about:blank``, and a null ID is omitted
    and sorts lowest. Duplicate rows produce duplicate records.

    Returns:
        The ``path`` and ``size`` of each file, also stored as ``manifest`` in the folder. Each task attempt writes
        its own files, and the manifest lists only those from the attempt that Spark committed.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    folder = Folder(spark, folder).uri
    timestamp = (
        (date or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary")
    content_hash = F.when(F.length(payload) >= layout.min_revisit, F.sha2(payload, 256))
    page = F.struct(
        "page_id",
        F.col("url").cast("string").alias("url"),
        F.xxhash64(payload).alias("check"),
    )
    hashed_pages = pages.select(
        page.alias("page"), content_hash.alias("content"), payload.alias("payload")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolver = FileSystemResolver()
        records = (
            record
            for batch in batches
            for row in batch.to_pylist()
            for record in _serialize_page_records(row, layout, timestamp)
        )
        for first_record in records:
            filename = f"{uuid.uuid4().hex}.warc.gz"
            fs, path = resolver.locate(folder)
            fs.create_dir(path)
            with fs.open_output_stream(
                f"{path}/{filename}", compression=None, buffer_size=1 << 20
            ) as file:
                size = file.write(
                    gzip.compress(_build_warcinfo_record(filename, timestamp))
                )
                for record in chain([first_record], records):
                    size += file.write(gzip.compress(record, compresslevel=1, mtime=0))
                    if size >= layout.file:
                        break
            yield pa.record_batch({"path": [f"{folder}/{filename}"], "size": [size]})

    with scratch_tables(spark, "warc") as materializer:
        page_hashes = materializer(hashed_pages.select("page", "content")).filter(
            F.isnotnull("content")
        )
        groups = page_hashes.groupBy("content").agg(
            F.max("page").alias("original"), F.count("*").alias("count")
        )
        duplicate_groups = materializer(groups.filter("count > 1"))
        duplicates = salted_join(
            page_hashes, duplicate_groups, ["content"], key_rows=duplicate_groups
        ).filter("page != original")
        revisits = materializer(duplicates.select("page", "original").distinct())
        output_pages = hashed_pages.select("page", "payload").join(
            revisits, "page", "left"
        )
        output_pages.mapInArrow(
            write_partition, "path string, size long"
        ).write.parquet(f"{folder}/manifest")
    return spark.read.schema("path string, size long").parquet(f"{folder}/manifest")


def read_archives(files: DataFrame) -> DataFrame:
    """Read the plain or gzipped WARC files at the fully qualified URIs in ``path``, one row per logical record.

    Returns:
        ``path``, ``record_id``, ``record_type``, ``url``, ``page_id``, the ID that a revisit ``refers_to``, all
        header ``fields``, and the ``payload``: the de-chunked HTTP body, or the raw block for non-HTTP records. A
        record with missing or conflicting segments, a total length mismatch or invalid framing has a null payload
        and an ``error``. A corrupt file yields the records read before the failure, plus one error row.
    """
    spark = files.sparkSession
    limit_arrow_batch_size(spark)
    num_partitions = max(
        1, min(files.count(), 4 * spark.sparkContext.defaultParallelism)
    )
    paths = files.select("path").repartition(num_partitions)
    schema = "path string, fields map<string, string>, block binary, error string"
    unsegmented, segments = (
        paths.mapInArrow(_make_record_reader(segmented), schema)
        for segmented in (False, True)
    )

    @F.arrow_udf("binary")
    def extract_payloads(fields: pa.Array, blocks: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_payload, map(dict, fields.to_pylist()), blocks.to_pylist()),
            pa.binary(),
        )

    reassembled = _reassemble_segments(segments).withColumn(
        "block", extract_payloads("fields", "block")
    )
    has_payload = F.isnull("error") & ~_get_header_field("warc-type").eqNullSafe(
        "revisit"
    )
    return (
        unsegmented.unionByName(reassembled)
        .withColumn("payload", F.when(has_payload, F.col("block")))
        .select(
            "path",
            _get_header_field("warc-record-id").alias("record_id"),
            _get_header_field("warc-type").alias("record_type"),
            _get_header_field("warc-target-uri").alias("url"),
            _get_header_field("page-id").try_cast("long").alias("page_id"),
            _get_header_field("warc-refers-to").alias("refers_to"),
            "fields",
            "payload",
            F.coalesce(
                "error",
                F.when(has_payload & F.isnull("payload"), "broken HTTP framing"),
            ).alias("error"),
        )
    )


def build_payload_index(records: DataFrame) -> DataFrame:
    """Build an index of payload sizes and digests, with one row per response or revisit.

    Rows have ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. The size and hex
    SHA-1 are computed from the payload as read; a revisit inherits them, and the ``refers_to`` page ID, from its
    response. ``error`` explains a missing size and digest, and also reports corrupt files.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    payload_columns = F.length("payload").cast("long").alias("bytes"), F.sha1(
        "payload"
    ).alias("digest")
    with scratch_tables(records.sparkSession, "warc-index") as materializer:
        index = materializer(
            records.select(
                "record_id",
                "record_type",
                "page_id",
                "refers_to",
                "error",
                *payload_columns,
            )
        )
        index = index.filter(
            F.col("record_type").isin("response", "revisit") | F.isnotnull("error")
        )
        original = F.struct("page_id", "bytes", "digest").alias("original")
        responses = index.filter(F.isnotnull("digest")).select(
            F.col("record_id").alias("refers_to"), original
        )
        resolved = salted_join(
            index.filter(is_revisit), responses.distinct(), ["refers_to"], "left"
        )
        reference_error = F.when(
            is_revisit & F.isnull("original"), "the revisited record is missing"
        )
        return materialize(
            resolved.unionByName(
                index.filter(~is_revisit), allowMissingColumns=True
            ).select(
                "page_id",
                F.coalesce("bytes", "original.bytes").alias("payload_bytes"),
                F.coalesce("digest", "original.digest").alias("payload_digest"),
                "record_type",
                F.col("original.page_id").alias("refers_to"),
                F.coalesce("error", reference_error).alias("error"),
            )
        )


def _get_header_field(name: str) -> Column:
    return F.col("fields")[name]


def _extract_payload(fields: dict[str, str], block: bytes) -> bytes | None:
    return (
        extract_http_payload(block)
        if fields.get("content-type", "").lower().startswith("application/http")
        else block
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each record's segments. Map-side deduplication limits each group to the size of one record."""
    origin_id = F.coalesce(
        _get_header_field("warc-segment-origin-id"), _get_header_field("warc-record-id")
    )
    segment_number = _get_header_field("warc-segment-number").try_cast("int")
    header = F.when(
        segment_number == 1, F.struct("path", F.map_entries("fields").alias("fields"))
    )
    grouped = segments.groupBy(origin_id.alias("origin")).agg(
        F.sort_array(
            F.collect_set(F.struct(segment_number.alias("number"), "block"))
        ).alias("parts"),
        F.min(header).alias("header"),
        F.count(header).alias("copies"),
        F.max(_get_header_field("warc-segment-total-length").try_cast("long")).alias(
            "total_length"
        ),
    )
    # Spark stores strings as raw bytes, so the cast is lossless, and array_join copies each segment only once.
    reassembled = grouped.withColumn(
        "block",
        F.array_join(F.col("parts.block").cast("array<string>"), "").cast("binary"),
    )
    error = (
        F.when(
            F.col("parts.number") != F.sequence(F.lit(1), F.size("parts")),
            "segments are missing or conflict",
        )
        .when(F.isnull("total_length"), "the last segment is missing")
        .when(
            F.length("block") != F.col("total_length"),
            "the segments do not have their total length",
        )
    )
    fields = F.coalesce(
        F.map_from_entries("header.fields"),
        F.create_map(F.lit("warc-record-id"), "origin"),
    )
    copy_number = F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1)))).alias(
        "copy"
    )
    return reassembled.select(
        "header.path",
        fields.alias("fields"),
        "block",
        error.alias("error"),
        copy_number,
    ).drop("copy")


def _make_record_reader(
    segmented: bool,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that reads WARC files.

    It yields raw segments if ``segmented`` is true, and decoded unsegmented records and file errors otherwise.
    """
    fields_type = pa.map_(pa.string(), pa.string())
    schema = pa.schema(
        {
            "path": pa.string(),
            "fields": fields_type,
            "block": pa.binary(),
            "error": pa.string(),
        }
    )

    def read_file(uri: str, resolver: FileSystemResolver) -> Iterator[dict]:
        fs, path = resolver.locate(uri)
        with io.BufferedReader(
            fs.open_input_stream(path, compression=None), 1 << 20
        ) as file:
            try:
                for fields, block in read_records(
                    gzip.open(file) if file.peek(2)[:2] == b"\x1f\x8b" else file
                ):
                    if ("warc-segment-number" in fields) == segmented:
                        content = (
                            block if segmented else _extract_payload(fields, block)
                        )
                        yield {"path": uri, "fields": fields, "block": content}
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                if not segmented:
                    yield {"path": uri, "block": b"", "error": f"damaged file: {exc}"}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolver = FileSystemResolver()
        buffer = []
        buffered_bytes = 0
        for row in (
            row
            for batch in batches
            for path in batch["path"].to_pylist()
            for row in read_file(path, resolver)
        ):
            buffer.append(row)
            buffered_bytes += len(row["block"] or b"") + 1_000
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return read_partition


def _serialize_page_records(
    row: dict, layout: ArchiveLayout, timestamp: str
) -> Iterator[bytes]:
    page, original = row["page"], row["original"]
    common_fields = {"WARC-Date": timestamp, "WARC-Target-URI": _target_uri(page)}
    record_fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page),
        **common_fields,
        "WARC-Payload-Digest": labelled_digest(row["payload"]),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        revisit_fields = {
            "WARC-Refers-To": _record_id(original),
            "WARC-Refers-To-Target-URI": _target_uri(original),
        }
        yield serialize_record(
            {
                **record_fields,
                **revisit_fields,
                "WARC-Refers-To-Date": timestamp,
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            },
            HTTP_HEADERS,
        )
        return

    block = HTTP_HEADERS + encode_chunked(row["payload"], layout.chunk)
    segments = [
        block[start : start + layout.segment]
        for start in range(0, len(block), layout.segment)
    ]
    yield serialize_record(
        {**record_fields, "WARC-Segment-Number": 1 if segments[1:] else None},
        segments[0],
    )
    for segment_number, segment in enumerate(segments[1:], 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page, segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": record_fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(segments) else None
            ),
        }
        yield serialize_record(continuation_fields, segment)


def _build_warcinfo_record(filename: str, timestamp: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": timestamp,
    }
    fields |= {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
    return serialize_record(
        fields, b"software: tillhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def _record_id(page: dict, segment_number: int = 1) -> str:
    """Derive a deterministic ID from the page, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii((*page.values(), segment_number))).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe="%:/?#[]@!$&'()*+,;=")
