"""Compute exact token counts for documents of any length by encoding overlapping chunks independently.

A *span* is a byte range that starts and ends on known token boundaries; initially, the whole text. Each span is split
into chunks that extend ``overlap_bytes`` past each split point, and each chunk is encoded with offsets. Tokens near
a chunk's edges may be wrong, so adjacent chunks are aligned at a provably stable boundary found in both (see
``vocabulary``). Adjacent chunks with no such boundary merge into a new span, which is retried with a larger overlap.
In the worst case a span becomes a single chunk, so the count always matches encoding the whole text at once.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import row_key, text_or_empty
from tillhouse.llm.vocabulary import Vocabulary
from tillhouse.session import limit_arrow_batch_size
from tillhouse.storage.scratch import materialize, scratch_tables

CHUNK_BYTES = 16_384
OVERLAP_BYTES = 64
_OVERLAP_GROWTH_FACTOR = 16
_SPAN_KEYS = ("row_key", "start", "end")


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` (excluding BOS/EOS) for each row of ``docs``.

    Both counts are 0 for null or empty text. Chunk size and overlap affect only performance. Single-chunk texts are
    encoded without a shuffle; chunks of longer texts are distributed and encoded only once for duplicate rows.
    """
    if not 0 < 2 * overlap_bytes <= chunk_bytes:
        raise ValueError("The overlap must be positive and at most half a chunk")
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        row_key().alias("row_key"), text_or_empty().cast("binary").alias("bytes")
    )
    texts = texts.withColumns(
        {"start": F.lit(0).cast("long"), "end": F.length("bytes").cast("long")}
    )
    needs_chunking = F.col("end") > chunk_bytes

    single_chunk_counts = _encode_chunks(
        _split_into_chunks(texts.filter(~needs_chunking), chunk_bytes, overlap_bytes),
        vocabulary,
    )
    multi_chunk_counts = _count_tokens_chunked(
        texts.filter(needs_chunking), vocabulary, chunk_bytes, overlap_bytes
    )
    counts = single_chunk_counts.select("row_key", "end", "n_tokens").unionByName(
        multi_chunk_counts
    )
    return counts.select("row_key.doc_id", F.col("end").alias("n_bytes"), "n_tokens")


def _count_tokens_chunked(
    texts: DataFrame, vocabulary: Vocabulary, chunk_bytes: int, overlap_bytes: int
) -> DataFrame:
    with scratch_tables(texts.sparkSession, "token-counts") as write_scratch:
        pass_results: list[DataFrame] = []
        spans = texts
        while True:
            chunks = _split_into_chunks(
                spans, max(chunk_bytes, 2 * overlap_bytes), overlap_bytes
            )
            # The groupBy shuffle distributes each text's chunks across tasks and deduplicates chunks of duplicate rows.
            distinct_chunks = chunks.groupBy(*chunks.columns).agg(
                F.count("*").alias("copies")
            )
            pass_results.append(
                write_scratch(
                    _split_at_aligned_boundaries(
                        _encode_chunks(distinct_chunks, vocabulary)
                    )
                )
            )
            unaligned_spans = (
                pass_results[-1].filter(F.isnull("n_tokens")).select(*_SPAN_KEYS)
            )
            if unaligned_spans.isEmpty():
                break
            spans, overlap_bytes = (
                texts.drop("start", "end").join(unaligned_spans, "row_key"),
                overlap_bytes * _OVERLAP_GROWTH_FACTOR,
            )
        totals = (
            reduce(DataFrame.unionByName, pass_results)
            .groupBy("row_key")
            .agg(
                F.max("end").alias("end"),
                F.sum("n_tokens").alias("n_tokens"),
                F.max("copies").alias("copies"),
            )
        )
        exploded_df = totals.withColumn(
            "copies", F.explode(F.sequence(F.lit(1), "copies"))
        )
        return materialize(exploded_df.drop("copies"))


def _split_into_chunks(
    spans: DataFrame, chunk_bytes: int, overlap_bytes: int
) -> DataFrame:
    """Return each chunk's ``bytes``, its offset in the text (``origin``), and its head and tail overlap sizes."""
    split_point = F.col("seam")
    start = F.col("start")
    end = F.col("end")
    split_points = F.sequence(
        start,
        F.greatest(F.least(end, F.length("bytes")) - 1, start),
        F.lit(chunk_bytes),
    )
    chunk_start = F.greatest(split_point - overlap_bytes, start)
    chunk_end = F.least(split_point + chunk_bytes + overlap_bytes, end)
    return spans.withColumn("seam", F.explode(split_points)).select(
        *_SPAN_KEYS,
        chunk_start.alias("origin"),
        F.when(split_point > start, 2 * overlap_bytes).otherwise(0).alias("head_bytes"),
        F.when(
            split_point + chunk_bytes < end,
            chunk_end - (split_point + chunk_bytes - overlap_bytes),
        )
        .otherwise(0)
        .alias("tail_bytes"),
        F.substring(
            "bytes",
            (chunk_start + 1).cast("int"),
            (chunk_end - chunk_start).cast("int"),
        ).alias("bytes"),
    )


def _encode_chunks(chunks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens`` and ``head``/``tail`` maps from each overlap's stable boundaries to preceding token counts."""

    @F.arrow_udf("n_tokens long, head map<long, long>, tail map<long, long>")
    def encode_with_offsets(
        data: pa.Array, chunk_start: pa.Array, head_end: pa.Array, tail_start: pa.Array
    ) -> pa.Array:
        encoded = vocabulary.encode(data)
        chunk_indices = encoded.offsets.value_parent_indices().to_numpy()
        offsets = encoded.offsets.values.to_numpy()
        tokens_before = encoded.tokens_before.values.to_numpy()

        def build_boundary_map(in_overlap: np.ndarray) -> pa.MapArray:
            # Skip offset 0: the chunk start is an arbitrary split and may not be a stable boundary.
            indices = np.flatnonzero(in_overlap & (offsets > 0))
            map_offsets = np.searchsorted(
                chunk_indices[indices], np.arange(len(data) + 1)
            ).astype(np.int32)
            text_offsets = (
                offsets[indices] + chunk_start.to_numpy()[chunk_indices[indices]]
            )
            return pa.MapArray.from_arrays(
                map_offsets, text_offsets, tokens_before[indices].astype(np.int64)
            )

        head = build_boundary_map(offsets < head_end.to_numpy()[chunk_indices])
        tail = build_boundary_map(offsets > tail_start.to_numpy()[chunk_indices])
        n_tokens = encoded.ids.value_lengths().cast(pa.int64())
        return pa.StructArray.from_arrays(
            [n_tokens, head, tail], ["n_tokens", "head", "tail"]
        )

    result = encode_with_offsets(
        "bytes", "origin", "head_bytes", F.length("bytes") - F.col("tail_bytes")
    )
    return (
        chunks.withColumn("result", result)
        .select("*", "result.*")
        .drop("bytes", "result")
    )


def _split_at_aligned_boundaries(chunks: DataFrame) -> DataFrame:
    """Split spans at boundaries shared by adjacent chunks. ``n_tokens`` is null for multi-chunk subspans."""
    # Each text is under 2 GB, which bounds the size of a window partition.
    window = Window.partitionBy(*_SPAN_KEYS).orderBy("origin")

    def find_shared_boundary(tail: Column, head: Column) -> Column:
        return F.array_min(F.array_intersect(F.map_keys(tail), F.map_keys(head)))

    prev_tail = F.lag("tail").over(window)
    next_head = F.lead("head").over(window)
    aligned_chunks = chunks.withColumns(
        {
            "from": F.when(prev_tail.isNull(), F.col("start")).otherwise(
                find_shared_boundary(prev_tail, F.col("head"))
            ),
            "to": F.when(next_head.isNull(), F.col("end")).otherwise(
                find_shared_boundary(F.col("tail"), next_head)
            ),
        }
    )
    token_count = F.coalesce(F.col("tail")[F.col("to")], "n_tokens") - F.zeroifnull(
        F.col("head")[F.col("from")]
    )
    subspans = aligned_chunks.withColumn("part", F.max("from").over(window)).groupBy(
        *_SPAN_KEYS, "part"
    )
    subspan_counts = subspans.agg(
        F.max("to"), F.when(F.count("*") == 1, F.max(token_count)), F.max("copies")
    )
    return subspan_counts.drop("start", "end").toDF(*_SPAN_KEYS, "n_tokens", "copies")
