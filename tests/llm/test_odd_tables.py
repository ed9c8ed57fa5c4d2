"""Test all queries and pipeline stages on edge-case rows, and all queries on empty tables."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import corpus, generate_text, collect_sorted
from tillhouse.llm import queries

_TEXT = generate_text(0, 300)
_LONG = generate_text(1, 30_000)
ROWS = [
    (1, None, None, None),
    (2, "", "xx", "a"),
    (3, " \t\r\n", None, "a"),
    *[(4, _TEXT, "xx", None)] * 2,
    (5, _TEXT, "yy", "b"),
    (6, f"{_TEXT} more", "xx", "a"),
    (7, _LONG, "xx", "a"),
    (8, "\0 😀 <|endoftext|>", "", ""),
    (None, generate_text(2, 50), "xx", "b"),
]
LABELS = [(4, 1), (4, 0), (6, 0), (1, None), (None, 1), (99, 1)]

parametrize_queries = pytest.mark.parametrize(
    "query",
    [
        queries.token_round_trip,
        queries.exact_duplicates,
        queries.quality_verdicts,
        queries.source_mix,
        queries.balanced_shards,
        queries.near_duplicates,
        queries.toxicity_grades,
        queries.archive_round_trip,
        queries.document_token_counts,
        queries.document_licenses,
    ],
)


def write_tables(
    spark: SparkSession, data_dir: Path, rows: list[tuple], labels: list[tuple]
) -> str:
    docs = corpus(spark, rows)
    docs.write.parquet(f"{data_dir}/documents.parquet")
    pages_df = docs.withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url"}
    )
    pages_df.write.parquet(f"{data_dir}/pages.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("odd_corpus"), ROWS, LABELS)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty_corpus"), [], [])


@parametrize_queries
def test_query_returns_one_row_per_edge_case_row(
    spark, odd_corpus, tokenizer_dir, query
):
    assert Counter(row[0] for row in query(spark, odd_corpus).collect()) == Counter(
        row[0] for row in ROWS
    )


@parametrize_queries
def test_query_returns_no_rows_for_empty_tables(
    spark, empty_corpus, tokenizer_dir, query
):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.filter_quality, [4, 4, 5, 6, 7, None]),
        (corpus_pipeline.remove_copies, [1, 4, 6, 7, 8, None]),
        (corpus_pipeline.remove_near_copies, [1, 2, 3, 4, 7, 8, None]),
    ],
)
def test_filter_stage_returns_expected_rows_with_all_columns(spark, stage, kept):
    rows_by_id = {row[0]: row for row in ROWS}
    assert collect_sorted(stage(spark, corpus(spark, ROWS), "")) == collect_sorted(
        corpus(spark, map(rows_by_id.get, kept))
    )


def test_mixing_stage_emits_complete_rows_at_most_twice(spark):
    docs = corpus(spark, ROWS)
    mixed_rows = corpus_pipeline.mix(spark, docs, "").collect()
    assert set(map(repr, mixed_rows)) <= set(map(repr, docs.collect()))
    # Only the source containing the long text stays below the maximum sampling rate.
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert [copy_counts[doc_id] for doc_id in (1, 4, 5, 8, None)] == [2, 4, 2, 2, 2]
    assert {copy_counts[doc_id] for doc_id in (2, 3, 6, 7)} <= {1, 2}


def test_tokenize_stage_encodes_every_edge_case_row(spark, tokenizer_dir):
    reference = Tokenizer.from_file(f"{tokenizer_dir}/{queries.TOKENIZER}")
    tokens_df = corpus_pipeline.tokenize(spark, corpus(spark, ROWS), "").select(
        "doc_id", "token_ids"
    )
    assert collect_sorted(tokens_df) == collect_sorted(
        (doc_id, reference.encode(text or "").ids) for doc_id, text, _, _ in ROWS
    )
