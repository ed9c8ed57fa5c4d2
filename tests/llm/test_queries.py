"""End-to-end tests for the predefined queries and the corpus pipeline."""

from __future__ import annotations

import zlib

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import assert_matches_sql
from tests.llm.corpora import corpus, apply_random_edits, generate_text
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_corpus_table
from tillhouse.plans.sql import equivalent_sql


def read_sample_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicates, queries.near_duplicates, queries.archive_round_trip],
)
def test_query_matches_equivalent_sql(spark, sample_dir, query):
    assert_matches_sql(
        query(spark, sample_dir),
        equivalent_sql(query),
        sample_dir,
        at_least_one_row=True,
    )


def test_token_queries_match_reference_counts(spark, sample_dir, tokenizer_dir):
    reference = Tokenizer.from_file(f"{tokenizer_dir}/{queries.TOKENIZER}")
    expected = {
        doc_id: len(reference.encode(text, add_special_tokens=False))
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    for query in (queries.token_round_trip, queries.document_token_counts):
        assert (
            dict(query(spark, sample_dir).select("doc_id", "n_tokens").collect())
            == expected
        )


def test_shards_preserve_texts_and_are_balanced_by_size(spark, sample_dir):
    rows = queries.balanced_shards(spark, sample_dir).collect()
    texts = read_sample_texts(sample_dir)
    assert sorted((row.doc_id, row.text_crc32) for row in rows) == sorted(
        (doc_id, zlib.crc32(text.encode())) for doc_id, text in texts.items()
    )
    mean_shard_size = sum(row.size for row in rows) / queries.N_SHARDS
    max_doc_size = max(row.size for row in rows)
    for shard in range(queries.N_SHARDS):
        assert (
            abs(sum(row.size for row in rows if row.shard == shard) - mean_shard_size)
            <= max_doc_size
        )


def test_quality_verdicts_match_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    quality_df = queries.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    labelled_df = quality_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    retention_rates = dict(
        labelled_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.1


def test_mix_targets_sum_to_150_percent_of_corpus_size(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    sizes = {
        doc_id: len(text.encode().split())
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    assert sum(
        row.target * row.size / row.source_size for row in rows
    ) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer_dir):
    clean_rows = [(n, generate_text(n, 150 + n), "xx", "only") for n in range(40)]
    # Synthetic low-quality and duplicate texts that the pipeline should drop.
    rejected_texts = [
        None,
        "too short",
        "again " * 50,
        generate_text(50, 150).replace(" ", "### "),
        clean_rows[0][1] + "\n",
    ]
    rejected_texts += [apply_random_edits(clean_rows[1][1], 0, 1)]
    rows = [
        *clean_rows,
        clean_rows[2],
        *((100 + n, text, "xx", "only") for n, text in enumerate(rejected_texts)),
    ]
    corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    token_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    reference = Tokenizer.from_file(f"{tokenizer_dir}/{queries.TOKENIZER}")
    assert {row.doc_id: row.token_ids for row in token_rows} == {
        doc_id: reference.encode(text).ids for doc_id, text, _, _ in clean_rows
    }
    assert len(token_rows) == pytest.approx(1.5 * len(clean_rows), abs=8)


def test_pipeline_handles_empty_input(spark, tmp_path, tokenizer_dir):
    corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
