"""Queries that run each corpus operator on the full tables in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe, toxicity, warc
from tillhouse.llm.corpus import read_corpus_table, text_or_empty, remove_whitespace
from tillhouse.llm.exact_dedup import find_duplicate_groups
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.minhash import SimilarityConfig
from tillhouse.llm.mixing import MixConfig, with_sample_counts
from tillhouse.llm.near_dedup import find_near_duplicate_groups
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.sharding import ShardedTable, row_size
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.vocabulary import Vocabulary, get_tokenizer_path
from tillhouse.storage.scratch import new_workspace

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2_048
N_SHARDS = 16
TRAINING_MIX = MixConfig(weights=(5, 2, 1), total=1.5, max_rate=2)


def load_training_vocabulary() -> Vocabulary:
    return Vocabulary(get_tokenizer_path(TOKENIZER))


def get_dedup_rule() -> tuple[Column, Column]:
    """Return the deduplication key (text without whitespace) and priority (longest text first)."""
    return remove_whitespace(text_or_empty()), -F.length(text_or_empty())


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning token ID and text digests to compare with a training run."""
    round_trip_df = bpe.round_trip(
        read_corpus_table(spark, data_dir, "documents"), load_training_vocabulary()
    )
    return round_trip_df.select(
        "doc_id", bpe.digests(F.col("round_trip")).alias("digests")
    ).select("doc_id", "digests.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and which document to keep."""
    dedup_key, priority = get_dedup_rule()
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_duplicate_groups(
        docs, dedup_key, priority, {"text_sha256": F.sha2(dedup_key, 256)}
    ).drop("row_key")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, base rule results and outlier checks by language and source."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, including repeats, and its source's target."""
    mix_df = with_sample_counts(
        read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX
    )
    sampled_words = (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    return mix_df.select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        sampled_words,
        "mix.copies",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the corpus into shards of roughly equal byte size and return each document's shard and slot."""
    table = ShardedTable.of_table(spark, f"{data_dir}/documents.parquet", N_SHARDS)
    resharded_df = table.reshard(N_SHARDS, new_workspace(spark, "shards")).read()
    return resharded_df.select(
        "doc_id",
        row_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group: connected components at 80% four-word shingle similarity."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(words=4)
    ).drop("row_key")


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and predict each document's expected severity, from 0 (clean) to 2 (severe)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    examples = toxicity.sample_labelled_examples(
        docs, read_corpus_table(spark, data_dir, "labels"), "toxic"
    )
    return toxicity.fit_severity(toxicity.grade_by_markers(examples)).score(docs)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with payload deduplication, then read them back and build a payload index."""
    files = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), new_workspace(spark, "archives")
    )
    return warc.build_payload_index(warc.read_archives(files))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training context length."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), load_training_vocabulary()
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))
