"""Pipeline from raw documents to training tokens: quality filtering, exact and near deduplication, mixing, encoding.

Each stage takes ``(spark, docs, sf_dir)``. All stages except the last return rows of ``docs`` with the same schema.
Null texts are treated as empty and dropped by the quality filter. Duplicate rows are removed in the second stage and
only reappear through upsampling in the mixing stage. Every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe
from tillhouse.llm.corpus import read_corpus_table, text_or_empty, remove_whitespace
from tillhouse.llm.exact_dedup import drop_duplicates
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import TRAINING_MIX, load_training_vocabulary
from tillhouse.storage.scratch import new_workspace, scratch_tables

TEXT_BYTES_PER_FILE = 24 << 20


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers in their language and source."""
    return drop_low_quality(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace and keeping the smallest ``doc_id``."""
    return drop_duplicates(docs, remove_whitespace(text_or_empty()))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component, linking documents that share 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its share of the training mix. Copies keep their ``doc_id``."""
    return mix_sources(docs, TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids`` and the SHA-256 digest of the decoded text.

    Rows are first repartitioned into evenly sized files so that copies of a document are not adjacent in training.
    """
    text_bytes = docs.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    repartitioned_df = docs.repartition(text_bytes // TEXT_BYTES_PER_FILE + 1)
    return bpe.round_trip(repartitioned_df, load_training_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        F.size("round_trip.token_ids").cast("long").alias("n_tokens"),
        "round_trip.token_ids",
        F.sha2("round_trip.decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet.

    Tokens are written to ``output_dir``, a new directory that is created under the shared directory by default.
    Intermediate results are deleted.
    """
    output_dir = output_dir or new_workspace(spark, "tokens")
    *intermediate_stages, (_, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch_tables(spark, "corpus") as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        last_stage(spark, docs, sf_dir).write.parquet(output_dir)
    return spark.read.parquet(output_dir)
