"""Corpus table reader, column expressions and row filters shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.columns import quoted, unique_column_name

# ASCII whitespace characters used as word delimiters.
WHITE_SPACE = " \t\n\v\f\r"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic) or ``pages`` (page_id, url, html)."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def has_word(text: Column) -> Column:
    return text.rlike(_WORD_PATTERN)


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace. ``replace`` operates on bytes, so six calls are cheaper than one regex."""
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return text


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark otherwise re-evaluates the expression for each element in a higher-order array function.
    """
    return F.transform(F.array(value), body)[0]


def row_key(*extra_cols: Column) -> Column:
    """Build a key from ``doc_id`` and a hash of the text and ``extra_cols``, allowing for null or duplicate IDs.

    Keys sort by ID, nulls last. Because they are structs, they match in joins even when a field is null.
    """
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64(text_or_empty(), *extra_cols).alias("check"),
    )


def select_unique_by_row_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``row_key`` in ``keys_df``, using one shuffle with map-side deduplication.

    Ties between rows with the same ID and text are broken by a hash of the other columns, so reruns are deterministic.
    """
    key_col = unique_column_name("row_key", docs)
    row_num_col = unique_column_name("place", docs)
    non_text_cols = F.struct(*(quoted(name) for name in docs.columns if name != "text"))
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(non_text_cols.cast("string"))
    )
    ranked_df = docs.withColumn(key_col, row_key()).withColumn(
        row_num_col, F.row_number().over(dedup_window)
    )
    join_keys_df = keys_df.select(F.col("row_key").alias(key_col))
    return (
        ranked_df.filter(F.col(row_num_col) == 1)
        .join(join_keys_df, key_col, "left_semi")
        .drop(key_col, row_num_col)
    )
