"""Helpers for building small test corpora. All texts are synthetic, including the low-quality and malformed ones."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = ("ka", "lo", "mi", "ren", "su", "ta", "vo", "zé", "dar", "en", "il", "po")
_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' internal columns, plus one that needs quoting.
_CONFLICTING_COLUMNS = (
    "row_key ROW_KEY_ place salt count size content rank group x mix share source_key file position run to_shard "
    "block words start end bytes score node sketch page payload odd.`name"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word.capitalize() + "." if rng.random() < 0.1 else word for word in words
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(["the", "of", f"edit{seed}"])
    return " ".join(words)


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang, source), plus columns to test name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    extra_cols = {name: F.lit(name) for name in _CONFLICTING_COLUMNS} | {
        "tags": F.create_map(F.lit("k"), "doc_id")
    }
    return spark.createDataFrame(table).select(
        "*", *(column.alias(name) for name, column in extra_cols.items())
    )


def collect_sorted(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
