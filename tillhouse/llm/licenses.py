"""Detect license notices anywhere in a document using MinHash LSH over sliding windows.

Documents and templates are tokenized into lowercase alphanumeric words and then into two-word shingles. Documents
are split into windows with 50% overlap. Templates are split into chunks that fit within one window, and each chunk
is indexed in enough bands to collide with that window with high probability. A collision makes the template a
candidate, which is verified by computing the exact containment of its shingles in the passage around the window.

Candidate retrieval runs in the scan stage under whole-stage codegen. Only the passages to verify are shuffled.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import row_key, text_or_empty
from tillhouse.llm.license_notices import NOTICES
from tillhouse.storage.scratch import materialize

# Limits the size of the broadcast index, which has a few rows per template word.
MAX_TEMPLATE_CHARS = 200_000

# Measured in shingles. A template chunk still fits within some window even with three extra words inserted.
_WINDOW, _STRIDE, _PIECE = 16, 8, 6
_HASH_MASK = 2**31 - 1


@dataclass(frozen=True)
class LshConfig:
    """MinHash LSH settings for license detection.

    Attributes:
        min_percent: Minimum percentage of a template's shingles that a passage must contain.
        rows_per_band: Number of hashes that must all match in a band. A three-word notice covers only an eighth of a
            window, so values above 1 require a very large number of bands unless all templates are long.
        miss_rate: Probability that a window containing ``min_percent`` of a chunk does not collide with it in any band.
    """

    min_percent: int = 80
    rows_per_band: int = 1
    miss_rate: float = 1e-4

    def bands_for(self, n_shingles: int) -> int:
        """Return the number of bands needed for a chunk of this size, regardless of the window's other content."""
        min_overlap = -(-self.min_percent * n_shingles // 100)
        similarity = min_overlap / (_WINDOW + n_shingles - min_overlap)
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(similarity**self.rows_per_band))
        )


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = NOTICES,
    config: LshConfig = LshConfig(),
) -> DataFrame:
    """Return ``doc_id``, sorted ``licenses`` and one ``matches`` entry per license for each row of ``docs``.

    Each match has the ``license``, the highest ``containment`` among its templates, and ``near``, the starting word
    offset of a nearby window. A partial match is dropped if higher-scoring matches cover all its shingles, so one
    version of a license is not also reported as another. Ties are all reported. Null and empty texts have no matches.

    Args:
        templates: Notices of at least two words, keyed by license. Verification time is quadratic in template
            length, so use only the distinctive sentences of a long license.
    """
    index_df, n_bands = _build_template_index(docs.sparkSession, templates, config)
    tokenized_df = docs.select(
        row_key().alias("row_key"), _words(text_or_empty()).alias("words")
    )

    start, words = F.col("start"), F.col("words")
    window_starts = F.sequence(
        F.lit(0),
        F.greatest(F.size(words) - 2 - (_WINDOW - _STRIDE), F.lit(0)),
        F.lit(_STRIDE),
    )
    windows_df = tokenized_df.withColumn("start", F.explode(window_starts))
    word_hashes = {
        f"word_{i}": F.xxhash64(F.get(words, start + i)) for i in range(_WINDOW + 1)
    }
    shingle_hashes = {
        f"shingle_{i}": _shingle_hash(F.col(f"word_{i}"), F.col(f"word_{i + 1}"))
        for i in range(_WINDOW)
    }
    hashed_df = windows_df.withColumns(word_hashes).withColumns(shingle_hashes)
    collisions_df = _assign_lsh_buckets(
        hashed_df, list(shingle_hashes), n_bands, config
    ).join(F.broadcast(index_df), "bucket")

    # Chunk overlap with the window is a cheap prefilter for collisions caused by a single shared shingle.
    overlap = F.size(F.array_intersect("piece", F.array(*shingle_hashes)))
    candidates_df = collisions_df.filter(
        100 * overlap >= config.min_percent * F.size("piece")
    )
    passage_start = F.greatest(start - F.col("reach"), F.lit(0))
    passage = F.slice(
        words, passage_start + 1, start - passage_start + _WINDOW + 1 + F.col("reach")
    )
    # Deduplicating each window's collisions also stops the array functions below from being pushed into the join,
    # which would then fall out of whole-stage codegen and copy the full text for every band.
    hits_df = candidates_df.select(
        "row_key", "license", "shingles", "start", passage.alias("passage")
    )
    passages_df = hits_df.groupBy("row_key", "license", "shingles", "start").agg(
        F.max("passage").alias("passage")
    )
    overlaps_df = passages_df.withColumn(
        "found", F.array_intersect("shingles", _shingles(F.col("passage")))
    )
    verified_df = overlaps_df.filter(
        100 * F.size("found") >= config.min_percent * F.size("shingles")
    )

    containment = (F.size("found") / F.size("shingles")).alias("containment")
    scored_match = F.struct(
        containment,
        F.size("found").alias("length"),
        (-start).alias("earliness"),
        "found",
        "license",
    )
    best_matches_df = verified_df.groupBy("row_key", "license").agg(
        F.max(scored_match).alias("match")
    )
    # The collected list is bounded: each document has at most one match per license.
    doc_matches_df = best_matches_df.groupBy("row_key").agg(
        F.collect_list("match").alias("matches")
    )
    matches = F.coalesce(_drop_subsumed_matches(F.col("matches")), F.array())
    report_df = (
        tokenized_df.select("row_key")
        .join(doc_matches_df, "row_key", "left")
        .withColumn("matches", matches)
    )
    return report_df.select(
        "row_key.doc_id", F.col("matches.license").alias("licenses"), "matches"
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(words: Column) -> Column:
    """Build two-word shingles. The last element is a single word, so it never matches a two-word shingle."""
    return F.zip_with(
        words,
        F.slice(words, 2, F.size(words)),
        lambda word, next_word: F.concat_ws(" ", word, next_word),
    )


def _shingle_hash(word_hash: Column, next_hash: Column) -> Column:
    return F.xxhash64(word_hash, next_hash).bitwiseAND(_HASH_MASK)


def _assign_lsh_buckets(
    df: DataFrame, hash_cols: list[str], n_bands: int, config: LshConfig
) -> DataFrame:
    """Return one row per shingle set and ``band`` with its LSH ``bucket``.

    Each MinHash permutation multiplies by an odd number modulo 2^31.
    """
    rng = random.Random(0)
    factors = [
        [rng.getrandbits(31) | 1 for _ in range(n_bands)]
        for _ in range(config.rows_per_band)
    ]
    factor_cols = {
        f"factor_{row}": F.lit(values).cast("array<long>")[F.col("band")]
        for row, values in enumerate(factors)
    }
    minhashes = [
        F.least(
            *(
                (F.col(name) * F.col(factor)).bitwiseAND(_HASH_MASK)
                for name in hash_cols
            )
        )
        for factor in factor_cols
    ]
    bands_df = df.withColumn(
        "band", F.explode(F.lit(list(range(n_bands))))
    ).withColumns(factor_cols)
    return bands_df.withColumn("bucket", F.xxhash64("band", *minhashes))


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]], config: LshConfig
) -> tuple[DataFrame, int]:
    """Return the LSH index and the maximum number of bands needed by any template chunk.

    The index has one row per chunk (``piece``) and band, with its ``bucket`` and template metadata.
    """
    notices = [(name, text) for name, texts in templates.items() for text in texts]
    if not 0 < sum(len(text) for _, text in notices) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates must have between 1 and {MAX_TEMPLATE_CHARS} characters in all"
        )
    names, texts = (F.lit(list(column)) for column in zip(*notices))
    templates_df = (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.arrays_zip(names, texts)))
        .toDF("license", "text")
    )
    words, size = F.col("words"), F.size("shingles")
    templates_df = templates_df.select(
        "license", _words(F.col("text")).alias("words")
    ).select(
        "license",
        F.array_distinct(
            F.slice(_shingles(words), 1, F.greatest(F.size(words) - 1, F.lit(0)))
        ).alias("shingles"),
        F.size(words).alias("reach"),
    )
    if not templates_df.filter(size == 0).isEmpty():
        raise ValueError("A template needs at least two words")

    n_chunks = F.ceil(size / _PIECE)
    chunk_idx = F.col("number")
    start, end = (
        F.floor(boundary * size / n_chunks).cast("int")
        for boundary in (chunk_idx, chunk_idx + 1)
    )
    chunk = F.transform(
        F.slice("shingles", start + 1, end - start),
        lambda shingle: _shingle_hash(
            *(F.xxhash64(F.split(shingle, " ")[i]) for i in (0, 1))
        ),
    )
    chunks_df = templates_df.withColumn(
        "number", F.explode(F.sequence(F.lit(0), n_chunks - 1))
    ).withColumn("piece", chunk)
    required_bands = F.lit(
        [config.bands_for(n_shingles) for n_shingles in range(1, _PIECE + 1)]
    )[F.size("piece") - 1]
    n_bands = chunks_df.agg(F.max(required_bands)).first()[0]
    shingle_hashes = {f"shingle_{i}": F.get("piece", i) for i in range(_PIECE)}
    index_df = _assign_lsh_buckets(
        chunks_df.withColumns(shingle_hashes), list(shingle_hashes), n_bands, config
    ).filter(F.col("band") < required_bands)
    return (
        materialize(index_df.select("bucket", "piece", "license", "shingles", "reach")),
        n_bands,
    )


def _drop_subsumed_matches(matches: Column) -> Column:
    def has_uncovered_shingles(match: Column) -> Column:
        better_matches = F.filter(
            matches, lambda other: other.containment > match.containment
        )
        return F.size(F.array_except(match.found, F.flatten(better_matches.found))) > 0

    def format_match(match: Column) -> Column:
        return F.struct(
            match.license.alias("license"),
            match.containment.alias("containment"),
            (-match.earliness).alias("near"),
        )

    return F.sort_array(
        F.transform(F.filter(matches, has_uncovered_shingles), format_match)
    )
