"""Quality filtering: two fixed rules, then robust multivariate outlier detection per language and source.

A single scan reduces each text to a few counts, which are transformed into a feature vector. A minimum covariance
determinant (MCD) model is fitted to each cohort, and texts with too large a Mahalanobis distance are rejected. After
the scan, only the counts are read and shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import unique_column_name
from tillhouse.llm import mcd
from tillhouse.llm.corpus import (
    has_word,
    let,
    row_key,
    text_or_empty,
    remove_whitespace,
    split_words,
)
from tillhouse.operators.skew import lookup_join
from tillhouse.storage.scratch import Materializer, materialize, scratch_tables

REPEAT_WINDOW = 5
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Text features, each paired with its minimum meaningful scale. Square root and log transforms make ratios and lengths
# closer to normal; the smoothing constants stop a single character or line from making a short text an outlier.
_STATISTICS = (
    ("ln(word_chars / n_words)", 0.04),
    ("sqrt(n_symbols / (word_chars + 100))", 0.03),
    ("sqrt(n_capitals / (word_chars + 100))", 0.05),
    ("sqrt(n_non_letters / (word_chars + 100))", 0.06),
    ("sqrt(n_dup_lines / (n_lines + 5))", 0.12),
    ("sqrt(n_repeat_words / n_words)", 0.12),
)
# Word count at which a text's features are assumed to have twice the variance of a long text's.
_NOISY_WORDS = 100


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and outlier detection.

    Attributes:
        min_words: Texts with fewer words fail the base rules.
        max_repeat_percent: Texts with a higher percentage of words in repeated 5-grams fail the base rules.
        support: Fraction of each cohort assumed to be inliers.
        false_alarm_rate: Fraction of a normally distributed cohort that would be rejected.
        min_cohort: Minimum number of distinct texts per cohort. A source with fewer in a language falls back to the
            language cohort, and a language with fewer falls back to the whole corpus. If the corpus itself is smaller,
            no outliers are flagged.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    support: float = 0.75
    false_alarm_rate: float = 1e-5
    min_cohort: int = 30


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept``, ``distance`` and ``row_key`` per input row.

    Null and empty texts have no words and fail the base rules. Texts that fail those rules are excluded from model
    fitting and have a null ``distance``. Texts with identical counts are deduplicated before fitting so that
    duplicates cannot bias the estimate.
    """
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < max(rules.min_words, 1)) | too_repetitive
    features = F.when(
        ~base_failed, F.array(*(F.expr(expr) / scale for expr, scale in _STATISTICS))
    ).alias("x")
    n_features = len(_STATISTICS)

    with scratch_tables(docs.sparkSession, "quality") as store:
        language = _cohort_key("lang").alias("language")
        group = _cohort_key("lang", "source").alias("group")
        counts = store(
            _counted(
                docs.select(
                    _cohort_row_key().alias("row_key"),
                    language,
                    group,
                    text_or_empty().alias("text"),
                )
            )
        )
        samples = store(
            counts.filter(~base_failed)
            .drop("row_key")
            .distinct()
            .select("language", "group", features)
        )
        cohorts, n_groups = _assign_cohorts(counts, samples, rules.min_cohort, store)

        members = lookup_join(
            samples,
            cohorts.select("group", "feeds"),
            ["group"],
            n_groups,
            key_rows=cohorts,
        )
        models = mcd.fit(
            store(members.select(F.explode("feeds").alias("cohort"), "x")),
            n_features,
            rules.support,
        )
        group_models = store(
            cohorts.join(models, "cohort", "left").select(
                "group", "centre", "precision"
            )
        )

        with_models = lookup_join(
            counts, group_models, ["group"], n_groups, key_rows=cohorts
        ).select("*", features)
        sq_distance = (
            mcd.squared_distance(n_features) * n_words / (n_words + _NOISY_WORDS)
        )
        is_outlier = F.zeroifnull(sq_distance) > mcd.chi_square_quantile(
            1 - rules.false_alarm_rate, n_features
        )
        flags = base_failed.alias("base_failed"), (~base_failed & ~is_outlier).alias(
            "kept"
        )
        return materialize(
            with_models.select(
                "row_key.doc_id",
                *COUNT_COLUMNS,
                *flags,
                F.sqrt(sq_distance).alias("distance"),
                "row_key",
            )
        )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving duplicates and all columns of ``docs``."""
    key_col = unique_column_name("row_key", docs)
    rejected = (
        evaluate_quality(docs, rules)
        .filter(~F.col("kept"))
        .select(F.col("row_key").alias(key_col))
    )
    return (
        docs.withColumn(key_col, _cohort_row_key())
        .join(rejected.hint("shuffle_hash"), key_col, "left_anti")
        .drop(key_col)
    )


def _cohort_key(*columns: str) -> Column:
    return F.xxhash64(
        F.lit(len(columns)),
        *(part for name in columns for part in (F.isnull(name), F.col(name))),
    )


def _cohort_row_key() -> Column:
    return row_key(_cohort_key("lang", "source"))


def _assign_cohorts(
    counts: DataFrame, samples: DataFrame, min_cohort: int, store: Materializer
) -> tuple[DataFrame, int]:
    """Map each ``group`` (language and source) to its scoring ``cohort`` and the cohorts it helps fit (``feeds``).

    Returns the assignments and the number of groups.
    """
    row_counts = counts.groupBy("language", "group").count()
    sample_counts = samples.groupBy("language", "group").agg(
        F.count("*").alias("in_group")
    )
    groups = store(row_counts.join(sample_counts, ["language", "group"], "left"))
    n_groups, n_samples = groups.agg(
        F.count("*"), F.zeroifnull(F.sum("in_group"))
    ).first()

    corpus_key = _cohort_key()
    is_small = F.col("in_group") < min_cohort
    languages = groups.groupBy("language").agg(
        F.sum("in_group").alias("in_language"), F.max(is_small).alias("pools")
    )
    is_rare_language = F.col("in_language") < min_cohort
    needs_corpus_model = F.lit(
        n_samples >= min_cohort and not languages.filter(is_rare_language).isEmpty()
    )
    fit_cohorts = F.array_compact(
        F.array(
            F.when(~is_small, F.col("group")),
            F.when(~is_rare_language & F.col("pools"), F.col("language")),
            F.when(needs_corpus_model, corpus_key),
        )
    )
    joined = lookup_join(groups, languages, ["language"], n_groups)
    return (
        store(
            joined.select(
                "group",
                "count",
                fit_cohorts.alias("feeds"),
                F.get(fit_cohorts, 0).alias("cohort"),
            )
        ),
        n_groups,
    )


def _counted(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its word, character and line counts."""
    tokenized = texts.withColumns(
        {
            "words": split_words(F.col("text")),
            "lines": F.filter(F.split("text", "\n"), has_word),
            "characters": remove_whitespace(F.col("text")),
        }
    )

    def count_chars_excluding(pattern: str) -> Column:
        return F.length(F.regexp_replace("characters", f"{pattern}+", ""))

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length("characters"),
        "n_symbols": count_chars_excluding("[^#*$%&|<>]"),
        "n_capitals": count_chars_excluding(r"\P{Lu}"),
        "n_non_letters": count_chars_excluding(r"\p{L}"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(F.col("words"), _count_words_in_repeated_windows),
    }
    return tokenized.select(
        *texts.drop("text").columns,
        *(n.cast("long").alias(name) for name, n in counts.items()),
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated 5-grams.

    Sorting makes identical n-grams adjacent. To avoid double counting overlaps, each repeated n-gram contributes only
    the words before the next repeated one starts, up to five.
    """
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_repeated(entry: Column, idx: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_ngrams, idx + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return F.sort_array(F.filter(sorted_ngrams, is_repeated)["start"])

    def count_covered_words(positions: Column) -> Column:
        gaps = F.transform(
            positions,
            lambda start, idx: F.least(
                F.get(positions, idx + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def count_repeated_words(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams,
            lambda ngram, idx: F.struct(ngram.alias("window"), idx.alias("start")),
        )
        has_repeats = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_repeats,
            let(let(F.sort_array(indexed), find_repeated_starts), count_covered_words),
        ).otherwise(0)

    # Index the words directly: inside a lambda, ``slice`` would copy the whole array for every n-gram.
    ngrams = F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *(words[start + i] for i in range(REPEAT_WINDOW))
        ),
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(ngrams, count_repeated_words)
    ).otherwise(0)
