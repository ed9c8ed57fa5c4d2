"""Score text toxicity with cumulative-link ordinal regression on bag-of-words features.

Terms are words and their prefixes, which approximate stemming. Each term yields two features: a presence indicator
and a length-normalised indicator, because a single word carries more signal in a short text.
Spark draws a bounded sample of labelled texts and selects discriminative terms; the model is then fitted in memory
on the resulting small sparse matrix (see ``ordinal``). Scoring is a shuffle-free column expression over full texts.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import text_or_empty
from tillhouse.llm.ordinal import fit_cumulative_link
from tillhouse.operators.increment import first_per_key
from tillhouse.storage.scratch import materialize

MAX_EXAMPLES = 20_000
MAX_TERMS = 2_000
_STEM_LENGTHS = (4, 6)
# Minimum likelihood-ratio statistic for a term to be selected as a feature (p = 0.001).
_MIN_TERM_SCORE = 10.8
# A term is a toxicity marker if at least this fraction of the examples containing it are flagged.
_MIN_MARKER_PRECISION = 0.9


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with raw and scaled term ``weights``, shared by all ``thresholds`` between adjacent ``grades``."""

    weights: dict[str, list[float]]
    thresholds: tuple[float, ...]
    grades: tuple[int, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of ``docs``. Null or empty text is treated as having no in-vocabulary terms.

        Returns:
            ``doc_id``, ``toxic`` (median grade > 0), ``toxic_probability`` (P(grade > 0)), ``grade`` (the median) and
            ``expected_severity`` (the mean grade).
        """
        weights = _json_literal(self.weights, "map<string, array<double>>")
        matched_weights = F.transform(
            F.array_intersect("terms", F.map_keys(weights)), lambda term: weights[term]
        )
        score = F.aggregate(
            matched_weights,
            F.lit(0.0),
            lambda acc, pair: acc + pair[0] + pair[1] * F.col("scale"),
        )

        min_grade = self.grades[0]
        toxic_prob = F.lit(float(min_grade > 0))
        median = F.lit(min_grade)
        mean = F.lit(float(min_grade))
        for prev_grade, grade, threshold in zip(
            self.grades, self.grades[1:], self.thresholds
        ):
            prob_at_least = 1 / (1 + F.exp(threshold - F.col("score")))
            toxic_prob = prob_at_least if prev_grade <= 0 < grade else toxic_prob
            median = F.when(prob_at_least >= 0.5, grade).otherwise(median)
            mean = mean + (grade - prev_grade) * prob_at_least
        scored_df = _with_terms(docs.select("doc_id", "text")).select(
            "doc_id", score.alias("score")
        )
        return scored_df.select(
            "doc_id",
            (median > 0).alias("toxic"),
            toxic_prob.alias("toxic_probability"),
            median.alias("grade"),
            mean.alias("expected_severity"),
        )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, grade_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``terms``, ``scale`` and ``grade`` for a hash-based sample of up to ``max_examples`` labelled documents.

    Labels with a null ID or grade are dropped. If an ID or text has multiple labels, the highest grade is used.
    An ID with multiple texts yields one example.
    """
    valid_labels = labels.select(
        "doc_id", F.col(grade_col).cast("int").alias("grade")
    ).dropna()
    max_grade = F.max("grade").alias("grade")
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(max_grade)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = first_per_key(texts, ["doc_id"], ["text"])
    return materialize(
        _with_terms(texts.groupBy("text").agg(max_grade)).withColumn(
            "terms", F.array_distinct("terms")
        )
    )


def grade_by_markers(examples: DataFrame) -> DataFrame:
    """Convert binary toxicity labels to three grades: 0 (clean), 1 (mild) and 2 (severe).

    Markers are terms that occur almost exclusively in toxic examples. A toxic example is severe if its
    length-normalised marker count exceeds the median across toxic examples.
    """
    markers = [
        row.term
        for row in _select_discriminative_terms(examples, MAX_TERMS)
        if row.flagged >= _MIN_MARKER_PRECISION * row.holders
    ]
    marker_score = F.size(
        F.array_intersect("terms", _json_literal(markers, "array<string>"))
    ) * F.col("scale")
    median_score = examples.filter("grade > 0").agg(F.median(marker_score)).first()[0]
    return examples.withColumn(
        "grade",
        F.when(F.col("grade") <= 0, 0)
        .when(marker_score > F.lit(median_score), 2)
        .otherwise(1),
    )


def fit_severity(
    examples: DataFrame, max_terms: int = MAX_TERMS, penalty: float = 0.01
) -> SeverityModel:
    """Fit a model on a bounded sample. It predicts a constant for single-grade input, and 0 for empty input."""
    terms = sorted(
        row.term for row in _select_discriminative_terms(examples, max_terms)
    )
    vocabulary = _json_literal(terms, "array<string>")
    features = F.transform(
        F.array_intersect("terms", vocabulary),
        lambda term: F.array_position(vocabulary, term) - 1,
    )
    training_rows = sorted(
        examples.select(
            "grade", "scale", F.sort_array(features).alias("held")
        ).collect()
    )
    grades, grade_indices = np.unique(
        [example.grade for example in training_rows], return_inverse=True
    )
    if len(grades) < 2:
        return SeverityModel({}, (), tuple(grades.tolist()) or (0,))

    row_indices = np.repeat(
        np.arange(len(training_rows)),
        [2 * len(example.held) for example in training_rows],
    )
    term_indices = np.array(
        [index for example in training_rows for index in example.held], dtype=np.int64
    )
    feature_indices = (2 * term_indices[:, None] + [0, 1]).ravel()
    values = np.where(
        feature_indices % 2,
        np.array([example.scale for example in training_rows])[row_indices],
        1.0,
    )
    weights, thresholds = fit_cumulative_link(
        row_indices, feature_indices, values, grade_indices, 2 * len(terms), penalty
    )
    term_weights = dict(zip(terms, weights.reshape(-1, 2).tolist()))
    return SeverityModel(
        term_weights, tuple(thresholds.tolist()), tuple(grades.tolist())
    )


def _with_terms(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``terms`` and ``scale``, which decays with the square root of the distinct word count."""

    def extract_prefixes(length: int) -> Column:
        return F.transform(
            "words", lambda word: F.concat(F.substring(word, 1, length), F.lit("-"))
        )

    words = F.array_distinct(
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(r"\p{L}+"), 0)
    )
    columns = {
        "terms": F.concat("words", *map(extract_prefixes, _STEM_LENGTHS)),
        "scale": F.sqrt(100 / (F.size("words") + 20)),
    }
    return texts.withColumn("words", words).withColumns(columns).drop("text", "words")


def _json_literal(value: list | dict, data_type: str) -> Column:
    """Build a constant column from one JSON string, which is far cheaper to send than thousands of literals."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _select_discriminative_terms(examples: DataFrame, limit: int) -> list:
    """Return the terms most significantly linked to grade > 0, with total (``holders``) and ``flagged`` counts."""
    is_flagged = F.col("grade") > 0
    n_examples, n_flagged = examples.agg(F.count("*"), F.count_if(is_flagged)).first()
    doc_freq = F.col("holders")
    flagged_freq = F.col("flagged")

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / trials)).otherwise(0.0)
            for count in (successes, trials - successes)
        )

    alt_log_likelihood = log_likelihood(flagged_freq, doc_freq) + log_likelihood(
        n_flagged - flagged_freq, n_examples - doc_freq
    )
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(F.lit(n_flagged), F.lit(n_examples))
    )
    return (
        examples.select(F.explode("terms").alias("term"), "grade")
        .groupBy("term")
        .agg(F.count("*").alias("holders"), F.count_if(is_flagged).alias("flagged"))
        .filter(
            (flagged_freq * n_examples > doc_freq * n_flagged)
            & (g_statistic >= _MIN_TERM_SCORE)
        )
        .orderBy(g_statistic.desc(), "term")
        .take(limit)
    )
