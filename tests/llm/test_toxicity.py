"""Test that the ordinal regression model recovers known parameters and predicts severity for unseen texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import corpus, generate_text, uses_python_udf, collect_sorted
from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.ordinal import fit_cumulative_link
from tillhouse.llm.toxicity import (
    fit_severity,
    grade_by_markers,
    sample_labelled_examples,
)


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0, 3.0])
    thresholds = np.array([0.0, 1.5, 4.0])
    features = rng.random((6_000, 4)) < 0.4
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=6_000))
    fitted_weights, fitted_thresholds = fit_cumulative_link(
        *np.nonzero(features), np.ones(features.sum()), grades, 4, 0.1
    )
    assert fitted_weights == pytest.approx(weights, abs=0.2)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.2)


def test_predicts_grades_for_unseen_and_edge_case_texts(spark):
    # Placeholder words represent toxic language at three severity levels.
    terms_by_grade = {
        0: [""],
        1: ["grumble", "Meh!"],
        2: ["snarl", "GRRR"],
        5: ["grumble snarl roar", "meh grrr roar"],
    }
    rng = random.Random(0)
    grades = {n: rng.choice([0, 0, 0, 0, 1, 2, 5]) for n in range(1_500)}
    rows = [
        (n, f"{generate_text(n, 20 + n % 7 * 100)} {rng.choice(terms_by_grade[grade])}")
        for n, grade in grades.items()
    ]
    train_labels = [(n, grade) for n, grade in grades.items() if not 550 <= n < 700]
    train_labels += [(None, 5), (1, None), (2, grades[2]), (9_999, 1)]
    labels_df = spark.createDataFrame(train_labels, "doc_id long, severity int")
    examples_df = sample_labelled_examples(
        corpus(spark, rows), labels_df, "severity", max_examples=1_300
    )
    assert examples_df.count() <= 1_300

    edge_cases = [
        (None, None, 0),
        (800, "", 0),
        (800, "", 0),
        (801, generate_text(0, 50_000) + " snarl", 2),
    ]
    scores_df = fit_severity(examples_df).score(
        corpus(spark, rows[550:700] + [row[:2] for row in edge_cases])
    )
    assert not uses_python_udf(scores_df)
    expected = [(n, grades[n]) for n in range(550, 700)] + [
        (n, grade) for n, _, grade in edge_cases
    ]
    assert collect_sorted(scores_df.select("doc_id", "grade")) == collect_sorted(
        expected
    )
    assert (
        scores_df.filter(
            "abs(expected_severity - grade) > 0.5 OR toxic != (toxic_probability >= 0.5)"
        ).collect()
        == []
    )


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs = corpus(spark, [(1, "text")])
    labels_df = spark.createDataFrame([], "doc_id long, toxic int")
    model = fit_severity(
        grade_by_markers(sample_labelled_examples(docs, labels_df, "toxic"))
    )
    assert collect_sorted(model.score(docs)) == [(1, False, 0.0, 0, 0.0)]
    assert model.score(corpus(spark, [])).collect() == []


def test_predicts_held_out_labels(spark, large_sample_dir):
    docs, labels_df = (
        read_corpus_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    model = fit_severity(
        grade_by_markers(
            sample_labelled_examples(docs, labels_df.filter(~is_held_out), "toxic")
        )
    )
    assert model.grades == (0, 1, 2)
    ground_truth_df = labels_df.select("doc_id", (F.col("toxic") == 1).alias("truth"))
    predictions_df = model.score(docs.filter(is_held_out)).join(
        ground_truth_df, "doc_id"
    )
    positive_rates = dict(
        predictions_df.groupBy("truth").agg(F.avg(F.col("toxic").cast("int"))).collect()
    )
    assert positive_rates[True] >= 0.93 and positive_rates[False] <= 0.01
