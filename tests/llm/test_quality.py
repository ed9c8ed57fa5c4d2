"""Test quality metrics against a reference implementation, and outlier detection within each cohort."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import corpus, generate_text, collect_sorted
from tillhouse.llm import mcd
from tillhouse.llm.quality import COUNT_COLUMNS, evaluate_quality


def compute_expected_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_counts_match_reference_on_edge_case_rows(spark):
    rng, fragments = random.Random(0), [
        "a",
        "b",
        "a",
        "é😀",
        "#",
        "<|>",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\v",
    ]
    rows = [
        (n, " ".join(rng.choices(fragments, k=n)), None if n % 2 else "xx", None)
        for n in range(80)
    ]
    rows += [
        (None, None),
        (None, ""),
        (5, "a a a a a"),
        (5, "a a a a a a"),
        (90, "x\n\n \nx\nx\r\n \n"),
    ]
    rows += [(91, generate_text(1, 30_000) + " " + generate_text(1, 40))] * 2
    result_df = evaluate_quality(corpus(spark, rows))
    assert collect_sorted(
        result_df.select("doc_id", *COUNT_COLUMNS, "base_failed")
    ) == collect_sorted((row[0], *compute_expected_counts(row[1])) for row in rows)
    assert result_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_outliers_are_detected_relative_to_their_cohort(spark):
    def make_table_text(seed: int) -> str:
        return generate_text(seed, 150).replace(" ", " | ")

    # The pipe-delimited and uppercase texts are synthetic low-quality examples.
    inliers = [(generate_text(n, 12 + 7 * n), "xx", "news") for n in range(60)]
    inliers += [(make_table_text(n), "xx", "tables") for n in range(100, 140)]
    inliers += [
        (generate_text(200, 90), "xx", "tiny"),
        (generate_text(201, 90), None, None),
        *[(generate_text(1, 19), "xx", "news")] * 300,
    ]
    inliers += [(generate_text(n, 100), "xx", "blogs") for n in range(300, 400)]
    outliers = [(make_table_text(n), "xx", "news") for n in range(8)] + [
        (generate_text(9, 200).upper(), "xx", "news")
    ]
    outliers += [
        (make_table_text(20), "xx", "tiny"),
        (make_table_text(21), "yy", "news"),
        *[(make_table_text(22), "xx", "blogs")] * 300,
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(inliers + outliers)]
    retained_df = evaluate_quality(corpus(spark, rows)).filter("kept").select("doc_id")
    assert {row.doc_id for row in retained_df.collect()} == set(range(len(inliers)))


def test_mcd_estimate_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 240.0], [240.0, 225.0]])
    inliers = rng.multivariate_normal([50, -20], covariance, 1_600)
    outliers = rng.normal([0, 60], 4, (400, 2))
    points_df = spark.createDataFrame(
        [(7, x) for x in np.vstack([inliers, outliers]).tolist()],
        "cohort long, x array<double>",
    )
    [model] = mcd.fit(points_df.cache(), 2).collect()
    assert model.centre == pytest.approx([50, -20], abs=1.5)
    assert np.linalg.inv(np.reshape(model.precision, (2, 2))) == pytest.approx(
        covariance, rel=0.15
    )


def test_chi_square_quantiles_match_reference_values():
    assert mcd.chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert mcd.chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)
