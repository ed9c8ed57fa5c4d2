"""Test that sources reach their target sizes and document copy counts follow the source's sampling rate."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tests.llm.corpora import corpus, uses_python_udf, collect_sorted
from tillhouse.llm.mixing import MixConfig, mix_sources, with_sample_counts
from tillhouse.operators import skew

SOURCE_DOC_COUNTS = {
    "B": 40,
    "a": 300,
    "b": 900,
    "c": 200,
    "é": 25,
    "😀": 60,
    None: 500,
}
ROWS = [
    (1_000 * source_index + n, "word " * (1 + n % 7), "xx", source)
    for source_index, (source, n_docs) in enumerate(SOURCE_DOC_COUNTS.items())
    for n in range(n_docs)
]


def compute_expected_targets(
    sizes: dict, weights: dict, total: float, max_rate: float
) -> dict:
    capped: dict = {}
    while True:
        scale = (total * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        newly_capped = {
            s: max_rate * n
            for s, n in sizes.items()
            if s not in capped and scale * weights[s] > max_rate * n
        }
        if not newly_capped:
            return {
                source: capped.get(source, scale * weights[source]) for source in sizes
            }
        capped |= newly_capped


def test_targets_are_redistributed_and_met_with_and_without_broadcast(
    spark, monkeypatch
):
    config = MixConfig((5, 2, 1), total=1.5, max_rate=2)
    sample_counts_df = with_sample_counts(corpus(spark, ROWS), config).select(
        "doc_id", "source", "mix.*"
    )
    assert not uses_python_udf(sample_counts_df)
    rows = sample_counts_df.collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    targets = compute_expected_targets(
        sizes, dict(zip(SOURCE_DOC_COUNTS, (5, 2, 1) * 3)), 1.5, 2
    )
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, rel=0.06)
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2 for row in rows
    )

    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    no_broadcast_df = with_sample_counts(
        corpus(spark, ROWS[::-1]).repartition(5), config
    )
    assert collect_sorted(
        no_broadcast_df.select("doc_id", "source", "mix.*")
    ) == collect_sorted(rows)


def test_edge_case_rows_keep_all_columns(spark):
    upsampled_rows = [
        *[(1, "a b", None, None)] * 2,
        (None, "c " * 200_000, "xx", "named"),
        (2, None, "xx", "named"),
    ]
    excluded_rows = [(3, "d", "xx", "other"), (4, "", "xx", "hollow")]
    mixed_df = mix_sources(
        corpus(spark, upsampled_rows + excluded_rows),
        MixConfig({"named": 1, None: 1, "hollow": 9}, total=9, max_rate=2),
    )
    assert collect_sorted(mixed_df) == collect_sorted(corpus(spark, upsampled_rows * 2))


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig({"a": -1})
