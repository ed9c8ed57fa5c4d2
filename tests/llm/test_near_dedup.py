"""Test near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import math
import re

import pytest

from tests.llm.corpora import corpus, apply_random_edits, generate_text, collect_sorted
from tillhouse.llm.minhash import SimilarityConfig
from tillhouse.llm.near_dedup import (
    ExecutionConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def compute_brute_force_groups(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles[doc_id] = {
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {""}
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                doc_id: low if label == high else label
                for doc_id, label in group_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in group_ids.items()
    ]


def generate_near_duplicate_texts() -> list[str | None]:
    base_text = generate_text(1, 120)
    template = generate_text(2, 100)
    long_text = generate_text(3, 6_000)
    numbered_words = [f"w{n}" for n in range(104)]
    edit_chain = list(
        itertools.accumulate(
            range(12),
            lambda text, seed: apply_random_edits(text, seed, 2),
            initial=generate_text(4, 110),
        )
    )
    return [
        *(apply_random_edits(base_text, seed, 1 + seed % 5) for seed in range(120)),
        *(
            f"{template} {generate_text(100 + seed, 10 + seed % 12)}"
            for seed in range(40)
        ),
        *edit_chain[::-1],
        *(" ".join(numbered_words[:n]) for n in (103, 83)),
        *(" ".join(numbered_words[:n][::-1]) for n in (104, 83)),
        *(
            long_text,
            apply_random_edits(long_text, 1, 100),
            apply_random_edits(long_text, 2, 400),
        ),
        *(
            None,
            "",
            " \n",
            "One two",
            "one\ttwo ",
            "one two three",
            "École x",
            "école x",
            "a a a a a a",
            "a a a a",
        ),
    ]


@pytest.mark.parametrize(
    "effort",
    [
        ExecutionConfig(),
        ExecutionConfig(first_tile=2, first_partners=1, tile=12, tries=2),
    ],
)
def test_groups_match_brute_force_for_each_execution_config(spark, effort):
    rows = list(enumerate(generate_near_duplicate_texts()))
    groups_df = find_near_duplicate_groups(
        corpus(spark, rows), SimilarityConfig(words=4), effort
    )
    assert collect_sorted(groups_df.drop("row_key")) == collect_sorted(
        compute_brute_force_groups(rows, 4)
    )


def test_keeps_one_complete_row_per_group(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    expected = [
        (2, text_a),
        (2, text_b),
        (None, generate_text(3, 50)),
        (7, None),
        (8, ""),
    ]
    duplicates = [
        (2, text_a),
        (3, apply_random_edits(text_a, 1, 1)),
        (None, text_a.upper().replace("É", "é")),
        (4, text_b),
        (7, None),
    ]
    assert collect_sorted(
        drop_near_duplicates(corpus(spark, duplicates + expected))
    ) == collect_sorted(corpus(spark, expected))


def test_min_collisions_is_highest_threshold_within_miss_rate():
    def miss_probability(threshold: int) -> float:
        return sum(
            math.comb(128, k) * 0.8**k * 0.2 ** (128 - k) for k in range(threshold)
        )

    assert (
        miss_probability(SimilarityConfig().min_collisions)
        <= SimilarityConfig().miss_rate
        < miss_probability(SimilarityConfig().min_collisions + 1)
    )
