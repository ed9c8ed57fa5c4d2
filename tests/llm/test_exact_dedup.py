"""Test that exact deduplication groups documents by content, even when hashes collide."""

from __future__ import annotations

import hashlib

from tests.llm.corpora import corpus, generate_text, collect_sorted
from tillhouse.llm.exact_dedup import drop_duplicates, find_duplicate_groups
from tillhouse.llm.queries import get_dedup_rule

# A published pair of different ASCII texts with the same MD5 hash.
COLLIDING_TEXTS = (
    "TEXTCOLLBYfGiJUETHQ4hAcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak",
    "TEXTCOLLBYfGiJUETHQ4hEcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak",
)


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    text_a, text_b = COLLIDING_TEXTS
    assert (
        hashlib.md5(text_a.encode()).digest() == hashlib.md5(text_b.encode()).digest()
    )
    docs = corpus(
        spark, [(1, text_a), (2, text_b), (3, text_a), (4, "x"), (5, "x"), (6, "y")]
    )
    assert collect_sorted(find_duplicate_groups(docs).drop("row_key")) == [
        (1, 1, 2, True),
        (2, 2, 1, True),
        (3, 1, 2, False),
        (4, 4, 2, True),
        (5, 4, 2, False),
        (6, 6, 1, True),
    ]


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, "a b"),
        (3, "a\t\vb"),
        (2, " ab\n"),
        (4, "a\xa0b"),
        (5, None),
        (6, ""),
        (7, " "),
        (None, "a\r\fb"),
    ]
    assert collect_sorted(
        find_duplicate_groups(corpus(spark, rows), *get_dedup_rule()).select(
            "doc_id", "keep_id", "group_size"
        )
    ) == (
        collect_sorted(
            [
                (1, 2, 4),
                (2, 2, 4),
                (3, 2, 4),
                (None, 2, 4),
                (4, 4, 1),
                (5, 7, 3),
                (6, 7, 3),
                (7, 7, 3),
            ]
        )
    )


def test_keeps_one_complete_row_per_group(spark):
    long_text = generate_text(0, 50_000)
    expected = [
        (1, "a"),
        (1, "b"),
        (None, "c"),
        (2, long_text),
        (3, long_text + "!"),
        (5, None),
        (10, "hot"),
    ]
    duplicates = [
        (1, "a"),
        (None, "a"),
        (None, "c"),
        (4, long_text),
        (6, ""),
        *((n, "hot") for n in range(11, 400)),
    ]
    assert collect_sorted(
        drop_duplicates(corpus(spark, duplicates + expected))
    ) == collect_sorted(corpus(spark, expected))


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicates(corpus(spark, [])).collect() == []
