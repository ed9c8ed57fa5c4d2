"""Test encoding, decoding and token counts against the tokenizers library."""

from __future__ import annotations

import hashlib
import itertools
import json
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import corpus, generate_text, collect_sorted
from tillhouse.llm import bpe
from tillhouse.llm.merges import MergeTable
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.vocabulary import Vocabulary

# Synthetic fragments covering edge cases in normalization, pre-tokenization and special tokens.
FRAGMENTS = [
    *" \t\n\r\v\x1c\x85\xa0 　\x00'.,<|>/-_",
    *[
        "  ",
        "'s",
        "'LL",
        "a",
        "The",
        " word",
        " Größe",
        " ÉTÉ",
        "é",
        "̸",
        "İ",
        "ΟΔΟΣ",
        "ǅ",
        "12",
        "½",
    ],
    *[
        "日本語",
        "가",
        "👩‍👩‍👧",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "aaaaaaa",
        "�",
    ],
]
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n "),
    (None, generate_text(1, 60)),
    (4, generate_text(2, 80)),
    (4, generate_text(2, 80)),
    (4, generate_text(3, 70)),
    (5, "".join(random.Random(5).choices(FRAGMENTS, k=3_000))),
    (
        6,
        f"{generate_text(6, 300)} {'ab' * 3_000} {generate_text(7, 300)}{' ' * 900}{'語' * 700}",
    ),
    (7, "x" * 5_000),
    *(
        (10 + size, generate_text(size, 30).encode()[:size].decode(errors="ignore"))
        for size in range(60, 76)
    ),
]


def encode_with_reference(reference, text: str | None) -> list[int]:
    return reference.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=30).map(
            "".join
        ),
        max_size=8,
    )
)
def test_batch_encoding_and_decoding_match_reference(tokenizers, texts):
    vocabulary, reference = tokenizers
    ids = vocabulary.encode(pa.array(["sliced off", *texts])[1:]).ids
    assert ids.to_pylist() == [encode_with_reference(reference, text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == reference.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


@pytest.mark.parametrize("seed", range(5))
def test_pairs_are_compatible_iff_greedy_tokens_match_exact_bpe(seed):
    rng = random.Random(seed)
    tokens = ["0", "1"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(range(len(tokens)), k=2)
        if (merged := tokens[left] + tokens[right]) not in tokens and len(merged) < 7:
            merges.append((left, right, len(tokens)))
            tokens.append(merged)
    table = MergeTable(np.array(merges), len(tokens))
    outcomes = set()
    for symbols in map(np.array, itertools.product((0, 1), repeat=7)):
        greedy_ids, _ = table.longest_matches(symbols, np.zeros_like(symbols))
        is_correct = (
            greedy_ids.tolist()
            == table.merge_exactly(symbols, np.zeros_like(symbols))[0].tolist()
        )
        assert table.compatible(greedy_ids[:-1], greedy_ids[1:]).all() == is_correct
        outcomes.add(is_correct)
    assert outcomes == {True, False}


def test_round_trip_matches_reference_on_edge_case_and_long_rows(spark, tokenizers):
    vocabulary, reference = tokenizers
    rows = [*EDGE_CASE_ROWS, (8, generate_text(8, 40_000)), (9, "na" * 50_000)]
    decoded_df = bpe.decode(bpe.encode(corpus(spark, rows), vocabulary), vocabulary)
    result_df = bpe.round_trip(decoded_df, vocabulary).withColumn(
        "digests", bpe.digests(F.col("round_trip"))
    )
    expected = []
    for doc_id, text in rows:
        ids = encode_with_reference(reference, text)
        decoded = reference.decode(ids, skip_special_tokens=False)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), decoded.encode())
        )
        expected.append((doc_id, ids, decoded, len(ids), *digests))
    assert collect_sorted(
        result_df.select("doc_id", "token_ids", "decoded", "digests.*")
    ) == collect_sorted(expected)


def test_chunked_counts_match_full_encoding_when_overlap_must_grow(spark, tokenizers):
    vocabulary, reference = tokenizers
    counts_df = count_tokens(
        corpus(spark, EDGE_CASE_ROWS), vocabulary, chunk_bytes=64, overlap_bytes=6
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(encode_with_reference(reference, text)),
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted(counts_df) == collect_sorted(expected)


def test_counts_all_tokens_in_multi_megabyte_text(spark, tokenizer_dir):
    vocabulary = Vocabulary(f"{tokenizer_dir}/word_bpe_49k.json")
    docs = corpus(spark, [(1, "one two three ")]).selectExpr(
        "doc_id", "repeat(text, 400000) AS text"
    )
    assert collect_sorted(count_tokens(docs, vocabulary)) == [(1, 5_600_000, 1_200_000)]


def test_empty_input_returns_no_rows(spark, tokenizer_dir):
    vocabulary = Vocabulary(f"{tokenizer_dir}/word_bpe_49k.json")
    empty_df = corpus(spark, [])
    assert bpe.decode(bpe.encode(empty_df, vocabulary), vocabulary).collect() == []
    assert count_tokens(empty_df, vocabulary).collect() == []


def test_rejects_tokenizer_without_guaranteed_split_boundaries(tokenizer_dir, tmp_path):
    spec = json.loads(
        Path(tokenizer_dir, "byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    spec["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="pre_tokenizer"):
        Vocabulary(str(tmp_path / "unsplit.json"))
