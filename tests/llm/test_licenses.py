"""Test that license notices are detected and classified at any offset, without false positives."""

from __future__ import annotations

import pytest

from tests.llm.corpora import corpus, generate_text, uses_python_udf, collect_sorted
from tillhouse.llm.license_notices import NOTICES
from tillhouse.llm.licenses import LshConfig, scan_licenses

MIT = NOTICES["MIT"][-1]


def test_detects_embedded_notices_at_every_offset(spark):
    # Embed each notice in synthetic text.
    cases = [
        (
            f"{generate_text(offset, offset)}\n{notice}.\n{generate_text(offset, offset % 3 * 20)}",
            [name],
        )
        for name, notices in NOTICES.items()
        for notice in notices
        for offset in range(9)
    ]
    cases += [
        (None, []),
        ("", []),
        ("rights", []),
        ("All of the rights are reserved under the license of the software", []),
        (MIT.upper().replace(" ", "\n * "), ["MIT"]),
        (MIT.replace("person", "living person"), ["MIT"]),
        (MIT.replace("obtaining", generate_text(1, 200)), []),
        (
            "Licensed under CC BY-NC 4.0. All rights reserved.",
            ["All-Rights-Reserved", "CC-BY-NC-4.0"],
        ),
        (f"{generate_text(2, 60_000)} all rights reserved", ["All-Rights-Reserved"]),
    ]
    rows = (
        [(doc_id, *case) for doc_id, case in enumerate(cases)]
        + [(None, MIT, ["MIT"])] * 2
        + [(0, "same id", [])]
    )
    licenses_df = scan_licenses(corpus(spark, [row[:2] for row in rows]))
    assert not uses_python_udf(licenses_df)
    assert collect_sorted(licenses_df.select("doc_id", "licenses")) == collect_sorted(
        (doc_id, names) for doc_id, _, names in rows
    )


def test_containment_is_exact_fraction_of_template_shingles(spark):
    words = [f"w{n}" for n in range(41)]
    docs = corpus(spark, [(n, " ".join(words[:n])) for n in (41, 37, 33, 32)])
    containment_df = scan_licenses(docs, {"Made-Up": [" ".join(words)]}).select(
        "doc_id", "matches.containment"
    )
    assert collect_sorted(containment_df) == [
        (32, []),
        (33, [0.8]),
        (37, [0.9]),
        (41, [1.0]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(corpus(spark, [])).collect() == []


@pytest.mark.parametrize("rows_per_band", [1, 2])
def test_lsh_false_negative_probability_is_within_miss_rate(rows_per_band):
    config = LshConfig(rows_per_band=rows_per_band)
    similarity = 2 / 16
    assert (1 - similarity**rows_per_band) ** config.bands_for(2) <= config.miss_rate
