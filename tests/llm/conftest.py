"""Shared tokenizer fixtures."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from tillhouse.llm.vocabulary import Vocabulary, get_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the tokenizer files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(
    request: pytest.FixtureRequest, tokenizer_dir: str
) -> tuple[Vocabulary, Tokenizer]:
    """Load the same file as a ``Vocabulary`` and as a reference ``Tokenizer`` from the tokenizers library."""
    path = get_tokenizer_path(request.param, tokenizer_dir)
    return Vocabulary(path), Tokenizer.from_file(path)
