"""Encode and decode Arrow batches with a byte-level BPE vocabulary loaded from a ``tokenizers`` JSON file.

Texts are split at *stable boundaries*: positions where two adjacent bytes guarantee that no token, word, special token
or normalisation crosses the boundary, regardless of context. The resulting segments can be encoded independently,
so each distinct segment is encoded once per batch. The guarantee holds for the normalisers and pre-tokenizers below,
so other tokenizer configurations are rejected.
"""

from __future__ import annotations

import json
import os
import re
import string
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.merges import MergeTable

# Tokenizer pipeline steps, in their serialised form, that never depend on context across a stable boundary.
_LOWERCASE_NORMALISER = {"type": "Lowercase"}
_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    _LOWERCASE_NORMALISER,
)
_WORD_PRETOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_PRETOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_SUPPORTED_PRETOKENIZERS = (
    [_WORD_PRETOKENIZER, {**_BYTE_LEVEL_PRETOKENIZER, "use_regex": False}],
    [{**_BYTE_LEVEL_PRETOKENIZER, "use_regex": True}],
)

# Fast path for most segments: a space followed by Latin-1 letters is a single NFC word under either pre-tokenizer.
_PLAIN_WORD = re.compile(" [A-Za-zÀ-ÖØ-öø-ÿ]+")


class EncodedBatch(NamedTuple):
    """Per-text token ``ids``, byte ``offsets`` of stable boundaries, and the token count before each boundary."""

    ids: pa.ListArray
    offsets: pa.ListArray
    tokens_before: pa.ListArray


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """BPE tokenizer loaded on the driver and serialised with tasks. Truncation and padding settings are ignored."""

    def __init__(self, path: str) -> None:
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        _check_supported(config, path)
        self._normaliser = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._lower_case = _LOWERCASE_NORMALISER in _get_pipeline_steps(
            config["normalizer"]
        )
        self._drops_spaces = _WORD_PRETOKENIZER in _get_pipeline_steps(
            config["pre_tokenizer"]
        )
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_tokens = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._stable = _stable_byte_pairs(special_tokens)

        model = config["model"]
        token_to_id = model["vocab"] | self._special
        suffix = model["end_of_word_suffix"] or ""
        alphabet = _bytes_to_unicode()
        self._byte_of_letter = {ord(char): byte for byte, char in enumerate(alphabet)}
        self._inner_symbol = np.array([token_to_id[char] for char in alphabet])
        self._final_symbol = np.array([token_to_id[char + suffix] for char in alphabet])
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = np.array(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in pairs
            ],
            dtype=np.int64,
        )
        self._merges = MergeTable(merges.reshape(-1, 3), max(token_to_id.values()) + 1)

        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        self._decodes_bytes = config["decoder"] is not None
        self._spellings = pa.array(
            [
                self._spelling(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ]
        )

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode an array of non-null strings or UTF-8 bytes. Invalid byte sequences are replaced with U+FFFD."""
        texts = texts.cast(pa.large_binary())
        text_offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
            : len(texts) + 1
        ]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
            text_offsets[0] : text_offsets[-1]
        ]
        text_offsets = text_offsets - text_offsets[0]
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = self._stable[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )

        dict_array = segments.dictionary_encode()
        segment_tokens = self._encode_pieces(
            dict_array.dictionary.to_numpy(zero_copy_only=False)
        ).take(dict_array.indices)
        tokens_before = segment_tokens.offsets.to_numpy()
        first_segment = np.searchsorted(boundaries, text_offsets)

        def to_relative_offsets(batch_offsets: np.ndarray) -> pa.ListArray:
            base_offsets = np.repeat(
                batch_offsets[first_segment[:-1]], np.diff(first_segment)
            )
            return pa.ListArray.from_arrays(
                first_segment, batch_offsets[:-1] - base_offsets
            )

        ids = pa.ListArray.from_arrays(
            tokens_before[first_segment], segment_tokens.values
        )
        return EncodedBatch(
            ids, to_relative_offsets(boundaries), to_relative_offsets(tokens_before)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode token IDs with the configured decoder, or join the tokens with spaces if there is none."""
        token_bytes = pa.ListArray.from_arrays(
            ids.offsets, self._spellings.take(ids.values)
        )
        if not self._decodes_bytes:
            return pc.binary_join(token_bytes, b" ").cast(pa.string())
        texts = pc.binary_join(token_bytes, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_pieces(self, segments: np.ndarray) -> pa.ListArray:
        words: list[bytes] = []
        special_ids: dict[int, int] = {}
        word_offsets = [0]
        for segment_bytes in segments:
            segment = segment_bytes.decode(errors="replace")
            if _PLAIN_WORD.fullmatch(segment):
                words.append(
                    (segment.lower().encode() if self._lower_case else segment_bytes)[
                        self._drops_spaces :
                    ]
                )
            else:
                for part in self._special_pattern.split(segment):
                    if part in self._special:
                        special_ids[len(words)] = self._special[part]
                        words.append(b"?")
                    else:
                        words.extend(self._words(part))
            word_offsets.append(len(words))

        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word_ends = np.cumsum(lengths) - 1
        symbols = self._inner_symbol[data]
        symbols[word_ends] = self._final_symbol[data[word_ends]]
        symbols[word_ends[list(special_ids)]] = list(special_ids.values())
        tokens, word_indices = self._merges.encode(
            symbols, np.repeat(np.arange(len(words)), lengths)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(word_indices, word_offsets), tokens.astype(np.int32)
        )

    def _words(self, text: str) -> list[bytes]:
        normalised = (
            self._normaliser.normalize_str(text)
            if self._normaliser is not None
            else text
        )
        return [
            self._bytes(word) for word, _ in self._splitter.pre_tokenize_str(normalised)
        ]

    def _bytes(self, chars: str) -> bytes:
        return chars.translate(self._byte_of_letter).encode("latin-1")

    def _spelling(self, token: str) -> bytes:
        return (
            self._bytes(token)
            if self._decodes_bytes and token not in self._special
            else token.encode()
        )


def _get_pipeline_steps(component: dict | None) -> list[dict]:
    if component is None:
        return []
    return component.get("normalizers") or component.get("pretokenizers") or [component]


def _check_supported(config: dict, path: str) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    supported = {
        "model": model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        "normalizer": all(
            step in _NORMALISERS for step in _get_pipeline_steps(config["normalizer"])
        ),
        "pre_tokenizer": _get_pipeline_steps(config["pre_tokenizer"])
        in _SUPPORTED_PRETOKENIZERS,
        "decoder": config["decoder"] is None
        or config["decoder"]["type"] == "ByteLevel",
        "added_tokens": all(
            set(token["content"]) & set(string.punctuation) for token in added_tokens
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ),
    }
    if not all(supported.values()):
        raise ValueError(
            f"{path} has an unsupported {', '.join(component for component, ok in supported.items() if not ok)}"
        )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible in Latin-1, otherwise the next unused code point from U+0100."""
    is_visible = [
        chr(byte).isprintable() and not chr(byte).isspace() for byte in range(256)
    ]
    return [
        chr(byte if is_visible[byte] else 256 + is_visible[:byte].count(False))
        for byte in range(256)
    ]


def _stable_byte_pairs(special_tokens: list[str]) -> np.ndarray:
    """Build a lookup table where ``[a, b]`` is True if byte ``a`` followed by ``b`` is always a stable boundary.

    Both pre-tokenizers end a word where whitespace begins and where punctuation follows an ASCII letter or digit.
    Neither uses lookbehind, and no ASCII character composes with the preceding character under NFC.
    """
    is_stable = np.zeros((256, 256), dtype=bool)
    is_stable[:, list(b" \t\n\r")] = True
    is_stable[
        [
            chr(code_point).encode()[-1]
            for code_point in range(0x3001)
            if chr(code_point).isspace()
        ],
        :,
    ] = False
    is_stable[
        np.ix_(
            list((string.ascii_letters + string.digits).encode()),
            list(string.punctuation.encode()),
        )
    ] = True
    for token_bytes in map(str.encode, special_tokens):
        is_stable[list(token_bytes[:-1]), list(token_bytes[1:])] = False
    return is_stable
