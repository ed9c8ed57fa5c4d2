"""Arrow UDFs for word shingling, MinHash signatures and exact Jaccard similarity checks."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

_SHINGLES_PER_BLOCK = 512
_BITS_PER_SHINGLE = 4
_MIN_BITS = 2_048
# The odd 64-bit integer closest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that define when two texts are near-duplicates.

    Attributes:
        words: Number of words per shingle. Words are split on ASCII whitespace, and only A-Z is lowercased. A shorter
            text yields a single shingle, and a text with no words yields none.
        percent: Minimum Jaccard similarity of the two shingle sets, as a percentage.
        coordinates: Signature length (number of permutations), at most 256.
        miss_rate: False negative rate of signature matching for a pair at exactly ``percent``. It is much lower for
            more similar pairs.
    """

    words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if (
            self.words < 1
            or not 0 < self.percent <= 100
            or self.coordinates > 256
            or self.min_collisions < 1
        ):
            raise ValueError(f"No signature can search for {self}")

    @property
    def min_collisions(self) -> int:
        """Match threshold: the most matching coordinates that can be required without exceeding ``miss_rate``."""
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    def allows(self, intersection_size, size, other_size):
        """Return whether the set and intersection sizes meet the Jaccard threshold. Accepts scalars, arrays or columns."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )


def sketch(text: Column, similarity: SimilarityConfig) -> Column:
    """Return a struct with the shingle set's 128-bit ``set_hash``, its ``size`` and its MinHash ``signature``.

    Each signature element encodes a coordinate-value pair: the minimum hash under one permutation, with the
    permutation index in the lowest byte.
    """
    coordinates = np.arange(similarity.coordinates, dtype=np.uint64)
    permutations = np.array(
        [xxhash.xxh3_64_intdigest(bytes([k])) | 1 for k in coordinates], dtype=np.uint64
    )

    @F.arrow_udf("set_hash binary, size long, signature array<long>")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        set_hashes, sizes = [], []
        min_hashes = np.full(
            (len(texts), len(permutations)), np.iinfo(np.uint64).max, dtype=np.uint64
        )
        for row, doc in zip(min_hashes, texts.to_pylist()):
            hashes = _shingle_hashes(doc, similarity.words)
            set_hashes.append(xxhash.xxh3_128_digest(hashes.tobytes()))
            sizes.append(len(hashes))
            for start in range(0, len(hashes), _SHINGLES_PER_BLOCK):
                block = hashes[start : start + _SHINGLES_PER_BLOCK]
                np.minimum(row, (permutations[:, None] * block).min(axis=1), out=row)
        pairs = (min_hashes >> 8 << 8 | coordinates).view(np.int64)
        signatures = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(permutations), pairs.ravel()
        )
        fields = [
            pa.array(set_hashes, pa.binary()),
            pa.array(sizes, pa.int64()),
            signatures,
        ]
        return pa.StructArray.from_arrays(fields, ["set_hash", "size", "signature"])

    return sketch_udf(text)


def probes(signature: Column, text: Column, similarity: SimilarityConfig) -> Column:
    """Return a struct of compact set summaries used to filter candidate pairs within posting lists.

    ``digest`` holds one byte of each coordinate's value, so comparing two digests never undercounts collisions.
    ``parity`` is a bitmap sized at a few bits per shingle, where each shingle flips one bit. The Hamming distance
    between two bitmaps is a lower bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo,
    "Bitmap filter", 2017).
    """

    @F.arrow_udf("digest binary, parity binary")
    def probes_udf(signatures: pa.Array, texts: pa.Array) -> pa.Array:
        digests = (
            (signatures.flatten().to_numpy() >> 16)
            .astype(np.uint8)
            .reshape(-1, similarity.coordinates)
        )
        parities = []
        for doc in texts.to_pylist():
            hashes = _shingle_hashes(doc, similarity.words)
            n_bits = max(_MIN_BITS, 1 << (_BITS_PER_SHINGLE * len(hashes)).bit_length())
            parities.append(
                np.packbits(
                    np.bincount((hashes % n_bits).astype(np.int64), minlength=n_bits)
                    % 2
                ).tobytes()
            )
        fields = [
            pa.array(map(np.ndarray.tobytes, digests), pa.binary()),
            pa.array(parities, pa.binary()),
        ]
        return pa.StructArray.from_arrays(fields, ["digest", "parity"])

    return probes_udf(signature, text)


def shingle_hashes(text: Column, similarity: SimilarityConfig) -> Column:
    @F.arrow_udf("array<long>")
    def shingle_hashes_udf(texts: pa.Array) -> pa.Array:
        hash_sets = [
            _shingle_hashes(doc, similarity.words).view(np.int64)
            for doc in texts.to_pylist()
        ]
        return pa.array(hash_sets, pa.list_(pa.int64()))

    return shingle_hashes_udf(text)


def are_near_duplicates(
    text: Column, other_text: Column, similarity: SimilarityConfig
) -> Column:
    """Return whether two texts meet the Jaccard threshold, computed exactly on their full, unhashed shingle sets."""

    def extract_shingles(doc: bytes) -> set[tuple[bytes, ...]]:
        words = doc.lower().split()
        return set(
            zip(*(words[start:] for start in range(min(similarity.words, len(words)))))
        )

    @F.arrow_udf("boolean")
    def near_duplicates_udf(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        pairs = zip(
            map(extract_shingles, texts.to_pylist()),
            map(extract_shingles, other_texts.to_pylist()),
        )
        return pa.array(
            [similarity.allows(len(a & b), len(a), len(b)) for a, b in pairs],
            pa.bool_(),
        )

    return near_duplicates_udf(text, other_text)


def _shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Return sorted, distinct shingle hashes. ``lower`` and ``split`` on bytes are ASCII-only, as word splitting requires."""
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    if not words:
        return word_hashes
    span = min(shingle_size, len(words))
    shingles = np.zeros(len(words) - span + 1, dtype=np.uint64)
    for start in range(span):
        shingles = (
            shingles + word_hashes[start : start + len(shingles)]
        ) * _HASH_MULTIPLIER
        shingles ^= shingles >> 32
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]
