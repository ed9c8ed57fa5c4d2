"""A Bloom filter stored as a distributed table, so it scales with the data and need not fit on one machine.

Each value sets a few bits in a single 64-bit word (Putze, Sanders and Singler, "Cache-, hash- and
space-efficient Bloom filters", 2007). Building the filter is a ``bit_or`` aggregation; probing it is an
equi-join on the word index.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.increment import MAX_BROADCAST_KEYS
from tillhouse.operators.skew import salted_join
from tillhouse.storage.scratch import Materializer, materialize
from tillhouse.storage.table import Table

# A word and its index take 16 bytes: 3.2 bytes per value, for a false positive rate of about 1%.
_VALUES_PER_WORD = 5
_BITS_PER_VALUE = 5
# Above this fraction of set bits, the false positive rate would exceed 1.5%.
_MAX_FILL_RATIO = 0.37
# Empty words are not stored, and this minimum keeps the false positive rate near zero for small key sets.
_MIN_FILTER_WORDS = 100_000


@dataclass(frozen=True)
class BloomTable:
    """A Bloom filter of ``word_count`` words. ``words`` has one row (``word_no``, ``bits``) per non-empty word."""

    words: DataFrame
    word_count: int

    @classmethod
    def of(cls, df: DataFrame, value_hash: Column) -> BloomTable:
        """Build a filter from the 64-bit ``value_hash`` of ``df``, sized by the approximate distinct count."""
        hashes = df.select(value_hash.alias("value_hash"))
        word_count = (
            hashes.agg(F.approx_count_distinct("value_hash")).first()[0]
            // _VALUES_PER_WORD
            + 1
        )
        words = hashes.groupBy(_word_index(word_count)).agg(
            F.bit_or(_bit_mask()).alias("bits")
        )
        return cls(words, word_count)

    @classmethod
    def stored(
        cls, filter_table: Table, source: Table, value_hash: Column
    ) -> BloomTable:
        """Update the filter in ``filter_table`` with the rows added to ``source`` since the last call, and return it.

        The filter is fully rebuilt only when it is saturated. Each rebuild requires the number of values to grow by
        a sixth, so the amortized cost is proportional to the data added.
        """
        processed_version = filter_table.manifest().source_version
        source_manifest = source.manifest()
        if processed_version >= source_manifest.data_version:
            return cls._read(filter_table)
        if processed_version:
            existing = cls._read(filter_table)
            new_hashes = source.read_since(processed_version).select(
                value_hash.alias("value_hash")
            )
            masks = existing.words.union(
                new_hashes.select(_word_index(existing.word_count), _bit_mask())
            )
            updated = cls(
                masks.groupBy("word_no").agg(F.bit_or("bits").alias("bits")),
                existing.word_count,
            )
        if not processed_version or updated._fill() > _MAX_FILL_RATIO:
            updated = cls.of(source.read(), value_hash)
        words = updated.words.withColumn(
            "word_count", F.lit(updated.word_count).cast("long")
        )
        filter_table.replace(words, source_manifest.batch_no, source_manifest.version)
        return cls._read(filter_table)

    @classmethod
    def _read(cls, filter_table: Table) -> BloomTable:
        first_row = filter_table.read().first()
        return cls(
            filter_table.read().drop("word_count"),
            first_row.word_count if first_row else 1,
        )

    def _fill(self) -> float:
        return self.words.agg(F.zeroifnull(F.sum(F.bit_count("bits")))).first()[0] / (
            64 * self.word_count
        )

    def probe(self, df: DataFrame, value_hash: Column, output_column: str) -> DataFrame:
        """Add ``output_column``: true for every value in the filter, and false for nearly all others."""
        hashed = df.withColumn("value_hash", value_hash).withColumn(
            "word_no", _word_index(self.word_count)
        )
        might_contain = F.col("bits").bitwiseAND(_bit_mask()).eqNullSafe(_bit_mask())
        return hashed.join(self.words, "word_no", "left").select(
            *df.columns, might_contain.alias(output_column)
        )


@dataclass(frozen=True)
class BroadcastKeyFilter:
    """A Bloom filter broadcast to every executor to prefilter join input without a shuffle.

    It has at most :data:`MAX_BROADCAST_KEYS` words. Above roughly ten keys per word the false positive rate
    climbs, which costs time but never changes the result of the exact match downstream.
    """

    words: DataFrame
    word_count: int

    @classmethod
    def of(
        cls, df: DataFrame, key_hash: Column, row_count: int | None = None
    ) -> BroadcastKeyFilter:
        """Build a filter from the 64-bit ``key_hash`` of ``df``. It is lazy, so every use rescans ``df``."""
        row_count = df.count() if row_count is None else row_count
        word_count = min(
            MAX_BROADCAST_KEYS, max(_MIN_FILTER_WORDS, row_count // _VALUES_PER_WORD)
        )
        words = (
            df.select(key_hash.alias("value_hash"))
            .groupBy(_word_index(word_count))
            .agg(F.bit_or(_bit_mask()))
        )
        return cls(words.toDF("screen word", "screen bits"), word_count)

    @classmethod
    def of_contested(
        cls,
        incoming: DataFrame,
        existing: DataFrame | None,
        key_hash: Column,
        materializer: Materializer,
    ) -> BroadcastKeyFilter:
        """Build a filter of incoming keys that are duplicated or already in ``existing``. Only hashes are shuffled."""
        hashes = incoming.select(key_hash.alias("key_hash"))
        if existing is not None:
            hashes = hashes.union(
                cls.of(incoming, key_hash).split(existing, key_hash)[0].select(key_hash)
            )
        return cls.of(
            materializer(hashes.groupBy("key_hash").count().filter("count > 1")),
            F.col("key_hash"),
        )

    def split(self, df: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        word_no = _word_index(self.word_count, "screen hash")
        mask = _bit_mask("screen hash")
        hashed = df.withColumn("screen hash", key_hash)
        probed = hashed.join(
            F.broadcast(self.words), word_no == F.col("screen word"), "left"
        )
        might_contain = F.col("screen bits").bitwiseAND(mask).eqNullSafe(mask)
        temp_columns = ["screen hash", *self.words.columns]
        return probed.filter(might_contain).drop(*temp_columns), probed.filter(
            ~might_contain
        ).drop(*temp_columns)


def split_by_keys(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_row_count: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible key matches in ``lookup`` and definite non-matches; see :class:`BroadcastKeyFilter`."""
    return BroadcastKeyFilter.of(lookup, F.xxhash64(*keys), lookup_row_count).split(
        df, F.xxhash64(*keys)
    )


def filter_by_keys(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``lookup``. Intended for keys with many rows each, such as files.

    The distinct keys are looked up first, and Bloom filters are built for the matched and unmatched keys.
    Only rows that pass both filters are ambiguous, and only those are shuffled for an exact semi-join.
    """
    lookup_keys = lookup.select(*keys).distinct().withColumn("is listed", F.lit(True))
    key_counts = materialize(
        df.groupBy(*keys).count().join(lookup_keys, list(keys), "left")
    )
    matched_keys = key_counts.filter(F.isnotnull("is listed"))
    unmatched_keys = key_counts.filter(F.isnull("is listed"))
    ambiguous, confirmed = split_by_keys(
        split_by_keys(df, matched_keys, keys)[0], unmatched_keys, keys
    )
    return confirmed.unionByName(
        salted_join(
            ambiguous,
            matched_keys.select(*keys),
            keys,
            "left_semi",
            key_rows=key_counts,
        )
    )


def _word_index(word_count: int, hash_column: str = "value_hash") -> Column:
    return F.pmod(F.xxhash64(hash_column), F.lit(word_count)).alias("word_no")


def _bit_mask(hash_column: str = "value_hash") -> Column:
    """Build a value's bit mask. Each 6-bit slice of its hash selects one of the word's 64 bits."""
    bits = (
        F.expr(f"shiftleft(1L, int(shiftright(`{hash_column}`, {6 * n}) & 63))")
        for n in range(_BITS_PER_VALUE)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
