"""Row hashing: SHA-256 for persisted keys, and a shorter fingerprint for comparisons within a job."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from tillhouse.columns import ORIGINAL_KEY, ROW_KEY, quoted, sql_text


def row_key(schema: StructType, columns: Iterable[str]) -> Column:
    """Return a SHA-256 hex digest that uniquely identifies a row's values in ``columns``.

    Each value is hashed with its column name, and both are length-prefixed, so embedded delimiters and nulls
    in different positions cannot cause collisions. Columns are sorted and nulls are skipped, so the key is
    stable when columns are reordered or a new column is null for the row.
    """
    concat_args = ["''"]
    for name in sorted(columns):
        name_sql = sql_text(f"{len(name)}:{name}")
        value_sql = _to_string_sql(schema[name])
        concat_args.append(
            f"concat({name_sql}, octet_length({value_sql}), ':', {value_sql})"
        )
    return F.expr(f"sha2(concat_ws({', '.join(concat_args)}), 256)")


def hash_columns(columns: Iterable[str]) -> Column:
    """Return a 16-byte fingerprint to shuffle in place of wide string columns that are only compared.

    It combines two 64-bit hashes with different seeds: across a trillion distinct rows, the probability of any
    collision is below one in a trillion. Byte 0xFE never occurs in UTF-8, so it serves as the null sentinel.
    Fingerprints depend on column order and are never persisted.
    """
    hash_args = "".join(
        f", coalesce({quoted(name)}, CAST(X'FE' AS STRING))" for name in columns
    )
    return F.expr(f"unhex(hex(xxhash64(1{hash_args})) || hex(xxhash64(2{hash_args})))")


def legacy_row_key(columns: Iterable[str]) -> Column:
    """Return the legacy key: a SHA-256 hex digest of the non-null values joined by ``||`` in the given order.

    Distinct rows can collide, so use it only to match existing keys.
    """
    return F.sha2(F.concat_ws("||", *map(quoted, columns)), 256)


def with_packed_keys(
    df: DataFrame, shuffle_fn: Callable[[DataFrame], DataFrame], *extra_keys: str
) -> DataFrame:
    """Apply ``shuffle_fn`` with 64-digit hex keys packed into 32 bytes, then unpack. Other values remain strings."""
    packed, unpacked = {}, {}
    for name in (ROW_KEY, ORIGINAL_KEY, *extra_keys):
        if (name, "string") in df.dtypes:
            is_digest = F.col(name).rlike(r"^[0-9a-f]{64}\z")
            packed |= {
                name: F.when(~is_digest, F.col(name)),
                f"bytes of {name}": F.when(is_digest, F.unhex(name)),
            }
            unpacked[name] = F.coalesce(F.lower(F.hex(f"bytes of {name}")), name)
    if not packed:
        return shuffle_fn(df)
    return (
        shuffle_fn(df.withColumns(packed))
        .withColumns(unpacked)
        .drop(*(packed.keys() - unpacked.keys()))
    )


def _to_string_sql(field: StructField) -> str:
    """Build SQL to cast a column to string. Timestamps use epoch microseconds so keys are time zone independent."""
    value_sql = quoted(field.name)
    if isinstance(field.dataType, TimestampType):
        value_sql = f"unix_micros({value_sql})"
    return f"CAST({value_sql} AS STRING)"
