"""Reduce shuffle size by temporarily packing many short string columns into one."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from tillhouse.columns import (
    ORIGINAL_KEY,
    ROW_KEY,
    quoted,
    unique_column_name,
    sql_text,
)

_SEPARATOR = sql_text("\x1f")
_NULL_SENTINEL = sql_text("\x1e")


def with_packed_text(
    df: DataFrame,
    shuffle_fn: Callable[[DataFrame], DataFrame],
    exclude: Collection[str] = (),
) -> DataFrame:
    """Apply ``shuffle_fn`` with string columns packed into one, then unpack. Row keys and ``exclude`` are not packed.

    Spark stores an offset, a length and padding for every value, which compress poorly. Rows that contain the
    separator, the null sentinel or invalid UTF-8 cannot be split back reliably, so they are shuffled unpacked.
    """
    excluded_cols = {ROW_KEY, ORIGINAL_KEY, *exclude}
    string_cols = [
        quoted(name)
        for name, dtype in df.dtypes
        if dtype == "string" and name not in excluded_cols
    ]
    if len(string_cols) < 2:
        return shuffle_fn(df)
    all_cols = list(map(quoted, df.columns))
    other_cols = [name for name in all_cols if name not in string_cols]
    raw, delimited, packed, fallback = (
        quoted(unique_column_name(f"{prefix} text", df))
        for prefix in ("bare", "all", "one", "loose")
    )

    cols_sql = ", ".join(string_cols)
    coalesced_sql = ", ".join(
        f"coalesce({name}, {_NULL_SENTINEL})" for name in string_cols
    )
    df = df.selectExpr(
        "*",
        f"concat_ws('', {cols_sql}) AS {raw}",
        f"concat_ws({_SEPARATOR}, {coalesced_sql}) AS {delimited}",
    )
    is_packable = f"is_valid_utf8({delimited}) AND NOT contains({raw}, {_SEPARATOR}) AND NOT contains({raw}, {_NULL_SENTINEL})"
    df = df.selectExpr(*all_cols, f"if({is_packable}, {delimited}, NULL) AS {packed}")
    shuffled_df = shuffle_fn(
        df.selectExpr(
            *other_cols,
            f"if({packed} IS NULL, struct({cols_sql}), NULL) AS {fallback}",
            packed,
        )
    )

    split_df = shuffled_df.selectExpr(
        *other_cols, fallback, f"split({packed}, {_SEPARATOR}) AS {packed}"
    )
    unpack_exprs = {
        name: f"if({packed} IS NULL, {fallback}.{name}, if({packed}[{i}] = {_NULL_SENTINEL}, NULL, {packed}[{i}])) AS {name}"
        for i, name in enumerate(string_cols)
    }
    return split_df.selectExpr(*(unpack_exprs.get(name, name) for name in all_cols))
