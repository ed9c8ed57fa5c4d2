"""Column expressions for names and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and convert to lowercase."""
    return F.lower(F.trim(text))


def first_name(name: Column | str) -> Column:
    """Extract the text before the first whitespace, or an empty string if the name has leading whitespace."""
    return F.regexp_extract(name, r"^\S*+", 0)


def last_name(name: Column | str) -> Column:
    """Extract the text after the last whitespace, or null if the name contains no whitespace."""
    return F.get(F.regexp_extract_all(name, F.lit(r"\s(\S*+)\z")), 0)


def top_folder(path: Column | str) -> Column:
    """Extract the first path segment, which identifies the store or branch."""
    return F.substring_index(path, "/", 1)


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated in input order, or an empty string if none match."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
