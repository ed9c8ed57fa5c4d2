"""Parse RFC 4180 CSV text into arrays of records and fields.

Spark's CSV reader applies one header to every file in a scan. These expressions parse headers per file, so
files with different schemas can be read in a single scan. All regex quantifiers are possessive, so matching
takes linear time and does not grow the stack, regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+"'
# Match unquoted text, quoted fields (which may contain line breaks) or unmatched quotes, up to the end of the line.
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\r\n]){_QUOTED}(?![^,\r\n])|")++'
_FIELD_AFTER_COMMA = rf",({_QUOTED}(?![^,])|[^,]*+)"
_BYTE_ORDER_MARK = "\ufeff"


def records(content: Column | str) -> Column:
    """Split file content into records, header first, dropping the byte-order mark, line endings and empty lines."""
    return F.regexp_extract_all(
        F.ltrim(content, F.lit(_BYTE_ORDER_MARK)), F.lit(_RECORD), 0
    )


def header_fields(content: Column | str) -> Column:
    """Return the fields of a file's first record, or null if the file is empty."""
    header = F.regexp_extract(F.ltrim(content, F.lit(_BYTE_ORDER_MARK)), _RECORD, 0)
    # Bind the header to a lambda variable so it is extracted once, no matter how often it is referenced.
    return F.transform(
        F.array(header), lambda record: F.when(record != "", fields(record))
    )[0]


def fields(record: Column) -> Column:
    """Split a record into unquoted fields. Records without quotes use a much cheaper split on commas."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA)
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def column_name(header_field: Column) -> Column:
    """Normalise a header field to a column name: lowercase, with spaces and hyphens replaced by underscores."""
    return F.translate(F.lower(header_field), " -", "__")


def column_names(header: Column) -> Column:
    """Normalise an array of header fields to column names."""
    return F.transform(header, column_name)


def names_collide(names: Column | str) -> Column:
    """Check for duplicate column names. The result is false for a file without a header."""
    return F.coalesce(
        F.array_size(F.array_distinct(names)) < F.array_size(names), F.lit(False)
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)
