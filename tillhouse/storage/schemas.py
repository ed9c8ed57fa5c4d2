"""Schema evolution rules and drift detection for table writes."""

from __future__ import annotations

from pyspark.sql.types import StructField, StructType

# Maps each narrow type to the type it can be widened to without loss.
SAFE_WIDENINGS = {"integer": "long", "float": "double"}


class SchemaConflict(ValueError):
    """Raised when an incoming column's type is incompatible with the stored type."""


def merge_schemas(registered: StructType, incoming: StructType) -> StructType:
    """Return a schema that reads both stored and incoming rows. New columns are appended; missing ones are retained."""
    column_types = {field.name: field.dataType for field in registered}
    for field in incoming:
        old = column_types.setdefault(field.name, field.dataType)
        new = field.dataType
        if SAFE_WIDENINGS.get(old.typeName()) == new.typeName():
            column_types[field.name] = new
        elif (
            old.simpleString() != new.simpleString()
            and SAFE_WIDENINGS.get(new.typeName()) != old.typeName()
        ):
            raise SchemaConflict(
                f"Column {field.name!r} is stored as {old.simpleString()} but came as {new.simpleString()}"
            )
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def drifted_columns(old_schema: StructType, new_schema: StructType) -> list[str]:
    """Return the columns that were added or changed type. Dropped or reordered columns do not count as drift."""
    old_fields = {(field.name, field.dataType.simpleString()) for field in old_schema}
    return [
        field.name
        for field in new_schema
        if (field.name, field.dataType.simpleString()) not in old_fields
    ]
