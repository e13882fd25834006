"""Enforce declared schemas on DataFrames and detect schema changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from seatlake.functions.text import quoted


@dataclass(frozen=True)
class SchemaChange:
    """The columns that differ between two schemas. Column order, nullability and comments are ignored."""

    added: tuple[str, ...] = ()
    dropped: tuple[str, ...] = ()
    retyped: tuple[str, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.added or self.dropped or self.retyped)

    def __str__(self) -> str:
        return "; ".join(
            f"{change_type} {', '.join(columns)}"
            for change_type, columns in vars(self).items()
            if columns
        )


class SchemaMismatchError(ValueError):
    """Raised when data does not match its table's declared or stored schema."""

    def __init__(self, table: str, change: SchemaChange):
        super().__init__(f"The columns of {table} have changed: {change}")
        self.change = change


def diff_schemas(old_schema: StructType, new_schema: StructType) -> SchemaChange:
    """Return the columns added, dropped or retyped between `old_schema` and `new_schema`."""
    old_types = {field.name: field.dataType.simpleString() for field in old_schema}
    new_types = {field.name: field.dataType.simpleString() for field in new_schema}
    return SchemaChange(
        added=tuple(name for name in new_types if name not in old_types),
        dropped=tuple(name for name in old_types if name not in new_types),
        retyped=tuple(
            name
            for name in new_types
            if old_types.get(name, new_types[name]) != new_types[name]
        ),
    )


def require_schema(
    actual_schema: StructType, expected_schema: StructType, table: str
) -> None:
    """Raise `SchemaMismatchError` unless the two schemas have the same column names and types."""
    change = diff_schemas(expected_schema, actual_schema)
    if change:
        raise SchemaMismatchError(table, change)


def enforce_schema(df: DataFrame, expected_schema: StructType, table: str) -> DataFrame:
    """Validate column names and types, then apply the column order and metadata of `expected_schema`."""
    require_schema(df.schema, expected_schema, table)
    return df.to(expected_schema)


def sync_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Conform `df` to `target_schema`: add missing columns as null, cast existing ones and drop extra ones."""
    existing_columns = set(df.columns)
    values = [
        col(quoted(name)) if name in existing_columns else lit(None)
        for name in target_schema.names
    ]
    return df.select(
        *[
            value.cast(field.dataType).alias(field.name, metadata=field.metadata)
            for value, field in zip(values, target_schema)
        ]
    )
