"""Merge changes into a stored table by key, rewriting only the affected partitions."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, unix_micros
from pyspark.sql.types import StructType

from seatlake.operators.incremental import upsert
from seatlake.operators.joins import KeyFilter
from seatlake.operators.records import find_duplicate_keys
from seatlake.operators.schema import (
    SchemaChange,
    SchemaMismatchError,
    diff_schemas,
    sync_schema,
)
from seatlake.session import cached
from seatlake.storage.table import (
    CARRIED_OVER_COLUMN,
    CommitMetadata,
    PartitionValues,
    Table,
    TableVersion,
)

log = logging.getLogger(__name__)

FAIL = "fail"
SYNC_ALL_COLUMNS = "sync_all_columns"

# Commit metadata key for a merge's earliest change timestamp, in epoch microseconds (None if there were no changes).
EARLIEST_TIMESTAMP = "earliest_stamp"


class MergeStrategy(Protocol):
    """Apply changes to stored rows and return the result. `changed` is a filter on the changed keys."""

    def __call__(
        self,
        stored_df: DataFrame,
        changes_df: DataFrame,
        keys: Sequence[str],
        *,
        changed: KeyFilter,
    ) -> DataFrame: ...


class DuplicateKeysError(ValueError):
    """The changes contain duplicate keys, so the merge result is ambiguous."""


def _resolve_schema_change(
    table: Table, base: TableVersion, new_schema: StructType, policy: str
) -> SchemaChange:
    """Return the schema diff if `policy` allows it. Sort and watermark columns can never be dropped."""
    if policy not in (FAIL, SYNC_ALL_COLUMNS):
        raise ValueError(f"Unknown schema change policy: {policy!r}")
    schema_change = diff_schemas(base.schema, new_schema)
    if schema_change:
        if policy == FAIL or {base.layout.mark, *base.layout.sort_by} & set(
            schema_change.dropped
        ):
            raise SchemaMismatchError(table.name, schema_change)
        log.warning("%s follows its new definition: %s", table.name, schema_change)
    return schema_change


def _requires_rewrite(table: Table, schema_change: SchemaChange) -> bool:
    """Return whether a schema change requires a full table rewrite.

    Columns missing from existing files read as null, so most changes do not. The exceptions are changing
    a type and re-adding a dropped column, whose old values may still be in the files.
    """
    if schema_change.retyped:
        return True
    added = set(schema_change.added)
    return bool(added) and any(
        added.intersection(version.schema.names) for version in table.history()
    )


def find_affected_partitions(
    table: Table, base: TableVersion, changes_df: DataFrame, changed: KeyFilter
) -> PartitionValues:
    """Return the partitions of the incoming changes and of the existing rows they replace.

    Both are needed because an updated row may move between partitions. Only the key and partition
    columns of the stored table are read, and only within the range of the changed keys.
    """
    replaced_df = changed.matches(table.read(base))
    return base.layout.slices_of(
        changes_df.unionByName(replaced_df, allowMissingColumns=True)
    )


def merge_into(
    table: Table,
    changes_df: DataFrame,
    keys: Sequence[str],
    strategy: MergeStrategy = upsert,
    *,
    on_schema_change: str = FAIL,
    check_keys: bool = True,
    rows_move: bool = True,
    stamp: str | None = None,
    repeated: int = 0,
    notes: CommitMetadata | None = None,
) -> TableVersion:
    """Merge `changes_df` into the table on `keys` using `strategy`, and commit a new version.

    Changes with duplicate keys are rejected; deduplicate them with `records.newest` to keep the latest.
    Two options each save a pass: `check_keys=False`, if `strategy` handles duplicates or keys are known
    to be unique, and `rows_move=False`, if a key always belongs to the same partition.

    The minimum of the changes' timestamp column `stamp` is stored in the commit metadata, so that readers
    can locate these rows. `repeated` is the number of changes that the caller skipped because the table
    already contains them; they are counted as updates.
    """
    base = table.version()
    schema_change = _resolve_schema_change(
        table, base, changes_df.schema, on_schema_change
    )
    target = (
        replace(base, schema=changes_df.schema.toNullable()) if schema_change else base
    )
    notes = {
        **(notes or {}),
        "columns_added": schema_change.added,
        "columns_dropped": schema_change.dropped,
    }

    with cached(changes_df):
        if check_keys and not find_duplicate_keys(changes_df, keys).isEmpty():
            raise DuplicateKeysError(
                f"The changes to {table.name} repeat a value of {', '.join(keys)}"
            )
        changed = KeyFilter.of(changes_df.select(*keys))
        if stamp:
            notes[EARLIEST_TIMESTAMP] = changes_df.agg(
                F.min(coalesce(unix_micros(stamp), lit(0)))
            ).first()[0]
        if base.layout.slice_by is None or _requires_rewrite(table, schema_change):
            partitions = base.slices
        else:
            partitions = (
                find_affected_partitions(table, base, changes_df, changed)
                if rows_move
                else base.layout.slices_of(changes_df)
            )
        stored_df = table.read(base, partitions)
        if schema_change:
            stored_df = sync_schema(stored_df, target.schema)
        old_df = stored_df.withColumn(CARRIED_OVER_COLUMN, lit(True))
        new_df = changes_df.withColumn(CARRIED_OVER_COLUMN, lit(False))
        return table.replace_slices(
            target,
            partitions,
            strategy(old_df, new_df, keys, changed=changed),
            notes,
            repeated=repeated,
        )
