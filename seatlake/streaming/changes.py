"""Merge-on-read tables that append each micro-batch's changes.

A batch's keys are spread across all partitions, so rewriting the affected ones would rewrite the whole
table. Instead, a batch writes only its own rows, and a partition is compacted at `FOLD_AFTER` writes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from seatlake.operators.joins import with_keys_in
from seatlake.storage.layout import Layout, PartitionScheme
from seatlake.storage.table import CommitMetadata, TableVersion
from seatlake.storage.warehouse import Warehouse

FOLD_AFTER = 32

# Every batch rereads these tables, so they use Spark's default codec, which favours speed over size.
COMPRESSION_CODEC = "snappy"


def without_repeats(rows: DataFrame) -> DataFrame:
    """Drop exact duplicates. Used as the merge function for append-only tables."""
    return rows.distinct()


def _get_partitions_with_min_writes(
    version: TableVersion, min_writes: int
) -> set[str | None]:
    """Return the partitions that contain files from at least `min_writes` writes."""
    return {
        partition
        for partition, count in Counter(group.slice for group in version.parts).items()
        if count >= min_writes
    }


@dataclass(frozen=True)
class ChangeTable:
    """A merge-on-read table whose rows never move between partitions. Always read it through this class.

    `merge` reduces any subset of its rows to their current state. Each set of changes must be pre-merged.
    """

    name: str
    layout: Callable[[PartitionScheme], Layout]
    merge: Callable[[DataFrame], DataFrame]

    def add(
        self,
        warehouse: Warehouse,
        changes_df: DataFrame,
        notes: CommitMetadata | None = None,
    ) -> TableVersion:
        """Append changes atomically, then compact partitions that have reached `FOLD_AFTER` writes."""
        table = warehouse.table(self.name)
        version = table.append(
            changes_df,
            replace(self.layout(warehouse.slicing), codec=COMPRESSION_CODEC),
            notes,
        )
        if partitions_to_compact := _get_partitions_with_min_writes(
            version, FOLD_AFTER
        ):
            return table.replace_slices(
                version,
                partitions_to_compact,
                self.merge(table.read(version, partitions_to_compact)),
                operation="fold",
            )
        return version

    def add_batch(
        self, warehouse: Warehouse, changes_df: DataFrame, number: int
    ) -> TableVersion:
        """Like `add`, but idempotent: skip the write if `number` is the last committed batch ID."""
        current_version = warehouse.table(self.name).current()
        if current_version and current_version.notes.get("batch") == number:
            return current_version
        return self.add(warehouse, changes_df, {"batch": number})

    def read(
        self, warehouse: Warehouse, version: TableVersion | None = None
    ) -> DataFrame:
        """Read all current rows. Only partitions with uncompacted changes are shuffled."""
        table = warehouse.table(self.name)
        version = version or table.version()
        uncompacted = _get_partitions_with_min_writes(version, 2)
        compacted_df = table.read(version, version.slices - uncompacted)
        return (
            compacted_df.unionByName(self.merge(table.read(version, uncompacted)))
            if uncompacted
            else compacted_df
        )

    def rows_of(
        self, warehouse: Warehouse, ids: DataFrame, version: TableVersion | None = None
    ) -> DataFrame:
        """Read the current rows for the given partitioning key values, scanning only their partitions."""
        table = warehouse.table(self.name)
        version = version or table.version()
        return self.merge(
            with_keys_in(table.read(version, version.layout.slices_of(ids)), ids)
        )
