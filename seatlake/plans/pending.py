"""Change detection for incremental runs: separate pending rows from rows that are already merged.

A lookback window overlaps the previous run, often covering everything that run merged. Merging such
a row again is a no-op if its inputs have not changed.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from itertools import islice, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from seatlake.functions.times import as_utc
from seatlake.models.definitions import Model, Models
from seatlake.operators.compare import find_differing_keys
from seatlake.operators.id_sets import IdSet
from seatlake.operators.incremental import TimeBounds
from seatlake.storage.merge import EARLIEST_TIMESTAMP
from seatlake.storage.table import Table, TableVersion
from seatlake.storage.warehouse import Warehouse

WATERMARK_COLUMN = "updated_at"


def build_coverage_metadata(
    upstream_versions: Mapping[str, TableVersion],
    bounds: TimeBounds = TimeBounds(datetime.min),
) -> dict[str, object]:
    """Build commit metadata recording the upstream versions and time range (unbounded by default) a run covers."""
    return {
        "parent_versions": {
            name: version.number for name, version in upstream_versions.items()
        },
        "complete_from": as_utc(bounds.start) if bounds.end is None else None,
    }


def _get_last_processed_versions(
    table: Table, model: Model, bounds: TimeBounds
) -> Mapping[str, int] | None:
    """Return the upstream versions that the table has fully processed within `bounds`, or None if uncertain."""
    latest, *previous_versions = islice(
        (version for version in table.history() if version.operation != "compact"), 2
    )
    metadata = latest.notes
    # A repair inherits the previous version's metadata; a rollback or release inherits another version's.
    is_inherited = any(
        version.notes.get("build") == metadata.get("build")
        for version in previous_versions
    )
    if (
        is_inherited
        or latest.operation not in ("overwrite", "merge")
        or metadata.get("fingerprint") != model.fingerprint
    ):
        return None
    if not metadata.get("complete_from") or as_utc(
        bounds.start
    ) < datetime.fromisoformat(metadata["complete_from"]):
        return None
    return metadata["parent_versions"]


def _merged_since_predicate(
    table: Table, last_processed: TableVersion, current: TableVersion
) -> Column | None:
    """Return a predicate matching all rows written since `last_processed`.

    Returns None unless every write since then was an incremental run's merge and the schema is unchanged.
    """
    newer_versions = takewhile(
        lambda version: version.number > last_processed.number, table.history()
    )
    writes = [
        version
        for version in newer_versions
        if version.number <= current.number and version.operation != "compact"
    ]
    build_ids = {version.notes.get("build") for version in (last_processed, *writes)}
    has_only_merges = all(
        version.operation == "merge" and EARLIEST_TIMESTAMP in version.notes
        for version in writes
    )
    if (
        current.number < last_processed.number
        or len(build_ids) <= len(writes)
        or not has_only_merges
        or current.schema != last_processed.schema
    ):
        return None
    timestamps = {version.notes[EARLIEST_TIMESTAMP] for version in writes} - {None}
    return expr(
        f"{WATERMARK_COLUMN} IS NULL OR {WATERMARK_COLUMN} >= timestamp_micros({min(timestamps)})"
        if timestamps
        else "false"
    )


def _find_changed_keys(
    table: Table, last_processed: TableVersion, current: TableVersion, key: str
) -> DataFrame | None:
    """Return a superset of the keys changed between two versions, or None if the versions cannot be compared."""
    predicate = _merged_since_predicate(table, last_processed, current)
    if predicate is not None:
        return table.read(current).filter(predicate).select(key)
    is_expired = any(
        len(table.folder.names(f"{part.folder}/*.parquet")) != part.files
        for part in last_processed.parts
    )
    if is_expired or current.schema != last_processed.schema:
        return None
    return find_differing_keys(table.read(current), table.read(last_processed), key)


def split_pending_rows(
    warehouse: Warehouse,
    models: Models,
    model: Model,
    upstream_versions: Mapping[str, TableVersion],
    bounds: TimeBounds,
) -> tuple[DataFrame, DataFrame] | None:
    """Split a model's first input into rows that may change the target table and rows that cannot.

    The model must join every other input on that input's key. Returns None for a backfill or when table
    history cannot establish what was already merged, in which case the whole window is merged.
    """
    processed_versions = (
        _get_last_processed_versions(warehouse.table(model.table), model, bounds)
        if bounds.end is None
        else None
    )
    if processed_versions is None or set(processed_versions) != set(model.inputs):
        return None
    primary_input, *lookup_inputs = model.inputs
    tables = {name: warehouse.table(models[name].table) for name in model.inputs}
    version_ranges = {
        name: (table, table.version(processed_versions[name]), upstream_versions[name])
        for name, table in tables.items()
    }
    is_pending = _merged_since_predicate(*version_ranges[primary_input])
    if is_pending is None:
        return None
    source_df = flagged_df = tables[primary_input].read(
        upstream_versions[primary_input]
    )
    for name in lookup_inputs:
        changed_keys = _find_changed_keys(*version_ranges[name], models[name].key)
        if changed_keys is None:
            return None
        flagged_df = IdSet.of(changed_keys).flag(
            flagged_df, models[name].key, f"_{name}_changed"
        )
        is_pending |= col(f"_{name}_changed")
    return flagged_df.filter(is_pending).select(*source_df.columns), flagged_df.filter(
        ~is_pending
    ).select(*source_df.columns)
