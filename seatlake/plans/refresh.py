"""Refresh the warehouse: rebuild non-incremental models and merge into incremental ones."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta

from seatlake.concurrency import run_in_dependency_order
from seatlake.functions.times import as_utc
from seatlake.models.definitions import MODELS, Model, Models
from seatlake.models.full_refresh import DEFAULT_RUN_TIME, replace_model
from seatlake.operators.incremental import LoadWindow, within
from seatlake.plans.pending import (
    WATERMARK_COLUMN,
    build_coverage_metadata,
    split_pending_rows,
)
from seatlake.sources.raw import RawTables
from seatlake.storage.catalog import ensure_registered
from seatlake.storage.merge import merge_into
from seatlake.storage.table import TableNotFoundError, Table, TableVersion
from seatlake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

OPERATIONS_LOOKBACK_DAYS = 3
FACT_LOOKBACK_HOURS = 24
MART_LOOKBACK_HOURS = 24


@dataclass(frozen=True)
class RunConfig:
    """Configuration for a single run.

    `run_ts` is the timestamp written to staged rows. `loaded_before` limits the input to records loaded
    before that cutoff, so a delayed run or rerun produces the same result as an on-time run.
    `operations` is the window on trip start for trips and orders; `fact` and `mart` are windows
    on `updated_at`. Windows are ignored in a full refresh or when the table does not exist.
    `select` lists which of `models` to build (all by default); the rest are read from their stored tables.
    """

    run_ts: datetime = DEFAULT_RUN_TIME
    loaded_before: datetime | None = None
    operations: LoadWindow = LoadWindow(timedelta(days=OPERATIONS_LOOKBACK_DAYS))
    fact: LoadWindow = LoadWindow(timedelta(hours=FACT_LOOKBACK_HOURS))
    mart: LoadWindow = LoadWindow(timedelta(hours=MART_LOOKBACK_HOURS))
    full_refresh: bool = False
    select: frozenset[str] | None = None
    models: Models = field(default_factory=lambda: MODELS)

    def only(self, names: Iterable[str]) -> RunConfig:
        """Return a copy of this config that selects only the given models."""
        names = frozenset(names)
        if unknown := names - set(self.models):
            raise ValueError(f"Unknown models: {', '.join(sorted(unknown))}")
        return replace(self, select=names)

    def chosen(self) -> list[Model]:
        """Return the selected models in dependency order."""
        return [
            model
            for name, model in self.models.items()
            if self.select is None or name in self.select
        ]

    def window(self, model: Model) -> LoadWindow | None:
        """Return the model's load window, or None if the model is not incremental."""
        return getattr(self, model.increment.window) if model.increment else None

    def parameters(self, model: Model) -> str:
        """Serialize the model fingerprint and the settings, other than the run time, that affect its build."""
        window = self.window(model)
        values = [
            self.loaded_before,
            self.full_refresh,
            *(vars(window).values() if window else ()),
        ]
        return " | ".join(map(str, [model.fingerprint, *values]))


class OutdatedBackfillError(ValueError):
    """Raised when a backfill's run time precedes the latest run, so downstream layers would miss its rows."""


def get_run_time(version: TableVersion) -> datetime:
    """Return the timestamp of the run that created a version, or `datetime.min` if no run created it."""
    return (
        datetime.fromisoformat(version.notes["run_ts"])
        if "run_ts" in version.notes
        else datetime.min
    )


def get_version_as_of(table: Table, run_ts: datetime) -> TableVersion:
    """Return the latest table version with a run time at or before `run_ts`."""
    for version in table.history():
        if get_run_time(version) <= as_utc(run_ts):
            return version
    raise TableNotFoundError(f"{table.name} had not been built by {run_ts}")


def _get_upstream_versions(
    warehouse: Warehouse, model: Model, run: RunConfig
) -> dict[str, TableVersion]:
    """Return the version of each direct upstream model as of the run time."""
    tables = {
        name: warehouse.table(run.models[name].table)
        for name in model.inputs
        if name in run.models
    }
    return {
        name: get_version_as_of(table, run.run_ts) for name, table in tables.items()
    }


def _build_lineage_metadata(
    model: Model, run: RunConfig, upstream_versions: Mapping[str, TableVersion]
) -> dict[str, object]:
    """Return the metadata that determines a build. Maintenance such as compaction preserves upstream build IDs."""
    build_ids = {
        name: version.notes.get("build") for name, version in upstream_versions.items()
    }
    return {
        "run_ts": as_utc(run.run_ts).isoformat(),
        "parameters": run.parameters(model),
        "parents": build_ids,
    }


def get_committed_version(
    warehouse: Warehouse, model: Model, run: RunConfig
) -> TableVersion | None:
    """Return the version to reuse if this run or a later one is committed, or None if the model needs building."""
    table = warehouse.table(model.table)
    run_ts = as_utc(run.run_ts)
    current = table.current()
    if current is None or get_run_time(current) < run_ts:
        return None
    if get_run_time(current) == run_ts:
        lineage = _build_lineage_metadata(
            model, run, _get_upstream_versions(warehouse, model, run)
        )
        return (
            current
            if all(current.notes.get(name) == value for name, value in lineage.items())
            else None
        )
    versions_as_of_run = [
        version for version in table.history() if get_run_time(version) <= run_ts
    ]
    committed_parameters = [
        version.notes["parameters"]
        for version in versions_as_of_run
        if get_run_time(version) == run_ts
    ]
    if (
        model.increment
        and run.window(model).is_backfill
        and run.parameters(model) not in committed_parameters
    ):
        raise OutdatedBackfillError(
            f"{table.name} has had a run at {get_run_time(current)}; a backfill needs a later run time"
        )
    return versions_as_of_run[0] if versions_as_of_run else current


def refresh_model(
    warehouse: Warehouse, raw: RawTables, model: Model, run: RunConfig
) -> TableVersion:
    """Refresh a model's table from its inputs and commit the result atomically."""
    table = warehouse.table(model.table)
    incremental_config = model.increment
    upstream_versions = _get_upstream_versions(warehouse, model, run)
    raw_snapshot = raw.loaded_before(run.loaded_before)
    inputs = [
        (
            warehouse.table(run.models[name].table).read(upstream_versions[name])
            if name in upstream_versions
            else raw_snapshot[name]
        )
        for name in model.inputs
    ]
    current = table.current() if incremental_config and not run.full_refresh else None
    metadata = {
        **model.notes,
        **_build_lineage_metadata(model, run, upstream_versions),
        "build": uuid.uuid4().hex,
    }
    if current is None:
        metadata |= {**build_coverage_metadata(upstream_versions), "run_mode": "full"}
        return replace_model(warehouse, model, model.rows(inputs, run.run_ts), metadata)

    bounds = run.window(model).bounds(current.mark)
    unchanged_count = 0
    if incremental_config.taken and (
        split := split_pending_rows(
            warehouse, run.models, model, upstream_versions, bounds
        )
    ):
        inputs[0], unchanged_df = split
        unchanged_count = incremental_config.taken(
            bounds, unchanged_df, *inputs[1:]
        ).count()
    if incremental_config.narrow:
        inputs = incremental_config.narrow(bounds, *inputs)
    version = merge_into(
        table,
        within(
            model.rows(inputs, run.run_ts),
            incremental_config.column,
            bounds,
            incremental_config.keep_nulls,
        ),
        [model.key],
        incremental_config.combine,
        on_schema_change=incremental_config.on_schema_change,
        check_keys=not incremental_config.one_row_per_key,
        stamp=WATERMARK_COLUMN if WATERMARK_COLUMN in model.schema.names else None,
        repeated=unchanged_count,
        notes={
            **metadata,
            **build_coverage_metadata(upstream_versions, bounds),
            "run_mode": "incremental",
            "lower_bound": as_utc(bounds.start),
        },
    )
    return table.compact() if model.compacted else version


def refresh(
    warehouse: Warehouse, raw: RawTables, runs: Sequence[RunConfig], resume: bool = True
) -> list[dict[str, TableVersion]]:
    """Execute `runs` in order and return the resulting table versions for each run.

    Each version records its run and upstream builds, so with `resume`, a restarted run skips committed
    models and a completed run is a no-op. Models read upstream tables as of their own run time,
    so staging can start the next run while the mart is still processing the current one.
    """
    dependencies, latest_step = {}, {}
    for index, run in enumerate(runs):
        for model in run.chosen():
            dependencies[index, model.name] = [
                latest_step[name]
                for name in (*model.inputs, model.name)
                if name in latest_step
            ]
            latest_step[model.name] = (index, model.name)

    def run_step(step: tuple[int, str], _: object) -> TableVersion:
        run = runs[step[0]]
        model = run.models[step[1]]
        if resume and (committed := get_committed_version(warehouse, model, run)):
            log.info("%s already holds the run of %s", model.table, run.run_ts)
            return committed
        version = refresh_model(warehouse, raw, model, run)
        log.info(
            "%s has %d rows after the run of %s",
            model.table,
            version.row_count,
            run.run_ts,
        )
        return version

    versions = run_in_dependency_order(warehouse.spark, dependencies, run_step)
    ensure_registered(
        warehouse,
        {model.table for run in runs for model in run.chosen() if model.compacted},
    )
    return [
        {model.name: versions[index, model.name] for model in run.chosen()}
        for index, run in enumerate(runs)
    ]
