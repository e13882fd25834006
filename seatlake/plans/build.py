"""Build the whole warehouse from all raw records and run its data quality checks."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from seatlake.concurrency import run_in_dependency_order
from seatlake.models.definitions import MODELS
from seatlake.models.dictionary import describe_columns
from seatlake.models.full_refresh import DEFAULT_RUN_TIME
from seatlake.models.snapshots import SNAPSHOTS, take_snapshot
from seatlake.plans.refresh import RunConfig, refresh_model
from seatlake.quality.checks import CheckReport, run_checks
from seatlake.quality.declared import (
    STATUS_VOCABULARY,
    get_checks_for_tables,
    get_referenced_tables,
)
from seatlake.quality.suites import stored_tables
from seatlake.sources.raw import RawTables, read_raw
from seatlake.sources.seeds import ORDER_STATUS_TABLE, order_status_seed
from seatlake.storage.catalog import register_tables
from seatlake.storage.table import TableVersion
from seatlake.storage.warehouse import Warehouse, open_warehouse

# Maps every model, snapshot and seed that a build can write to its target table.
TABLES = {
    **{name: definition.table for name, definition in {**MODELS, **SNAPSHOTS}.items()},
    STATUS_VOCABULARY: ORDER_STATUS_TABLE,
}


def _get_upstream_models(name: str) -> tuple[str, ...]:
    if name in SNAPSHOTS:
        return (SNAPSHOTS[name].model.name,)
    return MODELS[name].inputs if name in MODELS else ()


def _write(
    warehouse: Warehouse, raw: RawTables, name: str, run_ts: datetime
) -> TableVersion:
    if name in MODELS:
        return refresh_model(
            warehouse, raw, MODELS[name], RunConfig(run_ts, full_refresh=True)
        )
    if name in SNAPSHOTS:
        snapshot = SNAPSHOTS[name]
        return take_snapshot(
            warehouse, snapshot, warehouse.table(snapshot.model.table).read(), run_ts
        )
    return warehouse.table(ORDER_STATUS_TABLE).overwrite(
        order_status_seed(warehouse.spark)
    )


def build(
    warehouse: Warehouse,
    raw: RawTables,
    names: Iterable[str] = TABLES,
    run_ts: datetime = DEFAULT_RUN_TIME,
) -> CheckReport:
    """Write the named models, snapshots and seeds, run the models' checks, and register the tables for SQL.

    Tables not in `names` are read from storage as they are. Failed checks are reported but do not stop the build.
    """
    names, tables = list(names), stored_tables(warehouse, raw)
    models = [name for name in names if name in MODELS]
    missing_models = [
        name
        for name in MODELS
        if name not in names and warehouse.table(TABLES[name]).current() is None
    ]
    dependencies = {
        ("write", name): [
            ("write", upstream) for upstream in _get_upstream_models(name)
        ]
        for name in names
    }
    dependencies |= {
        ("check", name): [
            ("write", ref) for ref in (name, *get_referenced_tables(name))
        ]
        for name in models
    }

    def run_step(step: tuple[str, str], _: object) -> TableVersion | CheckReport:
        action, name = step
        if action == "write":
            return _write(warehouse, raw, name, run_ts)
        return run_checks(
            warehouse, tables, get_checks_for_tables(name, absent=missing_models)
        )

    results = run_in_dependency_order(warehouse.spark, dependencies, run_step)
    register_tables(warehouse, [TABLES[name] for name in names])
    return CheckReport(
        {
            check: count
            for name in models
            for check, count in results["check", name].failures.items()
        }
    )


def build_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build and check all thirteen tables, and return the column, row and null cell counts of each."""
    warehouse = open_warehouse(spark, root)
    build(warehouse, read_raw(spark, data_dir))
    return (
        describe_columns(warehouse, TABLES.values())
        .groupBy("layer", "table_name")
        .agg(
            expr("max(ordinal) AS column_count"),
            expr("max(row_count) AS row_count"),
            expr("sum(row_count - filled_rows) AS null_cells"),
        )
    )
