"""Load, build, refresh, check and repair the warehouse. Exits with 1 if an error-level check fails."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from pkgutil import resolve_name

from pyspark.sql import DataFrame

from seatlake.functions.times import as_utc
from seatlake.models.definitions import MODELS, resolve_selectors
from seatlake.models.snapshots import SNAPSHOTS
from seatlake.operators.incremental import LoadWindow
from seatlake.operators.schema import SchemaMismatchError
from seatlake.plans import (
    build,
    daily,
    erasure,
    landing,
    maintenance,
    recovery,
    refresh,
    release,
)
from seatlake.plans.scheduled import build_run_log
from seatlake.quality import audits, gates, monitoring
from seatlake.quality.checks import ERROR, store_findings
from seatlake.quality.suites import check_stored
from seatlake.session import build_session
from seatlake.sources.raw import FEEDS, RawTables, read_raw
from seatlake.sources.sheets import read_csv_sheet
from seatlake.sources.uploads import read_uploads, read_uploads_from_folder
from seatlake.storage.catalog import register_tables
from seatlake.storage.layout import PARTITION_SCHEMES
from seatlake.storage.merge import DuplicateKeysError
from seatlake.storage.table import TableNotFoundError
from seatlake.storage.warehouse import Warehouse, open_warehouse
from seatlake.streaming.runner import TriggerConfig

MAX_DISPLAY_ROWS = 100

Options = argparse.Namespace

# A subcommand handler. Returns True if it found an error.
Command = Callable[[Warehouse, Options], bool | None]


def _parse_timestamp(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _raw(warehouse: Warehouse, options: Options) -> RawTables:
    raw = (
        read_raw(warehouse.spark, options.data)
        if options.data
        else landing.read_landed_tables(warehouse)
    )
    if options.data and warehouse.table(erasure.RAW_CUSTOMER_COPY_TABLE).current():
        # Re-reading customer records from the source would restore erased contact data.
        erasure.copy_new_customer_records(warehouse, raw)
        raw = erasure.with_stored_customers(warehouse, raw)
    return raw.strict() if options.strict else raw


def _data_dir(options: Options) -> str:
    if not options.data:
        raise SystemExit(f"{options.name} needs --data")
    return options.data


def _get_selected_names(options: Options, valid_names: Sequence[str]) -> list[str]:
    names = resolve_selectors(options.select or valid_names)
    if unknown := [name for name in names if name not in valid_names]:
        raise SystemExit(
            f"Cannot select {', '.join(unknown)}. Choose among {', '.join(valid_names)}."
        )
    return names


def _build_run(options: Options) -> refresh.RunConfig:
    return refresh.RunConfig(
        options.run_ts,
        operations=LoadWindow(timedelta(days=options.lookback_days)),
        fact=LoadWindow(timedelta(hours=options.fact_lookback_hours)),
        mart=LoadWindow(timedelta(hours=options.mart_lookback_hours)),
    )


def _run_refresh(
    warehouse: Warehouse, options: Options, runs: Sequence[refresh.RunConfig]
) -> None:
    results = refresh.refresh(warehouse, _raw(warehouse, options), runs)
    register_tables(
        warehouse, {MODELS[name].table for versions in results for name in versions}
    )
    _show(build_run_log(warehouse.spark, results))


def load_uploads(warehouse: Warehouse, options: Options) -> bool:
    """Load uploaded sheets and model files into the six raw tables."""
    spark = warehouse.spark
    uploads = (
        read_uploads_from_folder(spark, options.folder)
        if options.folder
        else read_uploads(spark, _data_dir(options))
    )
    if options.build:
        result = landing.load_and_build(
            warehouse, uploads, options.run_ts, options.strict
        )
        register_tables(warehouse, [model.table for model in MODELS.values()])
    else:
        result = landing.land_uploads(warehouse, uploads)
    for table, row_count in result.row_counts.items():
        print(f"{table}: {row_count} rows")
    return result.failed


def land_sheet(warehouse: Warehouse, options: Options) -> None:
    """Load one CSV or Parquet sheet of any size into a table of string columns."""
    spark, path = warehouse.spark, options.path
    sheet_df = (
        spark.read.parquet(path)
        if options.parquet
        else read_csv_sheet(spark, path, options.multiline)
    )
    _show(landing.land_sheet(warehouse, sheet_df, options.table, options.append))


def build_all(warehouse: Warehouse, options: Options) -> bool:
    """Fully rebuild models, snapshots and seeds, and run their data quality checks."""
    raw = _raw(warehouse, options)
    if options.gated:
        result = gates.gated_build(warehouse, raw, options.run_ts)
        register_tables(
            warehouse,
            [
                MODELS[name].table
                for name in result.having(gates.PASSED)
                if name in MODELS
            ],
        )
    else:
        result = build.build(
            warehouse,
            raw,
            _get_selected_names(options, list(build.TABLES)),
            options.run_ts,
        )
    _show(result.to_frame(warehouse.spark))
    return result.failed


def run_once(warehouse: Warehouse, options: Options) -> bool:
    """Run one incremental load or backfill. Rerun with the same --run-ts to resume."""
    run = replace(
        _build_run(options),
        loaded_before=options.loaded_before,
        full_refresh=options.full_refresh,
    )
    run = recovery.backfill_run(
        "operations", options.backfill_start, options.backfill_end, run
    )
    run = recovery.backfill_run(
        "fact", options.fact_backfill_start, options.fact_backfill_end, run
    )
    run = run.only(_get_selected_names(options, list(MODELS)))
    if not options.gated:
        _run_refresh(warehouse, options, [run])
        return False
    if options.data:
        daily.describe_sources(warehouse, options.data)
    result = daily.gated_run(
        warehouse, _raw(warehouse, options), run, daily.BLOCKING[options.gated]
    )
    _show(daily.daily_log(warehouse.spark, [result]))
    return bool(result.failed)


def catch_up(warehouse: Warehouse, options: Options) -> None:
    """Run the daily loads from first_day through last_day, skipping work that is already committed."""
    _run_refresh(
        warehouse,
        options,
        recovery.daily_runs(options.first_day, options.last_day, _build_run(options)),
    )


def snapshot(warehouse: Warehouse, options: Options) -> None:
    """Snapshot the staged customers and airplane models into their history tables."""
    build.build(warehouse, _raw(warehouse, options), SNAPSHOTS, options.run_ts)


def check(warehouse: Warehouse, options: Options) -> bool:
    """Run the declared checks on raw tables and stored models, and store the failing rows."""
    report = check_stored(
        warehouse,
        _raw(warehouse, options),
        *_get_selected_names(options, [*FEEDS, *MODELS]),
    )
    _show(report.to_frame(warehouse.spark))
    return report.failed


def check_freshness(warehouse: Warehouse, options: Options) -> bool:
    """Report the time since each raw table was last loaded, as of --run-ts."""
    thresholds = timedelta(hours=options.warn_after_hours), timedelta(
        hours=options.error_after_hours
    )
    freshness_df = monitoring.compute_freshness(
        _raw(warehouse, options), [options.run_ts], *thresholds
    )
    freshness_df = warehouse.store("quality.freshness", freshness_df)
    _show(freshness_df)
    return not freshness_df.filter(freshness_df.status == ERROR).isEmpty()


def audit(warehouse: Warehouse, options: Options) -> bool:
    """Reconcile orders across the source, staging, fact and mart layers, and store the differences."""
    staged_count = warehouse.table(MODELS["stg_order"].table).version().row_count
    drift_df = audits.order_drift(
        _raw(warehouse, options)["raw_order"],
        [refresh.RunConfig(options.run_ts)],
        [staged_count],
    )
    findings = [
        store_findings(
            warehouse, "order_drift", drift_df.filter(drift_df.status == ERROR)
        )
    ]
    findings += [
        audits.audit_layers(warehouse, *pair).orderBy("order_id", "in_b")
        for pair in audits.ADJACENT_LAYERS
    ]
    failures = [df for df in findings if not df.isEmpty()]
    for df in failures:
        _show(df)
    return bool(failures)


def repair_mart(warehouse: Warehouse, options: Options) -> None:
    """Update mart rows with the current customer and airplane attributes."""
    print(f"{maintenance.repair_mart(warehouse).count()} rows repaired")
    register_tables(warehouse, [MODELS["mart_orders"].table])


def erase(warehouse: Warehouse, options: Options) -> None:
    """Erase contact data from all table versions for customers with no record since --dormant-since."""
    erasure.erase_dormant_contacts(
        warehouse.spark, _data_dir(options), warehouse.root, options.dormant_since
    )


def compact(warehouse: Warehouse, options: Options) -> None:
    """Compact a table's small files in sort order, and refresh its statistics."""
    warehouse.table(options.table).compact(options.everything)
    register_tables(warehouse, [options.table], analyze=[options.table])


def show_history(warehouse: Warehouse, options: Options) -> None:
    """List the versions of a table, newest first."""
    for version in warehouse.table(options.table).history():
        stats = f"{version.row_count} rows in {version.file_count} files of {version.size_bytes} bytes"
        print(
            version.number,
            version.operation,
            version.notes.get("run_ts", "-"),
            stats,
            sep="\t",
        )


def show_unused(warehouse: Warehouse, options: Options) -> None:
    """List the data folders that no recent table version references, so storage cleanup can expire them."""
    for name in warehouse.table_names():
        for folder in warehouse.table(name).unused_folders(options.keep_versions):
            print(folder)


def roll_back(warehouse: Warehouse, options: Options) -> None:
    """Restore a table to an earlier version."""
    table = warehouse.table(options.table)
    version = (
        recovery.roll_back(table, options.to_run)
        if options.to_run
        else table.restore(options.to_version)
    )
    register_tables(warehouse, [options.table])
    print(f"{table.name} now has {version.row_count} rows")


def promote(warehouse: Warehouse, options: Options) -> bool:
    """Build changed model definitions on a branch, and publish them if the smoke checks pass."""
    run = refresh.RunConfig(options.run_ts, models=resolve_name(options.models))
    result = release.promote(
        warehouse, _raw(warehouse, options), run, options.max_row_loss
    )
    register_tables(warehouse, [run.models[name].table for name in result.published])
    _show(result.to_frame(warehouse.spark))
    return result.failed


def run_job(warehouse: Warehouse, options: Options) -> None:
    """Run any report, check or stream by name, such as analytics.sales.revenue_rollup."""
    job = resolve_name(f"seatlake.{options.job}")
    available_kwargs = {"root": warehouse.root, "pace": TriggerConfig(options.interval)}
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    result = job(warehouse.spark, _data_dir(options), **job_kwargs)
    _show(warehouse.store(options.save_as, result) if options.save_as else result)


def _add_lookback_arguments(
    parser: argparse.ArgumentParser, defaults: refresh.RunConfig
) -> None:
    day, hour = timedelta(days=1), timedelta(hours=1)
    parser.add_argument(
        "--lookback-days", type=float, default=defaults.operations.lookback / day
    )
    parser.add_argument(
        "--fact-lookback-hours", type=float, default=defaults.fact.lookback / hour
    )
    parser.add_argument(
        "--mart-lookback-hours", type=float, default=defaults.mart.lookback / hour
    )


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, argparse.ArgumentParser]:
    """Return the parent parsers for environment options (paths, Spark master) and table build options."""
    env_parser = argparse.ArgumentParser(add_help=False)
    build_parser = argparse.ArgumentParser(add_help=False)
    env_parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    env_parser.add_argument(
        "--data",
        help="folder of the input tables; by default the landed uploads are read",
    )
    env_parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    now = as_utc(datetime.now(timezone.utc)).replace(microsecond=0)
    build_parser.add_argument(
        "--run-ts",
        type=_parse_timestamp,
        default=now,
        help="time of the run in UTC; by default now",
    )
    build_parser.add_argument(
        "--strict", action="store_true", help="fail on raw values that cannot be typed"
    )
    build_parser.add_argument(
        "--schema-prefix",
        default="",
        help="put before the schema names in the SQL catalog",
    )
    build_parser.add_argument(
        "--slice-by",
        choices=PARTITION_SCHEMES,
        help="folders of new tables; by default one per day",
    )
    return env_parser, build_parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seatlake", description=__doc__)
    parser.set_defaults(schema_prefix="", slice_by=None)
    subparsers = parser.add_subparsers(dest="name", required=True)
    env_parser, build_parser = _build_parent_parsers()
    select_kwargs = {
        "nargs": "+",
        "metavar": "NAME",
        "help": "a table or layer; +NAME adds upstream, NAME+ downstream",
    }

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        parents = [env_parser] if command is run_job else [env_parser, build_parser]
        command_parser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        command_parser.set_defaults(command=command)
        return command_parser

    subparser = add_command("load", load_uploads)
    subparser.add_argument(
        "--folder", help="take the files from this folder instead of the uploads table"
    )
    subparser.add_argument(
        "--build", action="store_true", help="go on to rebuild all models"
    )

    subparser = add_command("land-sheet", land_sheet)
    subparser.add_argument("path")
    subparser.add_argument("table", help="as schema.table")
    subparser.add_argument("--parquet", action="store_true")
    subparser.add_argument(
        "--multiline", action="store_true", help="cells may hold line breaks"
    )
    subparser.add_argument("--append", action="store_true")

    exclusive_group = add_command("build", build_all).add_mutually_exclusive_group()
    exclusive_group.add_argument("--select", **select_kwargs)
    exclusive_group.add_argument(
        "--gated",
        action="store_true",
        help="skip all that lies downstream of a failed check",
    )

    subparser = add_command("run", run_once)
    subparser.add_argument("--select", **select_kwargs)
    subparser.add_argument("--full-refresh", action="store_true")
    gated_help = "also snapshot, check and audit, and skip all downstream of a failure of this kind; by default errors"
    subparser.add_argument(
        "--gated", nargs="?", const="errors", choices=daily.BLOCKING, help=gated_help
    )
    subparser.add_argument(
        "--loaded-before",
        type=_parse_timestamp,
        help="see only the records loaded before this time",
    )
    _add_lookback_arguments(subparser, refresh.RunConfig())
    for flag in (
        "--backfill-start",
        "--backfill-end",
        "--fact-backfill-start",
        "--fact-backfill-end",
    ):
        subparser.add_argument(
            flag,
            type=_parse_timestamp,
            help="a window counts only if both ends are given",
        )

    subparser = add_command("catch-up", catch_up)
    subparser.add_argument("first_day", type=date.fromisoformat)
    subparser.add_argument("last_day", type=date.fromisoformat)
    _add_lookback_arguments(subparser, recovery.OUTAGE_RUN)

    add_command("snapshot", snapshot)
    add_command("check", check).add_argument("--select", **select_kwargs)

    subparser = add_command("freshness", check_freshness)
    subparser.add_argument(
        "--warn-after-hours",
        type=float,
        default=monitoring.WARN_AFTER / timedelta(hours=1),
    )
    subparser.add_argument(
        "--error-after-hours",
        type=float,
        default=monitoring.ERROR_AFTER / timedelta(hours=1),
    )

    add_command("audit", audit)
    add_command("repair-mart", repair_mart)
    add_command("erase", erase).add_argument(
        "--dormant-since", type=_parse_timestamp, required=True
    )
    add_command("history", show_history).add_argument("table")
    add_command("unused", show_unused).add_argument(
        "--keep-versions", type=int, default=7
    )

    subparser = add_command("compact", compact)
    subparser.add_argument("table")
    subparser.add_argument(
        "--everything",
        action="store_true",
        help="also rewrite slices that are in good shape",
    )

    subparser = add_command("rollback", roll_back)
    subparser.add_argument("table")
    exclusive_group = subparser.add_mutually_exclusive_group(required=True)
    exclusive_group.add_argument("--to-run", type=_parse_timestamp)
    exclusive_group.add_argument("--to-version", type=int)

    subparser = add_command("promote", promote)
    subparser.add_argument(
        "--models",
        default="seatlake.models.definitions.MODELS",
        help="the definitions to release",
    )
    subparser.add_argument(
        "--max-row-loss",
        type=float,
        default=0.0,
        help="share of its rows that a model may lose",
    )

    subparser = add_command("job", run_job)
    subparser.add_argument("job")
    subparser.add_argument("--save-as", help="store the result as this schema.table")
    subparser.add_argument(
        "--interval",
        help="keep a stream running, with a batch every so often, as '1 minute'",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("seatlake").setLevel(logging.INFO)
    spark = build_session(options.master)
    warehouse = open_warehouse(spark, options.warehouse)
    partition_scheme = PARTITION_SCHEMES.get(options.slice_by, warehouse.slicing)
    try:
        failed = options.command(
            replace(
                warehouse, slicing=partition_scheme, schema_prefix=options.schema_prefix
            ),
            options,
        )
    except (
        TableNotFoundError,
        SchemaMismatchError,
        DuplicateKeysError,
        refresh.OutdatedBackfillError,
    ) as error:
        raise SystemExit(str(error)) from error
    return 1 if failed else 0
