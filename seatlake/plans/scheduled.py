"""Replay the scheduled refresh over the load history in the raw tables.

Raw records carry a load timestamp, so each run can read exactly the data available at its run time.
The jobs in this module use this to apply a series of incremental runs to a warehouse.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from seatlake.models.definitions import MODELS, with_upstream
from seatlake.models.full_refresh import DEFAULT_RUN_TIME
from seatlake.plans.refresh import RunConfig, refresh
from seatlake.session import create_literal_df
from seatlake.sources.raw import read_raw
from seatlake.storage.table import TableVersion
from seatlake.storage.warehouse import open_warehouse

RUN_TIMES = (datetime(2025, 5, 1), datetime(2025, 6, 10), DEFAULT_RUN_TIME)


def build_schedule(
    run_times: Sequence[datetime] = RUN_TIMES, **settings: object
) -> list[RunConfig]:
    """Build one run per timestamp. Each reads the records loaded before it, except the last, which reads all.

    `settings` are additional `RunConfig` fields, such as the lookback windows.
    """
    return [
        RunConfig(run_ts, cutoff, **settings)
        for run_ts, cutoff in zip(run_times, [*run_times[:-1], None])
    ]


SCHEDULE = tuple(build_schedule())


def limit_runs_to_model(
    model_name: str, runs: Sequence[RunConfig] = SCHEDULE
) -> list[RunConfig]:
    """Restrict `runs` to one model and its upstream dependencies."""
    return [run.only(with_upstream([model_name], run.models)) for run in runs]


def refresh_and_read_table(
    spark: SparkSession,
    data_dir: str,
    root: str | None,
    model_name: str,
    runs: Sequence[RunConfig],
) -> DataFrame:
    """Execute `runs` and return the table for `model_name`."""
    warehouse = open_warehouse(spark, root)
    refresh(warehouse, read_raw(spark, data_dir), runs)
    return warehouse.table(MODELS[model_name].table).read()


def build_run_log(
    spark: SparkSession, run_results: Sequence[Mapping[str, TableVersion]]
) -> DataFrame:
    """Return one row per run and incremental model, with its lower bound and inserted and updated row counts."""
    rows = [
        {
            "model_name": name,
            **{
                key: version.notes.get(key)
                for key in ("run_ts", "run_mode", "lower_bound")
            },
            "inserted": version.inserted,
            "updated": version.updated,
            "row_count": version.row_count,
        }
        for versions in run_results
        for name, version in versions.items()
        if version.layout.mark
    ]
    columns = (
        "run_ts timestamp, model_name string, run_mode string, lower_bound timestamp"
    )
    return create_literal_df(
        spark, rows, f"{columns}, inserted bigint, updated bigint, row_count bigint"
    )


def stg_trip_incremental(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    runs: Sequence[RunConfig] = SCHEDULE,
) -> DataFrame:
    """Upsert trips that start within the lookback window. Corrections to older trips are missed."""
    return refresh_and_read_table(
        spark, data_dir, root, "stg_trip", limit_runs_to_model("stg_trip", runs)
    )


def stg_order_incremental(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    runs: Sequence[RunConfig] = SCHEDULE,
) -> DataFrame:
    """Upsert orders whose trip starts within the lookback window, retrying those whose trip is missing."""
    return refresh_and_read_table(
        spark, data_dir, root, "stg_order", limit_runs_to_model("stg_order", runs)
    )


def fct_orders_incremental(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    runs: Sequence[RunConfig] = SCHEDULE,
) -> DataFrame:
    """Merge recently staged orders and trips into the fact table. Nulls never overwrite existing values."""
    return refresh_and_read_table(
        spark, data_dir, root, "fct_orders", limit_runs_to_model("fct_orders", runs)
    )


def mart_orders_incremental(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    runs: Sequence[RunConfig] = SCHEDULE,
) -> DataFrame:
    """Merge recently changed fact rows into the mart, using dimension values as of each run."""
    return refresh_and_read_table(spark, data_dir, root, "mart_orders", runs)


def run_warehouse_incremental(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    runs: Sequence[RunConfig] = SCHEDULE,
) -> DataFrame:
    """Run the scheduled refresh of all layers and return the run log."""
    return build_run_log(
        spark, refresh(open_warehouse(spark, root), read_raw(spark, data_dir), runs)
    )
