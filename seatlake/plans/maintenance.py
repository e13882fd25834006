"""Table maintenance: merge statistics, schema evolution, compaction and repair of stale attributes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, input_file_name

from seatlake.functions.times import sql_timestamp
from seatlake.models.definitions import MODELS, ROUTE_RELEASE
from seatlake.models.marts import repair_stale_rows
from seatlake.plans.refresh import refresh, get_run_time
from seatlake.plans.scheduled import (
    SCHEDULE,
    refresh_and_read_table,
    limit_runs_to_model,
)
from seatlake.sources.raw import read_raw
from seatlake.storage.merge import merge_into
from seatlake.storage.table import Table, TableVersion
from seatlake.storage.warehouse import Warehouse, open_warehouse

MART_REPAIRS_TABLE = "quality.mart_orders_repairs"


def summarize_rewritten_dates(
    table: Table, date: str, before: TableVersion, after: TableVersion
) -> DataFrame:
    """Count row changes for each value of the `date` column affected by a run's merge into a staging table."""
    changed_partitions = after.slices_changed_since(before)
    is_updated_in_run = f"updated_at = {sql_timestamp(get_run_time(after))}"
    before_df = table.read(before, changed_partitions).selectExpr(
        date, "'before' AS kind"
    )
    after_df = table.read(after, changed_partitions).selectExpr(
        date, f"IF({is_updated_in_run}, 'added', 'carried') AS kind"
    )
    return (
        before_df.union(after_df)
        .groupBy(date)
        .agg(
            expr("count_if(kind = 'before') AS rows_before"),
            expr(
                "count_if(kind = 'before') - count_if(kind = 'carried') AS rows_removed"
            ),
            expr("count_if(kind = 'added') AS rows_added"),
            expr("count_if(kind != 'before') AS rows_after"),
        )
        .filter("rows_removed + rows_added > 0")
    )


def repair_mart(warehouse: Warehouse) -> DataFrame:
    """Update stale mart attributes from the stored dimensions and return the repaired rows.

    An incremental run only processes mart rows whose fact has changed, so a renamed customer keeps the
    old name on all earlier orders. The repair does not modify fact columns or `updated_at`.
    """
    mart, customers, airplanes = (
        warehouse.table(MODELS[name].table)
        for name in ("mart_orders", "dim_customer", "dim_airplane")
    )
    repaired_df = warehouse.store(
        MART_REPAIRS_TABLE,
        repair_stale_rows(mart.read(), customers.read(), airplanes.read()),
    )
    merge_into(mart, repaired_df, ["order_id"], check_keys=False, rows_move=False)
    return repaired_df


def merge_affected_dates(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh staged orders, partitioned by trip date, and report the dates that the last run rewrote."""
    warehouse = open_warehouse(spark, root)
    *_, before, after = refresh(
        warehouse, read_raw(spark, data_dir), limit_runs_to_model("stg_order")
    )
    model = MODELS["stg_order"]
    return summarize_rewritten_dates(
        warehouse.table(model.table),
        model.date_column,
        before[model.name],
        after[model.name],
    )


def mart_schema_sync(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply the mart's new definition in the last run, evolving the table schema without a full refresh.

    The dropped column is removed from all rows. The new column is populated only in rows that the run merges.
    """
    runs = [*SCHEDULE[:-1], replace(SCHEDULE[-1], models=ROUTE_RELEASE)]
    return refresh_and_read_table(spark, data_dir, root, "mart_orders", runs)


def compact_and_analyze_fact(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compact the merged fact table into a few date-sorted files and return per-date statistics."""
    warehouse = open_warehouse(spark, root)
    refresh(warehouse, read_raw(spark, data_dir), limit_runs_to_model("fct_orders"))
    fact_table = warehouse.table(MODELS["fct_orders"].table)
    compacted_df = fact_table.read(fact_table.compact(everything=True)).withColumn(
        "file", input_file_name()
    )
    return compacted_df.groupBy("order_trip_start_date").agg(
        expr("count(1) AS row_count"),
        expr("min(order_id) AS min_order_id"),
        expr("max(order_id) AS max_order_id"),
        expr("max(updated_at) AS last_updated_at"),
        expr("sum(price_eur) AS price_total"),
        expr("count(DISTINCT file) AS file_count"),
    )


def refresh_mart_for_dim_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """After the scheduled runs, repair the mart rows whose customer or airplane attributes have changed."""
    warehouse = open_warehouse(spark, root)
    refresh(warehouse, read_raw(spark, data_dir), SCHEDULE)
    return repair_mart(warehouse)
