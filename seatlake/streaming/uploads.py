"""Ingest order CSV files as they are uploaded."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from seatlake.concurrency import run_concurrently
from seatlake.sources.raw import ORDER
from seatlake.sources.sheets import parse_sheets
from seatlake.sources.uploads import UPLOADS_TABLE, UPLOADS_SCHEMA
from seatlake.storage.layout import UNPARTITIONED
from seatlake.storage.warehouse import Warehouse, open_warehouse
from seatlake.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    run_stream,
    read_stream,
)

log = logging.getLogger(__name__)

LANDED_ORDERS = "streaming.landed_orders"
UNLANDED_FILES = "streaming.unlanded_order_files"


def append_order_sheets(
    warehouse: Warehouse, uploads: DataFrame, batch_number: int
) -> None:
    """Append the rows from a micro-batch's order CSV files and record the files that fail to parse.

    Each table commits its rows and the batch number atomically, so a replayed batch is detected and skipped.
    """
    parsed_df = parse_sheets(uploads.filter(f"lower(file_name) = '{ORDER.entity}.csv'"))
    column_exprs = [f"cells['{column}'] AS {column}" for column in ORDER.columns]
    orders_df = parsed_df.filter("problem IS NULL").selectExpr(
        "file_id", "uploaded_at AS loaded_at", *column_exprs
    )
    failed_files_df = parsed_df.filter("problem IS NOT NULL").select(
        "file_id", "folder", "file_name", "problem"
    )
    appends_by_table = {
        LANDED_ORDERS: (orders_df, warehouse.slicing.by_time("loaded_at", "order_id")),
        UNLANDED_FILES: (failed_files_df, UNPARTITIONED),
    }

    def append_idempotently(table_name: str) -> int:
        table = warehouse.table(table_name)
        current_version = table.current()
        if current_version and current_version.notes["batch"] >= batch_number:
            return 0
        return table.append(
            *appends_by_table[table_name], notes={"batch": batch_number}
        ).inserted

    if failed_count := run_concurrently(
        warehouse.spark, appends_by_table, append_idempotently
    )[UNLANDED_FILES]:
        log.warning(
            "%d order sheets could not be landed. See %s.", failed_count, UNLANDED_FILES
        )


def stream_land_order_files(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append each uploaded order CSV file exactly once to a raw table that stores its values as strings."""
    warehouse = open_warehouse(spark, root)
    stream = read_stream(spark, data_dir, UPLOADS_TABLE, UPLOADS_SCHEMA, pace)
    run_stream(warehouse, LANDED_ORDERS, stream, append_order_sheets, pace)
    return warehouse.table(LANDED_ORDERS).read()
