"""Maintain an SCD Type 2 customer history from the customer record stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank

from seatlake.models.columns import build_schema
from seatlake.models.snapshots import SNAP_CUSTOMER
from seatlake.models.staging import clean_customer_records
from seatlake.operators.history import versions_of
from seatlake.operators.records import newest
from seatlake.operators.schema import enforce_schema
from seatlake.sources.raw import CUSTOMER
from seatlake.storage.warehouse import Warehouse, open_warehouse
from seatlake.streaming.changes import ChangeTable
from seatlake.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    run_stream,
    read_feeds,
)

HISTORY_SCHEMA = build_schema(
    "customer_id customer_group_id customer_name email phone_number valid_from valid_to"
)


def _get_latest_histories(versions: DataFrame) -> DataFrame:
    """Keep each customer's rows from their latest batch, since a batch rewrites their full history."""
    batch_rank = rank().over(Window.partitionBy("customer_id").orderBy(desc("batch")))
    return versions.withColumn("_age", batch_rank).filter("_age = 1").drop("_age")


CUSTOMER_LOADS = ChangeTable(
    "streaming.customer_loads",
    lambda partitioning: partitioning.by_key("customer_id"),
    partial(newest, keys=["customer_id", "loaded_at"]),
)
CUSTOMER_HISTORY = ChangeTable(
    "streaming.customer_history",
    lambda partitioning: partitioning.by_key("customer_id"),
    _get_latest_histories,
)


def update_history(warehouse: Warehouse, batch: DataFrame, number: int) -> None:
    """Store each customer's state per load and rebuild the history of the customers in the batch.

    Unchanged states are stored too, because a late-arriving record may sort immediately before one.
    """
    records_df = clean_customer_records(batch)
    CUSTOMER_LOADS.add_batch(warehouse, CUSTOMER_LOADS.merge(records_df), number)
    states_df = CUSTOMER_LOADS.rows_of(warehouse, records_df.select("customer_id"))
    history_df = versions_of(
        states_df, "customer_id", SNAP_CUSTOMER.tracked, "loaded_at"
    )
    history_df = enforce_schema(history_df, HISTORY_SCHEMA, CUSTOMER_HISTORY.name)
    CUSTOMER_HISTORY.add_batch(
        warehouse, history_df.withColumn("batch", lit(number)), number
    )


def stream_customer_history(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain one version per load that changes a customer, placing late-arriving records in load order."""
    warehouse = open_warehouse(spark, root)
    run_stream(
        warehouse,
        CUSTOMER_HISTORY.name,
        read_feeds(spark, data_dir, [CUSTOMER], pace),
        update_history,
        pace,
    )
    return CUSTOMER_HISTORY.read(warehouse).drop("batch")
