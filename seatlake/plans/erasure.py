"""Erase the contact data of dormant customers so that no rebuild or rollback can restore it."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from seatlake.functions.parsing import evaluate_once, read_id
from seatlake.functions.times import timestamp_literal
from seatlake.models.columns import pii_columns
from seatlake.models.full_refresh import LazyModels, replace_model
from seatlake.models.snapshots import SNAP_CUSTOMER, replay_snapshots
from seatlake.operators.id_sets import IdSet
from seatlake.operators.joins import union_all
from seatlake.session import materialize
from seatlake.sources.raw import CUSTOMER, ORDER, RawTables, read_raw
from seatlake.storage.table import CARRIED_OVER_COLUMN
from seatlake.storage.warehouse import Warehouse, open_warehouse

log = logging.getLogger(__name__)

DORMANT_BEFORE = datetime(2025, 5, 1)

# The warehouse keeps its own copy of the customer feed because it must not modify the source files.
RAW_CUSTOMER_COPY_TABLE = f"{CUSTOMER.domain}.{CUSTOMER.name}"

# Tables with contact data, in erasure order, mapped to the timestamp column that distinguishes a customer's rows.
CONTACT_TABLES = {
    RAW_CUSTOMER_COPY_TABLE: "loaded_at",
    SNAP_CUSTOMER.model.table: None,
    SNAP_CUSTOMER.table: "valid_from",
}


def with_stored_customers(warehouse: Warehouse, raw: RawTables) -> RawTables:
    """Return `raw` with the customer feed replaced by the warehouse's copy. Use this to rebuild after an erasure."""
    return RawTables(
        lambda name: (
            warehouse.table(RAW_CUSTOMER_COPY_TABLE).read()
            if name == CUSTOMER.name
            else raw[name]
        )
    )


def copy_new_customer_records(warehouse: Warehouse, raw: RawTables) -> None:
    """Append new customer records to the raw copy. Existing records, erased or not, are never re-ingested."""
    table = warehouse.table(RAW_CUSTOMER_COPY_TABLE)
    records_df = raw[CUSTOMER.name]
    if table.current():
        records_df = materialize(
            records_df.join(table.read(), "record_id", "left_anti")
        )
        if records_df.isEmpty():
            return
    table.append(
        records_df,
        notes={
            "description": "The customer records as they landed, but for erased contact data."
        },
    )


def get_active_customer_ids(raw: RawTables, since: datetime) -> DataFrame:
    """Return the distinct customer ids, as `_customer`, in customer or order records loaded at or after `since`."""
    recent_raw = raw.loaded_since(since)
    customer_id = evaluate_once(read_id("customer_id")).alias("_customer")
    return (
        union_all(
            recent_raw[feed.name].select(customer_id) for feed in (CUSTOMER, ORDER)
        )
        .dropna()
        .distinct()
    )


def _customer_id(table: str) -> Column:
    return (
        read_id("customer_id")
        if table == RAW_CUSTOMER_COPY_TABLE
        else col("customer_id")
    )


def _nullify_pii(
    rows: DataFrame, table: str, active: IdSet, cutoff: datetime
) -> DataFrame:
    """The rows with nulls for the personal data of all but the `active` customers."""
    pii_names, keep_pii = pii_columns(rows.schema), col("_active")
    if table == RAW_CUSTOMER_COPY_TABLE:
        keep_pii |= col("loaded_at") >= timestamp_literal(cutoff)
    erase_exprs = {
        name: when(keep_pii, col(name)).alias(name, metadata=rows.schema[name].metadata)
        for name in pii_names
    }
    is_unchanged = keep_pii | isnull(coalesce(*pii_names, lit(None)))
    flagged_df = active.flag(
        rows.withColumn("_customer", _customer_id(table)), "_customer", "_active"
    )
    return flagged_df.select(
        *[erase_exprs.get(name, name) for name in rows.columns],
        is_unchanged.alias(CARRIED_OVER_COLUMN),
    )


def erase_dormant_pii(
    warehouse: Warehouse, raw: RawTables, cutoff: datetime
) -> list[str]:
    """Nullify the PII-tagged columns of customers with no record since `cutoff`, in all versions of `CONTACT_TABLES`.

    A raw record without a parseable id is erased if it was loaded before `cutoff`. No rows are deleted,
    and the operation is idempotent. Returns the directories that no version references any more: they
    still contain the old values and must be expired with the storage system's own tools.
    """
    active_ids = IdSet.of(get_active_customer_ids(raw, cutoff))
    orphaned_dirs = []
    for name in CONTACT_TABLES:
        orphaned_dirs += warehouse.table(name).erase(
            partial(_nullify_pii, table=name, active=active_ids, cutoff=cutoff)
        )
    if orphaned_dirs:
        log.warning(
            "%d folders with erased values are out of use. Expire what `unused` lists.",
            len(orphaned_dirs),
        )
    return orphaned_dirs


def erase_dormant_contacts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: datetime = DORMANT_BEFORE,
) -> DataFrame:
    """Erase dormant customers' emails and phone numbers, and return those columns for every row of `CONTACT_TABLES`.

    New records are first appended to the raw copy. The staging and snapshot tables are built from it if missing.
    """
    warehouse = open_warehouse(spark, root)
    source = read_raw(spark, data_dir)
    model = SNAP_CUSTOMER.model
    copy_new_customer_records(warehouse, source)
    raw = with_stored_customers(warehouse, source)
    if warehouse.table(model.table).current() is None:
        replace_model(warehouse, model, LazyModels(raw)[model.name])
    if warehouse.table(SNAP_CUSTOMER.table).current() is None:
        replay_snapshots(warehouse, SNAP_CUSTOMER, raw)
    erase_dormant_pii(warehouse, raw, cutoff)
    return union_all(
        warehouse.table(name)
        .read()
        .select(
            lit(name.partition(".")[2]).alias("table_name"),
            _customer_id(name).alias("customer_id"),
            expr(f"timestamp({timestamp_column or 'NULL'}) AS row_ts"),
            "email",
            "phone_number",
        )
        for name, timestamp_column in CONTACT_TABLES.items()
    )
