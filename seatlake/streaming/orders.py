"""Tables maintained incrementally from the order record stream."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_trunc, expr, isnull

from seatlake.concurrency import run_concurrently
from seatlake.functions.money import total
from seatlake.functions.parsing import read_id
from seatlake.models.curated import IS_SOLD
from seatlake.models.full_refresh import build_lazy_models
from seatlake.models.staging import clean_order_records
from seatlake.operators.records import newest
from seatlake.session import cached
from seatlake.sources.raw import ORDER
from seatlake.storage.layout import Layout
from seatlake.storage.warehouse import Warehouse, open_warehouse
from seatlake.streaming.changes import ChangeTable, without_repeats
from seatlake.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    run_stream,
    read_feeds,
    filter_by_feed,
)

ORDER_VALUE_COLUMNS = ("customer_id", "trip_id", "order_status", "price_eur", "seat_no")
ROUTE_DAY_KEYS = ("origin_city", "destination_city", "trip_start_date")
SALES_METRICS = ("seats_sold", "revenue_eur")


def _aggregate_sales(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum seats sold and revenue by `keys`, dropping groups where both net to zero."""
    aggregations = F.sum("seats_sold").alias("seats_sold"), total("revenue_eur").alias(
        "revenue_eur"
    )
    return (
        sales.groupBy(*keys)
        .agg(*aggregations)
        .filter("seats_sold != 0 OR revenue_eur != 0")
    )


CURRENT_ORDERS = ChangeTable(
    "streaming.current_orders",
    lambda partitioning: partitioning.by_key("order_id"),
    partial(newest, keys=["order_id"]),
)
ORDERS_WITHOUT_KEY = ChangeTable(
    "streaming.order_records_without_key",
    lambda partitioning: partitioning.by_key("record_id"),
    without_repeats,
)
COUNTED_RECORDS = ChangeTable(
    "streaming.counted_order_records",
    lambda partitioning: partitioning.by_time("hour_start", "record_id"),
    without_repeats,
)
ORDER_CONTRIBUTIONS = ChangeTable(
    "streaming.order_contributions",
    lambda partitioning: partitioning.by_key("order_id"),
    partial(newest, keys=["order_id"]),
)
ROUTE_REVENUE = ChangeTable(
    "streaming.route_revenue",
    lambda partitioning: partitioning.by_date("trip_start_date"),
    partial(_aggregate_sales, keys=ROUTE_DAY_KEYS),
)
HOURLY_ACTIVITY = "streaming.hourly_order_activity"
TRIP_ROUTES = "streaming.trip_routes"


def upsert_orders(warehouse: Warehouse, batch: DataFrame, number: int) -> None:
    """Upsert the latest record per order and quarantine records without a parseable order ID."""
    changes = {
        CURRENT_ORDERS: clean_order_records(batch, newest).select(
            "order_id", *ORDER_VALUE_COLUMNS, "record_id", "loaded_at"
        ),
        ORDERS_WITHOUT_KEY: filter_by_feed(batch, ORDER)
        .filter(isnull(read_id("order_id")))
        .distinct(),
    }
    run_concurrently(
        warehouse.spark,
        changes,
        lambda table: table.add_batch(warehouse, changes[table], number),
    )


def stream_order_upsert(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain a table of current, typed orders. An older record never overwrites a newer one."""
    warehouse = open_warehouse(spark, root)
    run_stream(
        warehouse,
        CURRENT_ORDERS.name,
        read_feeds(spark, data_dir, [ORDER], pace),
        upsert_orders,
        pace,
    )
    return CURRENT_ORDERS.read(warehouse)


def count_activity(warehouse: Warehouse, batch: DataFrame, number: int) -> None:
    """Store the batch's records and recompute hourly aggregates for the affected partitions.

    A redelivered record keeps its `loaded_at`, so duplicates always fall in the same partition.
    The aggregates use the stored records' partitioning, regardless of the current configuration.
    """
    records_df = clean_order_records(batch).select(
        "record_id",
        date_trunc("hour", "loaded_at").alias("hour_start"),
        "order_status",
        "price_eur",
    )
    records_version = COUNTED_RECORDS.add_batch(
        warehouse, records_df.distinct(), number
    )
    partitions = records_version.layout.slices_of(records_df)
    activity_table = warehouse.table(HOURLY_ACTIVITY)
    affected_df = COUNTED_RECORDS.merge(
        warehouse.table(COUNTED_RECORDS.name).read(records_version, partitions)
    )
    hourly_df = affected_df.groupBy("hour_start", "order_status").agg(
        expr("count(1) AS record_count"),
        expr("count(price_eur) AS priced_count"),
        expr("sum(price_eur) AS price_total"),
    )
    if activity_version := activity_table.current():
        activity_table.replace_slices(activity_version, partitions, hourly_df)
    else:
        activity_table.overwrite(
            hourly_df, Layout(records_version.layout.slice_by, ("hour_start",))
        )


def stream_hourly_order_activity(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Aggregate order record counts and value by load hour and status, deduplicating redeliveries."""
    warehouse = open_warehouse(spark, root)
    run_stream(
        warehouse,
        HOURLY_ACTIVITY,
        read_feeds(spark, data_dir, [ORDER], pace),
        count_activity,
        pace,
    )
    return warehouse.table(HOURLY_ACTIVITY).read()


def _aggregate_by_route(trip_sales_df: DataFrame, routes_df: DataFrame) -> DataFrame:
    """Roll up sales by route and day. The input is pre-aggregated by trip to avoid join skew."""
    return _aggregate_sales(trip_sales_df.join(routes_df, "trip_id"), ROUTE_DAY_KEYS)


def reconcile_route_revenue(
    warehouse: Warehouse, order_ids_df: DataFrame | None = None
) -> None:
    """Reconcile route totals with the stored contributions, assuming only orders in `order_ids_df` changed.

    The totals record the contribution and route versions they reflect. Only the delta since then is applied,
    so nothing is double-counted. A new route version or omitting `order_ids_df` forces a full recompute.
    """
    contributions_table, routes_table, totals_table = map(
        warehouse.table, (ORDER_CONTRIBUTIONS.name, TRIP_ROUTES, ROUTE_REVENUE.name)
    )
    contributions_version = contributions_table.version()
    routes_version = routes_table.version()
    totals_version = totals_table.current()
    source_versions = {
        "contributions": contributions_version.number,
        "routes": routes_version.number,
    }
    applied_versions = totals_version.notes if totals_version else {}
    if applied_versions == source_versions:
        return
    if order_ids_df is None or applied_versions.get("routes") != routes_version.number:
        trip_sales_df = _aggregate_sales(
            ORDER_CONTRIBUTIONS.read(warehouse, contributions_version), ["trip_id"]
        )
        totals_table.overwrite(
            _aggregate_by_route(trip_sales_df, routes_table.read(routes_version)),
            ROUTE_REVENUE.layout(warehouse.slicing),
            source_versions,
        )
        return
    previous_df = ORDER_CONTRIBUTIONS.rows_of(
        warehouse,
        order_ids_df,
        contributions_table.version(applied_versions["contributions"]),
    )
    retractions_df = previous_df.withColumns(
        {name: -col(name) for name in SALES_METRICS}
    )
    deltas_df = ORDER_CONTRIBUTIONS.rows_of(
        warehouse, order_ids_df, contributions_version
    ).unionByName(retractions_df)
    with cached(_aggregate_sales(deltas_df, ["trip_id"])) as trip_sales_df:
        ROUTE_REVENUE.add(
            warehouse,
            _aggregate_by_route(
                trip_sales_df,
                routes_table.read(
                    routes_version, routes_version.layout.slices_of(trip_sales_df)
                ),
            ),
            source_versions,
        )


def update_route_revenue(warehouse: Warehouse, batch: DataFrame, number: int) -> None:
    """Upsert each order's contribution to its trip's sales, then reconcile the route totals."""
    sales_exprs = (
        f"IF({IS_SOLD}, 1, 0) AS seats_sold",
        f"IF({IS_SOLD}, price_eur, NULL) AS revenue_eur",
    )
    changes_df = clean_order_records(batch, newest).selectExpr(
        "order_id", "record_id", "loaded_at", "trip_id", *sales_exprs
    )
    ORDER_CONTRIBUTIONS.add_batch(warehouse, changes_df, number)
    reconcile_route_revenue(warehouse, clean_order_records(batch).select("order_id"))


def stream_route_revenue(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain seats sold and revenue per route and day, adjusting for cancelled, repriced and moved orders.

    Trips are staged once at startup and are not refreshed while the stream runs.
    """
    warehouse = open_warehouse(spark, root)
    stream_df = read_feeds(spark, data_dir, [ORDER], pace)
    routes_df = build_lazy_models(spark, data_dir)["stg_trip"].select(
        "trip_id", *ROUTE_DAY_KEYS
    )
    warehouse.table(TRIP_ROUTES).overwrite(
        routes_df, warehouse.slicing.by_key("trip_id")
    )
    run_stream(warehouse, ROUTE_REVENUE.name, stream_df, update_route_revenue, pace)
    reconcile_route_revenue(warehouse)
    return ROUTE_REVENUE.read(warehouse)
