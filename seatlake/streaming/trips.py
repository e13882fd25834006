"""Join the order and trip streams, regardless of arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from seatlake.concurrency import run_concurrently
from seatlake.functions.times import minutes_between, timestamp_literal
from seatlake.models.columns import FCT_ORDERS
from seatlake.models.staging import clean_order_records, clean_trip_records
from seatlake.operators.joins import lookup
from seatlake.operators.records import newest, newest_known, tag_non_null_values
from seatlake.session import cached
from seatlake.sources.raw import ORDER, TRIP
from seatlake.storage.warehouse import Warehouse, open_warehouse
from seatlake.streaming.changes import ChangeTable, without_repeats
from seatlake.streaming.orders import ORDER_VALUE_COLUMNS
from seatlake.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    run_stream,
    read_feeds,
    filter_by_feed,
)

TRIP_VALUE_COLUMNS = (
    "airplane_id",
    "origin_city",
    "destination_city",
    "trip_start_ts",
    "trip_end_ts",
)
TRIP_ARRIVAL_TIMEOUT = timedelta(days=3)


def _get_first_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("trip_id").agg(F.min("arrived_at").alias("arrived_at"))


KNOWN_ORDER_VALUES = ChangeTable(
    "streaming.known_order_values",
    lambda partitioning: partitioning.by_key("order_id"),
    partial(newest_known, key="order_id"),
)
KNOWN_TRIP_VALUES = ChangeTable(
    "streaming.known_trip_values",
    lambda partitioning: partitioning.by_key("trip_id"),
    partial(newest_known, key="trip_id"),
)
# Index of every order ever linked to each trip, to find a changed trip's orders without scanning the fact table.
TRIP_ORDERS = ChangeTable(
    "streaming.trip_orders",
    lambda partitioning: partitioning.by_key("trip_id"),
    without_repeats,
)
LIVE_FACT = ChangeTable(
    "streaming.fct_orders",
    lambda partitioning: partitioning.by_key("order_id"),
    partial(newest, keys=["order_id"], order=["batch"]),
)
TRIP_ARRIVALS = ChangeTable(
    "streaming.trip_arrivals",
    lambda partitioning: partitioning.by_key("trip_id"),
    _get_first_arrivals,
)
AWAITING_TRIP = "streaming.orders_awaiting_trip"


def _select_known_values(
    state_df: DataFrame, key: str, columns: Sequence[str], loaded_at_alias: str
) -> DataFrame:
    return state_df.selectExpr(
        key,
        *[f"{name}.value AS {name}" for name in columns],
        f"loaded_at AS {loaded_at_alias}",
    )


def _build_fact_rows(order_state_df: DataFrame, trip_state_df: DataFrame) -> DataFrame:
    orders_df = _select_known_values(
        order_state_df, "order_id", ORDER_VALUE_COLUMNS, "order_loaded_at"
    )
    trips_df = _select_known_values(
        trip_state_df, "trip_id", TRIP_VALUE_COLUMNS, "trip_loaded_at"
    )
    derived_columns = {
        "trip_duration_minutes": minutes_between("trip_start_ts", "trip_end_ts"),
        "updated_at": greatest("order_loaded_at", "trip_loaded_at"),
    }
    fact_df = lookup(orders_df, trips_df, "trip_id").withColumns(derived_columns)
    return fact_df.select(
        *[name for name in FCT_ORDERS.names if name in fact_df.columns]
    )


def update_fact(warehouse: Warehouse, batch: DataFrame, number: int) -> None:
    """Merge a batch into the last known order and trip values, then rebuild the affected fact rows."""
    orders_df = clean_order_records(filter_by_feed(batch, ORDER))
    trips_df = clean_trip_records(filter_by_feed(batch, TRIP))
    changes = {
        KNOWN_ORDER_VALUES: tag_non_null_values(
            orders_df, "order_id", ORDER_VALUE_COLUMNS
        ),
        KNOWN_TRIP_VALUES: tag_non_null_values(trips_df, "trip_id", TRIP_VALUE_COLUMNS),
        TRIP_ORDERS: orders_df.filter("trip_id IS NOT NULL").select(
            "trip_id", "order_id"
        ),
    }
    run_concurrently(
        warehouse.spark,
        changes,
        lambda table: table.add_batch(warehouse, table.merge(changes[table]), number),
    )
    changed_trip_orders_df = TRIP_ORDERS.rows_of(
        warehouse, trips_df.select("trip_id")
    ).select("order_id")
    with (
        cached(
            orders_df.select("order_id").union(changed_trip_orders_df).distinct()
        ) as order_ids_df,
        cached(KNOWN_ORDER_VALUES.rows_of(warehouse, order_ids_df)) as order_state_df,
    ):
        trip_state_df = KNOWN_TRIP_VALUES.rows_of(
            warehouse, order_state_df.selectExpr("trip_id.value AS trip_id").distinct()
        )
        LIVE_FACT.add_batch(
            warehouse,
            _build_fact_rows(order_state_df, trip_state_df).withColumn(
                "batch", lit(number)
            ),
            number,
        )


def stream_fct_orders(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain an order fact table with the latest non-null value of each column."""
    warehouse = open_warehouse(spark, root)
    run_stream(
        warehouse,
        LIVE_FACT.name,
        read_feeds(spark, data_dir, [ORDER, TRIP], pace),
        update_fact,
        pace,
    )
    return LIVE_FACT.read(warehouse).drop("batch")


def _find_orders_without_timely_trip(
    orders_df: DataFrame, arrivals: DataFrame
) -> DataFrame:
    return lookup(
        orders_df, arrivals, "trip_id", "left_anti", expr("arrived_at <= deadline")
    ).distinct()


def update_alerts(
    warehouse: Warehouse,
    batch: DataFrame,
    number: int,
    patience: timedelta = TRIP_ARRIVAL_TIMEOUT,
) -> None:
    """Track order records with no trip record known to have arrived by their deadline.

    Alerts are partitioned by trip like the stored arrivals, so only the partitions of the batch's trips are re-evaluated.
    """
    arrivals_table = warehouse.table(TRIP_ARRIVALS.name)
    alerts_table = warehouse.table(AWAITING_TRIP)
    new_arrivals_df = _get_first_arrivals(
        clean_trip_records(filter_by_feed(batch, TRIP)).withColumnRenamed(
            "loaded_at", "arrived_at"
        )
    )
    layout = TRIP_ARRIVALS.add_batch(warehouse, new_arrivals_df, number).layout
    orders_df = (
        clean_order_records(filter_by_feed(batch, ORDER))
        .filter("trip_id IS NOT NULL")
        .select(
            "record_id",
            "order_id",
            "trip_id",
            "loaded_at",
            (col("loaded_at") + patience).alias("deadline"),
        )
    )
    if alerts_version := alerts_table.current():
        partitions = layout.slices_of(
            orders_df.select("trip_id").union(new_arrivals_df.select("trip_id"))
        )
        candidates_df = orders_df.unionByName(
            alerts_table.read(alerts_version, partitions)
        )
        alerts_table.replace_slices(
            alerts_version,
            partitions,
            _find_orders_without_timely_trip(
                candidates_df, arrivals_table.read(slices=partitions)
            ),
        )
    else:
        alerts_table.overwrite(
            _find_orders_without_timely_trip(orders_df, arrivals_table.read()), layout
        )


def stream_orders_awaiting_trip(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    now: datetime | None = None,
) -> DataFrame:
    """Alert on each order record whose trip record did not arrive within three days.

    Returns the alerts whose deadline is before `now`, or all alerts if `now` is omitted.
    """
    warehouse = open_warehouse(spark, root)
    stream_df = read_feeds(spark, data_dir, [ORDER, TRIP], pace)
    run_stream(warehouse, AWAITING_TRIP, stream_df, update_alerts, pace)
    alerts_df = warehouse.table(AWAITING_TRIP).read()
    return (
        alerts_df
        if now is None
        else alerts_df.filter(col("deadline") < timestamp_literal(now))
    )
