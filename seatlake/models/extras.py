"""Fields not covered by the staging models: paid flags, locally formatted timestamps and booking keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatlake.functions.keys import surrogate_key
from seatlake.functions.parsing import (
    evaluate_once,
    read_flag,
    parse_formatted_timestamp,
)
from seatlake.models.full_refresh import build_lazy_models
from seatlake.operators.joins import lookup
from seatlake.operators.records import find_duplicate_keys
from seatlake.sources.raw import ORDER, read_raw
from seatlake.sources.sheets import parse_sheets
from seatlake.sources.uploads import filter_selected_uploads, read_uploads

LOCAL_TIME_FORMAT = "dd.MM.yyyy HH:mm"


def paid_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the free-form 'paid' cell of uploaded orders into a nullable boolean."""
    orders = parse_sheets(
        filter_selected_uploads(read_uploads(spark, data_dir), [ORDER])
    )
    return (
        orders.withColumn("cells", evaluate_once(orders.cells))
        .filter("map_contains_key(cells, 'paid')")
        .selectExpr(
            "file_id", "cells['order_id'] AS order_id", "cells['paid'] AS paid_text"
        )
        .withColumn("paid", read_flag("paid_text"))
    )


def trip_starts_by_format(
    spark: SparkSession, data_dir: str, time_format: str = LOCAL_TIME_FORMAT
) -> DataFrame:
    """Parse each trip record's start in both ISO format and `time_format` to recover values that staging drops."""
    trip_starts = (
        read_raw(spark, data_dir)["raw_trip"]
        .select("record_id", "start_timestamp")
        .distinct()
    )
    return trip_starts.withColumns(
        {
            "default_ts": parse_formatted_timestamp("start_timestamp"),
            "formatted_ts": parse_formatted_timestamp("start_timestamp", time_format),
        }
    )


def booking_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each order's trip, seat and customer into a surrogate key, and count the orders sharing that key."""
    orders = build_lazy_models(spark, data_dir).orders()
    order_keys = orders.select(
        "order_id",
        surrogate_key("trip_id", "seat_no", "customer_id").alias("booking_key"),
    )
    return lookup(
        order_keys, find_duplicate_keys(order_keys, ["booking_key"]), "booking_key"
    ).selectExpr("order_id", "booking_key", "coalesce(row_count, 1) AS orders_with_key")
