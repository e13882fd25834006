"""Star schema: two SCD Type 1 dimensions and the order fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seatlake.functions.times import (
    latest_change_timestamp,
    minutes_between,
    timestamp_literal,
)
from seatlake.operators.incremental import TimeBounds
from seatlake.operators.joins import LookupFn, lookup, with_stored_keys_in
from seatlake.session import materialize

# SQL predicates for orders that occupy a seat and orders that have released theirs.
IS_SOLD = "order_status IN ('Booked', 'Finished')"
CANCELLED = "order_status IN ('Cancelled', 'Refunded')"


def customer_dimension(
    stg_customer: DataFrame, stg_customer_group: DataFrame, join: LookupFn = lookup
) -> DataFrame:
    """Join customers to their group attributes. Contact data is not propagated beyond staging."""
    customers = stg_customer.select("customer_id", "customer_group_id", "customer_name")
    groups = stg_customer_group.withColumnRenamed(
        "registry_number", "customer_group_registry_number"
    )
    return join(customers, groups, "customer_group_id", spread_nulls_by="customer_id")


def airplane_dimension(
    stg_airplane: DataFrame, stg_airplane_model: DataFrame
) -> DataFrame:
    """Join airplanes to their model specifications, which are null for models missing from the catalog."""
    return lookup(
        stg_airplane, stg_airplane_model.drop("manufacturer", "model"), "model_key"
    )


def order_fact(
    stg_order: DataFrame, stg_trip: DataFrame, join: LookupFn = lookup
) -> DataFrame:
    """Join orders to their trips, setting `updated_at` to the later of the order and trip updates."""
    duration = minutes_between("trip_start_ts", "trip_end_ts")
    trips = stg_trip.withColumn("trip_duration_minutes", duration).withColumnRenamed(
        "updated_at", "trip_updated_at"
    )
    return (
        join(stg_order, trips, "trip_id", spread_nulls_by="order_id")
        .withColumn(
            "updated_at", latest_change_timestamp("updated_at", "trip_updated_at")
        )
        .drop("trip_updated_at", "trip_start_date")
    )


def _get_changed_orders(
    bounds: TimeBounds, stg_order: DataFrame, stg_trip: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return orders staged since `bounds.start` and, separately, older orders whose trip was staged since then."""
    is_changed = TimeBounds(bounds.start).hold(col("updated_at"))
    affected_orders = with_stored_keys_in(
        stg_order.filter(~is_changed), stg_trip.filter(is_changed).select("trip_id")
    )
    return stg_order.filter(is_changed), affected_orders


def changed_orders(
    bounds: TimeBounds, stg_order: DataFrame, stg_trip: DataFrame
) -> DataFrame:
    """Return orders where the order or its trip has changed since `bounds.start`."""
    recent_orders, affected_orders = _get_changed_orders(bounds, stg_order, stg_trip)
    return recent_orders.unionByName(affected_orders)


def fact_inputs_within(
    bounds: TimeBounds, stg_order: DataFrame, stg_trip: DataFrame
) -> list[DataFrame]:
    """Return orders where the order or its trip has changed since `bounds.start`, and the trips they reference.

    The fact's `updated_at` depends on both sides of the join, so Spark cannot push the lookback filter
    below it and would shuffle every order and trip on each run. Older orders on changed trips are
    materialized once, because finding them scans the full history. Recent orders are read directly
    from the table, where file statistics allow data skipping.

    A fact row is never older than its order, so orders staged after the end of a backfill are excluded.
    """
    if bounds.end is not None:
        stg_order = stg_order.filter(col("updated_at") < timestamp_literal(bounds.end))
    recent_orders, affected_orders = _get_changed_orders(bounds, stg_order, stg_trip)
    orders = recent_orders.unionByName(materialize(affected_orders))
    return [orders, with_stored_keys_in(stg_trip, orders.select("trip_id").distinct())]
