"""Denormalized orders mart for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from seatlake.operators.compare import fingerprint
from seatlake.operators.id_sets import IdSet
from seatlake.operators.incremental import TimeBounds, within
from seatlake.operators.joins import MultiLookupFn, lookup, lookup_all


def orders_mart(
    fct_orders: DataFrame,
    dim_customer: DataFrame,
    dim_airplane: DataFrame,
    join: MultiLookupFn = lookup_all,
) -> DataFrame:
    """Join customer and airplane attributes to the fact table without dropping or duplicating orders.

    Customers are joined last because their names would add the most data to a subsequent shuffle.
    """
    return join(
        fct_orders,
        {"airplane_id": dim_airplane, "customer_id": dim_customer},
        "order_id",
    )


def orders_mart_with_route(
    fct_orders: DataFrame,
    dim_customer: DataFrame,
    dim_airplane: DataFrame,
    join: MultiLookupFn = lookup_all,
) -> DataFrame:
    """Build revision 2 of the mart, which adds a `route` label and drops `max_weight`."""
    route = concat("origin_city", lit(" - "), "destination_city")
    return (
        orders_mart(fct_orders, dim_customer, dim_airplane, join)
        .drop("max_weight")
        .withColumn("route", route)
    )


def changed_facts(
    bounds: TimeBounds, fct_orders: DataFrame, *dimensions: DataFrame
) -> DataFrame:
    """Return the fact rows updated within `bounds`. Dimension-only changes do not select any rows."""
    return within(fct_orders, "updated_at", bounds)


def mart_inputs_within(
    bounds: TimeBounds, fct_orders: DataFrame, *dimensions: DataFrame
) -> list[DataFrame]:
    """Return the mart's inputs with the fact table filtered to `bounds`.

    Spark cannot push this filter below a packed lookup.
    """
    return [changed_facts(bounds, fct_orders), *dimensions]


def _find_stale_ids(mart: DataFrame, dimension: DataFrame, key: str) -> IdSet:
    """Return the `key` values for which any mart row's attributes differ from a lookup in `dimension`."""
    attributes = [
        name for name in dimension.columns if name != key and name in mart.columns
    ]
    mart_hashes = mart.select(key, *fingerprint(mart, attributes)).distinct()
    joined = lookup(mart_hashes, dimension, key)
    hash_high, hash_low = fingerprint(joined, attributes)
    return IdSet.of(
        joined.filter(
            (hash_high != mart_hashes["_high"]) | (hash_low != mart_hashes["_low"])
        ).select(key)
    )


def repair_stale_rows(
    mart: DataFrame, dim_customer: DataFrame, dim_airplane: DataFrame
) -> DataFrame:
    """Return the mart rows that have stale dimension attributes, updated to the current values.

    Stale customer and airplane ids are identified first, so full rows are shuffled only for those ids.
    """
    flagged = _find_stale_ids(mart, dim_customer, "customer_id").flag(
        mart, "customer_id", "_old_customer"
    )
    flagged = _find_stale_ids(mart, dim_airplane, "airplane_id").flag(
        flagged, "airplane_id", "_old_airplane"
    )
    candidates = flagged.filter("_old_customer OR _old_airplane")
    dimension_columns = set(dim_customer.columns + dim_airplane.columns) - {
        "customer_id",
        "airplane_id",
    }
    attributes = [name for name in mart.columns if name in dimension_columns]
    facts = candidates.withColumnsRenamed(
        {name: f"stored_{name}" for name in attributes}
    )
    is_unchanged = " AND ".join(f"{name} <=> stored_{name}" for name in attributes)
    return (
        orders_mart(facts, dim_customer, dim_airplane)
        .filter(f"NOT ({is_unchanged})")
        .select(*mart.columns)
    )
