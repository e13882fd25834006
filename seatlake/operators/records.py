"""Deduplicate and merge the records that a source sends for the same entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr

INGESTION_ORDER = ("loaded_at", "record_id")


def _first_per_key(
    records: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Keep the first record for each key.

    Spark plans `row_number() = 1` as a window group limit that also runs before the shuffle. Each input
    partition therefore shuffles at most one record per key, however skewed the key is. Unlike with
    an aggregate over a struct, unused columns are still pruned from the scan.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return records.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def newest(
    records: DataFrame, keys: Sequence[str], order: Sequence[str] = INGESTION_ORDER
) -> DataFrame:
    """Return the latest record for each key, according to `order`."""
    return _first_per_key(records, keys, [desc(name) for name in order])


def oldest(
    records: DataFrame, keys: Sequence[str], order: Sequence[str] = INGESTION_ORDER
) -> DataFrame:
    """Return the earliest record for each key, according to `order`."""
    return _first_per_key(records, keys, [asc(name) for name in order])


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the combinations of `keys` that occur more than once, with their `row_count` and any `agg_exprs`."""
    return (
        df.groupBy(*keys)
        .agg(expr("count(1) AS row_count"), *agg_exprs)
        .filter("row_count > 1")
    )


def tag_non_null_values(
    records: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Wrap each non-null value in a struct with its record's ingestion order, as `newest_known` requires."""
    order_fields = ", ".join(INGESTION_ORDER)
    tagged_exprs = [
        f"IF({name} IS NULL, NULL, struct({order_fields}, {name} AS value)) AS {name}"
        for name in columns
    ]
    return records.selectExpr(key, "loaded_at", *tagged_exprs)


def newest_known(stamped: DataFrame, key: str) -> DataFrame:
    """Return the latest non-null value of each column and the maximum `loaded_at` for each key.

    The result has the same schema as the input, so it can be merged again with later records, in any
    order and any number of times. Each column's value is in its `value` struct field.
    """
    return stamped.groupBy(key).agg(
        *[F.max(name).alias(name) for name in stamped.columns if name != key]
    )
