"""Partition-wise join of two date-partitioned tables in which nearly all matching rows share a date."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    first,
    isnotnull,
    isnull,
    struct,
    unix_date,
)

from seatlake.functions.text import quoted
from seatlake.operators.batches import get_batched_partitions, process_in_batches
from seatlake.operators.joins import lookup, with_stored_keys_in
from seatlake.session import materialize
from seatlake.storage.packed_operators import fits_broadcast, lookup_packed

# Estimated size of a row in Parquet, which results in about a million rows per task.
ESTIMATED_ROW_BYTES = 32


def _estimate_bytes_by_day(rows: DataFrame, date: str) -> Counter[int]:
    counts_df = rows.filter(isnotnull(date)).groupBy(unix_date(date)).count()
    return Counter(
        {day: count * ESTIMATED_ROW_BYTES for day, count in counts_df.collect()}
    )


def _date_in_days(date: str, days: Collection[int]) -> Column:
    return expr(
        f"{quoted(date)} IN ({', '.join(f'date_from_unix_date({day})' for day in days)})"
    )


def lookup_by_day(
    rows: DataFrame,
    reference: DataFrame,
    key: str,
    spread_nulls_by: str,
    date: str,
    reference_date: str,
) -> DataFrame:
    """Left join like `lookup_packed`, for a reference with unique keys and inputs that can be pruned by date.

    Each task reads the same dates from both sides and joins them locally. A row may only be shuffled if
    its date is null, its key has no match on that date, or its date has too much data for a single task.
    """
    if date not in rows.columns or reference_date not in reference.columns:
        return lookup_packed(rows, reference, key, spread_nulls_by)
    reference = reference.filter(isnotnull(quoted(key)))
    if fits_broadcast(reference):
        return lookup(rows, broadcast(reference), key, spread_nulls_by=spread_nulls_by)

    spark = rows.sparkSession
    reference_sizes = _estimate_bytes_by_day(reference, reference_date)
    sizes = {
        day: size + reference_sizes[day]
        for day, size in _estimate_bytes_by_day(rows, date).items()
    }
    batched_days = get_batched_partitions(spark, sizes)
    if not batched_days:
        return lookup_packed(rows, reference, key, spread_nulls_by)
    left_columns = [quoted(name) for name in rows.columns]
    values = struct(*map(quoted, reference.drop(key).columns))
    lookup_df = reference.select(
        quoted(key), col(reference_date).alias(date), values.alias("_offer")
    )
    union_df = rows.unionByName(lookup_df, allowMissingColumns=True)
    # A join would shuffle, as Spark estimates each side at its full table size. A window stays in the single partition.
    lookup_value = first("_offer", ignorenulls=True).over(
        Window.partitionBy(quoted(key), date)
    )

    def join_batch(days: Collection[int], single_task: bool) -> DataFrame:
        batch_df = union_df.filter(
            _date_in_days(date, days) if single_task else "false"
        ).coalesce(1)
        return batch_df.withColumn("_found", lookup_value).filter("_offer IS NULL")

    same_day_df = process_in_batches(spark, sizes, join_batch)
    unmatched_df = materialize(
        same_day_df.filter("_found IS NULL").select(*left_columns)
    )
    remaining_df = rows.filter(
        isnull(date) | ~_date_in_days(date, batched_days)
    ).unionByName(unmatched_df)
    pruned_reference_df = with_stored_keys_in(
        reference, remaining_df.select(quoted(key)).distinct()
    )
    fallback_df = lookup_packed(remaining_df, pruned_reference_df, key, spread_nulls_by)
    return (
        same_day_df.filter("_found IS NOT NULL")
        .select(*left_columns, "_found.*")
        .unionByName(fallback_df)
    )
