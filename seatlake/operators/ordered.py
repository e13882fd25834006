"""Running aggregates and ranks over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    expr,
    floor,
    isnotnull,
    lit,
    log2,
    signum,
    spark_partition_id,
    struct,
)

from seatlake.session import materialize

# A 28-digit decimal spans 93 powers of two, so a group has at most 12,000 blocks to aggregate.
RANK_BLOCKS_PER_DOUBLING = 64


def with_preceding_aggregate(
    df: DataFrame,
    output_column: str,
    agg_fn: Callable[[str], Column],
    value: Column,
    keys: Sequence[str],
    position: Column,
    block: Column,
) -> DataFrame:
    """Add `output_column` by applying `agg_fn` to `value` over all rows with the same `keys` and a lower `position`.

    A plain window would sort each group in one task. Instead, each group is split into blocks:
    `block` must be non-decreasing in `position`. Each block is seeded with the aggregate of the
    preceding blocks, so only a group's block totals are processed in a single task. `agg_fn` must be
    `F.sum`, `F.min` or `F.max`. Positions must be non-null and unique within a group.
    """
    blocked_df = df.withColumns(
        {"_block": block, "_position": position, "_value": value}
    )

    def aggregate_preceding(order: str, *partition_columns: str) -> Column:
        window = Window.partitionBy(*partition_columns).orderBy(asc_nulls_first(order))
        return agg_fn("_value").over(window.rowsBetween(Window.unboundedPreceding, -1))

    block_totals_df = blocked_df.groupBy(*keys, "_block").agg(
        agg_fn("_value").alias("_value")
    )
    prefix_df = block_totals_df.withColumn(
        "_value", aggregate_preceding("_block", *keys)
    ).filter("_value IS NOT NULL")
    return (
        blocked_df.unionByName(prefix_df, allowMissingColumns=True)
        .withColumn(output_column, aggregate_preceding("_position", *keys, "_block"))
        .filter("_position IS NOT NULL")
        .drop("_block", "_position", "_value")
    )


def with_row_number(
    df: DataFrame, output_column: str, order: Sequence[str]
) -> DataFrame:
    """Add a global 1-based row number as `output_column`, sorted by the `order` columns, which must have no ties.

    The blocks are range partitions that Spark picks by sampling, so they are balanced even for skewed values.
    They are materialized because sampling again could produce different boundaries.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    counted_df = with_preceding_aggregate(
        partitioned_df, output_column, F.sum, lit(1), [], struct(*order), col("_range")
    )
    return counted_df.withColumn(
        output_column, coalesce(output_column, lit(0)) + 1
    ).drop("_range")


def compute_descending_ranks(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return one row per group and non-null numeric value, with its `rank`: 1 plus the count of greater values.

    Ties are aggregated before sorting, so even a heavily skewed value adds only one row to the sort.
    """
    counts_df = (
        df.filter(isnotnull(column))
        .groupBy(*keys, column)
        .agg(expr("count(1) AS _ties"))
    )
    signed_log = signum(column) * log2(F.abs(column) + 1)
    block = floor(signed_log * -RANK_BLOCKS_PER_DOUBLING)
    ranked_df = with_preceding_aggregate(
        counts_df, "_greater", F.sum, col("_ties"), keys, -col(column), block
    )
    return ranked_df.select(*keys, column, expr("coalesce(_greater, 0) + 1 AS rank"))
