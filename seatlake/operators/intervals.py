"""Overlaps and coverage of half-open intervals, given as the integer columns `start` < `end`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from seatlake.operators.joins import lookup
from seatlake.operators.ordered import with_preceding_aggregate

# Cell width grows by a factor of 2 ** 3 from one grid level to the next.
GRID_STEP_BITS = 3


def find_overlapping_pairs(
    intervals_df: DataFrame, key: str, id_column: str
) -> DataFrame:
    """Return one row per pair of overlapping intervals with the same key: `id_a` < `id_b`, `start` and `end`.

    When two intervals overlap, one starts inside the other. Each interval is therefore binned on a grid
    whose cell width is at most the interval's length, where it spans at most nine cells, and is joined to
    the intervals that start in those cells. The cost scales with the number of overlaps rather than the
    group size, and a very long interval explodes into no more rows than a short one.
    """
    grid_expr = f"CAST((length(bin(end - start)) - 1) div {GRID_STEP_BITS} * {GRID_STEP_BITS} AS INT) AS grid"
    spans_df = intervals_df.selectExpr(
        key, f"struct(start, {id_column} AS id, end) AS span", grid_expr
    )
    covered_cells_df = spans_df.selectExpr(
        key,
        "grid",
        "span AS earlier",
        "explode(sequence(shiftright(span.start, grid), shiftright(span.end - 1, grid))) AS cell",
    )
    grid_levels_df = spans_df.select(key, "grid").distinct()
    start_cells_df = lookup(
        spans_df.drop("grid"), grid_levels_df, key, "inner"
    ).selectExpr(key, "grid", "span AS later", "shiftright(span.start, grid) AS cell")
    return (
        covered_cells_df.join(start_cells_df, [key, "grid", "cell"])
        .filter("earlier < later AND later.start < earlier.end")
        .selectExpr(
            key,
            "least(earlier.id, later.id) AS id_a",
            "greatest(earlier.id, later.id) AS id_b",
            "later.start AS start",
            "least(earlier.end, later.end) AS end",
        )
    )


def compute_interval_coverage(
    intervals_df: DataFrame, keys: Sequence[str], block_size: int
) -> DataFrame:
    """Compute each group's number of `intervals`, `total` length, `covered` length and `longest_gap`.

    An interval adds coverage only past the maximum end of the intervals that start before it. Groups are
    processed in blocks of `block_size` start positions; `blocks` counts those in which an interval starts.
    """
    by_start_df = intervals_df.groupBy(*keys, "start").agg(
        expr("max(end) AS end"),
        expr("count(1) AS intervals"),
        expr("sum(end - start) AS total"),
    )
    blocked_df = by_start_df.withColumn(
        "block", expr(f"start - pmod(start, {block_size})")
    )
    running_max_df = with_preceding_aggregate(
        blocked_df, "reach", F.max, col("end"), keys, col("start"), col("block")
    )
    return running_max_df.groupBy(*keys).agg(
        expr("sum(intervals) AS intervals"),
        expr("count(DISTINCT block) AS blocks"),
        expr("sum(total) AS total"),
        expr("sum(greatest(end - greatest(start, reach), 0)) AS covered"),
        expr("max(greatest(start - reach, 0)) AS longest_gap"),
    )
