"""Join and union helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import broadcast, coalesce, col, expr, isnotnull, isnull
from pyspark.sql.types import IntegralType

from seatlake.functions.text import quoted
from seatlake.operators.id_sets import BROADCAST_WORD_LIMIT, IdSet, is_id_column
from seatlake.session import materialize

# Two million 64-bit keys produce a hash table of well under 100 MB.
BROADCAST_KEY_LIMIT = 2_000_000

# `lookup`, or an alternative implementation that returns the same rows.
LookupFn = Callable[..., DataFrame]

# `lookup_all`, or an alternative implementation that returns the same rows.
MultiLookupFn = Callable[[DataFrame, Mapping[str, DataFrame], str], DataFrame]


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    join_condition = expr(
        " AND ".join(f"{quoted(key)} <=> {alias}" for key, alias in aliases.items())
    )
    if condition is not None:
        join_condition &= condition
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def lookup(
    rows: DataFrame,
    reference: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Join `rows` many-to-one to the `reference` table on `keys`. Null keys never match.

    There is no broadcast hint: Spark broadcasts `reference` only if it estimates it to be small.
    Otherwise adaptive query execution splits the partition of a skewed key, including null, across
    tasks. That requires each side of the join to have its own shuffle, which Spark would skip for a
    reference that was just deduplicated or aggregated by the same key. Null-safe equality hashes
    differently from the plain key, which forces that shuffle on both sides.

    Rows whose first key is null would all go to one partition. To avoid this skew, set
    `spread_nulls_by` to a column of the same type, such as the row id, to salt the null keys with.
    """
    keys = [keys] if isinstance(keys, str) else keys
    lookup_df = reference.filter(
        " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
    )
    if spread_nulls_by is None:
        return null_safe_join(rows, lookup_df, keys, how, condition)
    has_key = isnotnull(quoted(keys[0]))
    salted_df = rows.withColumn(
        "_spread_key", coalesce(quoted(keys[0]), quoted(spread_nulls_by))
    )
    lookup_df = lookup_df.withColumnRenamed(keys[0], "_spread_key")
    condition = has_key if condition is None else has_key & condition
    return null_safe_join(
        salted_df, lookup_df, ["_spread_key", *keys[1:]], how, condition
    ).drop("_spread_key")


def lookup_all(
    rows: DataFrame, references: Mapping[str, DataFrame], spread_nulls_by: str
) -> DataFrame:
    """Apply a left `lookup` for each entry in `references`, which maps a join key to its reference table."""
    for key, reference in references.items():
        rows = lookup(rows, reference, key, spread_nulls_by=spread_nulls_by)
    return rows


def broadcast_if_small(
    ids: DataFrame, row_count: int, limit: int = BROADCAST_KEY_LIMIT
) -> DataFrame:
    """Add a broadcast hint if `ids` has only integer columns and at most `limit` values in total.

    A large table can then be filtered by these ids in one scan, without a shuffle. String columns
    have no known size and are never hinted.
    """
    is_fixed_width = all(
        isinstance(field.dataType, IntegralType) for field in ids.schema
    )
    return (
        broadcast(ids)
        if is_fixed_width and row_count * len(ids.columns) <= limit
        else ids
    )


def _key_stats_exprs(keys: DataFrame) -> list[Column]:
    """Return aggregates for the key `count` and, if the first column is integral, its `low` and `high` bounds."""
    first_field = keys.schema[0]
    range_expr = (
        quoted(first_field.name)
        if isinstance(first_field.dataType, IntegralType)
        else "bigint(NULL)"
    )
    return [
        expr("count(1) AS count"),
        expr(f"min({range_expr}) AS low"),
        expr(f"max({range_expr}) AS high"),
    ]


@dataclass(frozen=True)
class KeyFilter:
    """Filters rows by a set of keys, avoiding a shuffle when the keys are few enough to broadcast.

    Matching is null-safe. Large sets of integer ids use a bitmap, which packs up to 64 ids per row.
    """

    keys: DataFrame
    low: int | None
    high: int | None
    bitmap: IdSet | None

    @classmethod
    def of(cls, keys: DataFrame) -> KeyFilter:
        """Build a filter from keys that are cheap to recompute."""
        return cls._counted(keys, *keys.agg(*_key_stats_exprs(keys)).first())

    @classmethod
    def stored(cls, keys: DataFrame) -> KeyFilter:
        """Build a filter from keys that are expensive to compute, materializing and counting them in one job."""
        observation = Observation()
        materialized_df = materialize(
            keys.observe(observation, *_key_stats_exprs(keys))
        )
        return cls._counted(materialized_df, **observation.get)

    @classmethod
    def _counted(
        cls, keys: DataFrame, count: int, low: int | None, high: int | None
    ) -> KeyFilter:
        use_bitmap = (
            count > BROADCAST_WORD_LIMIT and low is not None and len(keys.columns) == 1
        )
        return cls(
            broadcast_if_small(keys, count),
            low,
            high,
            IdSet.of(keys, BROADCAST_KEY_LIMIT) if use_bitmap else None,
        )

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        key_columns = self.keys.columns
        if self.bitmap and is_id_column(rows, key_columns[0]):
            return self.bitmap.search(rows, key_columns[0], how)
        return null_safe_join(rows, self.keys, key_columns, how)

    def matches(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match one of the keys (semi join)."""
        first_key = col(quoted(self.keys.columns[0]))
        pruned_df = (
            rows
            if self.low is None
            else rows.filter(first_key.between(self.low, self.high) | isnull(first_key))
        )
        return self._join(pruned_df, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match none of the keys (anti join)."""
        return self._join(rows, "left_anti")


def with_keys_in(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of `keys` on all its columns, using null-safe equality.

    The keys are counted first. A small set is broadcast to avoid shuffling `rows`, and the range of
    an integer key is pushed down to the scan, which then skips the row groups of older ids.
    """
    return KeyFilter.of(keys).matches(rows)


def with_stored_keys_in(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Like `with_keys_in`, for keys that are expensive to compute: one job materializes and counts them."""
    return KeyFilter.stored(keys).matches(rows)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
