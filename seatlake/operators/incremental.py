"""Select the rows for an incremental load and upsert them into stored rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, unix_micros

from seatlake.functions.text import quoted
from seatlake.functions.times import EPOCH, from_micros, timestamp_literal
from seatlake.operators.joins import KeyFilter, LookupFn, null_safe_join


@dataclass(frozen=True)
class TimeBounds:
    """A time range from `start` (inclusive) to `end` (exclusive), open-ended if `end` is None."""

    start: datetime
    end: datetime | None = None

    def hold(self, timestamp: Column) -> Column:
        """Test whether `timestamp` is within the bounds. They are literals, to allow Parquet predicate pushdown."""
        at_or_after_start = timestamp >= timestamp_literal(self.start)
        return (
            at_or_after_start
            if self.end is None
            else at_or_after_start & (timestamp < timestamp_literal(self.end))
        )


@dataclass(frozen=True)
class LoadWindow:
    """The time window a run loads: a rolling lookback, or a backfill if both its start and end are set."""

    lookback: timedelta
    backfill_start: datetime | None = None
    backfill_end: datetime | None = None

    @property
    def is_backfill(self) -> bool:
        return self.backfill_start is not None and self.backfill_end is not None

    def bounds(self, high_water_mark: datetime | None) -> TimeBounds:
        """Return the time range to load, given the target table's high-water mark.

        The lookback is relative to the high-water mark rather than wall-clock time, so a delayed run
        misses no data. The trade-off is that one far-future timestamp shifts the window for all rows.
        """
        if self.is_backfill:
            return TimeBounds(self.backfill_start, self.backfill_end)
        if high_water_mark is None:
            return TimeBounds(EPOCH)
        return TimeBounds(
            high_water_mark - min(self.lookback, high_water_mark - datetime.min)
        )


def get_high_water_mark(df: DataFrame, column: str) -> datetime | None:
    """Return the latest timestamp in `column`, or None if there is none."""
    micros = df.agg(unix_micros(F.max(column))).first()[0]
    return None if micros is None else from_micros(micros)


def within(
    df: DataFrame, column: str, bounds: TimeBounds, keep_nulls: bool = False
) -> DataFrame:
    """Return the rows whose `column` is within `bounds`."""
    in_bounds = bounds.hold(col(column))
    return df.filter(in_bounds | isnull(column) if keep_nulls else in_bounds)


def upsert(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    changed: KeyFilter | None = None,
) -> DataFrame:
    """Replace the stored rows for each changed key and insert rows for new keys. No keys are deleted.

    Pass `changed` to reuse an existing `KeyFilter` for the keys of `changes`.
    """
    changed = changed or KeyFilter.of(changes.select(*keys))
    return changed.others(stored).unionByName(changes)


def paired(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on `keys` with null-safe equality. Uses a sort-merge join, as neither side is assumed to be small."""
    return null_safe_join(left, right.hint("merge"), keys, "inner")


def upsert_keeping_known(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    overwrite: Sequence[str] = (),
    changed: KeyFilter | None = None,
    pair: LookupFn = paired,
) -> DataFrame:
    """Like `upsert`, but a null in `changes` preserves the stored value, except in `overwrite` columns.

    Only rows whose keys exist on both sides are joined, using the join function `pair`.
    """
    changed = changed or KeyFilter.of(changes.select(*keys))
    matched_df = changed.matches(stored)
    matched_keys = KeyFilter.stored(matched_df.select(*keys))
    aliases = {
        name: f"_known_{index}"
        for index, name in enumerate(stored.columns)
        if name not in (*keys, *overwrite)
    }
    previous_df = matched_df.select(*map(quoted, [*keys, *aliases])).withColumnsRenamed(
        aliases
    )

    def build_merge_expr(name: str) -> str:
        column = quoted(name)
        return (
            f"coalesce({column}, {aliases[name]}) AS {column}"
            if name in aliases
            else column
        )

    updated_df = pair(matched_keys.matches(changes), previous_df, keys).selectExpr(
        *map(build_merge_expr, stored.columns)
    )
    inserted_df = matched_keys.others(changes).select(*map(quoted, stored.columns))
    return changed.others(stored).unionByName(updated_df).unionByName(inserted_df)
