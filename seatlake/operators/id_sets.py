"""Bitmap sets of integer ids, for testing wide rows against many ids without shuffling the rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit
from pyspark.sql.types import IntegralType

from seatlake.functions.text import quoted
from seatlake.session import materialize

# This many bitmap words produce a hash table of about 16 MB, small enough for an executor to hold dozens.
BROADCAST_WORD_LIMIT = 250_000

# Word index reserved for null: the first index past the range used by 64-bit ids.
NULL_WORD_INDEX = 1 << 57


def is_id_column(df: DataFrame, column: str) -> bool:
    """Return whether `column` has an integral type, as `IdSet` requires."""
    return isinstance(df.schema[column].dataType, IntegralType)


def _word_index(column: str) -> Column:
    return expr(f"coalesce(shiftright(bigint({quoted(column)}), 6), {NULL_WORD_INDEX})")


def _bit_mask(column: str) -> Column:
    return expr(f"shiftleft(1L, int(coalesce({quoted(column)} & 63, 0)))")


def _is_bit_set(column: str) -> Column:
    return col("_bits").bitwiseAND(_bit_mask(column)) != 0


def _build_bitmap_words(ids_df: DataFrame) -> DataFrame:
    (column,) = ids_df.columns
    grouped_by_word = ids_df.groupBy(_word_index(column).alias("_word"))
    return grouped_by_word.agg(
        bit_or(_bit_mask(column)).alias("_bits"), expr("count(1) AS _rows")
    )


@dataclass(frozen=True)
class IdSet:
    """An exact set of ids, including null, with one row per non-empty bitmap word of 64 consecutive ids.

    The words are broadcast only if their count is within a limit; otherwise a sort-merge join is used. The
    join hint is explicit because ids take about twenty times more space in a hash table than in Parquet.
    """

    words: DataFrame

    @classmethod
    def of(
        cls, ids_df: DataFrame, limit: int = BROADCAST_WORD_LIMIT, store: bool = True
    ) -> IdSet:
        """Build a set from a single-column DataFrame. If `store` is false, it is recomputed on every use."""
        return cls._counted(_build_bitmap_words(ids_df).drop("_rows"), limit, store)

    @classmethod
    def around_repeats(
        cls, ids_df: DataFrame, limit: int = BROADCAST_WORD_LIMIT
    ) -> IdSet:
        """Build a superset of the duplicate ids from all words that have more input rows than set bits."""
        return cls._counted(
            _build_bitmap_words(ids_df)
            .filter("_rows > bit_count(_bits)")
            .drop("_rows"),
            limit,
            store=False,
        )

    @classmethod
    def _counted(cls, words_df: DataFrame, limit: int, store: bool) -> IdSet:
        if store:
            observation = Observation()
            words_df = materialize(
                words_df.observe(observation, expr("count(1) AS words"))
            )
            word_count = observation.get["words"]
        else:
            word_count = words_df.count()
        return cls(
            (words_df if word_count else words_df.limit(0)).hint(
                "broadcast" if word_count <= limit else "merge"
            )
        )

    def search(self, df: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
        """Return the rows whose `column` is in the set, or is not in the set if `how` is 'left_anti'."""
        return df.join(
            self.words, (_word_index(column) == col("_word")) & _is_bit_set(column), how
        )

    def flag(self, df: DataFrame, column: str, output_column: str) -> DataFrame:
        """Add a boolean `output_column` indicating whether each row's `column` is in the set."""
        joined_df = df.join(self.words, _word_index(column) == col("_word"), "left")
        return joined_df.withColumn(
            output_column, coalesce(_is_bit_set(column), lit(False))
        ).drop("_word", "_bits")
