"""Compare two tables using null-safe equality and exact string matching.

Most rows match and are shuffled only as 128-bit fingerprints. Full rows are shuffled where the fingerprints differ.
Inputs known to fit in one task can be compared without a shuffle by setting `single_partition`.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, isnull, struct, substring
from pyspark.sql.types import AtomicType

from seatlake.functions.text import quoted
from seatlake.operators.joins import KeyFilter
from seatlake.session import materialize


def _get_compare_columns(df_a: DataFrame, exclude: Collection[str]) -> list[str]:
    """Return the columns to compare. They come from the first table, so the second may have extra columns."""
    return [name for name in df_a.columns if name not in exclude]


def fingerprint(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes of `columns`, aliased `_high` and `_low`.

    Spark's hash functions skip nulls, so each value is preceded by a marker that encodes its null positions.
    """
    hash_inputs = []
    for name in columns:
        is_atomic = isinstance(df.schema[name].dataType, AtomicType)
        hash_inputs += [
            f"{'isnull' if is_atomic else 'string'}({quoted(name)})",
            quoted(name),
        ]
    return [
        expr(f"xxhash64({', '.join([repr(half), *hash_inputs])})").alias(half)
        for half in ("_high", "_low")
    ]


def _align_column_types(
    df_a: DataFrame, df_b: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union both tables to coerce them to common types, so that equal values have equal fingerprints."""
    quoted_columns = [quoted(name) for name in columns]
    return df_a.selectExpr(*quoted_columns, "true AS _from_a").union(
        df_b.selectExpr(*quoted_columns, "false")
    )


def _flag_row_presence(
    union_df: DataFrame, single_partition: bool = False
) -> DataFrame:
    """Flag each distinct row with `in_a` and `in_b`. This takes one shuffle, where set operations would take six."""
    union_df = union_df.coalesce(1) if single_partition else union_df
    columns = map(quoted, union_df.drop("_from_a").columns)
    return union_df.groupBy(*columns).agg(
        expr("max(_from_a) AS in_a"), expr("NOT min(_from_a) AS in_b")
    )


def _join_fingerprints(
    df_a: DataFrame,
    df_b: DataFrame,
    key: str,
    exclude: Collection[str],
    how: str,
    *extra_columns: Column,
) -> DataFrame:
    """Like `join_for_comparison`, with a fingerprint and `extra_columns` in place of the compared values."""
    columns = _get_compare_columns(df_a, {key, *exclude})
    union_df = _align_column_types(df_a, df_b, [key, *columns])
    hashed_df = union_df.select(
        key, *fingerprint(union_df, columns), *extra_columns, "_from_a"
    )
    return join_for_comparison(
        hashed_df.filter("_from_a"),
        hashed_df.filter("NOT _from_a"),
        key,
        ["_from_a"],
        how,
    )


def join_for_comparison(
    df_a: DataFrame, df_b: DataFrame, key: str, exclude: Collection[str], how: str
) -> DataFrame:
    """Join on a unique key, with each side's compared values in the structs `a` and `b`."""
    values = struct(*map(quoted, _get_compare_columns(df_a, {key, *exclude})))
    return df_a.select(key, values.alias("a")).join(
        df_b.select(key, values.alias("b")), key, how
    )


def find_differing_keys(
    df_a: DataFrame,
    df_b: DataFrame,
    key: str,
    exclude: Collection[str] = (),
    single_partition: bool = False,
) -> DataFrame:
    """Return the `key` of each distinct row that appears in only one of the tables."""
    columns = _get_compare_columns(df_a, {key, *exclude})
    union_df = _align_column_types(df_a, df_b, [key, *columns])
    hashed_df = union_df.select(key, *fingerprint(union_df, columns), "_from_a")
    return (
        _flag_row_presence(hashed_df, single_partition)
        .filter("in_a != in_b")
        .select(key)
    )


def find_differing_rows(
    df_a: DataFrame,
    df_b: DataFrame,
    exclude: Collection[str] = (),
    key: str | None = None,
) -> DataFrame:
    """Return the distinct rows that appear in only one of the tables, flagged `in_a` or `in_b`.

    If `key` names a compared column, the tables are read twice and full rows are shuffled only for differing keys.
    """
    union_df = _align_column_types(df_a, df_b, _get_compare_columns(df_a, exclude))
    if key:
        union_df = KeyFilter.stored(
            find_differing_keys(df_a, df_b, key, exclude)
        ).matches(union_df)
    return _flag_row_presence(union_df).filter("in_a != in_b")


def summarize_row_diff(
    df_a: DataFrame,
    df_b: DataFrame,
    exclude: Collection[str] = (),
    single_partition: bool = False,
) -> DataFrame:
    """Count the distinct rows for each combination of `in_a` and `in_b`."""
    columns = _get_compare_columns(df_a, exclude)
    union_df = _align_column_types(df_a, df_b, columns)
    presence_df = _flag_row_presence(
        union_df.select(*fingerprint(union_df, columns), "_from_a"), single_partition
    )
    return presence_df.groupBy("in_a", "in_b").agg(expr("count(1) AS row_count"))


def summarize_key_diff(
    df_a: DataFrame, df_b: DataFrame, key: str, exclude: Collection[str] = ()
) -> DataFrame:
    """Return one row counting the `identical`, `changed`, `only_a` and `only_b` keys. `key` must be unique."""
    return _join_fingerprints(df_a, df_b, key, exclude, "full").selectExpr(
        "count_if(a = b) AS identical",
        "count_if(a != b) AS changed",
        "count_if(b IS NULL) AS only_a",
        "count_if(a IS NULL) AS only_b",
    )


def summarize_column_diff(
    df_a: DataFrame, df_b: DataFrame, key: str, exclude: Collection[str] = ()
) -> DataFrame:
    """Count matches and mismatches per column for the keys present in both tables. Each table is read twice."""
    outcomes = {
        "equal_values": "a.{0} = b.{0}",
        "both_null": "a.{0} IS NULL AND b.{0} IS NULL",
        "null_in_a": "a.{0} IS NULL AND b.{0} IS NOT NULL",
        "null_in_b": "a.{0} IS NOT NULL AND b.{0} IS NULL",
        "different_values": "a.{0} != b.{0}",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN {code}"
        for code, condition in enumerate(outcomes.values())
    )
    columns = _get_compare_columns(df_a, {key, *exclude})
    outcome_codes = [
        expr(f"CASE {when_clauses.format(quoted(name))} END").alias(name)
        for name in columns
    ]
    # When two rows match, each column is either equal (code 0) or null in both (code 1).
    null_mask = concat(
        *[expr(f"IF({quoted(name)} IS NULL, '1', '0')") for name in columns]
    ).alias("_nulls")
    joined_df = _join_fingerprints(df_a, df_b, key, exclude, "inner", null_mask)
    differing_key = expr(f"IF(a = b, NULL, {quoted(key)})").alias(key)
    counts_df = materialize(
        joined_df.groupBy(differing_key, "a._nulls").agg(expr("count(1) AS _rows"))
    )
    equal_df = counts_df.filter(isnull(key)).select(
        *[
            substring("_nulls", pos, 1).cast("int").alias(name)
            for pos, name in enumerate(columns, 1)
        ],
        "_rows",
    )
    diff_keys = KeyFilter.of(counts_df.select(key).dropna())
    diff_df = join_for_comparison(
        diff_keys.matches(df_a), diff_keys.matches(df_b), key, exclude, "inner"
    ).filter("a != b")
    # There are few distinct mismatch patterns, so aggregate by pattern before unpivoting.
    patterns_df = (
        diff_df.groupBy(*outcome_codes)
        .agg(expr("count(1) AS _rows"))
        .unionByName(equal_df)
    )
    zero_count_df = df_a.sparkSession.sql("SELECT 0L AS _rows")
    return (
        patterns_df.unionByName(zero_count_df, allowMissingColumns=True)
        .unpivot("_rows", [quoted(name) for name in columns], "column_name", "_code")
        .groupBy("column_name")
        .agg(
            *[
                expr(f"sum(IF(_code = {code}, _rows, 0)) AS {name}")
                for code, name in enumerate(outcomes)
            ]
        )
    )
