"""Join and deduplication operators that shuffle stored rows in compressed blocks.

Each operator measures its input first, so the input should be cheap to rescan. Keys are then hashed
into enough buckets to keep each one small, and Spark shuffles the blocks by bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import BinaryType, IntegralType, StringType, StructType

from seatlake.functions.text import quoted
from seatlake.operators.id_sets import is_id_column
from seatlake.operators.incremental import paired
from seatlake.operators.joins import BROADCAST_KEY_LIMIT, lookup, null_safe_join
from seatlake.operators.records import INGESTION_ORDER, newest
from seatlake.session import materialize
from seatlake.storage.packing import make_block_reader, packed

# Broadcast threshold for a reference table's in-memory size, which may be ten times its size on disk.
BROADCAST_BYTES = 10 << 20

# Inputs with at most this many records use a regular shuffle, which avoids the round trips through Python.
FEW_RECORDS = 100_000

# The equivalent threshold, in bytes in memory, for joining rows to their changes.
SMALL_JOIN_BYTES = 4 << 20

# Upper bounds on the average bucket size, in input rows and in bytes of reference data.
BUCKET_ROWS = 250_000
BUCKET_BYTES = 32 << 20


def _estimate_memory_size(rows: DataFrame) -> Row:
    """Return the row count (`rows`) and the estimated total size (`bytes`) and maximum row size (`widest`)."""
    varlen_columns = [
        column.name
        for column in rows.schema
        if isinstance(column.dataType, StringType | BinaryType)
    ]
    widths = [
        f"{8 * len(rows.columns)}L",
        *(f"coalesce(octet_length({quoted(name)}), 0)" for name in varlen_columns),
    ]
    aggs = (
        "count(1) AS rows",
        "coalesce(sum(width), 0) AS bytes",
        "coalesce(max(width), 0) AS widest",
    )
    return rows.selectExpr(f"{' + '.join(widths)} AS width").selectExpr(*aggs).first()


def fits_broadcast(reference: DataFrame) -> bool:
    """Return whether a reference table is small enough in memory to broadcast."""
    return _estimate_memory_size(reference).bytes <= BROADCAST_BYTES


def _can_dictionary_encode(reference: DataFrame, key: str, size: Row) -> bool:
    """Return whether the IDs and the distinct value combinations (strings and integers only) can both be broadcast."""
    values = reference.drop(key)
    encodable = values.columns and all(
        isinstance(field.dataType, IntegralType | StringType) for field in values.schema
    )
    if (
        not encodable
        or not is_id_column(reference, key)
        or size.rows > BROADCAST_KEY_LIMIT
    ):
        return False
    cardinality = values.agg(
        approx_count_distinct(xxhash64(*map(quoted, values.columns)))
    ).first()[0]
    return cardinality * size.widest <= BROADCAST_BYTES


def _dictionary_encoded_lookup(
    rows: DataFrame, reference: DataFrame, key: str
) -> DataFrame:
    """Left join by broadcasting a dictionary of distinct value combinations and a mapping from ID to code."""
    values = reference.drop(key)
    dictionary_df = broadcast(
        materialize(
            values.distinct().withColumn("_variant", monotonically_increasing_id())
        )
    )
    codes_df = null_safe_join(reference, dictionary_df, values.columns, "inner").select(
        quoted(key), "_variant"
    )
    joined_df = rows.join(broadcast(codes_df), key, "left").join(
        dictionary_df, "_variant", "left"
    )
    return joined_df.select(*map(quoted, rows.columns + values.columns))


def _bucket_count(rows: DataFrame, row_count: int, reference_bytes: int = 0) -> int:
    min_buckets = 1 + max(row_count // BUCKET_ROWS, reference_bytes // BUCKET_BYTES)
    return max(min_buckets, rows.sparkSession.sparkContext.defaultParallelism)


def lookup_packed(
    rows: DataFrame,
    reference: DataFrame,
    key: str,
    spread_nulls_by: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Left join like `lookup`, for non-nested columns and a join key of the same type on both sides.

    The reference is broadcast if it is small enough, either as is or after dictionary encoding.
    Otherwise, buckets skewed by a hot or null key are salted by the column `spread_nulls_by`,
    and their reference rows are replicated for each salt value.
    If `rows` is expensive to compute, pass `sized_by` to count keys there instead. This only affects partitioning.
    """
    reference = reference.filter(isnotnull(quoted(key)))
    size = _estimate_memory_size(reference)
    if size.bytes <= BROADCAST_BYTES:
        return lookup(rows, broadcast(reference), key, spread_nulls_by=spread_nulls_by)
    if _can_dictionary_encode(reference, key, size):
        return _dictionary_encoded_lookup(rows, reference, key)

    sizing_df = rows if sized_by is None else sized_by
    num_buckets = _bucket_count(rows, sizing_df.count(), size.bytes)
    bucket = pmod(xxhash64(quoted(key)), lit(num_buckets))
    buckets_df = sizing_df.groupBy(bucket.alias("_bucket")).agg(
        expr(f"ceil(count(1) / {2 * BUCKET_ROWS}) AS _shares")
    )
    skewed_df = broadcast(buckets_df.filter("_shares > 1"))
    num_salts = expr("coalesce(_shares, 1)")

    def salt_and_pack(df: DataFrame, salt: Column) -> GroupedData:
        salted_df = df.join(skewed_df, bucket == col("_bucket"), "left").withColumn(
            "_share", salt
        )
        keyed_df = salted_df.withColumn(
            "_group", bucket + col("_share") * num_buckets
        ).drop("_bucket", "_shares", "_share")
        return packed(keyed_df, col("_group")).groupBy("_group")

    row_groups = salt_and_pack(rows, pmod(F.hash(quoted(spread_nulls_by)), num_salts))
    ref_groups = salt_and_pack(reference, explode(sequence(lit(0), num_salts - 1)))
    read_rows = make_block_reader(rows)
    read_reference = make_block_reader(reference)

    def join(left: pa.Table, right: pa.Table) -> pa.Table:
        return read_rows(left["_block"]).join(
            read_reference(right["_block"]), key, use_threads=False
        )

    return row_groups.cogroup(ref_groups).applyInArrow(
        join, StructType([*rows.schema, *reference.drop(key).schema]).toNullable()
    )


def lookup_all_packed(
    rows: DataFrame, references: Mapping[str, DataFrame], spread_nulls_by: str
) -> DataFrame:
    """Join each reference like `lookup_all`. Keys are counted in `rows` to avoid recomputing earlier joins."""
    joined_df = rows
    for key, reference in references.items():
        joined_df = lookup_packed(
            joined_df, reference, key, spread_nulls_by, sized_by=rows
        )
    return joined_df


def paired_packed(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join like `paired`, for keys that are unique on each side. Only the size of `right` is estimated."""
    size = _estimate_memory_size(right)
    if size.bytes <= SMALL_JOIN_BYTES:
        return paired(left, right, keys)
    keys_not_null = expr(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
    bucket = pmod(
        xxhash64(*map(quoted, keys)), lit(_bucket_count(right, size.rows, size.bytes))
    )
    left_groups, right_groups = (
        packed(df.filter(keys_not_null), bucket).groupBy("_group")
        for df in (left, right)
    )
    read_left = make_block_reader(left)
    read_right = make_block_reader(right)

    def join(lhs: pa.Table, rhs: pa.Table) -> pa.Table:
        return read_left(lhs["_block"]).join(
            read_right(rhs["_block"]), keys, join_type="inner", use_threads=False
        )

    schema = StructType([*left.schema, *right.drop(*keys).schema]).toNullable()
    joined_df = left_groups.cogroup(right_groups).applyInArrow(join, schema)
    return joined_df.unionByName(
        paired(left.filter(~keys_not_null), right.filter(~keys_not_null), keys)
    )


def newest_packed(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record per key, like `newest`. Map-side deduplication keeps hot keys from skewing buckets."""
    row_count = records.count()
    if row_count <= FEW_RECORDS:
        return newest(records, keys)
    sort_keys = [(name, "descending") for name in INGESTION_ORDER]
    read_blocks = make_block_reader(records)

    def deduplicate(table: pa.Table) -> pa.Table:
        sort_indices = pc.sort_indices(table, sort_keys)
        ranked = (
            table.select(keys).take(sort_indices).append_column("_row", sort_indices)
        )
        latest = ranked.group_by(keys, use_threads=False).aggregate([("_row", "first")])
        return table.take(latest.sort_by(keys[0])["_row_first"])

    bucket = pmod(xxhash64(*map(quoted, keys)), lit(_bucket_count(records, row_count)))
    groups = packed(records, bucket, thin=deduplicate).groupBy("_group")
    return groups.applyInArrow(
        lambda blocks: deduplicate(read_blocks(blocks["_block"])), records.schema
    )
