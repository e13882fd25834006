"""Balance shards by byte size, token count and row count using vector bin packing.

Groups are assigned largest first, each to the shard whose remaining capacity has the highest dot
product with it (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for vector bin packing", 2011).
The heuristic is sequential, so only the few heavy groups are packed on the driver. The rest are
hashed into lanes that are packed in parallel, each into its share of the remaining capacity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    create_map,
    explode,
    greatest,
    lit,
    pmod,
    struct,
    try_element_at,
    xxhash64,
)

from seatlake.llm.arrays import TokenizedTexts, chunks
from seatlake.llm.corpus import (
    deduplicate_by_id,
    get_shuffle_partitions,
    store,
    select_texts,
)
from seatlake.operators.ordered import with_preceding_aggregate

ROW_OVERHEAD_BYTES = 16
DIMENSIONS = ("size", "n_tokens", "n_rows")
# Byte size takes priority when the three dimensions cannot all be balanced.
DIMENSION_WEIGHTS = (1024.0, 256.0, 1.0)
# A heavy group fills at least this fraction of a shard in some dimension, so there are at most 3 * 16 per shard.
HEAVY_GROUP_FRACTION = 1 / 16
GROUPS_PER_LANE_AND_SHARD = 256
GROUP_KEYS = ["digest", "part"]


def bin_pack(
    demands: np.ndarray, capacity: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the shard id for each demand vector, given per-dimension `weights`. Reduces `capacity` in place."""
    shard_ids = np.empty(len(demands), np.int32)
    weighted_demands = demands * weights
    for group in np.argsort(
        -(demands * weighted_demands).sum(axis=1), kind="stable"
    ).tolist():
        shard_ids[group] = shard_id = (capacity @ weighted_demands[group]).argmax()
        capacity[shard_id] -= demands[group]
    return shard_ids


def _compute_document_sizes(documents: DataFrame) -> DataFrame:
    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            texts = chunk["text"].to_pylist()
            stats = chunk.drop_columns("text").append_column(
                "n_tokens", pa.array(TokenizedTexts(texts).counts)
            )
            yield stats.append_column(
                "digest", pa.array([xxhash.xxh3_128_digest(text) for text in texts])
            )

    size_expr = f"bigint(octet_length(text)) + {ROW_OVERHEAD_BYTES} AS size"
    sized_df = select_texts(documents).selectExpr(
        "doc_id", "text", size_expr, "crc32(text) AS text_crc32", "1L AS n_rows"
    )
    schema = "doc_id long, size long, text_crc32 long, n_rows long, n_tokens long, digest binary"
    return sized_df.mapInArrow(compute_stats, schema)


def _split_oversized_groups(
    df: DataFrame, shard_bytes: float, max_doc_bytes: int
) -> DataFrame:
    """Split groups too large for one shard into small parts. There are fewer oversized groups than shards."""
    part = lit(0).cast("long")
    group_sizes = df.groupBy("digest").agg(F.sum("size").alias("size"))
    oversized = group_sizes.filter(col("size") > shard_bytes + max_doc_bytes).collect()
    if oversized:
        part_bytes = shard_bytes * HEAVY_GROUP_FRACTION
        part_counts = [
            lit(value)
            for digest, size in oversized
            for value in (digest, math.ceil(size / part_bytes))
        ]
        part = coalesce(
            pmod(
                xxhash64("doc_id"), try_element_at(create_map(*part_counts), "digest")
            ),
            part,
        )
    return df.withColumn("part", part)


def _assign_groups_to_shards(
    groups: DataFrame, totals: np.ndarray, num_shards: int
) -> DataFrame:
    """Add a `shard` column with each group's shard assignment."""
    target_load = np.maximum(totals, 1) / num_shards
    weights = np.array(DIMENSION_WEIGHTS) / target_load**2
    capacity = np.tile(totals / num_shards, (num_shards, 1))

    def pack_groups(table: pa.Table, remaining_capacity: np.ndarray) -> pa.Table:
        table = table.sort_by([(key, "ascending") for key in GROUP_KEYS])
        demands = np.column_stack(
            [table[name].to_numpy() for name in DIMENSIONS]
        ).astype(float)
        return table.append_column(
            "shard", pa.array(bin_pack(demands, remaining_capacity, weights))
        )

    is_heavy = (
        greatest(
            *[
                col(name) / float(target)
                for name, target in zip(DIMENSIONS, target_load)
            ]
        )
        >= HEAVY_GROUP_FRACTION
    )
    heavy_assignments = pack_groups(
        groups.filter(is_heavy).select(*GROUP_KEYS, *DIMENSIONS).toArrow(), capacity
    ).select([*GROUP_KEYS, "shard"])

    def pack_lane(lane: pa.Table) -> pa.Table:
        capacity_share = [
            lane[name].to_numpy().sum() for name in DIMENSIONS
        ] / np.maximum(capacity.sum(axis=0), 1)
        return pack_groups(lane.drop_columns("lane"), capacity * capacity_share)

    num_lanes = 1 + groups.count() // (GROUPS_PER_LANE_AND_SHARD * num_shards)
    light_groups = groups.filter(~is_heavy).withColumn(
        "lane", pmod(xxhash64(*GROUP_KEYS), lit(num_lanes))
    )
    light_assignments = light_groups.groupBy("lane").applyInArrow(
        pack_lane, groups.withColumn("shard", lit(None).cast("int")).schema
    )
    return light_assignments.unionByName(
        groups.filter(is_heavy).join(
            groups.sparkSession.createDataFrame(heavy_assignments), GROUP_KEYS
        )
    )


def assign_shards(documents: DataFrame, num_shards: int) -> DataFrame:
    """Assign each document a zero-based `shard` and a consecutive `slot` within that shard.

    Also returns `doc_id`, `size` (UTF-8 text bytes plus 16), `n_tokens` (words split on ASCII
    whitespace) and `text_crc32`. Identical texts form a group and share a shard, unless the group
    exceeds the target shard size by more than the largest document. Such a group would prevent
    balancing, so it is split. Shards may be empty if there are few groups. Assignments do not
    depend on input partitioning. Ids and null texts follow the rules in `corpus`, and empty input
    returns no rows. The text column is never shuffled.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    doc_stats, sum_exprs = store(_compute_document_sizes(documents)), [
        F.sum(name).alias(name) for name in DIMENSIONS
    ]
    *totals, max_doc_bytes = (
        value or 0 for value in doc_stats.agg(*sum_exprs, F.max("size")).first()
    )
    # Salting avoids skew by spreading each large group, and later each shard, across many tasks.
    salt = pmod(F.hash("doc_id"), lit(get_shuffle_partitions(doc_stats)))
    doc_stats = _split_oversized_groups(
        doc_stats, totals[0] / num_shards, max_doc_bytes
    ).withColumn("salt", salt)
    groups = store(
        doc_stats.groupBy(*GROUP_KEYS).agg(
            *sum_exprs, collect_set("salt").alias("salts")
        )
    )
    group_shards = _assign_groups_to_shards(
        groups, np.array(totals, float), num_shards
    ).select(*GROUP_KEYS, "shard", explode("salts").alias("salt"))
    doc_shards = store(
        doc_stats.join(group_shards, [*GROUP_KEYS, "salt"]).drop(*GROUP_KEYS)
    )
    doc_slots = with_preceding_aggregate(
        doc_shards, "slot", F.sum, col("n_rows"), ["shard"], col("doc_id"), col("salt")
    )
    return doc_slots.fillna({"slot": 0}).select(
        "doc_id", "size", "n_tokens", "text_crc32", "shard", "slot"
    )


def write_shards(documents: DataFrame, output_path: str, num_shards: int) -> None:
    """Write Parquet partitioned by `shard`, with the `slot` and the full input row as a `document` struct."""
    records = deduplicate_by_id(documents).select(
        "doc_id", struct("*").alias("document")
    )
    sharded_df = records.join(assign_shards(documents, num_shards), "doc_id").select(
        "shard", "slot", "document"
    )
    sharded_df.orderBy("shard", "slot").write.parquet(output_path, partitionBy="shard")
