"""Shuffle rows as compressed columnar blocks, which are much smaller than individually serialized rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, LongType

from seatlake.session import SHUFFLE_PARTITIONS_SETTING

# Each task flushes its buffer into blocks at this size, which bounds its memory usage.
GATHERED_BYTES = 64 << 20

# Number of values sampled from a string column to choose its encoding.
PROBE_ROW_COUNT = 2000

# High enough that most days in a few years get their own partition, and low enough for Spark to track each size.
GROUP_PARTITIONS = 2000
AQE_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def make_block_reader(df: DataFrame) -> Callable[[Iterable[pa.BinaryScalar]], pa.Table]:
    """Return an executor-side function that decodes blocks into an Arrow table with the schema of `df`."""
    schema = to_arrow_schema(df.schema)

    def decode_block(block: pa.BinaryScalar) -> pa.Table:
        table = pq.ParquetFile(pa.BufferReader(block.as_buffer())).read(
            use_threads=False
        )
        return table if table.schema == schema else table.cast(schema)

    return lambda blocks: pa.concat_tables(
        [decode_block(block) for block in blocks] or [schema.empty_table()]
    )


def _is_high_cardinality_string(values: pa.ChunkedArray) -> bool:
    """Return whether a sample of `values` consists of mostly distinct strings.

    Dictionary encoding would store nearly all such strings, plus an index for each row.
    """
    sample = values.slice(0, PROBE_ROW_COUNT)
    is_string = values.type in (pa.string(), pa.large_string())
    return (
        is_string
        and 2 * pc.count_distinct(sample).as_py() > len(sample) - sample.null_count
    )


def packed(
    df: DataFrame,
    group_id: Column,
    gathered_bytes: int = GATHERED_BYTES,
    alike: str | None = None,
    thin: Callable[[pa.Table], pa.Table] = lambda table: table,
) -> DataFrame:
    """Pack `df` into compressed blocks. Each `_block` holds rows from one task with the same `_group` ID.

    Rows within a block are sorted by the column `alike`, so that correlated columns compress well.
    `thin` can filter a task's buffered rows before they are encoded.
    """
    sort_keys = [(name, "ascending") for name in ("_group", alike) if name]
    # IDs and prices have too many distinct values for dictionary encoding, but differ in only a few bytes.
    schema = df.drop("_group").schema
    numeric_columns = [
        column.name
        for column in schema
        if isinstance(column.dataType, LongType | DecimalType)
    ]

    def choose_encodings(table: pa.Table) -> dict[str, object]:
        string_columns = [
            name for name in schema.names if _is_high_cardinality_string(table[name])
        ]
        encodings = dict.fromkeys(numeric_columns, "BYTE_STREAM_SPLIT") | dict.fromkeys(
            string_columns, "DELTA_LENGTH_BYTE_ARRAY"
        )
        return {
            "use_dictionary": [name for name in schema.names if name not in encodings],
            "column_encoding": encodings,
        }

    def encode_block(table: pa.Table, encodings: dict[str, object]) -> bytes:
        sink = pa.BufferOutputStream()
        pq.write_table(
            table,
            sink,
            compression="zstd",
            write_statistics=False,
            store_schema=False,
            **encodings,
        )
        return sink.getvalue().to_pybytes()

    def flush_buffer(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = thin(pa.Table.from_batches(buffer)).sort_by(sort_keys)
        offset = 0
        buffer.clear()
        encodings = choose_encodings(table)
        for run in table["_group"].value_counts().to_pylist():
            group_rows = table.slice(offset, run["counts"]).drop_columns("_group")
            yield pa.record_batch(
                {
                    "_group": [run["values"]],
                    "_block": [encode_block(group_rows, encodings)],
                }
            )
            offset += run["counts"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= gathered_bytes:
                yield from flush_buffer(buffer)
                buffered_bytes = 0
        if buffer:
            yield from flush_buffer(buffer)

    return df.withColumn("_group", group_id.cast("long")).mapInArrow(
        pack, "_group long, _block binary"
    )


def _get_rebalance_partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, raised to separate groups if AQE will coalesce small partitions.

    Splitting a large partition splits every group in it, producing small files that then need compaction.
    """
    aqe_coalesces = all(
        spark.conf.get(name).lower() == "true" for name in AQE_COALESCE_SETTINGS
    )
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)),
        GROUP_PARTITIONS if aqe_coalesces else 1,
    )


def rebalance_packed(
    df: DataFrame,
    columns: Sequence[str],
    gathered_bytes: int = GATHERED_BYTES,
    alike: str | None = None,
) -> DataFrame:
    """Apply the 'rebalance' hint to packed rows, for low-cardinality `columns` with many rows per value per task."""
    read_blocks = make_block_reader(df)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["_block"]:
                yield from read_blocks([block]).to_batches()

    blocks_df = packed(df, xxhash64(*columns), gathered_bytes, alike)
    num_partitions = _get_rebalance_partition_count(df.sparkSession)
    return blocks_df.hint("rebalance", num_partitions, "_group").mapInArrow(
        unpack, df.schema
    )
