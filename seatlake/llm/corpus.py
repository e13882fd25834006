"""Corpus readers, and the id and text handling shared by corpus operators.

Each id identifies one document. Rows with a null id are dropped, and duplicate ids keep the row
whose text sorts last. Null text is treated as empty. Operators read only the columns they
reference, so extra columns may have any name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from seatlake.llm.arrays import chunks
from seatlake.operators.joins import broadcast_if_small
from seatlake.session import SHUFFLE_PARTITIONS_SETTING, materialize
from seatlake.sources.raw import tune_shuffles_for_input, read_input

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps a chunk with a binary `text` column to named metric columns with one value per row.
TextMetricsFn = Callable[[pa.RecordBatch], Mapping[str, np.ndarray | pa.Array]]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`."""
    return read_input(spark, data_dir, name, None)


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a job's main table and tune the session's shuffle settings for its size."""
    tune_shuffles_for_input(spark, data_dir, name)
    return read_table(spark, data_dir, name)


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))


def utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", greatest: str = "text"
) -> DataFrame:
    """Drop null keys and keep, for each key, the row with the highest value in the `greatest` column.

    Only the keys and the rows with duplicate keys are shuffled.
    """
    valid_rows = df.filter(isnotnull(key))
    duplicate_keys = valid_rows.groupBy(key).count().filter("count > 1").select(key)
    num_duplicate_keys = duplicate_keys.count()
    if not num_duplicate_keys:
        return valid_rows
    duplicate_keys = broadcast_if_small(store(duplicate_keys), num_duplicate_keys)
    duplicates = valid_rows.join(duplicate_keys, key, "left_semi").select(
        key, struct("*").alias("row")
    )
    deduped = duplicates.groupBy(key).agg(
        max_by("row", struct(f"row.{greatest}", to_json("row"))).alias("row")
    )
    unique_rows = valid_rows.join(
        duplicate_keys, valid_rows[key] == duplicate_keys[key], "left_anti"
    )
    return unique_rows.unionByName(deduped.select("row.*"))


def select_texts(documents: DataFrame) -> DataFrame:
    """Return one row per document, with `doc_id` and its `text` as UTF-8 bytes."""
    return deduplicate_by_id(
        documents.select(col("doc_id").cast("long"), utf8_bytes().alias("text"))
    )


def compute_text_metrics(
    documents: DataFrame,
    metrics_fn: TextMetricsFn,
    metrics_ddl: str,
    with_rows: bool = False,
) -> DataFrame:
    """Return each `doc_id` with the columns that `metrics_fn` computes from its text, as declared in `metrics_ddl`.

    `with_rows` includes the full input row as a `row` struct, so per-document decisions can be applied
    directly. Joining them back by id would shuffle all texts of a large corpus.
    """
    if with_rows:
        source = deduplicate_by_id(documents).select(
            col("doc_id").cast("long"), struct("*").alias("row")
        )
    else:
        source = select_texts(documents)
    passthrough_schema = source.drop("text").schema

    def add_text_column(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column(
            "text", batch["row"].field("text").cast(pa.binary()).fill_null(b"")
        )

    def add_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(map(add_text_column, batches) if with_rows else batches):
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in passthrough_schema.names},
                    **metrics_fn(chunk),
                }
            )

    return source.mapInArrow(
        add_metrics,
        StructType(
            [*passthrough_schema, *StructType.fromDDL(metrics_ddl)]
        ).toNullable(),
    )


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def exclude_documents(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop the rows whose `doc_id` is in `ids`. Texts are shuffled only if `ids` is too large to broadcast."""
    ids = store(ids.select("doc_id"))
    return documents.join(
        broadcast_if_small(ids, ids.count()),
        documents["doc_id"] == ids["doc_id"],
        "left_anti",
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Join `documents` to a deterministic sample of `labels`: the `max_rows` rows with the lowest `doc_id` hash."""
    sample = (
        deduplicate_by_id(labels, greatest="doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return documents.join(broadcast_if_small(sample, max_rows), "doc_id")
