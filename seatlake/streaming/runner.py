"""Read incoming files as a stream and apply each micro-batch to stored tables.

Feeds deliver out of order and late data must not be dropped, so no watermark could ever evict
entries from Spark's state store. State is kept in partitioned tables instead, and a batch reads only
the partitions it affects. After a restart, Spark replays the last batch; every job here is
idempotent, even if that batch was partially applied.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from seatlake.operators.joins import union_all
from seatlake.operators.schema import sync_schema
from seatlake.session import cached, configure
from seatlake.sources.raw import FEEDS, Feed, tune_shuffles_for_input
from seatlake.storage.files import escape_glob
from seatlake.storage.warehouse import Warehouse

# By default, Spark ignores new files with a modification time over a week older than the latest file's.
MAX_FILE_AGE = "36500d"

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: run a batch every `interval`, or process the available data and stop if it is unset.

    Each batch is limited to `max_files` if set, and otherwise to approximately `max_bytes`.
    """

    interval: str | None = None
    max_files: int | None = None
    max_bytes: int = 256 << 30


CATCH_UP_TRIGGER = TriggerConfig()


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | str,
    trigger: TriggerConfig,
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` as a stream, using a glob so it can be a directory or a single file."""
    tune_shuffles_for_input(spark, data_dir, "raw_*" if name in FEEDS else name)
    rate_limit = (
        {"maxFilesPerTrigger": trigger.max_files}
        if trigger.max_files
        else {"maxBytesPerTrigger": trigger.max_bytes}
    )
    reader = (
        configure(spark)
        .readStream.schema(schema)
        .options(maxFileAge=MAX_FILE_AGE, **rate_limit)
    )
    return reader.parquet(f"{escape_glob(data_dir.rstrip('/'))}/{{{name}.parquet}}")


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed], trigger: TriggerConfig
) -> DataFrame:
    """Union the given raw feeds into one stream, with a `feed` column identifying each record's source."""
    return union_all(
        read_stream(spark, data_dir, feed.name, feed.schema, trigger).withColumn(
            "feed", lit(feed.name)
        )
        for feed in feeds
    )


def filter_by_feed(batch_df: DataFrame, feed: Feed) -> DataFrame:
    """Select one feed's rows and columns from a `read_feeds` micro-batch."""
    return batch_df.filter(col("feed") == feed.name).select(*feed.schema.names)


def run_stream(
    warehouse: Warehouse,
    table_name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[Warehouse, DataFrame, int], object],
    trigger: TriggerConfig,
) -> None:
    """Call `batch_handler(warehouse, batch_df, batch_id)` per micro-batch, resuming from the table's checkpoint.

    If there are no input files, the handler is called once with an empty batch to create the table.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE in a stream's session, but the batch merges need it to handle skewed keys.
        batch_df.sparkSession.conf.set(
            AQE_ENABLED_KEY, warehouse.spark.conf.get(AQE_ENABLED_KEY)
        )
        with cached(batch_df):
            batch_handler(warehouse, batch_df, batch_id)

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        **trigger_options
    )
    writer.option(
        "checkpointLocation", warehouse.path("_progress", table_name)
    ).start().awaitTermination()
    if warehouse.table(table_name).current() is None:
        batch_handler(
            warehouse, sync_schema(warehouse.spark.range(0), stream_df.schema), -1
        )
