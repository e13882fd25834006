"""Spark session configuration and shared scratch storage."""

from __future__ import annotations

import json
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

log = logging.getLogger(__name__)

# Settings required for correct results.
REQUIRED_SETTINGS = {
    # Source timestamps have no time zone and represent UTC.
    "spark.sql.session.timeZone": "UTC",
}

# Defaults for performance at scale, applied only if not already set on the session.
PREFERRED_SETTINGS = {
    # Unlike INT96, this encoding has min/max statistics, so lookback filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split a skewed join partition as soon as it is too large for one task, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Compressed shuffle data expands tenfold in memory, and writers should be able to sort it without spilling.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # File-open overhead dominates for small daily partitions, so spread even small shuffles across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Tables are partitioned by day, and scheduling one task per directory would cost more than the listing itself.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
}

# Without this setting, Spark averages shuffle block sizes above 2,000 partitions, which hides skew.
SKEWED_BLOCK_FACTOR_SETTING = "spark.shuffle.accurateBlockSkewedFactor"

# Static settings that cannot be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    SKEWED_BLOCK_FACTOR_SETTING: "5",
    # One run of all models generates more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression dominates plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Startup settings for local mode on a local disk. They do not affect query plans, data layout or results.
LOCAL_MODE_SETTINGS = {
    # Listing years of daily partitions on a local disk is faster than launching a Spark job to do it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
LAST_TUNED_PARTITIONS_SETTING = "spark.seatlake.lastSizedShufflePartitions"

# Parquet data on disk is about a tenth of its in-memory size.
INPUT_BYTES_PER_PARTITION = 16 << 20
MAX_SHUFFLE_PARTITIONS = 200_000


def _is_local(master: str | None) -> bool:
    return (master or "").partition("[")[0] == "local"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured SparkSession. If `master` is omitted, use the one set by spark-submit."""
    defaults = STARTUP_SETTINGS | (LOCAL_MODE_SETTINGS if _is_local(master) else {})
    builder = SparkSession.builder.appName("seatlake").config(
        map={**defaults, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required and preferred settings. Readers and warehouses call this, so they accept any session."""
    defaults = {
        name: value
        for name, value in PREFERRED_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in (defaults | REQUIRED_SETTINGS).items():
        spark.conf.set(name, value)
    return spark


def tune_shuffle_partitions(
    spark: SparkSession, get_input_bytes: Callable[[], int]
) -> None:
    """Set the shuffle partition count from the input size, unless the user has set it explicitly.

    Adaptive query execution coalesces small partitions, but never splits those of a sort or an aggregation.
    The input size is computed only when needed.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) in (
        None,
        spark.conf.get(LAST_TUNED_PARTITIONS_SETTING, None),
    ):
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            get_input_bytes() // INPUT_BYTES_PER_PARTITION,
        )
        for name in (SHUFFLE_PARTITIONS_SETTING, LAST_TUNED_PARTITIONS_SETTING):
            spark.conf.set(name, min(num_partitions, MAX_SHUFFLE_PARTITIONS))
    if (
        int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)) > 2000
        and spark.conf.get(SKEWED_BLOCK_FACTOR_SETTING, None) is None
    ):
        log.warning(
            "Start the session with %s, or hot keys may not be split.",
            SKEWED_BLOCK_FACTOR_SETTING,
        )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="seatlake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/seatlake/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `frame` to shared scratch storage and read it back.

    Use this for reused or iterative results: it truncates the lineage, the data survives
    executor loss, and downstream joins are planned with accurate size statistics.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "step")
    frame.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a DDL schema and a few literal rows, such as one per check or per model."""
    rows_json = lit(json.dumps(list(rows), default=str))
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(rows_json, f"array<struct<{schema_ddl}>>"))
    )
