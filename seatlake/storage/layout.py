"""Table partitioning and sort order within files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from seatlake.storage.packing import rebalance_packed

PARTITION_COLUMN = "_slice"
PARTITION_GRAIN_SETTING = "spark.seatlake.sliceBy"
CODEC_SETTING = "spark.sql.parquet.compression.codec"


@dataclass(frozen=True)
class Layout:
    """The physical layout of a table.

    `slice_by` is a low-cardinality SQL partition expression. Each value maps to a partition folder
    (a *slice*), which is the unit that a merge rewrites. `sort_by` orders the rows within files, so that
    Parquet statistics are selective. Each partition is salted across `spread` writers. `mark` is the
    watermark column, whose maximum is stored with every version. If `packed` is set, rows are shuffled
    to the writers in compressed blocks, sorted by the column `alike` if present. Files are compressed
    with `codec`, unless the session configures one.
    """

    slice_by: str | None = None
    sort_by: tuple[str, ...] = ()
    spread: int = 1
    mark: str | None = None
    packed: bool = False
    alike: str | None = None
    codec: str = "zstd"

    def distribute(self, df: DataFrame) -> DataFrame:
        """Shuffle rows by table partition. Rebalancing splits large partitions and coalesces small ones."""
        if self.slice_by is None:
            return df
        salt = (
            f"pmod(xxhash64({', '.join(self.sort_by)}), {self.spread})"
            if self.spread > 1
            else "0"
        )
        salted_df = df.selectExpr(
            "*", f"{self.slice_by} AS {PARTITION_COLUMN}", f"{salt} AS _salt"
        )
        if self.packed:
            block_sort_column = self.alike if self.alike in df.columns else None
            return rebalance_packed(
                salted_df, [PARTITION_COLUMN, "_salt"], alike=block_sort_column
            ).drop("_salt")
        return salted_df.hint("rebalance", PARTITION_COLUMN, "_salt").drop("_salt")

    def cluster(self, df: DataFrame, single_task: bool = False) -> DataFrame:
        """Like `distribute`, but range-partition files by the sort order. Sampling the ranges costs an extra pass.

        Set `single_task` for whole partitions that fit in one task. They skip the sampling and the shuffle,
        and produce one file each.
        """
        if self.slice_by is None:
            return df.coalesce(1) if single_task else df.hint("rebalance")
        keyed_df = df.withColumn(PARTITION_COLUMN, expr(self.slice_by))
        return (
            keyed_df.coalesce(1)
            if single_task
            else keyed_df.repartitionByRange(PARTITION_COLUMN, *self.sort_by)
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write the result of `distribute` or `cluster` as sorted Parquet files, one folder per partition."""
        partition_columns = [PARTITION_COLUMN] if self.slice_by else []
        sort_columns = [*partition_columns, *self.sort_by]
        sorted_df = df.sortWithinPartitions(*sort_columns) if sort_columns else df
        codec = df.sparkSession.conf.get(CODEC_SETTING, self.codec)
        sorted_df.write.parquet(
            path, partitionBy=partition_columns or None, compression=codec
        )

    def slices_of(self, df: DataFrame) -> set[str | None]:
        """Return the distinct partition values of `df`: at most one per day or bucket, and None for null."""
        partitions_df = df.selectExpr(f"{self.slice_by or 'NULL'} AS slice").distinct()
        return {
            value
            for (value,) in partitions_df.selectExpr("CAST(slice AS STRING)").collect()
        }


UNPARTITIONED = Layout()


@dataclass(frozen=True)
class PartitionScheme:
    """Partition granularity for a warehouse's new tables. Existing tables keep the layout they were written with."""

    date_grain: str
    key_buckets: int
    key_stripe: int
    spread: int = 1
    packs_models: bool = False

    def by_date(
        self, column: str, *secondary_sort: str, mark: str | None = None
    ) -> Layout:
        """Partition by the day or month of a date column, sorting by that column and then `secondary_sort`."""
        partition_expr = (
            column
            if self.date_grain == "day"
            else f"trunc({column}, '{self.date_grain}')"
        )
        return Layout(partition_expr, (column, *secondary_sort), self.spread, mark)

    def by_time(self, column: str, *secondary_sort: str) -> Layout:
        """Like `by_date`, for a timestamp column."""
        partition_expr = f"to_date(date_trunc('{self.date_grain}', {column}))"
        return Layout(partition_expr, (column, *secondary_sort), self.spread)

    def by_key(self, key: str) -> Layout:
        """Assign ranges of consecutive IDs round-robin to a fixed number of partitions.

        IDs issued together share a partition, so a batch of recent changes rewrites few partitions.
        """
        partition_expr = f"pmod({key} div {self.key_stripe}, {self.key_buckets})"
        return Layout(partition_expr, (key,))


DAILY_PARTITIONING = PartitionScheme(
    date_grain="day", key_buckets=4096, key_stripe=1 << 22, packs_models=True
)
# For development warehouses, where daily partitions would produce small files.
MONTHLY_PARTITIONING = PartitionScheme(
    date_grain="month", key_buckets=8, key_stripe=1 << 12, spread=4
)

PARTITION_SCHEMES = {"day": DAILY_PARTITIONING, "month": MONTHLY_PARTITIONING}


def get_partition_scheme(spark: SparkSession) -> PartitionScheme:
    """Return the partition scheme configured in `spark.seatlake.sliceBy`, defaulting to daily."""
    grain = spark.conf.get(PARTITION_GRAIN_SETTING, "day")
    if grain not in PARTITION_SCHEMES:
        raise ValueError(
            f"{PARTITION_GRAIN_SETTING} must be one of {', '.join(PARTITION_SCHEMES)}"
        )
    return PARTITION_SCHEMES[grain]
