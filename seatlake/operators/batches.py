"""Process already partitioned data, such as daily directories, in batches without repartitioning it."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from seatlake.operators.schema import sync_schema

# Maximum on-disk bytes per table that a single task can sort or group in memory.
TASK_BYTES = 32 << 20

# Below this size, a separate task is not worth the overhead.
MIN_TASK_BYTES = 1 << 20

# Each batch adds a branch to the query plan, which must stay small enough to send to every task.
MAX_BATCHES = 200


def _plan_batches(
    sizes: Mapping[Hashable, int], parallelism: int, max_task_bytes: int
) -> list[list[Hashable]]:
    eligible_sizes = {
        partition: size for partition, size in sizes.items() if size <= max_task_bytes
    }
    target_bytes = min(
        max_task_bytes, max(MIN_TASK_BYTES, sum(eligible_sizes.values()) // parallelism)
    )
    batches, remaining_bytes = [], -1
    for partition in sorted(eligible_sizes, key=eligible_sizes.get, reverse=True):
        if eligible_sizes[partition] > remaining_bytes:
            batches.append([])
            remaining_bytes = target_bytes
        batches[-1].append(partition)
        remaining_bytes -= eligible_sizes[partition]
    return batches[:MAX_BATCHES]


def _balanced_union(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree, because each union reanalyzes all of its branches."""
    mid = len(dfs) // 2
    return (
        _balanced_union(dfs[:mid]).union(_balanced_union(dfs[mid:])) if mid else dfs[0]
    )


def get_batched_partitions(
    spark: SparkSession, sizes: Mapping[Hashable, int]
) -> set[Hashable]:
    """Return the partitions of one table that `process_in_batches` assigns to single-task batches."""
    return set().union(
        *_plan_batches(sizes, spark.sparkContext.defaultParallelism, TASK_BYTES)
    )


def process_in_batches(
    spark: SparkSession,
    sizes: Mapping[Hashable, int],
    work: Callable[[list, bool], DataFrame],
    tables: int = 1,
) -> DataFrame:
    """Call `work(partitions, single_task)` on each batch of partitions and union the results.

    `sizes` maps each partition to its on-disk bytes, summed over the number of tables given by `tables`.

    Each batch fits in a single task and so needs no shuffle. Partitions that are too large or exceed
    the batch limit go to one final call with `single_task` false, which must distribute its work.
    """
    batches = _plan_batches(
        sizes, spark.sparkContext.defaultParallelism, TASK_BYTES * tables
    )
    results = [work(batch, True) for batch in batches]
    if (unbatched := set(sizes).difference(*batches)) or not results:
        results.append(work(list(unbatched), False))
    # Spark runs a union in one task if every branch has one partition, so add an empty branch with two.
    return _balanced_union(
        [
            *results,
            sync_schema(spark.range(0, 2, 1, 2).filter("id < 0"), results[0].schema),
        ]
    )
