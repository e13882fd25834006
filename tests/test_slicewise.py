"""Tests that stored tables are processed per partition, without shuffling rows that are already co-located."""

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from seatlake.operators import batches
from seatlake.quality.checks import ReconciliationAudit
from seatlake.storage.layout import DAILY_PARTITIONING
from tests.support import assert_rows, rows_of, measure_shuffle_rows

NUM_ROWS = 6000
DAILY_LAYOUT = DAILY_PARTITIONING.by_date("day", "order_id")
EXPECTED_SUMMARY = [(True, True, NUM_ROWS - 3), (True, False, 3), (False, True, 2)]


@pytest.fixture
def layers(spark, warehouse):
    """Store a fact table and a mart where order 1 is missing, 2 differs in price, 3 differs in day and 4 is duplicated."""
    fact_df = spark.range(0, NUM_ROWS, 1, 2).selectExpr(
        "id AS order_id",
        "date_add(DATE '2025-01-01', int(nullif(id % 4, 0))) AS day",
        "id * 3 AS price",
    )
    mart_df = fact_df.filter("order_id != 1").selectExpr(
        "order_id",
        "IF(order_id = 3, DATE '2025-03-01', day) AS day",
        "IF(order_id = 2, NULL, price) AS price",
    )
    warehouse.store("curated.fct_orders", fact_df, DAILY_LAYOUT)
    warehouse.store(
        "marts.mart_orders", mart_df.union(fact_df.filter("order_id = 4")), DAILY_LAYOUT
    )
    return warehouse


@pytest.fixture
def assert_in_place(spark):
    def check(job, expected):
        assert measure_shuffle_rows(spark, lambda: assert_rows(job(), expected)) < 50

    return check


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ({"a": 9, "b": 5, "c": 4}, [("a", True, 0), ("bc", True, 1)]),
        (
            {"a": 9, "b": 8, "c": 7, "d": 11},
            [("a", True, 0), ("b", True, 1), ("cd", False, 2)],
        ),
        ({}, [("", False, 0)]),
    ],
)
def test_batches_run_in_separate_tasks_and_cover_all_partitions(
    spark, monkeypatch, sizes, expected
):
    def process_batch(partitions, one_task):
        return (
            spark.range(1)
            .select(lit("".join(sorted(partitions))).alias("pieces"), lit(one_task))
            .coalesce(1)
        )

    monkeypatch.setattr(batches, "TASK_BYTES", 10)
    monkeypatch.setattr(batches, "MAX_BATCHES", 2)
    assert_rows(
        batches.process_in_batches(spark, sizes, process_batch).withColumn(
            "task", spark_partition_id()
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("task_bytes", "moved"), [(batches.TASK_BYTES, 0), (1000, NUM_ROWS + 8)]
)
def test_compaction_shuffles_only_partitions_exceeding_task_size(
    spark, layers, monkeypatch, task_bytes, moved
):
    monkeypatch.setattr(batches, "TASK_BYTES", task_bytes)
    fact_table = layers.table("curated.fct_orders")
    assert fact_table.append(fact_table.read().filter("order_id < 8")).file_count == 8
    rows_before = rows_of(fact_table.read())
    assert (
        measure_shuffle_rows(spark, lambda: fact_table.compact(everything=True))
        == moved
    )
    assert_rows(fact_table.read(), rows_before)
    assert moved or fact_table.version().file_count == 4
