"""Shuffling rows to write tasks in compressed blocks."""

from dataclasses import replace

from seatlake.models.definitions import MODELS
from seatlake.storage.layout import DAILY_PARTITIONING, Layout
from seatlake.storage.packing import rebalance_packed
from tests.support import assert_rows, parse_timestamp, rows_of, measure_shuffle_bytes


def test_packing_preserves_values_types_and_metadata(spark, set_conf):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    df = (
        spark.range(0, 400, 1, 2)
        .selectExpr(
            "date_add(DATE '0001-01-01', int(nullif(id % 3, 0))) AS day",
            "IF(id % 2 = 0, TIMESTAMP '0001-01-01 00:00:00.000001', TIMESTAMP '9999-12-31 23:59:59') AS moment",
            "element_at(array('', NULL, 'Ärø '), int(id % 3) + 1) AS text",
            "CAST(id div 2 / 7 AS decimal(18,2)) AS price",
            "int(NULL) AS seats",
            "id div 2 / 3 AS minutes",
            "true AS carried",
        )
        .withMetadata("text", {"pii": True})
    )
    packed_df = rebalance_packed(df, ["day"], gathered_bytes=4000)
    assert packed_df.schema == df.schema
    assert_rows(packed_df, rows_of(df))


def test_packed_write_to_daily_partitions_shuffles_under_half_the_bytes(
    spark, warehouse
):
    df = spark.range(0, 40_000, 1, 2).selectExpr(
        "id AS order_id",
        "date_add(DATE '2025-01-01', int(id % 4)) AS order_trip_start_date",
        "md5(string(pmod(hash(id), 100))) AS model_key",
    )
    table = warehouse.table("marts.orders")
    layout = replace(MODELS["mart_orders"].layout(DAILY_PARTITIONING), mark=None)
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: table.overwrite(df, DAILY_PARTITIONING.by_date(*layout.sort_by))
    )
    assert (
        measure_shuffle_bytes(spark, lambda: table.overwrite(df, layout))
        < baseline_bytes / 2
    )
    assert (table.version().layout, table.version().file_count) == (layout, 4)
    assert_rows(table.read(), rows_of(df))
    assert table.overwrite(df.filter("order_id < 0"), layout).row_count == 0


def test_packing_compresses_ids_and_repeated_trip_attributes(spark, warehouse):
    df = spark.range(0, 40_000, 1, 1).selectExpr(
        "id + 5000000000 AS order_id",
        "DATE '2025-01-01' AS order_trip_start_date",
        "pmod(xxhash64(id), 2000) AS trip_id",
        *[f"string(pmod(hash(trip_id, {i}), 200)) AS city_{i}" for i in range(8)],
    )
    table = warehouse.table("curated.orders")
    layout = replace(MODELS["fct_orders"].layout(DAILY_PARTITIONING), mark=None)
    assert (
        measure_shuffle_bytes(spark, lambda: table.overwrite(df, layout)) < 6 * 40_000
    )
    assert_rows(table.read(), rows_of(df))


def test_daily_partitions_that_fit_one_task_are_not_split_into_small_files(
    spark, warehouse, set_conf
):
    set_conf(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k",
        }
    )
    df = spark.range(0, 120_000, 1, 4).selectExpr(
        "xxhash64(id) AS id", "date'2025-01-01' + int(id % 12) AS day"
    )
    table = warehouse.table("marts.days")
    version = table.overwrite(df, Layout("day", ("day", "id"), packed=True))
    assert version.row_count == 120_000
    # Two of these days happen to hash to the same shuffle partition, which is then split.
    assert sorted(part.files for part in version.parts) == [1] * 10 + [2] * 2
