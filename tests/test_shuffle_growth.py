"""Tests that shuffles stay small when inputs are too large to broadcast. All test data is synthetic."""

import pytest

from seatlake.models import curated, staging
from seatlake.models.definitions import MODELS
from seatlake.quality.checks import Unique
from seatlake.storage import packed_operators
from seatlake.storage.packing import rebalance_packed
from tests.support import (
    assert_rows,
    rows_of,
    measure_shuffle_bytes,
    measure_shuffle_rows,
)

NUM_ROWS = 20_000


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(packed_operators, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(packed_operators, "FEW_RECORDS", -1)


@pytest.fixture
def assert_few_rows_move(spark):
    def check(job, expected):
        assert (
            measure_shuffle_rows(spark, lambda: assert_rows(job(), expected))
            < NUM_ROWS / 10
        )

    return check


@pytest.fixture
def raw_order(spark):
    """Return raw orders with some duplicate IDs. A third have an unparseable trip ID and a third share one trip."""
    return spark.range(0, NUM_ROWS, 1, 2).selectExpr(
        "id AS record_id",
        "timestamp_seconds(id % 7) AS loaded_at",
        "string(nullif(id % 15000, 3)) AS order_id",
        "string(id % 900) AS customer_id",
        "CASE id % 3 WHEN 0 THEN 'tbd' WHEN 1 THEN '5' ELSE string(id % 4000) END AS trip_id",
        "nullif(id % 199, 0) || '.50' AS price_eur",
        "id % 30 || 'b' AS seat_no",
        "'booked' AS status",
    )


def test_stg_order_joins_large_trip_table_in_packed_blocks(
    spark, raw_order, assert_few_rows_move
):
    trips_df = spark.range(0, 3000, 1, 1).selectExpr(
        "id AS trip_id", "timestamp_seconds(nullif(id, 8)) AS trip_start_ts"
    )
    expected = rows_of(staging.orders_with_trip_start(raw_order, trips_df))
    assert_few_rows_move(
        lambda: MODELS["stg_order"].derive(raw_order, trips_df), expected
    )


def test_dim_customer_joins_large_group_table_in_packed_blocks(
    spark, assert_few_rows_move
):
    customers_df = spark.range(0, NUM_ROWS, 1, 2).selectExpr(
        "id AS customer_id",
        "IF(id % 2 = 0, id % 999, NULL) AS customer_group_id",
        "string(id) AS customer_name",
    )
    groups_df = spark.range(0, 900, 1, 1).selectExpr(
        "id AS customer_group_id", "'R' || nullif(id, 4) AS registry_number"
    )
    expected = rows_of(curated.customer_dimension(customers_df, groups_df))
    assert_few_rows_move(
        lambda: MODELS["dim_customer"].derive(customers_df, groups_df), expected
    )


def test_high_cardinality_strings_are_packed_without_dictionary_encoding(spark):
    df = spark.range(0, NUM_ROWS, 1, 1).selectExpr(
        "id % 2 AS day",
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN '' ELSE string(pmod(hash(id), 1000000)) END AS account",
    )
    expected = rows_of(df)
    assert (
        measure_shuffle_bytes(
            spark, lambda: assert_rows(rebalance_packed(df, ["day"]), expected)
        )
        < 4 * NUM_ROWS
    )


@pytest.mark.parametrize("repeated", [[], [-(1 << 63), -1, 63, 64]])
def test_unique_check_shuffles_only_ids_near_duplicates(
    spark, assert_few_rows_move, repeated
):
    extra_df = spark.createDataFrame(
        [(row_id,) for row_id in (None, None, -(1 << 63), *repeated, *repeated)],
        "id long",
    )
    df = spark.range(-100, NUM_ROWS, 1, 2).union(extra_df.coalesce(1))
    assert_few_rows_move(
        lambda: Unique("orders", "id").failing(lambda _: df),
        [(row_id, 3) for row_id in repeated],
    )
