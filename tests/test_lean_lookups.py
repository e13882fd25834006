"""Tests that lookups against large reference tables avoid shuffling orders. All records are synthetic."""

import pytest

from seatlake.models import curated, marts, staging
from seatlake.models.definitions import MODELS
from seatlake.operators import batches
from seatlake.operators.incremental import TimeBounds, within
from seatlake.storage import packed_operators
from seatlake.storage.layout import Layout
from tests.support import assert_rows, parse_timestamp, rows_of, measure_shuffle_bytes

NUM_ROWS = 20_000


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(packed_operators, "BROADCAST_BYTES", 10_000)


@pytest.fixture
def bytes_per_row(spark):
    """Return a function that verifies a job's output and measures its shuffle bytes per row.

    Order IDs are random, so each costs eight bytes if shuffled.
    """
    return (
        lambda job, expected: measure_shuffle_bytes(
            spark, lambda: assert_rows(job(), expected)
        )
        / NUM_ROWS
    )


def test_airplane_lookup_with_few_distinct_models_does_not_shuffle_orders(
    spark, bytes_per_row
):
    facts = spark.range(0, NUM_ROWS, 1, 2).selectExpr(
        "xxhash64(id) AS order_id",
        "id % 9 AS customer_id",
        "nullif(id % 2100, 5) AS airplane_id",
    )
    customers = spark.range(0, 8, 1, 1).selectExpr(
        "id AS customer_id", "string(id) AS customer_name"
    )
    airplanes = spark.range(0, 2010, 1, 2).selectExpr(
        "nullif(id % 2000, 7) AS airplane_id",
        "md5(string(nullif(id % 9, 0))) AS model",
        "nullif(id % 2, 0) AS seats",
    )
    expected = rows_of(marts.orders_mart(facts, customers, airplanes))
    assert (
        bytes_per_row(
            lambda: MODELS["mart_orders"].derive(facts, customers, airplanes), expected
        )
        < 1
    )


@pytest.fixture
def staged(spark, warehouse):
    """Stage orders and trips partitioned by day, with half the rows in one partition.

    Some trips are rescheduled, have a null date or are missing.
    """
    date_expr = "date'2025-01-01' + int(greatest(id % 8, 3))"
    orders = spark.range(0, NUM_ROWS, 1, 2).selectExpr(
        "xxhash64(id) AS order_id",
        "nullif(id % 2000, 5) AS trip_id",
        f"IF(id % 997 = 0, NULL, {date_expr}) AS order_trip_start_date",
        "timestamp_seconds(id % 3) AS updated_at",
    )
    trips = spark.range(2, 2000, 1, 1).selectExpr(
        "nullif(id, 6) AS trip_id",
        f"{date_expr} + CASE id % 400 WHEN 7 THEN 1 WHEN 8 THEN 2 WHEN 9 THEN NULL ELSE 0 END AS trip_start_date",
        "timestamp(trip_start_date) AS trip_start_ts",
        "timestamp_seconds(nullif(id % 50, 0)) AS trip_end_ts",
        "timestamp_seconds(IF(id % 100 = 0, 1, 0)) AS updated_at",
    )
    return [
        warehouse.store("staging.orders", orders, Layout("order_trip_start_date")),
        warehouse.store("staging.trips", trips, Layout("trip_start_date")),
    ]


def test_partition_wise_trip_join_does_not_shuffle_orders(
    staged, set_conf, bytes_per_row
):
    set_conf({"spark.sql.maxSinglePartitionBytes": "1"})
    assert (
        bytes_per_row(
            lambda: MODELS["fct_orders"].derive(*staged),
            rows_of(curated.order_fact(*staged)),
        )
        < 1
    )


@pytest.mark.parametrize("task_bytes", [1, 200_000])
def test_trip_join_handles_partitions_exceeding_batch_limits(
    staged, monkeypatch, task_bytes
):
    monkeypatch.setattr(batches, "TASK_BYTES", task_bytes)
    monkeypatch.setattr(batches, "MAX_BATCHES", 1)
    assert_rows(
        MODELS["fct_orders"].derive(*staged), rows_of(curated.order_fact(*staged))
    )


def test_large_trip_history_adds_no_shuffle_for_incremental_orders(
    spark, bytes_per_row
):
    trips = spark.range(0, NUM_ROWS, 1, 2).selectExpr(
        "id AS trip_id",
        "timestamp_micros(IF(id < 10, id, -1 - pmod(xxhash64(id), 1L << 45))) AS trip_start_ts",
    )
    # Order 0 is rebooked to an old trip, so it falls outside the incremental window.
    raw_order = spark.range(0, 41, 1, 1).selectExpr(
        "id AS record_id",
        "timestamp_seconds(id) AS loaded_at",
        "string(id % 40) AS order_id",
        "CASE id WHEN 38 THEN 'tbd' WHEN 39 THEN '99999' WHEN 40 THEN '500' ELSE string(id % 10) END AS trip_id",
        *(
            f"'1' AS {name}"
            for name in ("customer_id", "price_eur", "seat_no", "status")
        ),
    )
    model = MODELS["stg_order"]
    bounds = TimeBounds(parse_timestamp("1970-01-01"))

    def filter_to_bounds(df):
        return within(df, model.increment.column, bounds, keep_nulls=True)

    expected = rows_of(
        filter_to_bounds(staging.orders_with_trip_start(raw_order, trips))
    )
    assert len(expected) == 39
    assert (
        bytes_per_row(
            lambda: filter_to_bounds(
                model.derive(*model.increment.narrow(bounds, raw_order, trips))
            ),
            expected,
        )
        < 1
    )


def test_fact_upsert_shuffles_rows_in_packed_blocks(spark, bytes_per_row):
    def create_facts(value_template, timestamp_expr):
        measure_exprs = [
            f"{value_template.format(f'pmod(hash(id, {n}), 4)')} AS figure_{n}"
            for n in range(30)
        ]
        return spark.range(0, NUM_ROWS, 1, 1).selectExpr(
            "nullif(id, 3) AS order_id",
            *measure_exprs,
            f"{timestamp_expr} AS updated_at",
        )

    timestamp_expr = "timestamp_seconds(nullif(id % 2, 0))"
    existing_df = create_facts("{} + 10", "timestamp_seconds(0)")
    updates_df = create_facts("nullif({}, 0)", timestamp_expr)
    combine = MODELS["fct_orders"].increment.combine
    expected = rows_of(create_facts("coalesce(nullif({}, 0), 10)", timestamp_expr))
    assert (
        bytes_per_row(lambda: combine(existing_df, updates_df, ["order_id"]), expected)
        < 40
    )


def test_backfill_materializes_only_earlier_orders_of_changed_trips(spark, staged):
    orders, trips = staged
    selected_orders, _ = curated.fact_inputs_within(
        TimeBounds(
            parse_timestamp("1970-01-01 00:00:01"),
            parse_timestamp("1970-01-01 00:00:02"),
        ),
        orders,
        trips,
    )
    earlier_orders = rows_of(
        orders.filter(
            "unix_seconds(updated_at) = 0 AND trip_id > 0 AND trip_id % 100 = 0"
        )
    )
    assert_rows(
        selected_orders,
        earlier_orders + rows_of(orders.filter("unix_seconds(updated_at) = 1")),
    )
    assert_rows(
        spark.read.parquet(
            *set(selected_orders.inputFiles()) - set(orders.inputFiles())
        ),
        earlier_orders,
    )
