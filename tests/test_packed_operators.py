"""Packing rows into blocks greatly reduces shuffle size without changing model output. All records are synthetic."""

import pytest
from pyspark.sql.functions import broadcast, spark_partition_id

from seatlake.models import curated, marts, staging
from seatlake.models.definitions import MODELS, ROUTE_RELEASE
from seatlake.operators.incremental import TimeBounds
from seatlake.operators.joins import lookup
from seatlake.operators.records import newest
from seatlake.storage import packed_operators
from tests.support import assert_rows, parse_timestamp, rows_of, measure_shuffle_bytes

NUM_ROWS = 40_000


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(packed_operators, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(packed_operators, "FEW_RECORDS", -1)


@pytest.fixture
def assert_leaner(spark):
    def assert_same_rows_with_smaller_shuffle(model_name, baseline_transform, *inputs):
        results = []
        baseline_bytes = measure_shuffle_bytes(
            spark, lambda: results.append(baseline_transform(*inputs).toArrow())
        )
        packed_bytes = measure_shuffle_bytes(
            spark, lambda: results.append(MODELS[model_name].derive(*inputs).toArrow())
        )
        expected, actual = results
        assert_rows(actual.select(expected.column_names), rows_of(expected))
        assert packed_bytes < 0.6 * baseline_bytes

    return assert_same_rows_with_smaller_shuffle


@pytest.fixture
def orders(spark):
    return spark.range(0, NUM_ROWS, 1, 2).selectExpr(
        "id AS order_id",
        "nullif(id % 5000, 7) AS customer_id",
        "id % 300 AS airplane_id",
        "id div 5 AS trip_id",
        "CAST(id % 90 / 7 AS decimal(18,2)) AS price_eur",
        "timestamp_seconds(nullif(id % 4, 3)) AS updated_at",
    )


def test_packing_reduces_shuffle_for_large_dimension_lookups_in_mart(
    spark, orders, assert_leaner
):
    customers_df = spark.range(1, 5000, 1, 1).selectExpr(
        "id AS customer_id", "'Traveller ' || id AS customer_name"
    )
    airplanes_df = spark.range(1, 400, 1, 1).selectExpr(
        "id AS airplane_id", "md5(string(id % 9)) AS model_key"
    )
    assert_leaner("mart_orders", marts.orders_mart, orders, customers_df, airplanes_df)


@pytest.mark.parametrize(
    ("some_rows", "some_keys"),
    [("true", "true"), ("id < 0", "true"), ("true", "key < 0")],
)
def test_packed_lookup_handles_skewed_null_duplicate_and_missing_keys(
    spark, monkeypatch, some_rows, some_keys
):
    monkeypatch.setattr(packed_operators, "BUCKET_ROWS", 50)
    df = spark.range(0, 900, 1, 2).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 600, 1, 2).selectExpr(
        "nullif(id div 2, 4) AS key", "id AS value"
    )
    lookup_args = df.filter(some_rows), lookup_df.filter(some_keys), "key"
    assert_rows(
        packed_operators.lookup_packed(*lookup_args, "id"),
        rows_of(lookup(*lookup_args)),
    )


def test_packed_lookup_distributes_skewed_key_across_tasks(
    spark, monkeypatch, set_conf
):
    monkeypatch.setattr(packed_operators, "BUCKET_ROWS", 100)
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(0, 8000, 1, 2).selectExpr("id", "5L AS key")
    lookup_df = spark.sql("SELECT 5L AS key, 1 AS one")
    joined_df = packed_operators.lookup_packed(df, lookup_df, "key", "id").withColumn(
        "task", spark_partition_id()
    )
    matches_per_task = [
        count for _, count in joined_df.groupBy("task").sum("one").collect()
    ]
    assert sum(matches_per_task) == 8000
    assert max(matches_per_task) < 8000 / 3


def test_new_mart_definition_filters_facts_to_window_before_lookup(spark, orders):
    dimensions = [spark.range(2), spark.range(3)]
    filter_inputs = ROUTE_RELEASE["mart_orders"].increment.narrow
    facts_df, *returned_dimensions = filter_inputs(
        TimeBounds(parse_timestamp("1970-01-01 00:00:01")),
        orders.filter("order_id < 4"),
        *dimensions,
    )
    assert_rows(facts_df.select("order_id"), [(1,), (2,)])
    assert returned_dimensions == dimensions


@pytest.fixture
def landed(spark):
    """Return raw records spread over three load times in no particular order, with the first 1,000 duplicated."""
    records_df = spark.range(0, NUM_ROWS + 1000, 1, 2).selectExpr(
        f"id % {NUM_ROWS} AS record_id"
    )
    return records_df.selectExpr(
        "*", "timestamp_seconds(pmod(hash(record_id), 3)) AS loaded_at"
    )


def test_packing_reduces_shuffle_for_customer_staging(landed, assert_leaner):
    raw_df = landed.selectExpr(
        "*",
        "IF(record_id % 97 = 0, 'guest', string(record_id % 15000)) AS customer_id",
        "'Traveller ' || record_id % 500 AS name",
        "string(nullif(record_id % 40, 0)) AS customer_group_id",
        "'user' || record_id % 700 || '@post.example' AS email",
        "'n/a' AS phone_number",
    )
    assert_leaner("stg_customer", staging.current_customers, raw_df)


@pytest.mark.parametrize("some", ["true", "record_id < 0"])
def test_skewed_and_null_keys_are_deduplicated_before_packing(spark, landed, some):
    records_df = landed.filter(some).selectExpr(
        "*", "nullif(record_id % 2, 0) AS key", "md5(string(record_id)) AS text"
    )
    expected = rows_of(newest(records_df, ["key"]))
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: assert_rows(
                packed_operators.newest_packed(records_df, ["key"]), expected
            ),
        )
        < 9000
    )


def test_packing_reduces_shuffle_for_trip_staging(landed, assert_leaner):
    raw_df = landed.selectExpr(
        "*",
        "string(record_id % 15000) AS trip_id",
        "'port ' || record_id % 140 AS origin_city",
        "'lake ' || record_id % 130 AS destination_city",
        "string(record_id % 300) AS airplane_id",
        "string(1735691700000 + record_id % 500 * 60000) AS start_timestamp",
        "'tbd' AS end_timestamp",
    )
    assert_leaner("stg_trip", staging.current_trips, raw_df)


def test_packing_reduces_shuffle_for_order_staging(spark, landed, assert_leaner):
    raw_df = landed.selectExpr(
        "*",
        "string(nullif(record_id % 15000, 3)) AS order_id",
        "string(record_id % 900) AS customer_id",
        "string(record_id % 60) AS trip_id",
        "record_id % 200 || '.50' AS price_eur",
        "record_id % 30 || 'b' AS seat_no",
        "'booked' AS status",
    )
    trips_df = spark.range(50).selectExpr(
        "id AS trip_id", "timestamp_seconds(id) AS trip_start_ts"
    )
    assert_leaner(
        "stg_order", staging.orders_with_trip_start, raw_df, broadcast(trips_df)
    )


def test_packing_reduces_shuffle_for_large_trip_lookup_in_fact(
    spark, orders, assert_leaner
):
    timestamp_exprs = [
        f"timestamp_seconds(id % 50 * {n}) AS {name}"
        for n, name in ((1, "trip_start_ts"), (90, "trip_end_ts"))
    ]
    trips_df = spark.range(1, 8000, 1, 1).selectExpr(
        "id AS trip_id", *timestamp_exprs, "timestamp_seconds(1) AS updated_at"
    )
    assert_leaner("fct_orders", curated.order_fact, orders, trips_df)


def test_fact_backfill_excludes_orders_staged_after_window(spark, orders):
    trips_df = spark.sql("SELECT 0L AS trip_id, timestamp_seconds(1) AS updated_at")
    bounds = TimeBounds(
        parse_timestamp("1970-01-01 00:00:01"), parse_timestamp("1970-01-01 00:00:02")
    )
    filtered_orders_df, _ = curated.fact_inputs_within(
        bounds, orders.filter("order_id < 3"), trips_df
    )
    assert_rows(filtered_orders_df.select("order_id"), [(0,), (1,)])


def test_mart_size_estimation_does_not_recompute_previous_lookup(spark, monkeypatch):
    monkeypatch.setattr(packed_operators, "BROADCAST_BYTES", 0)
    facts_df = spark.range(0, 50_000, 1, 2).selectExpr(
        "xxhash64(id) AS order_id", "id % 70 AS customer_id", "id % 30 AS airplane_id"
    )
    customers_df = spark.range(0, 60, 1, 1).selectExpr(
        "id AS customer_id", "string(id) AS customer_name"
    )
    airplanes_df = spark.range(0, 20, 1, 1).selectExpr(
        "id AS airplane_id", "string(id) AS model"
    )
    build_mart = MODELS["mart_orders"].derive
    assert (
        measure_shuffle_bytes(
            spark, lambda: build_mart(facts_df, customers_df, airplanes_df)
        )
        < 10_000
    )
    expected_df = facts_df.join(airplanes_df, "airplane_id", "left").join(
        customers_df, "customer_id", "left"
    )
    assert_rows(
        build_mart(facts_df, customers_df, airplanes_df).select(*expected_df.columns),
        rows_of(expected_df),
    )
