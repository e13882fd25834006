"""Full refreshes, snapshots and the data dictionary."""

from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from seatlake.models import dictionary, extras, full_refresh, sql
from seatlake.models.definitions import MODELS, resolve_selectors
from seatlake.operators.schema import SchemaMismatchError
from seatlake.sources.raw import read_raw
from tests.support import (
    assert_matches_sql,
    assert_rows,
    parse_timestamp,
    job_name,
    rows_of,
    run_sql,
    write_inputs,
)

EXPECTED = {
    full_refresh.stg_customer: sql.STG_CUSTOMER,
    full_refresh.stg_customer_group: sql.STG_CUSTOMER_GROUP,
    full_refresh.stg_airplane: sql.STG_AIRPLANE,
    full_refresh.stg_airplane_model: sql.STG_AIRPLANE_MODEL,
    full_refresh.stg_trip: sql.STG_TRIP,
    full_refresh.stg_order: sql.STG_ORDER,
    full_refresh.dim_customer: sql.DIM_CUSTOMER,
    full_refresh.dim_airplane: sql.DIM_AIRPLANE,
    full_refresh.fct_orders: sql.FCT_ORDERS,
    full_refresh.mart_orders: sql.MART_ORDERS,
    extras.trip_starts_by_format: sql.TRIP_STARTS_BY_FORMAT,
    extras.booking_keys: sql.BOOKING_KEYS,
}


@pytest.mark.parametrize("job", EXPECTED, ids=job_name)
def test_model_matches_reference_sql(result_of, data_dir, job):
    assert_matches_sql(result_of(job), data_dir, EXPECTED[job])


def test_orders_are_cleaned_and_enriched_with_trip_start(spark, tmp_path):
    loaded_at = parse_timestamp("2025-07-01")
    data_dir = write_inputs(
        tmp_path,
        raw_order=[
            (1, loaded_at, "1", "10", "100", "12.30", "a1", "booked"),
            (2, loaded_at, "2", "11", "101", "", "b2", "CANCELLED"),
        ],
        raw_trip=[(1, loaded_at, "100", "Zu", "Ka", "5", "2025-08-01 10:00:00", None)],
    )
    orders_df = full_refresh.stg_order(spark, data_dir)
    assert_rows(
        orders_df.select(
            "order_id", "order_status", "price_eur", "seat_no", "order_trip_start_ts"
        ),
        [
            (1, "Booked", Decimal("12.30"), "A1", parse_timestamp("2025-08-01 10:00")),
            (2, "Cancelled", None, "B2", None),
        ],
    )


def test_strict_mode_raises_on_malformed_values_but_allows_blanks(spark, tmp_path):
    blank = (1, parse_timestamp("2025-07-01"), "1", " ")
    malformed = (2, parse_timestamp("2025-07-02"), "2", "guest")
    raw = read_raw(
        spark,
        write_inputs(
            tmp_path, raw_order=[(*row, *[None] * 4) for row in (blank, malformed)]
        ),
    )
    assert (
        full_refresh.LazyModels(
            raw.loaded_before(parse_timestamp("2025-07-02")).strict()
        )
        .orders()
        .count()
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="Unreadable value: guest"):
        full_refresh.LazyModels(raw.strict()).orders().count()


def test_empty_input_produces_empty_mart_with_expected_columns(spark, empty_dir):
    assert_matches_sql(
        full_refresh.mart_orders(spark, empty_dir), empty_dir, sql.MART_ORDERS
    )


def test_trips_are_independent_of_session_time_zone(spark, set_conf, awkward_dir):
    set_conf({"spark.sql.session.timeZone": "America/Los_Angeles"})
    assert_matches_sql(
        full_refresh.stg_trip(spark, awkward_dir), awkward_dir, sql.STG_TRIP
    )


def test_model_rejects_undeclared_columns(spark, sample_dir):
    models = full_refresh.build_lazy_models(spark, sample_dir)
    inputs = [
        models["stg_airplane"].selectExpr("*", "1 AS surplus"),
        models["stg_airplane_model"],
    ]
    with pytest.raises(SchemaMismatchError, match="added surplus"):
        MODELS["dim_airplane"].rows(inputs, full_refresh.DEFAULT_RUN_TIME)


def test_models_can_be_registered_as_views(spark, sample_dir):
    full_refresh.build_lazy_models(spark, sample_dir).create_views()
    assert_matches_sql(
        spark.sql("SELECT * FROM mart_orders"), sample_dir, sql.MART_ORDERS
    )


def test_selectors_follow_lineage():
    assert resolve_selectors(["stg_trip+"]) == [
        "stg_trip",
        "stg_order",
        "fct_orders",
        "mart_orders",
    ]
    assert resolve_selectors(["+dim_customer", "marts"]) == [
        "stg_customer",
        "stg_customer_group",
        "dim_customer",
        "mart_orders",
    ]


def test_contact_pii_is_tagged_and_not_propagated_past_staging(spark, awkward_dir):
    catalog_df = dictionary.pii_column_catalog(spark, awkward_dir)
    pii_tags = {
        ("stg_customer", "email"): "email",
        ("stg_customer", "phone_number"): "phone",
    }
    expected = []
    for name in dictionary.CUSTOMER_DATA_LINEAGE:
        table = run_sql(awkward_dir, f"{sql.WITH_MODELS} FROM {name}")
        for ordinal, column in enumerate(table.column_names, 1):
            non_null_count = len(table) - table[column].null_count
            expected.append(
                (
                    name,
                    column,
                    ordinal,
                    (name, column) in pii_tags,
                    pii_tags.get((name, column)),
                    non_null_count,
                )
            )
    assert_rows(catalog_df.drop("description"), expected)
    assert all(
        description.endswith(".")
        for (description,) in rows_of(catalog_df.select("description"))
    )
