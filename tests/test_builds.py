"""Tests for full builds, quality gates, releases and sampling. Names and contact data are synthetic."""

import hashlib
from dataclasses import replace

import pytest

from seatlake.models.definitions import MODELS, ROUTE_RELEASE
from seatlake.models.sql import WITH_MODELS
from seatlake.plans import build, release
from seatlake.plans.refresh import RunConfig, refresh
from seatlake.plans.sql import BUILT_TABLES
from seatlake.sources.raw import read_raw
from tests.support import (
    assert_matches_sql,
    assert_rows,
    parse_timestamp,
    rows_of,
    run_sql,
    write_inputs,
)

LOADED_AT = parse_timestamp("2025-07-01")
CLEAN_INPUTS = {
    "raw_customer": [(1, LOADED_AT, "7", "Lo Bre", "3.0", "lo@mail.test", "+999 1234")],
    "raw_customer_group": [(1, LOADED_AT, "3", "Company", "Ul Partners", None)],
    "raw_airplane": [(1, LOADED_AT, "5", "Kelka 45", "Unlisted Works")],
    "raw_airplane_model": [
        (1, LOADED_AT, "Unlisted Works", "Kelka 45", "HX", "2500", "12", "6000")
    ],
    "raw_trip": [
        (
            1,
            LOADED_AT,
            "100",
            "Zu",
            "Ka",
            "5",
            "2025-07-02 10:00:00",
            "2025-07-02 11:00:00",
        )
    ],
    "raw_order": [(1, LOADED_AT, "1", "7", "100", "12.30", "1A", "Booked")],
}
QUALITY_GATE_CASES = {
    "only warnings": ({}, 10),
    "a free seat": (
        {"raw_order": [(1, LOADED_AT, "1", "7", "100", "0", "1A", "Booked")]},
        7,
    ),
    "a nameless customer": (
        {"raw_customer": [(1, LOADED_AT, "8", None, None, None, None)]},
        7,
    ),
}


def test_build_writes_and_registers_all_tables_despite_check_failures(
    spark, awkward_dir, warehouse
):
    summary = build.build_warehouse(spark, awkward_dir, warehouse.root)
    assert_matches_sql(summary, awkward_dir, BUILT_TABLES)
    for layer, name, _, row_count, _ in rows_of(summary):
        assert spark.table(f"{layer}.{name}").count() == row_count
    assert warehouse.table("quality.mart_orders_failures").version().row_count > 0


@pytest.fixture
def production(spark, warehouse, tmp_path):
    """Build the warehouse from clean records and return its raw tables."""
    raw = read_raw(spark, write_inputs(tmp_path / "clean", **CLEAN_INPUTS))
    refresh(warehouse, raw, [RunConfig()])
    return raw


def test_release_publishes_changed_model_and_only_smoke_tests_upstream(
    spark, sample_dir, warehouse
):
    report = release.promote_release(spark, sample_dir, warehouse.root).filter(
        "role != 'deferred'"
    )
    upstream_rows = [
        (name, "upstream", True, False) for name in MODELS["mart_orders"].inputs
    ]
    assert_rows(
        report.select("model_name", "role", "smoke_passed", "published"),
        [*upstream_rows, ("mart_orders", "changed", True, True)],
    )
    assert (
        warehouse.table("marts.mart_orders").read().columns
        == ROUTE_RELEASE["mart_orders"].schema.names
    )
    assert warehouse.table("curated.fct_orders").version().number == 1
    assert (
        release.promote(
            warehouse, read_raw(spark, sample_dir), RunConfig(models=ROUTE_RELEASE)
        ).roles
        == {}
    )


@pytest.mark.parametrize(
    "spoil", [lambda df: df.union(df), lambda df: df.limit(0)], ids=["doubles", "loses"]
)
def test_release_that_duplicates_or_drops_rows_is_not_published(
    warehouse, production, spoil
):
    valid_model = MODELS["dim_customer"]
    broken_model = replace(
        valid_model,
        derive=lambda *inputs: spoil(valid_model.derive(*inputs)),
        revision=2,
    )
    result = release.promote(
        warehouse,
        production,
        RunConfig(models={**MODELS, valid_model.name: broken_model}),
    )
    assert result.failed and result.roles["mart_orders"] == release.DOWNSTREAM
    assert {
        warehouse.table(model.table).version().number for model in MODELS.values()
    } == {1}


def test_mart_inconsistent_with_fact_table_is_not_published(warehouse, production):
    mart = MODELS["mart_orders"]
    broken_model = replace(
        mart,
        derive=lambda *inputs: mart.derive(*inputs).replace("1A", "2B"),
        revision=2,
    )
    assert release.promote(
        warehouse, production, RunConfig(models={**MODELS, mart.name: broken_model})
    ).failed
    assert warehouse.table(mart.table).version().number == 1


def test_dev_sample_preserves_referential_integrity(spark, data_dir):
    def filter_rows(name, column, predicate):
        return [
            row
            for row in run_sql(data_dir, f"{WITH_MODELS} FROM {name}").to_pylist()
            if predicate(row[column])
        ]

    def get_related_rows(sampled_rows, name, join_key):
        return filter_rows(
            name, join_key, {row[join_key] for row in sampled_rows}.__contains__
        )

    customers = filter_rows(
        "stg_customer",
        "customer_id",
        lambda key: hashlib.md5(b"%d" % key).hexdigest()[0] == "0",
    )
    orders = get_related_rows(customers, "stg_order", "customer_id")
    trips = get_related_rows(orders, "stg_trip", "trip_id")
    sample = {
        "stg_customer": customers,
        "stg_customer_group": get_related_rows(
            customers, "stg_customer_group", "customer_group_id"
        ),
        "stg_order": orders,
        "stg_trip": trips,
        "stg_airplane": get_related_rows(trips, "stg_airplane", "airplane_id"),
    }
    expected = [
        (name, row[MODELS[name].key]) for name, rows in sample.items() for row in rows
    ]
    assert all(sample.values())
    assert_rows(release.sample_dev_dataset(spark, data_dir), expected)
