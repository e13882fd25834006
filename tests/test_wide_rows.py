"""Tests that audits, checks and repairs shuffle wide rows only when they are mismatched, invalid or stale."""

import pytest
from pyspark.sql.functions import col, length

from seatlake.models import marts
from seatlake.operators import compare
from seatlake.quality import checks
from tests.support import assert_rows, measure_shuffle_bytes

NUM_ROWS = 5000


@pytest.fixture
def wide(spark, set_conf):
    """Return two DataFrames with incompressible 512-character payloads, identical except that one row swaps x and y."""
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    payload_expr = " || ".join(f"sha2(id || '{salt}', 512)" for salt in "abcd")
    df = spark.range(0, NUM_ROWS, 1, 2).selectExpr(
        "id AS order_id", f"{payload_expr} AS payload"
    )
    return [
        df.selectExpr(
            "*",
            f"IF(order_id = {swapped_id}, NULL, 1) AS x",
            f"IF(order_id = {swapped_id}, 1, NULL) AS y",
        )
        for swapped_id in (-1, 7)
    ]


@pytest.fixture
def assert_lean(spark):
    def check(job, expected):
        assert (
            measure_shuffle_bytes(spark, lambda: assert_rows(job(), expected))
            < 150 * NUM_ROWS
        )

    return check


def test_key_diff_does_not_shuffle_payloads(wide, assert_lean):
    left_df, right_df = wide
    upcast_df = right_df.filter("order_id > 0").withColumn("x", col("x").cast("long"))
    assert_lean(
        lambda: compare.summarize_key_diff(left_df, upcast_df, "order_id"),
        [(NUM_ROWS - 2, 1, 1, 0)],
    )


def test_repair_shuffles_only_rows_with_stale_keys(spark, wide, assert_lean):
    mart_df = wide[0].selectExpr(
        "*",
        "order_id AS customer_id",
        "nullif(order_id, 3) AS airplane_id",
        "1 AS size",
    )
    customers_df = spark.range(NUM_ROWS).selectExpr(
        "id AS customer_id", "IF(id = 7, 2, 1) AS x"
    )
    airplanes_df = spark.range(1, NUM_ROWS).selectExpr("id AS airplane_id", "1 AS size")
    select_exprs = "order_id", "length(payload)", "x", "size"
    expected = [(0, 512, 1, None), (3, 512, 1, None), (7, 512, 2, 1)]
    assert_lean(
        lambda: marts.repair_stale_rows(mart_df, customers_df, airplanes_df).selectExpr(
            *select_exprs
        ),
        expected,
    )


def test_column_diff_compares_only_mismatched_rows(wide, assert_lean):
    expected = [
        ("payload", NUM_ROWS, 0, 0, 0, 0),
        ("x", NUM_ROWS - 1, 0, 0, 1, 0),
        ("y", 0, NUM_ROWS - 1, 1, 0, 0),
    ]
    assert_lean(lambda: compare.summarize_column_diff(*wide, "order_id"), expected)


def test_row_diff_does_not_shuffle_payloads(wide, assert_lean):
    assert_lean(
        lambda: compare.summarize_row_diff(*wide),
        [(True, True, NUM_ROWS - 1), (True, False, 1), (False, True, 1)],
    )


def test_checks_do_not_shuffle_passing_rows(wide, assert_lean):
    get_table = {
        "fact": wide[0],
        "mart": wide[1],
        "known": wide[0].filter("order_id > 0"),
    }.get
    reconciliation_audit = checks.ReconciliationAudit("mart", "order_id", "fact")
    relationship_check = checks.Relationship("mart", "order_id", "known")
    assert_lean(
        lambda: reconciliation_audit.failing(get_table).select(
            "order_id", "expected.x", "found.x"
        ),
        [(7, 1, None)],
    )
    assert_lean(
        lambda: relationship_check.failing(get_table).select(
            "order_id", length("payload")
        ),
        [(0, 512)],
    )
