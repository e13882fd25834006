"""Tests comparing reports with reference SQL and approximate metrics with exact values."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from seatlake.analytics import customers, fleet, sales, sql
from tests.support import assert_matches_sql, assert_rows, job_name, rows_of, run_sql

EXPECTED = {
    sales.orders_dashboard: sql.DASHBOARD_METRICS,
    sales.revenue_rollup: sql.REVENUE_WITH_SUBTOTALS,
    sales.regional_performance: sql.MONTHLY_CITY_SALES,
    sales.orders_with_history: sql.ORDERS_AS_OF_TRIP_START,
    customers.customer_cohorts: sql.COHORT_RETENTION,
    customers.customer_value: sql.RANKED_CUSTOMERS,
    customers.active_customers: sql.TRAILING_ACTIVE_CUSTOMERS,
    customers.customer_identity_clusters: sql.IDENTITY_CLUSTERS,
    fleet.aircraft_utilization: sql.MONTHLY_AIRPLANE_UTILIZATION,
    fleet.aircraft_schedule_conflicts: sql.SCHEDULE_CONFLICTS,
    fleet.trip_load_factor: sql.LOAD_FACTORS,
    fleet.match_unknown_models: sql.MODEL_SUGGESTIONS,
    fleet.route_fewest_legs: sql.CITY_CONNECTIONS,
}


@pytest.mark.parametrize("job", EXPECTED, ids=job_name)
def test_report_matches_reference_sql(result_of, data_dir, job):
    assert_matches_sql(result_of(job), data_dir, EXPECTED[job])


def test_revenue_rollup_returns_grand_total_for_empty_input(spark, empty_dir):
    assert_rows(
        sales.revenue_rollup(spark, empty_dir),
        [(0, None, None, None, 0, 0, Decimal(0))],
    )


@pytest.mark.parametrize(
    "job", [customers.customer_identity_clusters, fleet.route_fewest_legs], ids=job_name
)
def test_iterative_jobs_terminate_on_empty_graph(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_dashboard_view_reflects_mart_updates(spark, sample_dir, warehouse):
    assert not sales.orders_dashboard(spark, sample_dir, warehouse.root).isEmpty()
    mart = warehouse.table("marts.mart_orders")
    mart.overwrite(mart.read().filter("order_status = 'Booked'"))
    assert_rows(
        spark.sql("SELECT DISTINCT order_status FROM marts.orders_dashboard"),
        [("Booked",)],
    )


@pytest.mark.parametrize("folder", ["large_sample_dir", "awkward_dir", "empty_dir"])
def test_approx_customer_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {
        row[:3]: row[3] for row in rows_of(run_sql(data_dir, sql.DISTINCT_CUSTOMERS))
    }
    estimated = {
        row[:3]: row[3]
        for row in rows_of(customers.approx_active_customers(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.03, abs=1)


@pytest.mark.parametrize("folder", ["large_sample_dir", "awkward_dir"])
def test_price_quantiles_are_observed_prices_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    prices_by_route = {
        row[:2]: row[2] for row in rows_of(run_sql(data_dir, sql.ROUTE_PRICES))
    }
    for row in sales.approx_price_quantiles(spark, data_dir).collect():
        prices = prices_by_route.pop(row[:2])
        assert row[2:5] == (len(prices), prices[0], prices[-1])
        for name, quantile in sales.PRICE_QUANTILES.items():
            ranks = range(
                bisect_left(prices, row[name]) + 1, bisect_right(prices, row[name]) + 1
            )
            assert any(
                abs(rank - quantile * len(prices)) <= 0.01 * len(prices) + 1
                for rank in ranks
            )
    assert not prices_by_route


def test_price_quantiles_for_high_volume_route_are_within_one_percent(spark):
    orders = spark.range(1, 1_000_001).selectExpr(
        "'Booked' AS order_status",
        "'Zu' AS origin_city",
        "'Ka' AS destination_city",
        "id::DECIMAL(18, 2) AS price_eur",
    )
    estimates = (
        sales.route_price_quantiles(orders).select(*sales.PRICE_QUANTILES).first()
    )
    assert list(map(int, estimates)) == pytest.approx(
        [500_000, 900_000, 990_000], abs=10_000
    )
