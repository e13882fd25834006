"""Incremental runs and subsequent repairs, table maintenance and audits."""

import shutil
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal
from functools import cache

import pytest
from seatlake.models.definitions import MODELS, ROUTE_RELEASE
from seatlake.operators.incremental import LoadWindow
from seatlake.operators.schema import SchemaMismatchError
from seatlake.plans import maintenance, scheduled, sql
from seatlake.plans.refresh import OutdatedBackfillError, RunConfig, refresh
from seatlake.plans.scheduled import SCHEDULE, build_schedule, limit_runs_to_model
from seatlake.sources.raw import read_raw
from seatlake.storage.layout import MONTHLY_PARTITIONING, DAILY_PARTITIONING
from seatlake.storage.merge import FAIL
from seatlake.storage.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows,
    parse_timestamp,
    rows_of,
    write_inputs,
)


@pytest.fixture(scope="module")
def roots(spark, awkward_dir, tmp_path_factory):
    @cache
    def run_schedule(partitioning):
        root = tmp_path_factory.mktemp("scheduled")
        refresh(
            Warehouse(spark, str(root), partitioning),
            read_raw(spark, awkward_dir),
            SCHEDULE,
        )
        return root

    return run_schedule


@pytest.fixture(
    scope="module",
    params=[MONTHLY_PARTITIONING, DAILY_PARTITIONING],
    ids=["months", "days"],
)
def scheduled_root(request, roots):
    """Return the root of a warehouse populated by the scheduled runs, partitioned by month or day."""
    return roots(request.param)


@pytest.fixture
def after_schedule(spark, scheduled_root, tmp_path):
    return Warehouse(spark, str(shutil.copytree(scheduled_root, tmp_path / "copy")))


@pytest.fixture
def production(spark, roots, tmp_path):
    """Like `after_schedule`, but with monthly partitioning only, for tests that do not depend on the layout."""
    return Warehouse(
        spark,
        str(shutil.copytree(roots(MONTHLY_PARTITIONING), tmp_path / "copy")),
        MONTHLY_PARTITIONING,
    )


def get_version_numbers(warehouse):
    return {
        name: warehouse.table(model.table).version().number
        for name, model in MODELS.items()
    }


def test_compaction_preserves_data(spark, awkward_dir, after_schedule):
    daily_stats_df = maintenance.compact_and_analyze_fact(
        spark, awkward_dir, after_schedule.root
    )
    assert_matches_sql(daily_stats_df.drop("file_count"), awkward_dir, sql.FACT_BY_DATE)
    assert_rows(daily_stats_df.select("file_count").distinct(), [(1,)])


def test_on_schema_change_fail_leaves_mart_unchanged(
    spark, awkward_dir, after_schedule
):
    mart = ROUTE_RELEASE["mart_orders"]
    strict_models = {
        **MODELS,
        mart.name: replace(
            mart, increment=replace(mart.increment, on_schema_change=FAIL)
        ),
    }
    versions_before = get_version_numbers(after_schedule)
    with pytest.raises(SchemaMismatchError, match="added route; dropped max_weight"):
        refresh(
            after_schedule,
            read_raw(spark, awkward_dir),
            [replace(SCHEDULE[-1], models=strict_models)],
        )
    assert get_version_numbers(after_schedule) == versions_before


class TestLateRecords:
    """Late-arriving records over two runs. The first loads trips starting on 10 and 20 April, so the second looks back to 17 April."""

    TIMES = (parse_timestamp("2025-05-01"), parse_timestamp("2025-06-01"))

    @pytest.fixture
    def late_dir(self, tmp_path):
        early = parse_timestamp("2025-04-25")
        late = parse_timestamp("2025-05-20")
        trips = [
            (early, "1", "2025-04-10"),
            (early, "2", "2025-04-20"),
            (late, "3", "2025-04-17"),
            (late, "4", "tbd"),
        ]
        orders = [
            (early, "10", "2", "50"),
            (early, "11", "3", "60"),
            (late, "10", "2", None),
            (late, "12", "1", "70"),
            (late, "13", "4", "80"),
        ]
        return write_inputs(
            tmp_path / "late",
            raw_trip=[
                (n, loaded_at, trip_id, "Zu", "Ka", "5", start, None)
                for n, (loaded_at, trip_id, start) in enumerate(trips)
            ],
            raw_order=[
                (n, loaded_at, order_id, "7", *rest, "1A", "Booked")
                for n, (loaded_at, order_id, *rest) in enumerate(orders)
            ],
        )

    def fact_after(self, spark, data_dir, runs):
        fact_df = scheduled.refresh_and_read_table(
            spark, data_dir, None, "fct_orders", limit_runs_to_model("fct_orders", runs)
        )
        return fact_df.select("order_id", "price_eur", "origin_city")

    def test_lookback_repairs_unmatched_orders_preserves_existing_prices_and_misses_old_trips(
        self, spark, late_dir
    ):
        expected = [
            (10, Decimal(50), "Zu"),
            (11, Decimal(60), "Zu"),
            (13, Decimal(80), None),
        ]
        assert_rows(
            self.fact_after(spark, late_dir, build_schedule(self.TIMES)), expected
        )

    def test_longer_lookback_includes_late_order_for_old_trip(self, spark, late_dir):
        fact_df = self.fact_after(
            spark,
            late_dir,
            build_schedule(self.TIMES, operations=LoadWindow(timedelta(days=10))),
        )
        assert_rows(fact_df.filter("order_id = 12"), [(12, Decimal(70), "Zu")])


def test_far_future_trip_start_advances_high_water_mark_for_all_trips(spark, tmp_path):
    trip_times = [
        (parse_timestamp("2025-04-01"), "2052-01-01"),
        (parse_timestamp("2025-05-20"), "2025-05-21"),
        (parse_timestamp("2025-05-20"), "2051-12-29"),
    ]
    trips = [
        (n, loaded_at, str(n), "Zu", "Ka", "5", start, None)
        for n, (loaded_at, start) in enumerate(trip_times)
    ]
    staged_df = scheduled.stg_trip_incremental(
        spark, write_inputs(tmp_path, raw_trip=trips)
    )
    assert_rows(staged_df.select("trip_id"), [(0,), (2,)])
