"""Data quality checks, failure tables and monitoring. All email addresses are synthetic."""

from collections import Counter
from datetime import timedelta

import pytest

from seatlake.quality import checks, monitoring, sql
from seatlake.sources.raw import FEEDS, get_pii_tags
from tests.support import assert_rows, parse_timestamp, run_sql, write_inputs


class TestRunChecks:
    @pytest.fixture
    def tables(self, spark):
        rows = [
            (1, 0, "a@b.test"),
            (1, 5, "a@b.test\n"),
            (None, 9, None),
            (None, None, "x"),
        ]
        people_df = spark.createDataFrame(
            rows, "id int, age int, email string"
        ).withMetadata("email", get_pii_tags("email"))
        return {
            "people": people_df,
            "ages": spark.sql("SELECT explode(array(5, 5, NULL)) AS years"),
        }.get

    def test_each_check_type_counts_failures_and_only_not_null_rejects_nulls(
        self, warehouse, tables
    ):
        expected = {
            checks.not_null("people", "id")[0]: 2,
            checks.Unique("people", "id"): 1,
            checks.Unique("people", "id", within=("age",), name="unique_by_age"): 0,
            checks.AcceptedValues("people", "id", (2, 3)): 1,
            checks.Relationship("people", "age", "ages", "years"): 2,
            checks.in_range("people", "age", 0, 5): 1,
            checks.in_range("people", "age", 0, 5, strictly=True, name="inside"): 3,
            checks.greater_than("people", "age", "id"): 1,
            checks.matches("people", "email", r"\w+@b\.test"): 2,
        }
        assert checks.run_checks(warehouse, tables, list(expected)).failures == expected

    def test_warning_does_not_fail_report_and_stored_failures_exclude_pii(
        self, warehouse, tables
    ):
        report = checks.run_checks(
            warehouse,
            tables,
            [checks.in_range("people", "age", low=1, severity=checks.WARN)],
        )
        assert (report.failed, report.count(checks.WARN)) == (False, 1)
        assert_rows(
            warehouse.table("quality.people_failures").read(),
            [("in_range", "age", '{"id":1,"age":0}')],
        )

    def test_rejects_duplicate_check_names_on_same_column(self, warehouse, tables):
        with pytest.raises(ValueError, match="different names"):
            checks.run_checks(
                warehouse,
                tables,
                [checks.in_range("people", "age", low) for low in (0, 1)],
            )


def test_freshness_thresholds_are_inclusive_and_load_cutoff_is_exclusive(
    spark, tmp_path
):
    loaded_at = parse_timestamp("2025-07-01")
    hour = timedelta(hours=1)
    data_dir = write_inputs(tmp_path, raw_airplane=[(1, loaded_at, None, None, None)])
    check_times = [
        loaded_at + timedelta(seconds=seconds)
        for seconds in (0, 3600.5, 3601, 7200, 7201)
    ]
    report_df = monitoring.source_freshness(
        spark, data_dir, check_times, warn_after=hour, error_after=2 * hour
    )
    assert_rows(
        report_df.filter("table_name = 'raw_airplane'").select("age_seconds", "status"),
        [
            (None, "error"),
            (3600, "pass"),
            (3601, "warn"),
            (7200, "warn"),
            (7201, "error"),
        ],
    )


@pytest.mark.parametrize("folder", ["large_sample_dir", "awkward_dir", "empty_dir"])
def test_profile_statistics_are_exact_or_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tables = {name: run_sql(data_dir, f"FROM {name}") for name in FEEDS}
    profile = monitoring.source_profile(spark, data_dir).collect()
    assert len(profile) == 30
    for row in profile:
        value_counts = Counter(tables[row.table_name][row.column_name].to_pylist())
        row_count = value_counts.total()
        null_count = value_counts.pop(None, 0)
        blank_count = sum(
            count for value, count in value_counts.items() if not value.strip(" ")
        )
        assert row[2:6] == (
            row_count,
            null_count,
            blank_count,
            max(map(len, value_counts), default=None),
        )
        assert row.approx_distinct == pytest.approx(len(value_counts), rel=0.03, abs=1)
        max_frequency = max(value_counts.values(), default=0)
        if row.hot_value is None:
            assert max_frequency <= 0.01 * row_count
        else:
            assert abs(row.hot_count - value_counts[row.hot_value]) <= 0.005 * row_count
            assert max_frequency - value_counts[row.hot_value] <= 0.005 * row_count
