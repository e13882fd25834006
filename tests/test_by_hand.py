"""Tests comparing reports with hand-calculated results on a small dataset. Names and contact data are synthetic."""

from datetime import date
from hashlib import md5

import pytest

from seatlake.analytics import customers, fleet, sales
from seatlake.quality import monitoring
from tests.support import assert_rows, parse_timestamp, job_name, write_inputs

MARCH = date(2025, 3, 1)
APRIL = date(2025, 4, 1)
APRIL_20 = date(2025, 4, 20)
TEN = parse_timestamp("2025-03-01 10:00")
HALF_PAST_TEN = parse_timestamp("2025-03-01 10:30")
FIRST_SNAPSHOT = parse_timestamp("2025-02-01")

# Each record is its load date (MM-DD in 2025) followed by its column values.
RECORDS = {
    "raw_customer": [
        ("01-01", "1", "Ana", "10", "a@mail.test", "1111111"),
        ("03-15", "1", "Ann", "10", "a@mail.test", "1111111"),
        ("01-01", "2", "Bo", "10", "A@mail.test ", "2222222"),
        ("01-01", "3", "Cy", None, "c@mail.test", "222-2222"),
        ("01-01", "4", "Di", None, None, None),
    ],
    "raw_customer_group": [("01-01", "10", "Company", "Ul Partners", None)],
    "raw_airplane_model": [
        ("01-01", "Aldervane", "Kelka 45", "HX", "2500", "2", "6000")
    ],
    "raw_airplane": [
        ("01-01", "5", "Kelka 45", "Aldervane"),
        ("01-01", "6", "Kelka 54", "Aldervane"),
    ],
    "raw_trip": [
        ("01-01", "100", "Zu", "Ka", "5", "2025-03-01 10:00:00", "2025-03-01 11:00:00"),
        ("01-01", "101", "Ka", "Mo", "5", "2025-03-01 10:30:00", "2025-03-01 12:30:00"),
        ("01-01", "102", "Zu", "Mo", "6", "2025-04-20 08:00:00", "2025-04-20 12:00:00"),
        ("01-01", "103", "Ka", "Mo", "5", "2025-03-02 12:30:00", "2025-03-02 13:30:00"),
    ],
    "raw_order": [
        ("02-20", "1", "1", "100", "100", "1A", "Booked"),
        ("03-03", "2", "2", "100", "50", "1B", "Finished"),
        ("05-20", "3", "3", "100", "30", "2A", "Booked"),
        ("04-10", "4", "1", "102", "200", "1A", "Booked"),
        ("05-20", "4", "1", "102", None, "1A", "Finished"),
        ("02-20", "5", "2", "101", "70", "1A", "Booked"),
        ("05-20", "5", "2", "101", "70", "1A", "Cancelled"),
    ],
}

EXPECTED = {
    sales.orders_dashboard: [
        (MARCH, "Booked", "Company", "ALDERVANE", 1, 1, 1, 100, 60.0),
        (MARCH, "Booked", None, "ALDERVANE", 1, 1, 1, 30, 60.0),
        (MARCH, "Finished", "Company", "ALDERVANE", 1, 1, 1, 50, 60.0),
        (MARCH, "Cancelled", "Company", "ALDERVANE", 1, 1, 1, 70, 120.0),
        (APRIL_20, "Finished", "Company", "ALDERVANE", 1, 1, 1, None, 240.0),
    ],
    sales.revenue_rollup: [
        (0, None, None, None, 4, 3, 180),
        (1, MARCH, None, None, 3, 3, 180),
        (2, MARCH, "ALDERVANE", None, 3, 3, 180),
        (3, MARCH, "ALDERVANE", "KELKA 45", 3, 3, 180),
        (1, APRIL, None, None, 1, 1, 0),
        (2, APRIL, "ALDERVANE", None, 1, 1, 0),
        (3, APRIL, "ALDERVANE", "KELKA 54", 1, 1, 0),
    ],
    sales.regional_performance: [
        ("Zu", MARCH, 3, 3, 0, 180, None, 1, "Ka"),
        ("Ka", MARCH, 1, 0, 1, 0, None, 2, None),
        ("Zu", APRIL, 1, 1, 0, 0, 180, 1, "Mo"),
    ],
    sales.orders_with_history: [
        (1, 1, TEN, FIRST_SNAPSHOT, "Ana", 10, FIRST_SNAPSHOT, 2, "HX"),
        (2, 2, TEN, FIRST_SNAPSHOT, "Bo", 10, FIRST_SNAPSHOT, 2, "HX"),
        (3, 3, TEN, FIRST_SNAPSHOT, "Cy", None, FIRST_SNAPSHOT, 2, "HX"),
        (
            4,
            1,
            parse_timestamp("2025-04-20 08:00"),
            parse_timestamp("2025-04-01"),
            "Ann",
            10,
            None,
            None,
            None,
        ),
        (5, 2, HALF_PAST_TEN, FIRST_SNAPSHOT, "Bo", 10, FIRST_SNAPSHOT, 2, "HX"),
    ],
    customers.customer_cohorts: [
        (MARCH, 0, 3, 3, 3, 180, 1.0),
        (MARCH, 1, 3, 1, 1, 0, 1 / 3),
    ],
    customers.customer_value: [
        (1, 10, "Ul Partners", 2, 100, MARCH, APRIL_20, 1, 1),
        (2, 10, "Ul Partners", 1, 50, MARCH, MARCH, 2, 2),
        (3, None, None, 1, 30, MARCH, MARCH, 3, None),
        (4, None, None, 0, 0, None, None, 4, None),
    ],
    customers.active_customers: [(MARCH, 3, 3, 3, 3), (APRIL_20, 1, 1, 1, 0)],
    customers.customer_identity_clusters: [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)],
    fleet.aircraft_utilization: [
        (5, MARCH, "KELKA 45", 2, 3, 2, 14_400, 12_600, 86_400),
        (6, APRIL, "KELKA 54", None, 1, 1, 14_400, 14_400, 0),
    ],
    fleet.trip_load_factor: [
        (100, 5, MARCH, 2, 3, 180, 1.5, True),
        (101, 5, MARCH, 2, 0, 0, 0.0, False),
        (102, 6, APRIL_20, None, 1, 0, None, None),
        (103, 5, date(2025, 3, 2), 2, 0, 0, 0.0, False),
    ],
    fleet.aircraft_schedule_conflicts: [(100, 101, 5, HALF_PAST_TEN, 1800)],
    fleet.route_fewest_legs: [
        ("Zu", "Ka", 1, 3600),
        ("Ka", "Mo", 1, 3600),
        ("Zu", "Mo", 1, 7200),
    ],
    fleet.match_unknown_models: [
        (
            6,
            "ALDERVANE",
            "KELKA 54",
            "KELKA 45",
            md5(b"ALDERVANE||KELKA 45").hexdigest(),
            2,
        )
    ],
    monitoring.lookback_coverage: [
        (1, 5, 4, 0.8),
        (3, 5, 3, 0.6),
        (7, 5, 3, 0.6),
        (14, 5, 3, 0.6),
        (30, 5, 2, 0.4),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = {
        name: [
            (record_id, parse_timestamp(f"2025-{day}"), *values)
            for record_id, (day, *values) in enumerate(records)
        ]
        for name, records in RECORDS.items()
    }
    return write_inputs(tmp_path_factory.mktemp("by_hand"), **tables)


@pytest.mark.parametrize("job", EXPECTED, ids=job_name)
def test_report_matches_hand_calculated_rows(result_of, job):
    assert_rows(result_of(job), EXPECTED[job])
