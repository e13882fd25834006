"""Tests that streams match batch results regardless of micro-batch boundaries, record order, restarts and replays."""

from dataclasses import replace
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from seatlake.sources.raw import ORDER
from seatlake.storage.files import Folder
from seatlake.storage.layout import (
    MONTHLY_PARTITIONING,
    DAILY_PARTITIONING,
    PARTITION_SCHEMES,
)
from seatlake.streaming import changes, customers, orders, sql, trips, uploads
from seatlake.streaming.runner import TriggerConfig
from tests import plain_uploads as plain
from tests.awkward import generate_edge_case_tables
from tests.support import (
    build_arrow_table,
    assert_matches_sql,
    assert_rows,
    parse_timestamp,
    job_name,
)

# Maps each stream to its reference SQL and the table where the tests inject a commit failure.
STREAM_CASES = {
    orders.stream_order_upsert: (sql.CURRENT_ORDERS, orders.ORDERS_WITHOUT_KEY.name),
    orders.stream_hourly_order_activity: (sql.HOURLY_ACTIVITY, orders.HOURLY_ACTIVITY),
    orders.stream_route_revenue: (sql.ROUTE_REVENUE, orders.ROUTE_REVENUE.name),
    trips.stream_fct_orders: (sql.LIVE_FACT, trips.LIVE_FACT.name),
    trips.stream_orders_awaiting_trip: (sql.ORDERS_AWAITING_TRIP, trips.AWAITING_TRIP),
    customers.stream_customer_history: (
        sql.CUSTOMER_HISTORY,
        customers.CUSTOMER_HISTORY.name,
    ),
    uploads.stream_land_order_files: (None, uploads.LANDED_ORDERS),
}


def assert_final_result(job, result_df, data_dir):
    if query := STREAM_CASES[job][0]:
        assert_matches_sql(result_df, data_dir, query)
        return
    expected = [
        (file["file_id"], file["uploaded_at"], *map(cells.get, ORDER.columns))
        for file in plain.list_uploaded_files(data_dir)
        if file["file_name"].lower() == "order.csv"
        for cells in plain.sheet_cells(file["content"])
    ]
    assert_rows(result_df, expected)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes one of three batches of randomly ordered edge-case rows. The last affects few partitions."""
    tables = {
        name: Random(1).sample(rows, len(rows))
        for name, rows in generate_edge_case_tables().items()
    }

    def write_batch(batch_index):
        for name, rows in tables.items():
            offsets = [0, len(rows) // 2, len(rows) - 12, len(rows)]
            folder = tmp_path / "arriving" / f"{name}.parquet"
            folder.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                build_arrow_table(
                    name, rows[offsets[batch_index] : offsets[batch_index + 1]]
                ),
                folder / f"{batch_index}.parquet",
            )
        return str(tmp_path / "arriving")

    return write_batch


@pytest.fixture
def cut_power(monkeypatch):
    """Return a function that makes a table's next commit raise just before or just after it takes effect."""
    original_create = Folder.create_text
    pending_failures = {}

    def failing_create(folder, name, text):
        table_name = ".".join(folder.path.split("/")[-2:])
        failure_point = pending_failures.pop(table_name, None)
        if failure_point != "before":
            original_create(folder, name, text)
        if failure_point:
            raise OSError("power cut")

    monkeypatch.setattr(Folder, "create_text", failing_create)
    return pending_failures.__setitem__


@pytest.mark.parametrize("job", STREAM_CASES, ids=job_name)
def test_single_micro_batch_matches_batch_result(spark, sample_dir, job):
    assert_final_result(job, job(spark, sample_dir), sample_dir)


@pytest.mark.parametrize("job", STREAM_CASES, ids=job_name)
def test_exactly_once_with_out_of_order_records_and_crashes(
    spark, warehouse, monkeypatch, deliver, cut_power, job
):
    """The configured layout changes after the first batch, and the last batch triggers partition compaction."""
    monkeypatch.setattr(changes, "FOLD_AFTER", 3)
    monkeypatch.setitem(
        PARTITION_SCHEMES,
        "month",
        replace(MONTHLY_PARTITIONING, key_buckets=12, key_stripe=8),
    )
    job(spark, deliver(0), warehouse.root)
    monkeypatch.setitem(PARTITION_SCHEMES, "month", DAILY_PARTITIONING)
    data_dir = deliver(1)
    for failure_point in ("before", "after"):
        cut_power(STREAM_CASES[job][1], failure_point)
        with pytest.raises(StreamingQueryException, match="power cut"):
            job(spark, data_dir, warehouse.root)
    assert_final_result(job, job(spark, deliver(2), warehouse.root), data_dir)


@pytest.mark.parametrize(
    "job", [trips.stream_fct_orders, orders.stream_route_revenue], ids=job_name
)
def test_backlog_is_processed_one_file_per_trigger(spark, warehouse, deliver, job):
    *_, data_dir = map(deliver, range(3))
    assert_final_result(
        job, job(spark, data_dir, warehouse.root, TriggerConfig(max_files=1)), data_dir
    )
    assert warehouse.table(STREAM_CASES[job][1]).version().number == 3


@pytest.mark.parametrize(
    "job",
    [
        orders.stream_order_upsert,
        orders.stream_route_revenue,
        trips.stream_fct_orders,
        customers.stream_customer_history,
    ],
    ids=job_name,
)
def test_sparse_updates_write_only_changed_rows(
    spark, warehouse, tmp_path, monkeypatch, job
):
    monkeypatch.setitem(
        PARTITION_SCHEMES,
        "month",
        replace(MONTHLY_PARTITIONING, key_buckets=2, key_stripe=1),
    )
    for batch_index, ids in enumerate([range(20_000), range(0, 20_000, 999)]):
        loaded_at = parse_timestamp(f"2025-03-0{batch_index + 1}")
        records = {
            "raw_order": [
                (n, n, n // 2, f"{n}.{batch_index}", "1A", "Booked") for n in ids
            ],
            "raw_trip": [
                (n // 2, f"From {n // 2}", "Ka", n, "2025-04-01", None) for n in ids
            ],
            "raw_customer": [
                (n, f"Name {n} {batch_index}", None, None, None) for n in ids
            ],
        }
        for name, rows in records.items():
            (folder := tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
            string_rows = [
                [None if value is None else str(value) for value in row] for row in rows
            ]
            table = build_arrow_table(
                name,
                [
                    (2 * n + batch_index, loaded_at, *row)
                    for n, row in zip(ids, string_rows)
                ],
            )
            pq.write_table(table, folder / f"{batch_index}.parquet")
    job(spark, str(tmp_path), warehouse.root, TriggerConfig(max_files=1))
    for name in set(warehouse.table_names()) - {
        orders.TRIP_ROUTES,
        orders.ORDERS_WITHOUT_KEY.name,
    }:
        after, before = warehouse.table(name).history()
        assert after.slices_changed_since(before) == before.slices
        assert (
            sum(part.size_bytes for part in set(after.parts) - set(before.parts))
            < before.size_bytes / 10
        )


def test_null_key_records_are_quarantined_once(spark, awkward_dir, warehouse):
    orders.stream_order_upsert(spark, awkward_dir, warehouse.root)
    expected_sql = (
        f"SELECT DISTINCT record_id FROM ({sql.ORDER_RECORDS}) WHERE order_id IS NULL"
    )
    assert_matches_sql(
        orders.ORDERS_WITHOUT_KEY.read(warehouse).select("record_id"),
        awkward_dir,
        expected_sql,
    )


def test_alerts_are_emitted_only_after_deadline(spark, awkward_dir):
    overdue_df = trips.stream_orders_awaiting_trip(
        spark, awkward_dir, now=parse_timestamp("2025-04-01")
    )
    assert_matches_sql(
        overdue_df,
        awkward_dir,
        f"FROM ({sql.ORDERS_AWAITING_TRIP}) WHERE deadline < '2025-04-01'",
    )


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "raw_order.parquet").mkdir()
    assert orders.stream_order_upsert(spark, str(tmp_path)).isEmpty()
