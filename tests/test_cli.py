"""End-to-end tests for the CLI. File contents are synthetic."""

import os

import pytest

from seatlake.cli import main
from seatlake.plans import sql
from tests.support import assert_matches_sql, assert_rows


@pytest.fixture
def seatlake(warehouse):
    def run_cli(command, *extra_args):
        return main(
            [
                *command.split(),
                *map(str, extra_args),
                "--warehouse",
                warehouse.root,
                "--schema-prefix",
                "cli_",
            ]
        )

    return run_cli


def test_load_builds_mart_from_folder(spark, seatlake, tmp_path):
    files = {
        "north/Order.csv": b"Order ID,Customer ID,Trip ID\n9,7,100\n",
        "north/order.csv": b"Order ID,Customer ID,Trip ID\n1,7,100\n",
        "north/customer.csv": "Customer ID,Name\n7,Zoë\n".encode(),
        "south/TRIP.csv": b"trip_id,airplane_id\n100,5\n",
        "south/airplane.csv": b"airplane_id,manufacturer,airplane_model\n5,Aldervane,kelka 45\n",
        "south/airplane_model.json": b'{"Aldervane": {"Kelka 45": {"Max Seats": 12}}}',
        "south/customer.csv": b"\xff\xfe not text",
    }
    for mtime, (name, content) in enumerate(files.items(), 1):
        path = tmp_path / "inbox" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (mtime, mtime))
    assert seatlake("load --build --folder", tmp_path / "inbox") == 0
    assert_rows(
        spark.sql(
            "SELECT order_id, customer_name, max_seats FROM cli_marts.mart_orders"
        ),
        [(1, "Zoë", 12)],
    )
    assert seatlake("check --select raw_customer dim_airplane") == 0
    assert seatlake("check --select stg_order") == 1
    assert seatlake("audit") == 0
    assert seatlake("snapshot") == 0
    assert spark.table("cli_snapshots.snap_customer").count() == 1
    assert seatlake("promote --models seatlake.models.definitions.ROUTE_RELEASE") == 0
    assert "route" in spark.table("cli_marts.mart_orders").columns


def test_backfill_and_rollback(spark, seatlake, awkward_dir, capsys):
    for options in (
        "--run-ts 2025-05-01 --loaded-before 2025-05-01 --backfill-start 2025-01-01 --backfill-end 2025-01-02",
        "--run-ts 2025-06-10 --loaded-before 2025-06-10 --backfill-start 2025-01-01",
        "--run-ts 2025-08-01",
        "--run-ts 2025-08-02 --backfill-start 2025-06-01 --backfill-end 2025-06-10 --select stg_trip+",
    ):
        assert seatlake(f"run {options} --data", awkward_dir) == 0
    assert_matches_sql(
        spark.table("cli_marts.mart_orders"), awkward_dir, sql.BACKFILLED_MART
    )
    assert seatlake("audit --data", awkward_dir) == 1
    assert seatlake("repair-mart") == 0
    assert seatlake("rollback marts.mart_orders --to-run 2025-06-10") == 0
    assert seatlake("compact marts.mart_orders --everything") == 0
    assert_matches_sql(
        spark.table("cli_marts.mart_orders"), awkward_dir, sql.ROLLED_BACK_MART
    )
    capsys.readouterr()
    seatlake("history marts.mart_orders")
    operations = [line.split("\t")[1] for line in capsys.readouterr().out.splitlines()]
    assert operations == [
        "compact",
        "restore",
        "merge",
        "merge",
        "merge",
        "merge",
        "overwrite",
    ]


def test_catch_up_commits_one_version_per_day(seatlake, warehouse, sample_dir):
    assert (
        seatlake(
            "catch-up 2025-06-01 2025-06-02 --mart-lookback-hours 1 --data", sample_dir
        )
        == 0
    )
    mart_version = warehouse.table("marts.mart_orders").version()
    assert (mart_version.number, mart_version.notes["lower_bound"]) == (
        2,
        "2025-05-31T23:00:00",
    )


def test_exit_code_reports_errors(seatlake, awkward_dir):
    assert seatlake("build --gated --data", awkward_dir) == 1
    assert seatlake("build --select order_status --data", awkward_dir) == 0
    assert seatlake("freshness --run-ts 2026-01-01 --data", awkward_dir) == 1
    assert (
        seatlake(
            "freshness --run-ts 2026-01-01 --error-after-hours 9000 --data", awkward_dir
        )
        == 0
    )
    with pytest.raises(SystemExit, match="Cannot select stg_tirp"):
        seatlake("run --select stg_tirp+ --data", awkward_dir)
    with pytest.raises(SystemExit, match="staging.stg_order had not been built"):
        seatlake("run --select fct_orders --data", awkward_dir)


def test_land_sheet_creates_and_appends_to_table(spark, seatlake, tmp_path):
    (tmp_path / "fares.csv").write_text('Seat No.,Price (EUR)\n 1a ,"1,5"\n2b,\n')
    for options in ("", "--append"):
        assert (
            seatlake(
                f"land-sheet {options}", tmp_path / "fares.csv", "operations.fares"
            )
            == 0
        )
    landed_df = spark.sql("SELECT seat_no_, price_eur FROM cli_operations.fares")
    assert_rows(landed_df, [(" 1a ", "1,5"), ("2b", None)] * 2)


def test_job_command_runs_job_by_name(warehouse, sample_dir):
    path_args = ["--data", sample_dir, "--warehouse", warehouse.root]
    assert (
        main(
            [
                "job",
                "quality.findings.order_status_usage",
                "--save-as",
                "reports.statuses",
                *path_args,
            ]
        )
        == 0
    )
    assert warehouse.table_names() == ["reports.statuses", "seed_data.order_status"]
