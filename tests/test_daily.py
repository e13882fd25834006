"""Tests for the daily job's quality gate and PII erasure. Names and contact data are synthetic."""

from dataclasses import replace

from seatlake.cli import main
from seatlake.models.columns import pii_columns
from seatlake.plans import erasure
from seatlake.plans.sql import CONTACTS_AFTER_ERASURE
from tests.support import (
    assert_matches_sql,
    assert_rows,
    parse_timestamp,
    rows_of,
    write_inputs,
)
from tests.test_builds import CLEAN_INPUTS


def test_failed_quality_gate_leaves_downstream_tables_unchanged(
    spark, warehouse, tmp_path
):
    zero_price_order = (
        2,
        parse_timestamp("2025-07-03"),
        "2",
        "7",
        "100",
        "0",
        "1B",
        "Booked",
    )
    data_dir = write_inputs(
        tmp_path,
        **CLEAN_INPUTS | {"raw_order": [*CLEAN_INPUTS["raw_order"], zero_price_order]},
    )

    def run_daily_job(run_date):
        common_args = [
            "--data",
            data_dir,
            "--warehouse",
            warehouse.root,
            "--schema-prefix",
            "daily_",
        ]
        return main(
            [
                "run",
                "--gated",
                "--run-ts",
                run_date,
                "--loaded-before",
                run_date,
                *common_args,
            ]
        )

    assert (run_daily_job("2025-07-02"), run_daily_job("2025-07-04")) == (0, 1)
    tables = (
        "staging.stg_order",
        "curated.fct_orders",
        "marts.mart_orders",
        "snapshots.snap_customer",
    )
    assert [warehouse.table(name).version().number for name in tables] == [2, 1, 1, 2]
    assert [spark.table(f"daily_{name}").count() for name in tables] == [2, 1, 1, 1]
    assert_rows(
        warehouse.table("quality.stg_order_failures").read().select("check_name"),
        [("positive",)],
    )
    assert spark.table("daily_raw.raw_order").count() == 2
    assert (
        "personal data"
        in spark.table("daily_raw.raw_customer").schema["email"].metadata["comment"]
    )


def test_erasure_matches_reference_sql_and_applies_to_all_versions(
    spark, awkward_dir, warehouse
):
    contacts = erasure.erase_dormant_contacts(
        spark, awkward_dir, warehouse.root
    ).toArrow()
    assert_matches_sql(contacts, awkward_dir, CONTACTS_AFTER_ERASURE)
    snapshot_table = warehouse.table("snapshots.snap_customer")
    allowed_rows = {row[1:] for row in rows_of(contacts)}
    for version in snapshot_table.history():
        version_df = snapshot_table.read(version).select(
            "customer_id", "valid_from", "email", "phone_number"
        )
        assert set(rows_of(version_df)) <= allowed_rows


def test_erasure_persists_across_rerun_rebuild_rollback_and_branch(
    spark, warehouse, tmp_path
):
    old_ts = parse_timestamp("2025-01-05")
    recent_ts = parse_timestamp("2025-07-01")
    customers = [
        (old_ts, "1", "dormant"),
        (old_ts, "02", "ordering"),
        (recent_ts, "3", "new"),
    ]
    customers += [(old_ts, "#4", "lost"), (recent_ts, "", "odd")]
    data_dir = write_inputs(
        tmp_path,
        raw_customer=[
            (n, loaded_at, key, "Lo", None, f"{local_part}@mail.test", "1")
            for n, (loaded_at, key, local_part) in enumerate(customers)
        ],
        raw_order=[(1, recent_ts, "guest", " 2", None, None, None, None)],
    )

    def run_cli(command):
        main(
            [
                *command.split(),
                "--data",
                data_dir,
                "--warehouse",
                warehouse.root,
                "--schema-prefix",
                "erased_",
            ]
        )

    run_cli("build --select stg_customer snap_customer --run-ts 2025-07-02")
    staging_table = warehouse.table("staging.stg_customer")
    branch_table = replace(warehouse, branch="trial").table(staging_table.name)
    original_folder = (
        branch_table.adopt(staging_table.version(), "clone").parts[0].folder
    )
    run_cli("erase --dormant-since 2025-07-01")
    assert staging_table.unused_folders(keep_versions=9) == [
        f"{staging_table.folder.path}/{original_folder}"
    ]
    versions_after_erasure = [
        list(warehouse.table(name).history()) for name in erasure.CONTACT_TABLES
    ]
    run_cli("erase --dormant-since 2025-07-01")
    assert [
        list(warehouse.table(name).history()) for name in erasure.CONTACT_TABLES
    ] == versions_after_erasure

    expected = [(None, None), ("ordering@mail.test", "1"), ("new@mail.test", "1")]
    contact_columns = pii_columns(staging_table.version().schema)
    assert_rows(
        spark.table("erased_staging.stg_customer").select(contact_columns), expected
    )
    run_cli("build --select stg_customer snap_customer --run-ts 2025-07-03")
    snapshot_df = spark.table("erased_snapshots.snap_customer")
    for df in (
        staging_table.read(),
        staging_table.read(staging_table.restore(1)),
        branch_table.read(),
        snapshot_df,
    ):
        assert_rows(df.select(contact_columns), expected)
    raw_copy = warehouse.table(erasure.RAW_CUSTOMER_COPY_TABLE).read()
    assert_rows(
        raw_copy.select(contact_columns),
        [*expected, (None, None), ("odd@mail.test", "1")],
    )
