"""Tests for committing, merging, compacting, restoring and registering stored tables."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col

from seatlake.models.full_refresh import stg_trip
from seatlake.operators.schema import SchemaMismatchError
from seatlake.storage.catalog import register_tables
from seatlake.storage.layout import (
    MONTHLY_PARTITIONING,
    DAILY_PARTITIONING,
    PARTITION_GRAIN_SETTING,
    UNPARTITIONED,
)
from seatlake.storage.merge import SYNC_ALL_COLUMNS, DuplicateKeysError, merge_into
from seatlake.storage.table import TableNotFoundError
from seatlake.storage.warehouse import Warehouse
from tests.support import assert_rows, parse_timestamp, get_final_plan

MON, TUE, WED = (date(2025, 6, day) for day in (2, 3, 4))
STORED_ROWS = [(1, MON, "a"), (2, TUE, "b"), (3, WED, "c"), (4, None, "d")]
DAILY_LAYOUT = DAILY_PARTITIONING.by_date("day", "id")
LAYOUTS = {
    "days": DAILY_LAYOUT,
    "months": MONTHLY_PARTITIONING.by_date("day", "id"),
    "keys": DAILY_PARTITIONING.by_key("id"),
    "none": UNPARTITIONED,
}


@pytest.fixture
def frame(spark):
    return lambda rows, value_ddl="value string": spark.createDataFrame(
        rows, f"id long, day date, {value_ddl}"
    ).coalesce(1)


@pytest.fixture
def table(warehouse, frame):
    table = warehouse.table("stock.seats")
    table.overwrite(frame(STORED_ROWS), DAILY_LAYOUT)
    return table


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_merge_upserts_idempotently_in_every_layout(warehouse, frame, layout):
    table = warehouse.table("stock.seats")
    changes_df = frame([(1, TUE, None), (5, None, "e")])
    table.overwrite(frame(STORED_ROWS), layout)
    versions = [merge_into(table, changes_df, ["id"]) for _ in range(2)]
    assert [
        (version.inserted, version.updated, version.row_count) for version in versions
    ] == [(1, 1, 5), (0, 2, 5)]
    assert_rows(table.read(), [(1, TUE, None), *STORED_ROWS[1:], (5, None, "e")])


def test_merge_rewrites_only_affected_partitions_and_drops_empty_ones(table, frame):
    before = table.version()
    after = merge_into(table, frame([(1, TUE, "moved")]), ["id"])
    assert after.slices_changed_since(before) == {str(MON), str(TUE)}
    assert after.slices == {str(TUE), str(WED), None}


def test_empty_merge_rewrites_no_partitions(table, frame):
    before = table.version()
    after = merge_into(table, frame([]), ["id"])
    assert (after.parts, after.row_count) == (before.parts, 4)


def test_merge_rejects_duplicate_source_keys(table, frame):
    with pytest.raises(DuplicateKeysError):
        merge_into(table, frame([(9, MON, "x"), (9, TUE, "y")]), ["id"])
    assert table.version().number == 1


def test_watermark_decreases_when_latest_row_is_backdated(warehouse, frame):
    table = warehouse.table("stock.seats")
    timestamp_col = col("day").cast("timestamp")
    table.overwrite(
        frame(STORED_ROWS).withColumn("at", timestamp_col),
        replace(DAILY_LAYOUT, mark="at"),
    )
    assert table.version().mark == parse_timestamp("2025-06-04")
    assert merge_into(
        table, frame([(3, MON, "c")]).withColumn("at", timestamp_col), ["id"]
    ).mark == parse_timestamp("2025-06-03")


def test_merge_rejects_schema_changes_by_default(table, frame):
    with pytest.raises(SchemaMismatchError, match="added other; dropped value"):
        merge_into(table, frame([(1, MON, "x")], "other string"), ["id"])
    assert_rows(table.read(), STORED_ROWS)


def test_schema_sync_avoids_full_rewrite_and_does_not_restore_dropped_values(
    table, frame
):
    before = table.version()
    after = merge_into(
        table,
        frame([(1, MON, 7)], "other int"),
        ["id"],
        on_schema_change=SYNC_ALL_COLUMNS,
    )
    assert (after.notes["columns_added"], after.notes["columns_dropped"]) == (
        ["other"],
        ["value"],
    )
    assert after.slices_changed_since(before) == {str(MON)}
    null_filled_rows = [(row_id, day, None) for row_id, day, _ in STORED_ROWS[1:]]
    assert_rows(table.read(), [(1, MON, 7), *null_filled_rows])
    merge_into(
        table, frame([(1, MON, "again")]), ["id"], on_schema_change=SYNC_ALL_COLUMNS
    )
    assert_rows(table.read(), [(1, MON, "again"), *null_filled_rows])


def test_schema_sync_applies_type_change_to_all_rows(warehouse, frame):
    table = warehouse.table("stock.seats")
    table.overwrite(frame([(1, MON, 1), (2, TUE, 2)], "value int"), DAILY_LAYOUT)
    merge_into(
        table, frame([(1, MON, "one")]), ["id"], on_schema_change=SYNC_ALL_COLUMNS
    )
    assert_rows(table.read(), [(1, MON, "one"), (2, TUE, "2")])


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "IF(id = 7, raise_error('out of luck'), id) AS id"
    )
    with pytest.raises(Exception, match="out of luck"):
        table.overwrite(failing_df)
    assert_rows(table.read(), STORED_ROWS)


def test_write_from_stale_version_is_rejected(table, frame):
    stale_version = table.version()
    table.append(frame([(5, MON, "e")]))
    with pytest.raises(FileExistsError):
        table.replace_slices(stale_version, {str(MON)}, frame([]))


def test_reads_are_snapshot_isolated_and_versions_can_be_restored(table, frame):
    snapshot_df = table.read()
    table.overwrite(frame([]), DAILY_LAYOUT)
    assert_rows(snapshot_df, STORED_ROWS)
    assert table.read().columns == snapshot_df.columns and table.read().isEmpty()
    table.restore(1)
    assert_rows(table.read(), STORED_ROWS)
    assert [version.operation for version in table.history()] == [
        "restore",
        "overwrite",
        "overwrite",
    ]
    with pytest.raises(TableNotFoundError):
        table.restore(9)


def test_compaction_rewrites_only_fragmented_partitions(table, frame):
    appended_rows = [(row_id, MON, "x") for row_id in range(5, 8)]
    for row in appended_rows:
        before = table.append(frame([row]))
    after = table.compact()
    assert after.slices_changed_since(before) == {str(MON)}
    assert (before.file_count, after.file_count, after.row_count) == (7, 4, 7)
    assert table.compact() == after
    assert_rows(table.read(), STORED_ROWS + appended_rows)


def test_unused_folders_excludes_those_referenced_by_retained_versions(table, frame):
    merge_into(table, frame([(1, MON, "x")]), ["id"])
    (replaced_folder,) = [
        part.folder for part in table.version(1).parts if part.slice == str(MON)
    ]
    assert table.unused_folders(keep_versions=1) == [
        f"{table.folder.path}/{replaced_folder}"
    ]
    table.restore(1)
    assert table.unused_folders(keep_versions=2) == []


def test_date_filter_prunes_partitions(table):
    assert "PartitionFilters: [isnotnull(_slice" in get_final_plan(
        table.read().filter(col("day") == TUE)
    )


def test_branch_writes_are_isolated_from_main(warehouse, table, frame):
    replace(warehouse, branch="trial").table(table.name).overwrite(frame([]))
    assert_rows(table.read(), STORED_ROWS)
    assert warehouse.table_names() == [table.name]


def test_warehouse_path_supports_special_characters(spark, tmp_path, frame):
    assert_rows(
        Warehouse(spark, str(tmp_path / "a [b] {c}")).store(
            "stock.seats", frame(STORED_ROWS), DAILY_LAYOUT
        ),
        STORED_ROWS,
    )


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_registered_view_is_updated_on_every_commit(spark, warehouse, frame, layout):
    table = warehouse.table("stock.seats")
    table.overwrite(
        frame(STORED_ROWS).withMetadata("value", {"comment": "The row's value."}),
        layout,
    )
    register_tables(
        replace(warehouse, schema_prefix="trial_"), [table.name], analyze=[table.name]
    )
    snapshot_df = spark.table("trial_stock.seats")
    assert snapshot_df.schema["value"].metadata["comment"] == "The row's value."
    table.overwrite(frame(STORED_ROWS[:1]), layout)
    assert_rows(snapshot_df, STORED_ROWS)
    assert_rows(spark.table("trial_stock.seats"), STORED_ROWS[:1])
    table.restore(1)
    assert_rows(spark.table("trial_stock.seats"), STORED_ROWS)


def test_view_ignores_branches_and_other_warehouses(
    spark, warehouse, table, frame, tmp_path
):
    register_tables(warehouse, [table.name])
    for other_warehouse in (
        replace(warehouse, branch="trial"),
        replace(warehouse, root=str(tmp_path / "other")),
    ):
        other_warehouse.table(table.name).overwrite(frame([]))
    assert_rows(spark.table(table.name), STORED_ROWS)


def test_small_table_is_partitioned_by_day_by_default(spark, sample_dir):
    session = spark.newSession()
    session.conf.unset(PARTITION_GRAIN_SETTING)
    single_day_df = stg_trip(session, sample_dir).filter(col("trip_start_date") == TUE)
    assert "PartitionFilters: [isnotnull(_slice" in get_final_plan(single_day_df)
