"""Tests for ingesting uploaded files into raw tables. All file contents are synthetic."""

import json

import pytest

from seatlake.functions.parsing import FALSE_VALUES, TRUE_VALUES
from seatlake.models.extras import paid_flags
from seatlake.models.sql import MART_ORDERS
from seatlake.plans import landing
from seatlake.plans.sql import TRIP_SHEET_AS_TEXT
from seatlake.quality.findings import sheet_column_problems
from seatlake.sources import sheets, uploads
from seatlake.sources.raw import AIRPLANE_MODEL, FEEDS, ORDER
from seatlake.sources.sql import DISCOVERED_UPLOADS
from tests import plain_uploads as plain
from tests.support import (
    assert_matches_sql,
    assert_rows,
    parse_timestamp,
    get_final_plan,
    write_inputs,
)

FEED_BY_TABLE = {feed.landing_table: feed for feed in FEEDS.values()}
UPLOADED_AT = parse_timestamp("2025-03-01")


def create_uploads_df(spark, folder, *files):
    rows = [
        (file_id, *path.split("/"), UPLOADED_AT, content)
        for file_id, (path, content) in enumerate(files)
    ]
    return uploads.read_uploads(spark, write_inputs(folder, upload_files=rows))


def test_upload_discovery_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        uploads.discover_uploads(spark, data_dir), data_dir, DISCOVERED_UPLOADS
    )


def test_headers_are_sanitized(spark, data_dir):
    expected = []
    for file in plain.list_uploaded_files(data_dir):
        if file["file_name"].lower().endswith(".csv"):
            header = plain.parse_csv_header(file["content"])
            names = [plain.column_name(cell) for cell in header]
            for ordinal, (cell, name) in enumerate(zip(header, names), 1):
                expected.append(
                    (file["file_id"], ordinal, cell, name, names.count(name) > 1)
                )
    assert_rows(sheets.sanitize_headers(spark, data_dir), expected)


def test_headers_are_validated_against_declared_columns(spark, data_dir):
    expected = []
    for file in plain.list_matched_files(data_dir):
        feed = FEED_BY_TABLE[file["table_name"]]
        if feed is not AIRPLANE_MODEL:
            names = [
                plain.column_name(cell)
                for cell in plain.parse_csv_header(file["content"])
            ]
            problems = {
                name: "unexpected" for name in names if name not in feed.columns
            }
            problems |= {name: "duplicate" for name in names if names.count(name) > 1}
            problems |= {name: "missing" for name in feed.columns if name not in names}
            expected += [
                (file["file_id"], file["table_name"], *problem)
                for problem in problems.items()
            ]
    assert_rows(sheet_column_problems(spark, data_dir), expected)


def test_raw_load_preserves_cell_values(spark, data_dir):
    expected = []
    for file, cells in plain.get_landed_rows(data_dir):
        serialized_cells = "|".join(
            f"{name}={cells[name]}" for name in sorted(cells) if cells[name] is not None
        )
        expected.append((file["table_name"], file["file_id"], serialized_cells))
    assert_rows(landing.load_raw(spark, data_dir), expected)


def test_model_files_are_flattened(spark, data_dir):
    expected = [
        (file["file_id"], *map(cells.get, AIRPLANE_MODEL.columns))
        for file, cells in plain.get_landed_rows(data_dir)
        if file["table_name"] == AIRPLANE_MODEL.landing_table
    ]
    assert_rows(landing.load_model_catalog(spark, data_dir), expected)


def test_paid_flags_are_parsed(spark, data_dir):
    flag_values = dict.fromkeys(TRUE_VALUES, True) | dict.fromkeys(FALSE_VALUES, False)
    expected = [
        (
            file["file_id"],
            cells.get("order_id"),
            cells["paid"],
            flag_values.get((cells["paid"] or "").strip(" ").lower()),
        )
        for file, cells in plain.get_landed_rows(data_dir)
        if file["table_name"] == ORDER.landing_table and "paid" in cells
    ]
    assert_rows(paid_flags(spark, data_dir), expected)


def test_mart_from_uploads_matches_mart_from_raw_records(spark, data_dir, tmp_path):
    records = {name: [] for name in FEEDS}
    for record_id, (file, cells) in enumerate(plain.get_landed_rows(data_dir)):
        feed = FEED_BY_TABLE[file["table_name"]]
        records[feed.name].append(
            (record_id, file["uploaded_at"], *map(cells.get, feed.columns))
        )
    assert_matches_sql(
        landing.load_and_build_mart(spark, data_dir),
        write_inputs(tmp_path, **records),
        MART_ORDERS,
    )


def test_load_reports_problems_and_is_idempotent(spark, warehouse, tmp_path):
    uploads_df = create_uploads_df(
        spark,
        tmp_path,
        ("a/order.csv", "Order ID\n1\n"),
        ("a/trip.csv", "Trip ID,trip-id\n1,2\n"),
        ("a/customer.csv", None),
        ("a/airplane.csv", ""),
        ("a/airplane_model.json", "{"),
        ("b/notes.txt", "nothing"),
    )
    for _ in range(2):
        result = landing.land_uploads(warehouse, uploads_df)
        assert result.row_counts == dict.fromkeys(FEED_BY_TABLE, 0) | {
            "operations.order": 1
        }
    assert result.failed
    assert_rows(
        warehouse.table(landing.PROBLEMS_TABLE)
        .read()
        .select("folder", "table_name", "problem"),
        [
            ("a", "operations.trip", "colliding_columns"),
            ("a", "demand.customer", "no_content"),
            ("a", "supply.airplane_model", "invalid_json"),
            ("a", "demand.customer_group", "missing"),
            ("b", None, "no_workbook"),
        ],
    )
    assert {
        dtype for name in FEED_BY_TABLE for _, dtype in spark.table(name).dtypes
    } == {"string"}


def test_headerless_sheet_is_loaded_and_reported(spark, warehouse, tmp_path):
    create_uploads_df(
        spark,
        tmp_path,
        ("a/order.csv", "status\ny\n"),
        ("b/order.csv", "17,ſtatus\nx,z\n"),
    )
    cells = landing.load_raw(spark, str(tmp_path), warehouse.root).select("cells")
    assert_rows(cells, [("status=y",), (f"{plain.column_name('17')}=x|ſtatus=z",)])
    problems = (
        warehouse.table(landing.PROBLEMS_TABLE).read().filter("file_id IS NOT NULL")
    )
    assert_rows(
        problems.select("folder", "problem"), [("b", landing.NO_DECLARED_COLUMN)]
    )
    assert (
        "Booked"
        in spark.table(ORDER.landing_table).schema["status"].metadata["comment"]
    )


def test_every_header_and_attribute_becomes_a_column(spark, warehouse, tmp_path):
    names = [f"note{i}" for i in range(250)]
    catalog = json.dumps({"Aldervane": {"Kelka": dict(zip(names, names))}})
    sheet = f"{','.join(names)}\n{','.join(names)}"
    create_uploads_df(
        spark, tmp_path, ("a/order.csv", sheet), ("a/airplane_model.json", catalog)
    )
    serialized_cells = "|".join(f"{name}={name}" for name in sorted(names))
    assert_rows(
        landing.load_raw(spark, str(tmp_path), warehouse.root).drop("table_name"),
        [
            (0, serialized_cells),
            (1, f"manufacturer=Aldervane|model=Kelka|{serialized_cells}"),
        ],
    )
    for feed in (ORDER, AIRPLANE_MODEL):
        assert set(names) < set(
            warehouse.table(feed.landing_table).version().schema.names
        )


def test_sheet_content_is_scanned_once_without_shuffle_join(
    spark, sample_dir, set_conf
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    plan = get_final_plan(
        sheets.parse_sheets(
            uploads.filter_selected_uploads(
                uploads.read_uploads(spark, sample_dir), [ORDER]
            )
        )
    )
    assert plan.count("content:string") == 1
    assert plan.partition("content:string")[0].count("Exchange") == 1


def test_unbalanced_quote_does_not_affect_other_rows(spark):
    parsed_df = sheets.parse_sheets(
        spark.createDataFrame(
            [('id,size\n1,5" nail\n2,"a\nb"\n3,"open\n4,x',)], "content string"
        )
    )
    assert_rows(
        parsed_df.select("cells.id", "cells.size"),
        [("1", '5" nail'), ("2", "a\nb"), ("3", '"open'), ("4", "x")],
    )


def test_large_cells_and_sheets_are_not_truncated(spark):
    remark = 'a "b",\r\n' * 200_000
    content = 'id,remark\n1,"' + remark.replace('"', '""') + '"\n' + "2,x\n" * 50_000
    parsed_df = sheets.parse_sheets(
        spark.createDataFrame([(content,)], "content string")
    )
    assert_rows(
        parsed_df.groupBy(parsed_df.cells["remark"]).count(),
        [(remark, 1), ("x", 50_000)],
    )


def test_typed_sheet_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        landing.land_typed_sheet(spark, sample_dir), sample_dir, TRIP_SHEET_AS_TEXT
    )


def test_string_cast_avoids_scientific_notation_and_converts_nan_to_null(spark):
    expected = {
        float("nan"): None,
        None: None,
        20000020.0: "20000020.0",
        -9e15: "-9000000000000000.0",
        0.5: "0.5",
    }
    expected |= {1e16: "1.0E16", float("inf"): "Infinity"}
    numbers = spark.createDataFrame([(number,) for number in expected], "`a.b` double")
    assert_rows(
        sheets.cast_columns_to_string(numbers), [(text,) for text in expected.values()]
    )


def test_sheet_with_colliding_headers_is_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="seat_no"):
        landing.land_sheet(
            warehouse,
            spark.sql("SELECT 1 AS `Seat No`, 2 AS `seat-no`"),
            "operations.sheet",
        )
