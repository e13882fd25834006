"""Read uploaded files and select the source file for each raw table."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from seatlake.functions.text import sql_text
from seatlake.operators.joins import broadcast_if_small
from seatlake.operators.ordered import with_row_number
from seatlake.session import configure, materialize
from seatlake.sources.raw import (
    AIRPLANE_MODEL,
    FEEDS,
    Feed,
    tune_shuffles_for_input,
    read_input,
)

UPLOADS_TABLE = "upload_files"
UPLOADS_SCHEMA = "file_id bigint, folder string, file_name string, uploaded_at timestamp, content string"

SHEET_FEEDS = tuple(feed for feed in FEEDS.values() if feed is not AIRPLANE_MODEL)

# Accepted file name patterns for the airplane model file, in priority order.
MODEL_FILE_PATTERNS = (
    "airplane_model*.json",
    "aeroplane_model*.json",
    "*air*plane*model*.json",
)


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploads table in `data_dir`, which has one row per file with its text content."""
    tune_shuffles_for_input(spark, data_dir, UPLOADS_TABLE)
    return read_input(spark, data_dir, UPLOADS_TABLE, UPLOADS_SCHEMA)


def read_uploads_from_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files under `path` into the same schema as `read_uploads`.

    File IDs are assigned in order of modification time. Content that is not valid UTF-8 is null.
    """
    files_df = (
        configure(spark)
        .read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    listing_df = files_df.selectExpr("path", "modificationTime AS uploaded_at")
    file_ids_df = materialize(
        with_row_number(listing_df, "file_id", ["uploaded_at", "path"])
    )
    return files_df.join(file_ids_df, "path").selectExpr(
        "file_id",
        "regexp_replace(path, '/[^/]*$', '') AS folder",
        "substring_index(path, '/', -1) AS file_name",
        "uploaded_at",
        "try_validate_utf8(CAST(content AS STRING)) AS content",
    )


def _filename_priority_sql(feed: Feed) -> str:
    """Build a SQL expression that ranks a file name for a feed. Higher is better; null means no match."""
    if feed in SHEET_FEEDS:
        return f"IF(lower(file_name) = '{feed.entity}.csv', 0, NULL)"
    regexes = [
        ".*".join(map(re.escape, pattern.split("*"))) for pattern in MODEL_FILE_PATTERNS
    ]
    literals = [sql_text(rf"(?s)\A{regex}\z") for regex in regexes]
    cases = [
        f"WHEN file_name RLIKE {literal} THEN {-rank}"
        for rank, literal in enumerate(literals)
    ]
    return f"CASE {' '.join(cases)} END"


def select_source_files(uploads_df: DataFrame) -> DataFrame:
    """Return one row per folder and raw table, with the selected source file and an `outcome`.

    Files are ranked by file name priority, then by recency. An upload needs at least one sheet: if a
    folder has none, all its tables get the outcome 'no_workbook' instead of 'found' or 'missing'.
    """
    ranked_df = uploads_df.selectExpr(
        "folder",
        "file_id",
        "file_name",
        *[f"{_filename_priority_sql(feed)} AS {name}" for name, feed in FEEDS.items()],
    )
    aggs = [
        expr(
            f"max(IF({name} IS NULL, NULL, struct({name}, file_id, file_name))) AS {name}"
        )
        for name in FEEDS
    ]
    stack_args = ", ".join(
        f"'{feed.landing_table}', {name}.file_id, {name}.file_name"
        for name, feed in FEEDS.items()
    )
    return (
        ranked_df.groupBy("folder")
        .agg(*aggs)
        .selectExpr(
            "folder",
            f"{' AND '.join(f'{feed.name} IS NULL' for feed in SHEET_FEEDS)} AS no_sheet",
            f"stack({len(FEEDS)}, {stack_args}) AS (table_name, file_id, file_name)",
        )
        .selectExpr(
            "folder",
            "table_name",
            "CASE WHEN no_sheet THEN 'no_workbook' WHEN file_id IS NULL THEN 'missing' ELSE 'found' END AS outcome",
            "IF(no_sheet, NULL, file_id) AS file_id",
            "IF(no_sheet, NULL, file_name) AS file_name",
        )
    )


def filter_selected_uploads(
    df: DataFrame, feeds: Sequence[Feed], selected_df: DataFrame | None = None
) -> DataFrame:
    """Filter uploads to the source files selected for `feeds`, and add each file's `table_name`.

    The file name determines the table, and most files are selected. The few excluded file IDs are
    therefore counted and broadcast for an anti join, which avoids shuffling file content.
    """
    selected_df = select_source_files(df) if selected_df is None else selected_df
    cases = " ".join(
        f"WHEN {_filename_priority_sql(feed)} IS NOT NULL THEN '{feed.landing_table}'"
        for feed in feeds
    )
    candidates_df = df.withColumn("table_name", expr(f"CASE {cases} END")).filter(
        "table_name IS NOT NULL"
    )
    excluded_df = candidates_df.select("file_id").join(
        selected_df, "file_id", "left_anti"
    )
    return candidates_df.join(
        broadcast_if_small(excluded_df, excluded_df.count()), "file_id", "left_anti"
    )


def discover_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source file for each upload folder and raw table, including missing files."""
    return select_source_files(read_uploads(spark, data_dir))
