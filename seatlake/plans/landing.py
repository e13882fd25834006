"""Load uploaded files into raw tables in which every column is a string."""

from __future__ import annotations

import logging
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull

from seatlake.concurrency import run_concurrently
from seatlake.functions.text import quoted, sql_text
from seatlake.models.definitions import MODELS
from seatlake.models.full_refresh import DEFAULT_RUN_TIME
from seatlake.operators.joins import union_all
from seatlake.plans.refresh import RunConfig, refresh
from seatlake.session import materialize
from seatlake.sources.model_files import parse_model_files
from seatlake.sources.raw import (
    AIRPLANE_MODEL,
    FEEDS,
    Feed,
    RawTables,
    get_raw_column_metadata,
    read_input,
)
from seatlake.sources.sheets import (
    cast_columns_to_string,
    parse_sheets,
    sanitize_column_names,
)
from seatlake.sources.uploads import (
    select_source_files,
    filter_selected_uploads,
    read_uploads,
)
from seatlake.storage.catalog import register_tables
from seatlake.storage.warehouse import Warehouse, open_warehouse

log = logging.getLogger(__name__)

PROBLEMS_TABLE = "quality.landing_problems"

# Row-level lineage. Sanitized column names never contain a double underscore, so these cannot collide.
LINEAGE_COLUMNS = {
    "file_id": "__file_id",
    "uploaded_at": "__uploaded_at",
    "position": "__position",
}

# A sheet with none of its declared columns probably lacks a header row. It is loaded, but also reported.
NO_DECLARED_COLUMN = "no_declared_column"


@dataclass(frozen=True)
class LandingResult:
    """The result of a load: row counts per raw table and occurrence counts per problem type."""

    row_counts: dict[str, int]
    problems: dict[str, int]

    @property
    def failed(self) -> bool:
        """Whether an upload folder has no sheets at all. Missing or unreadable files are only warnings."""
        return "no_workbook" in self.problems


def parse_uploads(
    uploads: DataFrame, feeds: Sequence[Feed], selected_files: DataFrame
) -> DataFrame:
    """Parse the files selected for `feeds` into rows with `table_name`, lineage, and `cells` or a `problem`."""
    files = filter_selected_uploads(uploads, feeds, selected_files)
    is_model_file = col("table_name") == AIRPLANE_MODEL.landing_table
    return union_all(
        [
            parse_sheets(files.filter(~is_model_file)),
            parse_model_files(files.filter(is_model_file)),
        ]
    )


def _resolve_landed_columns(
    parsed_df: DataFrame, feeds: Sequence[Feed]
) -> dict[str, list[str]]:
    """Return the declared and extra columns of each table. A sheet's first row contains all its header names.

    Spark treats names that are equal in upper case, such as 's' and the long s (U+017F), as the same column,
    so every duplicate after the first gets a `__<n>` suffix.
    """
    headers = parsed_df.filter(
        f"position = 1 OR table_name = '{AIRPLANE_MODEL.landing_table}'"
    )
    observed_columns = (
        headers.selectExpr("table_name", "explode(map_keys(cells)) AS name")
        .distinct()
        .collect()
    )
    columns = {}
    for feed in feeds:
        extra_columns = {
            name for table, name in observed_columns if table == feed.landing_table
        } - set(feed.columns)
        names, name_counts = set(), Counter()
        for name in (*feed.columns, *sorted(extra_columns)):
            name_counts[name.upper()] += 1
            names.add(
                name
                if name_counts[name.upper()] == 1
                else f"{name}__{name_counts[name.upper()]}"
            )
        leading_columns = (
            ("manufacturer", "model") if feed is AIRPLANE_MODEL else feed.columns
        )
        columns[feed.landing_table] = [
            *leading_columns,
            *sorted(names - set(leading_columns)),
        ]
    return columns


def _strip_duplicate_suffix(column: str) -> str:
    return re.sub(r"__\d+$", "", column)


def _to_raw_table(parsed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cells = {
        name: expr(f"cells[{sql_text(_strip_duplicate_suffix(name))}]")
        for name in columns
    }
    return parsed_df.select(
        *[
            cell.alias(name, metadata=get_raw_column_metadata(name))
            for name, cell in cells.items()
        ],
        *[
            expr(f"CAST({source} AS STRING) AS {name}")
            for source, name in LINEAGE_COLUMNS.items()
        ],
    )


def _find_landing_problems(
    selected_files: DataFrame, parsed_df: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    tables = [feed.landing_table for feed in feeds]
    declared_column_cases = " ".join(
        f"WHEN '{feed.landing_table}' THEN array{feed.columns}" for feed in feeds
    )
    is_missing_header = f"position = 1 AND NOT arrays_overlap(map_keys(cells), CASE table_name {declared_column_cases} END)"
    parse_problems_df = (
        parsed_df.filter("position <= 1")
        .withColumn(
            "problem",
            expr(
                f"coalesce(problem, IF({is_missing_header}, '{NO_DECLARED_COLUMN}', NULL))"
            ),
        )
        .filter("problem IS NOT NULL")
        .select("folder", "table_name", "problem", "file_id", "file_name")
    )
    missing_files_df = (
        selected_files.filter(col("table_name").isin(*tables) & isnull("file_id"))
        .selectExpr(
            "folder",
            "IF(outcome = 'missing', table_name, NULL) AS table_name",
            "outcome AS problem",
        )
        .distinct()
    )
    return union_all([parse_problems_df, missing_files_df])


def land_uploads(
    warehouse: Warehouse,
    uploads: DataFrame,
    feeds: Sequence[Feed] = tuple(FEEDS.values()),
) -> LandingResult:
    """Overwrite each feed's raw table with the rows from its files across all upload folders.

    Each file is parsed once. Missing or unreadable files never abort the load; they are
    recorded in `PROBLEMS_TABLE`.
    """
    selected_files = materialize(select_source_files(uploads))
    parsed_df = materialize(
        parse_uploads(uploads, feeds, selected_files), partition_by="table_name"
    )
    columns = _resolve_landed_columns(parsed_df, feeds)

    def write_table(name: str) -> int:
        if name == PROBLEMS_TABLE:
            output_df = _find_landing_problems(selected_files, parsed_df, feeds)
        else:
            output_df = _to_raw_table(
                parsed_df.filter(f"table_name = '{name}' AND problem IS NULL"),
                columns[name],
            )
        return warehouse.table(name).overwrite(output_df).row_count

    row_counts = run_concurrently(
        warehouse.spark, [*columns, PROBLEMS_TABLE], write_table
    )
    register_tables(warehouse, row_counts)
    problems = dict(
        warehouse.table(PROBLEMS_TABLE).read().groupBy("problem").count().collect()
    )
    result = LandingResult({name: row_counts[name] for name in columns}, problems)
    if problems:
        level = logging.ERROR if result.failed else logging.WARNING
        log.log(
            level, "Some uploads have problems: %s. See %s.", problems, PROBLEMS_TABLE
        )
    return result


def read_landed_tables(warehouse: Warehouse) -> RawTables:
    """Read the landed tables as staging input. Recency is determined by upload time, file and line position."""

    def load_table(name: str) -> DataFrame:
        feed = FEEDS[name]
        return (
            warehouse.table(feed.landing_table)
            .read()
            .selectExpr(
                f"struct(bigint({LINEAGE_COLUMNS['file_id']}), int({LINEAGE_COLUMNS['position']})) AS record_id",
                f"timestamp({LINEAGE_COLUMNS['uploaded_at']}) AS loaded_at",
                *feed.columns,
            )
        )

    return RawTables(load_table)


def land_sheet(
    warehouse: Warehouse, sheet: DataFrame, name: str, append: bool = False
) -> DataFrame:
    """Sanitize column names, cast all columns to string, and overwrite or append to the table `name`."""
    table = warehouse.table(name)
    raw_df = cast_columns_to_string(sanitize_column_names(sheet))
    version = table.append(raw_df) if append else table.overwrite(raw_df)
    register_tables(warehouse, [name])
    return table.read(version)


def _format_non_null_cells(landed_df: DataFrame, table_name: str) -> DataFrame:
    """Format each row's non-null cells as 'name=value|...', sorted by column name."""
    columns = sorted(
        set(landed_df.columns) - set(LINEAGE_COLUMNS.values()),
        key=_strip_duplicate_suffix,
    )
    cells = ", ".join(
        f"{sql_text(_strip_duplicate_suffix(column) + '=')} || {quoted(column)}"
        for column in columns
    )
    return landed_df.selectExpr(
        f"'{table_name}' AS table_name",
        f"bigint({LINEAGE_COLUMNS['file_id']}) AS file_id",
        f"concat_ws('|', {cells}) AS cells",
    )


def load_raw(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load all uploads into the six raw tables and return each row's cells as 'name=value|...'."""
    warehouse = open_warehouse(spark, root)
    result = land_uploads(warehouse, read_uploads(spark, data_dir))
    return union_all(
        _format_non_null_cells(warehouse.table(name).read(), name)
        for name in result.row_counts
    )


def load_model_catalog(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load only the airplane model files and return each file's models with their declared attributes."""
    warehouse = open_warehouse(spark, root)
    land_uploads(warehouse, read_uploads(spark, data_dir), [AIRPLANE_MODEL])
    landed_df = warehouse.table(AIRPLANE_MODEL.landing_table).read()
    return landed_df.selectExpr(
        f"bigint({LINEAGE_COLUMNS['file_id']}) AS file_id", *AIRPLANE_MODEL.columns
    )


def load_and_build(
    warehouse: Warehouse,
    uploads: DataFrame,
    run_ts: datetime = DEFAULT_RUN_TIME,
    strict: bool = False,
) -> LandingResult:
    """Load the uploads, then rebuild all models from the raw tables. With `strict`, invalid values fail the build."""
    result = land_uploads(warehouse, uploads)
    raw = read_landed_tables(warehouse)
    refresh(
        warehouse,
        raw.strict() if strict else raw,
        [RunConfig(run_ts, full_refresh=True)],
        resume=False,
    )
    return result


def load_and_build_mart(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build all layers from the uploaded files and return the orders mart."""
    warehouse = open_warehouse(spark, root)
    load_and_build(warehouse, read_uploads(spark, data_dir))
    return warehouse.table(MODELS["mart_orders"].table).read()


def land_typed_sheet(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the trip sheet, whose types were inferred by a spreadsheet reader, into an all-string table."""
    sheet = read_input(spark, data_dir, "trip_sheet", None)
    return land_sheet(open_warehouse(spark, root), sheet, "operations.trip_sheet")
