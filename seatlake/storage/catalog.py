"""Register stored tables in the catalog for Spark SQL and its clients."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping
from threading import Lock
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from seatlake.concurrency import run_concurrently
from seatlake.functions.text import quoted, sql_text
from seatlake.storage.files import Folder
from seatlake.storage.layout import PARTITION_COLUMN
from seatlake.storage.table import (
    DELETE_FLAG_COLUMN,
    MAIN_BRANCH,
    WRITE_ID_COLUMN,
    FileGroup,
    Table,
    TableVersion,
)

if TYPE_CHECKING:
    from seatlake.storage.warehouse import Warehouse

# View property keys: the underlying table folder, and the current and previous external tables.
FOLDER = "seatlake.folder"
FILES = "seatlake.files"

# Spark replaces a view by dropping and recreating it, so other threads must not access it in between.
_VIEW_LOCK = Lock()


def replace_view(
    spark: SparkSession,
    name: str,
    query: str,
    description: str,
    properties: Mapping[str, str] | None = None,
    columns: Iterable[StructField] = (),
) -> DataFrame:
    """Create or replace the view `name`, with comments from `columns` if given, and return it as a DataFrame."""
    columns_sql = ", ".join(
        f"{quoted(column.name)} COMMENT {_column_comment_sql(column)}"
        for column in columns
    )
    properties_sql = ", ".join(
        f"{sql_text(key)} = {sql_text(value)}"
        for key, value in (properties or {}).items()
    )
    clauses = f"({columns_sql}) " if columns_sql else ""
    clauses += f"COMMENT {sql_text(description)}" + (
        f" TBLPROPERTIES ({properties_sql})" if properties_sql else ""
    )
    with _VIEW_LOCK:
        spark.sql(f"CREATE OR REPLACE VIEW {name} {clauses} AS {query}")
        return spark.table(name)


def _get_view_properties(spark: SparkSession, name: str) -> dict[str, str]:
    with _VIEW_LOCK:
        return (
            dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
            if spark.catalog.tableExists(name)
            else {}
        )


def _column_comment_sql(column: StructField) -> str:
    comment = column.metadata.get("comment", "")
    if column.metadata.get("pii"):
        comment = f"{comment} [personal data: {column.metadata['pii_type']}]".lstrip()
    return sql_text(comment)


def _column_ddl(column: StructField) -> str:
    return f"{quoted(column.name)} {column.dataType.simpleString()} COMMENT {_column_comment_sql(column)}"


def _partition_ddl(table: Table, version: TableVersion, file_group: FileGroup) -> str:
    spec = [
        f"{WRITE_ID_COLUMN} = {sql_text(file_group.folder.split('/')[1].partition('=')[2])}"
    ]
    if version.layout.slice_by:
        spec.append(
            f"{PARTITION_COLUMN} = {'NULL' if file_group.slice is None else sql_text(file_group.slice)}"
        )
    return f"PARTITION ({', '.join(spec)}) LOCATION {sql_text(f'{table.folder.path}/{file_group.folder}')}"


def _register_version(
    table: Table, version: TableVersion, view_name: str, analyze: bool = False
) -> None:
    """Register a version's folders as an external table, then point the view at it.

    The previous external table is retained for in-flight queries, unless it exposes erased values.
    Older ones are dropped from the catalog, which does not delete their files.
    """
    spark = table.spark
    partition_expr = version.layout.slice_by
    digest = hashlib.sha256(
        repr((table.folder.path, version.parts)).encode()
    ).hexdigest()
    ext_table = f"{view_name}__v{version.number}_{digest[:8]}"
    partition_columns = [f"{WRITE_ID_COLUMN} STRING"]
    select_exprs = {column: quoted(column) for column in version.schema.names}
    if partition_expr in select_exprs:
        partition_columns.append(
            _column_ddl(
                StructField(PARTITION_COLUMN, version.schema[partition_expr].dataType)
            )
        )
        select_exprs[partition_expr] = f"{PARTITION_COLUMN} AS {quoted(partition_expr)}"
    elif partition_expr:
        partition_columns.append(f"{PARTITION_COLUMN} STRING")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {ext_table} ({', '.join(map(_column_ddl, version.schema))}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_columns)}) LOCATION {sql_text(f'{table.folder.path}/data')}"
    )
    if version.parts:
        partitions = " ".join(
            _partition_ddl(table, version, file_group) for file_group in version.parts
        )
        spark.sql(f"ALTER TABLE {ext_table} ADD IF NOT EXISTS {partitions}")
    if analyze or version.notes.get("analyzed"):
        spark.sql(f"ANALYZE TABLE {ext_table} COMPUTE STATISTICS")
    query = f"SELECT {', '.join(select_exprs.values())} FROM {ext_table}"
    previous = _get_view_properties(spark, view_name)
    ext_tables = list(
        dict.fromkeys(
            [
                ext_table,
                *(
                    previous[FILES].split()
                    if previous.get(FOLDER) == table.folder.path
                    else []
                ),
            ]
        )
    )
    num_retained = 1 if version.operation == DELETE_FLAG_COLUMN else 2
    properties = {FOLDER: table.folder.path, FILES: " ".join(ext_tables[:num_retained])}
    replace_view(
        spark, view_name, query, version.notes.get("description", ""), properties
    )
    for stale_table in ext_tables[num_retained:]:
        spark.sql(f"DROP TABLE IF EXISTS {stale_table}")


def repoint_views(table: Table, version: TableVersion) -> None:
    """Point the table's views in this session's catalog at its new version."""
    for marker in table.folder.names("views/*.view"):
        view_name = marker.removesuffix(".view")
        if (
            _get_view_properties(table.spark, view_name).get(FOLDER)
            == table.folder.path
        ):
            _register_version(table, version, view_name)


def register_tables(
    warehouse: Warehouse, names: Iterable[str], analyze: Iterable[str] = ()
) -> None:
    """Register the current version of each table as the view `<schema>.<table>`.

    Missing schemas are created with the warehouse's `schema_prefix`. Each view is pinned to one
    version's files, so readers see a consistent snapshot, and is updated on every commit. Optimizer
    statistics are always computed for frequently read models and for the tables in `analyze`.
    """
    spark, prefix, names, analyze = (
        warehouse.spark,
        warehouse.schema_prefix,
        list(names),
        set(analyze),
    )
    for schema in sorted({name.partition(".")[0] for name in names}):
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {prefix}{schema} LOCATION {sql_text(warehouse.path(schema))}"
        )

    def register_table(name: str) -> None:
        table = warehouse.table(name)
        _register_version(table, table.version(), prefix + name, name in analyze)
        if not table.folder.names(marker := f"views/{prefix}{name}.view"):
            table.folder.create_text(marker, "")

    run_concurrently(spark, names, register_table)


def register_inputs(
    warehouse: Warehouse, data_dir: str, schemas: Mapping[str, StructType]
) -> None:
    """Register the input tables in `data_dir` as `raw.<name>` views with column comments."""
    spark = warehouse.spark
    schema = f"{warehouse.schema_prefix}raw"
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {sql_text(warehouse.path('raw'))}"
    )
    for name, columns in schemas.items():
        casts = ", ".join(
            f"{column.name}::{column.dataType.simpleString()} AS {column.name}"
            for column in columns
        )
        query = f"SELECT {casts} FROM parquet.{quoted(f'{Folder(spark, data_dir).path}/{name}.parquet')}"
        replace_view(
            spark,
            f"{schema}.{name}",
            query,
            "The records of a source as they landed.",
            columns=columns,
        )


def ensure_registered(warehouse: Warehouse, names: Iterable[str]) -> None:
    """Register any tables that have no view yet, if the warehouse serves SQL and is on the main branch."""

    def is_registered(name: str) -> bool:
        registered_path = _get_view_properties(
            warehouse.spark, warehouse.schema_prefix + name
        ).get(FOLDER)
        return registered_path == warehouse.table(name).folder.path

    if warehouse.serves_sql and warehouse.branch == MAIN_BRANCH:
        register_tables(warehouse, [name for name in names if not is_registered(name)])
