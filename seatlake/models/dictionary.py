"""Build the data dictionary from stored tables: column descriptions, PII tags and non-null counts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from seatlake.concurrency import run_concurrently
from seatlake.functions.text import quoted, sql_text
from seatlake.models.definitions import MODELS
from seatlake.models.full_refresh import build_lazy_models, replace_model
from seatlake.operators.joins import union_all
from seatlake.storage.warehouse import Warehouse, open_warehouse

# The models that customer data passes through on its way to the dashboards.
CUSTOMER_DATA_LINEAGE = ("stg_customer", "dim_customer", "mart_orders")


def _column_metadata_sql(ordinal: int, field: StructField) -> str:
    metadata = field.metadata
    return f"""struct(
        {sql_text(field.name)} AS column_name,
        {ordinal} AS ordinal,
        {bool(metadata.get("pii"))} AS is_pii,
        nullif({sql_text(metadata.get("pii_type", ""))}, '') AS pii_type,
        filled[{ordinal - 1}] AS filled_rows,
        nullif({sql_text(metadata.get("comment", ""))}, '') AS description
    )"""


def describe_columns(warehouse: Warehouse, table_names: Iterable[str]) -> DataFrame:
    """Return one row per column of the given tables, with its metadata and non-null count."""

    def describe_table(table_name: str) -> DataFrame:
        df = warehouse.table(table_name).read()
        layer, table = map(sql_text, table_name.split("."))
        counts_sql = ", ".join(f"count({quoted(column)})" for column in df.columns)
        metadata_sql = ", ".join(
            _column_metadata_sql(ordinal, field)
            for ordinal, field in enumerate(df.schema, 1)
        )
        return df.selectExpr(
            "count(1) AS row_count", f"array({counts_sql}) AS filled"
        ).selectExpr(
            f"{layer} AS layer",
            f"{table} AS table_name",
            "row_count",
            f"inline(array({metadata_sql}))",
        )

    return union_all(map(describe_table, table_names))


def pii_column_catalog(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the customer data models and list their columns, showing that contact data stays in staging."""
    warehouse = open_warehouse(spark, root)
    models = build_lazy_models(spark, data_dir)
    run_concurrently(
        spark,
        CUSTOMER_DATA_LINEAGE,
        lambda name: replace_model(warehouse, MODELS[name], models[name]),
    )
    return describe_columns(
        warehouse, [MODELS[name].table for name in CUSTOMER_DATA_LINEAGE]
    ).drop("layer", "row_count")
