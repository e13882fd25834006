"""Enforce constraints on write, quarantining invalid rows instead of failing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from seatlake.concurrency import run_concurrently
from seatlake.functions.text import sql_text
from seatlake.models.definitions import MODELS
from seatlake.models.full_refresh import build_lazy_models
from seatlake.operators.joins import union_all
from seatlake.quality.checks import RowRule, collect_rule_violations
from seatlake.quality.declared import FACT_CONSTRAINTS
from seatlake.session import cached
from seatlake.storage.layout import UNPARTITIONED, Layout
from seatlake.storage.warehouse import Warehouse, open_warehouse


def write_with_constraints(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    constraints: Sequence[RowRule],
    layout: Layout = UNPARTITIONED,
) -> tuple[DataFrame, DataFrame]:
    """Write rows that satisfy all constraints to `name`, and the rest to `<name>_rejected`.

    Rejected rows get a `violations` column listing the violated constraints. Returns both tables.
    """
    violations = array_join(
        collect_rule_violations(constraints, lambda rule: sql_text(rule.name)), ","
    )
    with cached(df.withColumn("violations", violations)) as checked_df:
        writes = {
            name: (checked_df.filter("violations = ''").drop("violations"), layout),
            f"{name}_rejected": (checked_df.filter("violations != ''"), UNPARTITIONED),
        }
        written_dfs = run_concurrently(
            warehouse.spark,
            writes,
            lambda table: warehouse.store(table, *writes[table]),
        )
    return written_dfs[name], written_dfs[f"{name}_rejected"]


def write_fact_with_constraints(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the order fact table with constraints enforced, and return each order's destination and violations."""
    warehouse = open_warehouse(spark, root)
    model = MODELS["fct_orders"]
    fact_df = build_lazy_models(spark, data_dir)[model.name]
    layout = model.layout(warehouse.slicing)
    accepted_df, rejected_df = write_with_constraints(
        warehouse, f"{model.table}_constrained", fact_df, FACT_CONSTRAINTS, layout
    )
    return union_all(
        [
            accepted_df.selectExpr(
                "order_id", "price_eur", "'accepted' AS destination"
            ),
            rejected_df.selectExpr(
                "order_id", "price_eur", "'rejected' AS destination", "violations"
            ),
        ]
    )
