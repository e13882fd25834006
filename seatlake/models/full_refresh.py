"""Full refresh of individual models, built directly from the raw tables in a single Spark plan."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from seatlake.functions.times import timestamp_literal
from seatlake.models import curated, staging
from seatlake.models.definitions import MODELS, Model
from seatlake.operators.joins import lookup
from seatlake.operators.schema import enforce_schema
from seatlake.sources.raw import RawTables, read_raw
from seatlake.storage.catalog import ensure_registered
from seatlake.storage.table import CommitMetadata, TableVersion
from seatlake.storage.warehouse import Warehouse, open_warehouse

# The default run timestamp is fixed so that job results are reproducible.
DEFAULT_RUN_TIME = datetime(2025, 8, 1)


class LazyModels:
    """Models and raw tables by name, as lazy DataFrames over all raw records. Nothing is materialized."""

    def __init__(self, raw_tables: RawTables, run_ts: datetime = DEFAULT_RUN_TIME):
        self._raw = raw_tables
        self._run_ts = run_ts
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in MODELS:
            return self._raw[name]
        if name not in self._frames:
            self._frames[name] = self._derive(MODELS[name])
        return self._frames[name]

    def orders(self) -> DataFrame:
        """Return `stg_order` without the trip start, for jobs that don't need the join to trips."""
        return staging.get_latest_orders(self["raw_order"])

    def create_views(self) -> None:
        """Register each model as a temporary view under its name, so SQL queries always see the latest records."""
        for name in MODELS:
            self[name].createOrReplaceTempView(name)

    def _derive(self, model: Model) -> DataFrame:
        """Build a model's lazy DataFrame.

        Without intermediate tables, the fact and the mart each avoid a shuffle of all orders.
        Staging and the fact see the same trips here, so a single join serves both. Airplanes
        are joined to trips because there are far fewer trips than orders.
        """
        if model.name not in ("fct_orders", "mart_orders"):
            lazy_model = replace(model, derive=model.view or model.derive)
            return lazy_model.rows([self[name] for name in model.inputs], self._run_ts)
        orders = self.orders().withColumn("updated_at", timestamp_literal(self._run_ts))
        trips = self["stg_trip"]
        if model.name == "mart_orders":
            orders = lookup(
                orders, self["dim_customer"], "customer_id", spread_nulls_by="order_id"
            )
            trips = lookup(
                trips, self["dim_airplane"], "airplane_id", spread_nulls_by="trip_id"
            )
        joined = staging.with_order_trip_start(curated.order_fact(orders, trips))
        return enforce_schema(joined, model.schema, model.table)


def build_lazy_models(spark: SparkSession, data_dir: str) -> LazyModels:
    """Return lazy models over the raw tables in `data_dir`."""
    return LazyModels(read_raw(spark, data_dir))


def replace_model(
    warehouse: Warehouse,
    model: Model,
    df: DataFrame,
    metadata: CommitMetadata | None = None,
) -> TableVersion:
    """Overwrite a model's table with its layout and metadata, then compact it and refresh statistics if configured."""
    table = warehouse.table(model.table)
    version = table.overwrite(
        df, model.layout(warehouse.slicing), metadata or model.notes
    )
    return table.compact() if model.compacted else version


def rebuild_model(
    spark: SparkSession, data_dir: str, name: str, root: str | None = None
) -> DataFrame:
    """Rebuild one model's table without materializing its upstream models, and return its rows."""
    warehouse = open_warehouse(spark, root)
    model = MODELS[name]
    version = replace_model(warehouse, model, build_lazy_models(spark, data_dir)[name])
    ensure_registered(warehouse, [model.table] if model.compacted else [])
    return warehouse.table(model.table).read(version)


def stg_customer(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store one cleaned row per customer, with email and phone tagged as personal data."""
    return rebuild_model(spark, data_dir, "stg_customer", root)


def stg_customer_group(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write one cleaned row per customer group."""
    return rebuild_model(spark, data_dir, "stg_customer_group", root)


def stg_airplane(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write one cleaned row per airplane, with its model key."""
    return rebuild_model(spark, data_dir, "stg_airplane", root)


def stg_airplane_model(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write one typed row per airplane model in the catalog."""
    return rebuild_model(spark, data_dir, "stg_airplane_model", root)


def stg_trip(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write one typed row per trip, partitioned by start date."""
    return rebuild_model(spark, data_dir, "stg_trip", root)


def stg_order(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write one typed row per order, partitioned by trip start date."""
    return rebuild_model(spark, data_dir, "stg_order", root)


def dim_customer(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the customer dimension, including group attributes but excluding contact data."""
    return rebuild_model(spark, data_dir, "dim_customer", root)


def dim_airplane(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the airplane dimension, with each airplane's current model specifications."""
    return rebuild_model(spark, data_dir, "dim_airplane", root)


def fct_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the order fact table, with trip attributes and flight duration."""
    return rebuild_model(spark, data_dir, "fct_orders", root)


def mart_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the denormalized orders mart: the fact table with customer and airplane attributes."""
    return rebuild_model(spark, data_dir, "mart_orders", root)
