"""Sales reports built on the orders fact table and the orders mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, desc, expr, lag, rank, trunc, when

from seatlake.concurrency import run_concurrently
from seatlake.functions.money import total
from seatlake.models.curated import CANCELLED, IS_SOLD
from seatlake.models.definitions import MODELS
from seatlake.models.full_refresh import LazyModels, build_lazy_models, replace_model
from seatlake.models.snapshots import SNAPSHOTS, replay_snapshots
from seatlake.operators.history import with_version_at
from seatlake.operators.joins import lookup, union_all
from seatlake.sources.raw import read_raw
from seatlake.storage.catalog import register_tables, replace_view
from seatlake.storage.warehouse import Warehouse, open_warehouse

# A KLL sketch of this size has a normalized rank error of about 0.15%.
QUANTILE_SKETCH_SIZE = 2048
PRICE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def publish_dashboard(warehouse: Warehouse) -> DataFrame:
    """Define the view `marts.orders_dashboard`. It follows the mart whenever that is published."""
    spark = warehouse.spark
    mart_table = MODELS["mart_orders"].table
    view_name = f"{warehouse.schema_prefix}marts.orders_dashboard"
    # Sum as decimals so that the average does not depend on how the rows are partitioned.
    duration_expr = "CAST(IF(trip_duration_minutes > 0, trip_duration_minutes, NULL) AS DECIMAL(18, 6))"
    register_tables(warehouse, [mart_table])
    metrics_query = f"""
        SELECT
            order_trip_start_date, order_status, customer_group_type, manufacturer,
            count(1) AS order_count,
            count(DISTINCT customer_id) AS customer_count,
            count(DISTINCT trip_id) AS trip_count,
            sum(price_eur) AS price_total,
            double(sum({duration_expr})) / nullif(count({duration_expr}), 0) AS avg_duration_minutes
        FROM {warehouse.schema_prefix}{mart_table}
        GROUP BY ALL"""
    return replace_view(
        spark,
        view_name,
        metrics_query,
        "Daily order figures by status, group type and manufacturer.",
    )


def orders_dashboard(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the orders mart and publish a view of daily metrics by status, group type and manufacturer."""
    warehouse = open_warehouse(spark, root)
    replace_model(
        warehouse,
        MODELS["mart_orders"],
        build_lazy_models(spark, data_dir)["mart_orders"],
    )
    return publish_dashboard(warehouse)


def revenue_with_subtotals(fct_orders: DataFrame, airplanes: DataFrame) -> DataFrame:
    """Roll up sold seats, customers and revenue by month, manufacturer and model, from `depth` 0 (grand total) to 3."""
    rollup_cols = ["trip_month", "manufacturer", "model"]
    sold_orders = lookup(
        fct_orders.filter(IS_SOLD), airplanes, "airplane_id"
    ).selectExpr(
        "trunc(order_trip_start_date, 'month') AS trip_month",
        *rollup_cols[1:],
        "order_id",
        "customer_id",
        "price_eur",
    )
    # A rollup over empty input has no grand total row. This null row guarantees one without affecting the aggregates.
    placeholder_row = sold_orders.sparkSession.sql(
        "SELECT CAST(NULL AS BIGINT) AS order_id"
    )
    return (
        union_all([sold_orders, placeholder_row])
        .rollup(*rollup_cols)
        .agg(
            expr(f"{len(rollup_cols)} - bit_count(grouping_id()) AS depth"),
            expr("count(order_id) AS order_count"),
            expr("count(DISTINCT customer_id) AS customer_count"),
            total("price_eur").alias("revenue_eur"),
        )
        .filter("order_count > 0 OR depth = 0")
        .select("depth", *rollup_cols, "order_count", "customer_count", "revenue_eur")
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sold seats and revenue by month, manufacturer and model, with subtotals."""
    models = build_lazy_models(spark, data_dir)
    return revenue_with_subtotals(models["fct_orders"], models["stg_airplane"])


def monthly_city_sales(orders: DataFrame, stg_trip: DataFrame) -> DataFrame:
    """Compute sales, cancellations, prior-month revenue, revenue rank and top destination per origin city and month.

    Orders are pre-aggregated per trip before the join, so trips with many orders do not cause skew.
    """
    count_cols = ["order_count", "sold_count", "cancelled_count"]
    sum_exprs = [
        *[F.sum(name).alias(name) for name in count_cols],
        total("revenue_eur").alias("revenue_eur"),
    ]
    trip_sales = orders.groupBy("trip_id").agg(
        expr("count(1) AS order_count"),
        expr(f"count_if({IS_SOLD}) AS sold_count"),
        expr(f"count_if({CANCELLED}) AS cancelled_count"),
        expr(f"sum(IF({IS_SOLD}, price_eur, NULL)) AS revenue_eur"),
    )
    top_destination_expr = "min(IF(sold_count > 0 AND destination_city != '', struct(-sold_count, destination_city), NULL))"
    monthly_sales = (
        trip_sales.join(
            stg_trip.filter("trip_start_date IS NOT NULL AND origin_city != ''"),
            "trip_id",
        )
        .groupBy(
            "origin_city",
            trunc("trip_start_date", "month").alias("trip_month"),
            "destination_city",
        )
        .agg(*sum_exprs)
        .groupBy("origin_city", "trip_month")
        .agg(
            *sum_exprs,
            expr(f"{top_destination_expr}.destination_city AS top_destination"),
        )
    )
    city_window = Window.partitionBy("origin_city").orderBy("trip_month")
    is_consecutive_month = add_months(lag("trip_month").over(city_window), 1) == col(
        "trip_month"
    )
    return monthly_sales.select(
        *monthly_sales.columns[:-1],
        when(is_consecutive_month, lag("revenue_eur").over(city_window)).alias(
            "previous_revenue_eur"
        ),
        rank()
        .over(Window.partitionBy("trip_month").orderBy(desc("revenue_eur")))
        .alias("revenue_rank"),
        "top_destination",
    )


def regional_performance(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the mart of monthly sales per origin city."""
    models = build_lazy_models(spark, data_dir)
    monthly_sales = monthly_city_sales(models.orders(), models["stg_trip"])
    return open_warehouse(spark, root).store(
        "marts.regional_performance", monthly_sales
    )


def route_price_quantiles(fct_orders: DataFrame) -> DataFrame:
    """Compute the exact min and max and the approximate quantiles of sold seat prices per route.

    The sketches store integer cents, so every estimate is a price that occurs in the data.
    """
    paid_orders = fct_orders.filter(
        f"{IS_SOLD} AND price_eur > 0 AND origin_city != '' AND destination_city != ''"
    )
    route_stats = paid_orders.groupBy("origin_city", "destination_city").agg(
        expr("count(1) AS order_count"),
        expr("min(price_eur) AS min_price"),
        expr("max(price_eur) AS max_price"),
        expr(
            f"kll_sketch_agg_bigint(bigint(price_eur * 100), {QUANTILE_SKETCH_SIZE}) AS cents"
        ),
    )
    quantile_exprs = {
        name: expr(
            f"CAST(kll_sketch_get_quantile_bigint(cents, {quantile}D) * 0.01 AS DECIMAL(18, 2))"
        )
        for name, quantile in PRICE_QUANTILES.items()
    }
    return route_stats.withColumns(quantile_exprs).drop("cents")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 seat prices for each route."""
    return route_price_quantiles(build_lazy_models(spark, data_dir)["fct_orders"])


def orders_as_of_trip_start(
    fct_orders: DataFrame,
    airplanes: DataFrame,
    snap_customer: DataFrame,
    snap_airplane_model: DataFrame,
) -> DataFrame:
    """Join each order to the customer and airplane model versions valid at trip start (point-in-time join)."""
    orders = lookup(
        fct_orders, airplanes.select("airplane_id", "model_key"), "airplane_id"
    )
    output_cols = ["order_id", "customer_id", "trip_start_ts"]
    for history, join_key, valid_from_col, attribute_cols in (
        (
            snap_customer,
            "customer_id",
            "customer_valid_from",
            ["customer_name", "customer_group_id"],
        ),
        (
            snap_airplane_model,
            "model_key",
            "model_valid_from",
            ["max_seats", "engine_type"],
        ),
    ):
        versions = history.select(join_key, *attribute_cols, "valid_from", "valid_to")
        orders = with_version_at(
            orders, versions, join_key, "trip_start_ts", valid_from_col
        )
        output_cols += [valid_from_col, *attribute_cols]
    return orders.select(*output_cols)


def orders_with_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Replay the monthly snapshots and return orders with customer and model attributes as of trip start."""
    warehouse = open_warehouse(spark, root)
    raw = read_raw(spark, data_dir)
    histories = run_concurrently(
        spark, SNAPSHOTS, lambda name: replay_snapshots(warehouse, SNAPSHOTS[name], raw)
    )
    models = LazyModels(raw)
    return orders_as_of_trip_start(
        models["fct_orders"], models["stg_airplane"], **histories
    )
