"""Customer analytics: cohort retention, customer value, active customer counts and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    lead,
    least,
    lit,
    trunc,
)

from seatlake.functions.money import total
from seatlake.functions.times import explode_following_days
from seatlake.models.curated import IS_SOLD
from seatlake.models.full_refresh import build_lazy_models
from seatlake.operators.graph import connected_components
from seatlake.operators.joins import lookup
from seatlake.operators.ordered import compute_descending_ranks
from seatlake.operators.records import find_duplicate_keys
from seatlake.session import materialize
from seatlake.storage.warehouse import open_warehouse

WEEK_DAYS, MONTH_DAYS = 7, 30

# Each HyperLogLog sketch uses at most 16 KB and has a relative error of about 0.8%.
CUSTOMER_SKETCH_BITS = 14

# Shorter values are extensions or partial numbers, which would link many unrelated customers.
MIN_PHONE_DIGITS = 7


def _sold_customer_orders(fct_orders: DataFrame) -> DataFrame:
    """Return sold orders with a non-null customer id and trip start date."""
    return fct_orders.filter(
        f"{IS_SOLD} AND customer_id IS NOT NULL AND order_trip_start_date IS NOT NULL"
    )


def cohort_retention(fct_orders: DataFrame) -> DataFrame:
    """Compute active customers, revenue and retention by cohort (month of first trip) and months elapsed.

    Orders are pre-aggregated to one row per customer and month to avoid skew from high-volume
    customers such as agencies.
    """
    customer_months = (
        _sold_customer_orders(fct_orders)
        .groupBy("customer_id", trunc("order_trip_start_date", "month").alias("month"))
        .agg(expr("count(1) AS orders"), expr("sum(price_eur) AS revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    return (
        customer_months.groupBy(
            "cohort_month",
            expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(
            expr("count(1) AS active_customers"),
            expr("sum(orders) AS order_count"),
            total("revenue").alias("revenue_eur"),
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "order_count",
            "revenue_eur",
        )
        .withColumn("retention", expr("active_customers / cohort_size"))
    )


def customer_cohorts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the cohort mart, which tracks customer retention for each month after the first trip."""
    cohorts = cohort_retention(build_lazy_models(spark, data_dir)["fct_orders"])
    return open_warehouse(spark, root).store("marts.customer_cohorts", cohorts)


def rank_customers(dim_customer: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Return every customer with sold-order metrics and revenue ranks, overall and within their group."""
    order_metrics = (
        fct_orders.filter(IS_SOLD)
        .groupBy("customer_id")
        .agg(
            expr("count(1) AS order_count"),
            total("price_eur").alias("revenue_eur"),
            expr("min(order_trip_start_date) AS first_trip_date"),
            expr("max(order_trip_start_date) AS last_trip_date"),
        )
    )
    customers = materialize(
        dim_customer.select("customer_id", "customer_group_id", "customer_group_name")
        .join(order_metrics, "customer_id", "left")
        .fillna(0, ["order_count", "revenue_eur"])
    )
    # Rank each customer within their own group and within a null group that represents all customers.
    groups_expr = (
        "explode(array_distinct(array(NULL, customer_group_id))) AS customer_group_id"
    )
    ranks = compute_descending_ranks(
        customers.selectExpr(groups_expr, "revenue_eur"),
        ["customer_group_id"],
        "revenue_eur",
    )
    overall_ranks = ranks.filter("customer_group_id IS NULL").selectExpr(
        "revenue_eur", "rank AS overall_rank"
    )
    group_ranks = ranks.withColumnRenamed("rank", "group_rank")
    return lookup(
        lookup(customers, overall_ranks, "revenue_eur"),
        group_ranks,
        ["customer_group_id", "revenue_eur"],
    )


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's bookings and rank the customers by revenue."""
    models = build_lazy_models(spark, data_dir)
    return rank_customers(models["dim_customer"], models["fct_orders"])


def trailing_active_customers(fct_orders: DataFrame) -> DataFrame:
    """Compute exact distinct customer counts over trailing 1, 7 and 30 days for each date with a sold order.

    Each customer is counted once per window, using their latest active day in it. An active day
    therefore only counts until the customer's next one, so rows can be pre-aggregated by day and
    span before being exploded into dates.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    activity_spans = (
        _sold_customer_orders(fct_orders)
        .selectExpr("customer_id", "order_trip_start_date AS day")
        .distinct()
        .select(
            "day",
            least(
                datediff(lead("day").over(customer_window), "day"), lit(MONTH_DAYS)
            ).alias("span"),
            isnull(lag("day").over(customer_window)).alias("is_first"),
        )
    )
    return (
        activity_spans.groupBy("day", "span")
        .agg(expr("count(1) AS visits"), expr("count_if(is_first) AS firsts"))
        .withColumn("activity_date", explode_following_days("day", col("span")))
        .withColumn("age", datediff("activity_date", "day"))
        .groupBy("activity_date")
        .agg(
            expr("sum(IF(age = 0, visits, 0)) AS daily_active"),
            expr(f"sum(IF(age < {WEEK_DAYS}, visits, 0)) AS weekly_active"),
            expr("sum(visits) AS monthly_active"),
            expr("sum(IF(age = 0, firsts, 0)) AS new_customers"),
        )
        .filter("daily_active > 0")
    )


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active customers over trailing windows, plus new customers per day."""
    return trailing_active_customers(build_lazy_models(spark, data_dir)["fct_orders"])


def daily_customer_sketches(fct_orders: DataFrame) -> DataFrame:
    """Return the sold order count and a HyperLogLog sketch of customer ids per origin city and day."""
    sketch = hll_sketch_agg("customer_id", CUSTOMER_SKETCH_BITS)
    by_city_day = (
        _sold_customer_orders(fct_orders)
        .filter("origin_city != ''")
        .groupBy("origin_city", "order_trip_start_date")
    )
    return by_city_day.agg(expr("count(1) AS order_count"), sketch.alias("customers"))


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into estimates by city and month, by month, and overall, without rescanning orders."""
    return (
        sketches.withColumn("trip_month", trunc("order_trip_start_date", "month"))
        .rollup("trip_month", "origin_city")
        .agg(
            expr("sum(order_count) AS order_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
        .select("origin_city", "trip_month", "order_count", "approx_customers")
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store a customer sketch per city and day, and estimate distinct customers from the stored sketches."""
    sketches = daily_customer_sketches(build_lazy_models(spark, data_dir)["fct_orders"])
    return estimate_distinct_customers(
        open_warehouse(spark, root).store("marts.customer_sketches", sketches)
    )


def identity_clusters(stg_customer: DataFrame) -> DataFrame:
    """Cluster accounts by shared email or phone, returning each account's cluster id (lowest member id) and size.

    Each account is linked only to the lowest customer id with the same contact, so the edge count
    grows linearly rather than quadratically with the number of accounts sharing that contact.
    """
    contacts_expr = f"""array_compact(array(
        IF(contains(email, '@'), email, NULL), IF(length(phone_number) >= {MIN_PHONE_DIGITS}, phone_number, NULL)
    ))"""
    accounts = materialize(
        stg_customer.selectExpr("customer_id", f"{contacts_expr} AS contacts")
    )
    account_contacts = accounts.selectExpr(
        "customer_id AS a", "explode(contacts) AS contact"
    )
    shared_contacts = find_duplicate_keys(
        account_contacts, ["contact"], expr("min(a) AS b")
    )
    components = materialize(
        connected_components(
            lookup(account_contacts, shared_contacts, "contact", "inner")
        )
    )
    clusters = components.groupBy("component").agg(
        expr("min(node) AS first_id"), expr("count(1) AS accounts")
    )
    members = lookup(components, clusters, "component").withColumnRenamed(
        "node", "customer_id"
    )
    return accounts.join(members, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(first_id, customer_id) AS cluster_id",
        "coalesce(accounts, 1) AS cluster_size",
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that belong to the same person, linked transitively by shared emails and phone numbers."""
    return identity_clusters(build_lazy_models(spark, data_dir)["stg_customer"])
