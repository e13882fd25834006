"""Predict a new order's cancellation probability from the features available when it is first loaded."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, lit

from seatlake.functions.times import sql_timestamp
from seatlake.models.curated import CANCELLED
from seatlake.models.staging import (
    clean_customer_group_records,
    clean_customer_records,
    clean_order_records,
    clean_trip_records,
)
from seatlake.operators.joins import lookup
from seatlake.operators.records import oldest
from seatlake.session import materialize
from seatlake.sources.raw import RawTables, read_raw

TRAINING_CUTOFF = datetime(2025, 5, 15)

# All features are low-cardinality, so any number of orders aggregates into a small weighted training set.
FEATURES = {
    "pending": "order_status = 'Pending'",
    "unpriced": "(price_eur > 0) IS NOT TRUE",
    "log_price": "round(ln(price_eur), 1)",
    "trip_unknown": "trip_start_ts IS NULL",
    "lead_days": "least(greatest(datediff(trip_start_ts, placed_at), 0), 14)",
    "in_group": "customer_group_id IS NOT NULL",
    "in_company": "lower(customer_group_type) = 'company'",
}


def _join_point_in_time(
    orders_df: DataFrame, first_records_df: DataFrame, key: str, column: str
) -> DataFrame:
    """Join `column` from a related entity's first record, unless that record was loaded after the order."""
    lookup_df = first_records_df.selectExpr(key, column, "loaded_at AS known_at")
    return lookup(
        orders_df, lookup_df, key, condition=F.expr("known_at <= placed_at")
    ).drop("known_at")


def build_order_examples(raw: RawTables, cutoff: datetime) -> DataFrame:
    """Return one row per order with its features, its final `outcome` and its `label` as of `cutoff`."""
    outcome_sql = (
        f"CASE WHEN {CANCELLED} THEN 1 WHEN order_status = 'Finished' THEN 0 END"
    )
    outcome_struct = f"struct(loaded_at, record_id, {outcome_sql} AS outcome)"
    order_struct = "struct(loaded_at AS placed_at, record_id, customer_id, trip_id, order_status, price_eur)"
    orders_df = (
        clean_order_records(raw["raw_order"])
        .groupBy("order_id")
        .agg(
            F.expr(f"min({order_struct}) AS placed"),
            F.expr(f"max({outcome_struct}).outcome AS outcome"),
            F.expr(
                f"max(IF(loaded_at < {sql_timestamp(cutoff)}, {outcome_struct}, NULL)).outcome AS label"
            ),
        )
        .select("order_id", "placed.*", "outcome", "label")
    )
    orders_df = _join_point_in_time(
        orders_df,
        clean_trip_records(raw["raw_trip"], oldest),
        "trip_id",
        "trip_start_ts",
    )
    orders_df = _join_point_in_time(
        orders_df,
        clean_customer_records(raw["raw_customer"], oldest),
        "customer_id",
        "customer_group_id",
    )
    groups_df = clean_customer_group_records(raw["raw_customer_group"], oldest)
    orders_df = _join_point_in_time(
        orders_df, groups_df, "customer_group_id", "customer_group_type"
    )
    feature_exprs = [
        f"coalesce(double({expr}), 0) AS {name}" for name, expr in FEATURES.items()
    ]
    return orders_df.selectExpr(
        "order_id", "placed_at", "outcome", "label", *feature_exprs
    )


def fit_probability_expression(labeled_df: DataFrame) -> Column:
    """Fit a logistic regression of `label` on `FEATURES` and return its probability as a Column expression."""
    base_rate = labeled_df.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return lit(0.5 if base_rate is None else base_rate)
    weighted_df = labeled_df.groupBy("label", *FEATURES).count()
    training_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(weighted_df)
    model = LogisticRegression(
        weightCol="count", regParam=1e-4, tol=1e-5, maxIter=50
    ).fit(training_df)
    terms = [
        col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients.toArray())
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def predict_cancellation_risk(raw: RawTables, cutoff: datetime) -> DataFrame:
    """Train on records loaded before `cutoff` and score the orders placed at or after it."""
    examples_df = materialize(build_order_examples(raw, cutoff))
    probability = fit_probability_expression(examples_df.filter("label IS NOT NULL"))
    new_orders_df = examples_df.filter(f"placed_at >= {sql_timestamp(cutoff)}")
    return new_orders_df.select(
        "order_id", probability.alias("cancel_probability"), "outcome"
    )


def predict_cancellation(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the cancellation probability and actual outcome of each order placed since `cutoff`."""
    return predict_cancellation_risk(read_raw(spark, data_dir), cutoff)
