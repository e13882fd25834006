"""Estimate seat prices from route, airplane and duration."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    dayname,
    exp,
    greatest,
    least,
    lit,
    ln,
    when,
)

from seatlake.functions.times import minutes_between, sql_timestamp
from seatlake.models.full_refresh import build_lazy_models
from seatlake.operators.joins import lookup
from seatlake.session import materialize

TRAINING_CUTOFF = datetime(2025, 6, 1)

ROUTE_COLUMNS = ["origin_city", "destination_city"]
MAX_FLIGHT_MINUTES = 24 * 60

NUMERIC_FEATURES = {
    "log_minutes": "coalesce(own_log_minutes, route_log_minutes)",
    "log_minutes_squared": "pow(coalesce(own_log_minutes, route_log_minutes), 2)",
    "minutes_unknown": "coalesce(own_log_minutes, route_log_minutes) IS NULL",
    "log_seats": "ln(max_seats)",
    "seats_unknown": "ln(max_seats) IS NULL",
}
CATEGORICAL_FEATURES = [*ROUTE_COLUMNS, "model_key", "weekday"]

# Feature hashing bounds the model size regardless of the number of cities and airplane types.
CATEGORY_BUCKETS = 512

# Regularization roughly halves the coefficient of a city or airplane model seen on this many trips.
PRIOR_TRIPS = 2


def build_trip_features(stg_trip: DataFrame, dim_airplane: DataFrame) -> DataFrame:
    """Build numeric and categorical features per trip, imputing implausible durations from the route average."""
    minutes = minutes_between("trip_start_ts", "trip_end_ts")
    trips = lookup(stg_trip, dim_airplane, "airplane_id").select(
        "trip_id",
        "trip_start_ts",
        *ROUTE_COLUMNS,
        "model_key",
        "max_seats",
        dayname("trip_start_ts").alias("weekday"),
        when(minutes.between(1, MAX_FLIGHT_MINUTES), ln(minutes)).alias(
            "own_log_minutes"
        ),
    )
    routes = trips.groupBy(*ROUTE_COLUMNS).agg(
        avg("own_log_minutes").alias("route_log_minutes")
    )
    numeric_exprs = [
        f"coalesce(double({expr}), 0) AS {name}"
        for name, expr in NUMERIC_FEATURES.items()
    ]
    return lookup(trips, routes, ROUTE_COLUMNS).selectExpr(
        "trip_id", "trip_start_ts", *CATEGORICAL_FEATURES, *numeric_exprs
    )


def _assemble_features(trips: DataFrame) -> DataFrame:
    hashed = FeatureHasher(
        inputCols=CATEGORICAL_FEATURES, outputCol="hashed", numFeatures=CATEGORY_BUCKETS
    ).transform(trips)
    return VectorAssembler(
        inputCols=[*NUMERIC_FEATURES, "hashed"], outputCol="features"
    ).transform(hashed)


def estimate_prices(
    orders: DataFrame, stg_trip: DataFrame, dim_airplane: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on priced orders for trips before `cutoff`, and predict the price of all other orders.

    The model is a ridge regression on log price. All features are trip-level, so it is fitted on
    one weighted row per trip and scores each trip once.
    """
    is_training = f"(price_eur > 0 AND trip_start_ts < {sql_timestamp(cutoff)}) IS TRUE"
    orders = materialize(orders.select("order_id", "trip_id", "price_eur"))
    trip_prices = orders.filter("price_eur > 0").groupBy("trip_id")
    trip_prices = trip_prices.agg(
        F.expr("exp(avg(ln(price_eur))) AS price_eur"), F.expr("count(1) AS weight")
    )
    trips = materialize(
        build_trip_features(stg_trip, dim_airplane).join(trip_prices, "trip_id", "left")
    )
    training = trips.filter(is_training).withColumn("label", ln("price_eur"))
    aggregates = (
        "count(1)",
        "min(label)",
        "max(label)",
        "sum(label * weight) / sum(weight)",
    )
    num_examples, min_label, max_label, mean_label = training.selectExpr(
        *aggregates
    ).first()

    if min_label == max_label:
        predictions = trips.withColumn("log_price", lit(min_label).cast("double"))
    else:
        ridge = LinearRegression(
            weightCol="weight",
            regParam=PRIOR_TRIPS / num_examples,
            standardization=False,
        )
        model = ridge.fit(_assemble_features(training))
        clipped_prediction = least(
            greatest("prediction", lit(min_label)), lit(max_label)
        )
        predictions = model.transform(_assemble_features(trips)).withColumn(
            "log_price", clipped_prediction
        )
    return (
        lookup(
            orders,
            predictions.select("trip_id", "trip_start_ts", "log_price"),
            "trip_id",
        )
        .filter(f"NOT ({is_training})")
        .select(
            "order_id",
            F.expr("IF(price_eur > 0, 'holdout', 'impute') AS row_kind"),
            "price_eur",
            exp(coalesce("log_price", lit(mean_label or 0.0))).alias("estimated_price"),
        )
    )


def impute_missing_prices(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict missing prices ('impute') and, for evaluation, known prices from `cutoff` onward ('holdout')."""
    models = build_lazy_models(spark, data_dir)
    return estimate_prices(
        models.orders(), models["stg_trip"], models["dim_airplane"], cutoff
    )
