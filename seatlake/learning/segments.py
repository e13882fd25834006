"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    datediff,
    expr,
    greatest,
    lit,
    log1p,
)

from seatlake.concurrency import run_concurrently
from seatlake.functions.money import total
from seatlake.models.curated import IS_SOLD
from seatlake.models.full_refresh import DEFAULT_RUN_TIME, build_lazy_models
from seatlake.session import materialize

NUM_SEGMENTS = 5
RFM_COLUMNS = ("order_count", "revenue_eur", "recency_days")
DEFAULT_AS_OF_DATE = DEFAULT_RUN_TIME.date()

NUM_RESTARTS = 4
# Number of k-means|| initialization steps. Tight, well-separated clusters need more than the default two.
KMEANS_INIT_STEPS = 5


def compute_customer_rfm(fct_orders: DataFrame, today: date) -> DataFrame:
    """Compute each customer's paid order count, revenue and days since their latest trip."""
    paid = fct_orders.filter(
        f"{IS_SOLD} AND customer_id IS NOT NULL AND price_eur > 0 AND trip_start_ts IS NOT NULL"
    )
    return paid.groupBy("customer_id").agg(
        expr("count(1) AS order_count"),
        total("price_eur").alias("revenue_eur"),
        greatest(datediff(lit(today), F.max("trip_start_ts")), lit(0)).alias(
            "recency_days"
        ),
    )


def _fit_best_kmeans(points: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    """Fit k-means on distinct points weighted by `count`, and return the best model of several restarts.

    A single run can converge to a poor local optimum or leave a cluster empty.
    """

    def fit(restart: int) -> tuple[int, float, KMeansModel]:
        params = {"initSteps": KMEANS_INIT_STEPS, "maxIter": 30, "tol": 0.02}
        model = KMeans(
            k=num_segments, seed=seed + restart, weightCol="count", **params
        ).fit(points)
        return (
            -model.summary.cluster.distinct().count(),
            model.summary.trainingCost,
            model,
        )

    return min(
        run_concurrently(points.sparkSession, range(NUM_RESTARTS), fit).values(),
        key=lambda run: run[:2],
    )[2]


def assign_segments(
    rfm: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Add a `segment` column using k-means on the log-transformed, standardized `RFM_COLUMNS`.

    Segment 0 has the lowest revenue. With fewer distinct points than segments, each point gets its own segment.
    """
    rfm = materialize(rfm)
    stats = rfm.selectExpr(
        *[
            f"array(avg(log1p({name})), stddev_pop(log1p({name})))"
            for name in RFM_COLUMNS
        ]
    ).first()
    scaled = [
        (log1p(name) - lit(mean)) / (stddev or 1.0)
        for name, (mean, stddev) in zip(RFM_COLUMNS, stats)
    ]
    points = rfm.withColumn("point", array(*scaled))
    distinct_points = materialize(points.groupBy("point").count())
    if (num_segments := min(num_segments, distinct_points.count())) < 2:
        return rfm.withColumn("segment", lit(0))
    model = _fit_best_kmeans(
        distinct_points.withColumn("features", array_to_vector("point")),
        num_segments,
        seed,
    )
    center_revenues = [
        center[RFM_COLUMNS.index("revenue_eur")] for center in model.clusterCenters()
    ]
    clusters_by_revenue = sorted(
        range(len(center_revenues)), key=center_revenues.__getitem__
    )
    segment = array_position(lit(clusters_by_revenue), col("prediction")) - 1
    predictions = model.transform(
        points.withColumn("features", array_to_vector("point"))
    )
    return predictions.select(*rfm.columns, segment.cast("int").alias("segment"))


def segment_customers(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Group the customers with paid orders into five segments."""
    return assign_segments(
        compute_customer_rfm(build_lazy_models(spark, data_dir)["fct_orders"], today)
    )
