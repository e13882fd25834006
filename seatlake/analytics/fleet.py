"""Fleet analytics: utilization, schedule conflicts, load factors, model matching and route connectivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, timestamp_seconds, trunc

from seatlake.functions.money import total
from seatlake.models.curated import IS_SOLD
from seatlake.models.full_refresh import build_lazy_models
from seatlake.operators.graph import shortest_paths
from seatlake.operators.intervals import (
    compute_interval_coverage,
    find_overlapping_pairs,
)
from seatlake.operators.joins import lookup
from seatlake.operators.similarity import join_within_edit_distance
from seatlake.session import materialize
from seatlake.storage.warehouse import open_warehouse

SECONDS_PER_DAY = 86_400
MAX_EDIT_DISTANCE = 3


def _valid_trip_intervals(stg_trip: DataFrame) -> DataFrame:
    """Return trips with a positive duration, adding `start` and `end` as integer epoch seconds."""
    intervals = stg_trip.selectExpr(
        "*", "unix_seconds(trip_start_ts) AS start", "unix_seconds(trip_end_ts) AS end"
    )
    return intervals.filter("end > start")


def _airplane_assignments(stg_trip: DataFrame) -> DataFrame:
    """Return each airplane's trip intervals, materialized because the interval operators read them repeatedly."""
    assigned_trips = _valid_trip_intervals(stg_trip).filter("airplane_id IS NOT NULL")
    return materialize(assigned_trips.select("airplane_id", "trip_id", "start", "end"))


def monthly_airplane_utilization(
    stg_trip: DataFrame, dim_airplane: DataFrame
) -> DataFrame:
    """Compute trip count, days flown, flight time and longest idle gap per airplane and trip start month."""
    flights = _airplane_assignments(stg_trip).withColumn(
        "trip_month", trunc(timestamp_seconds("start"), "month")
    )
    monthly_coverage = compute_interval_coverage(
        flights, ["airplane_id", "trip_month"], block_size=SECONDS_PER_DAY
    )
    return lookup(monthly_coverage, dim_airplane, "airplane_id").selectExpr(
        "airplane_id",
        "trip_month",
        "model",
        "max_seats",
        "intervals AS trip_count",
        "blocks AS days_flown",
        "total AS flight_seconds",
        "covered AS busy_seconds",
        "longest_gap AS longest_idle_seconds",
    )


def aircraft_utilization(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the monthly utilization mart with each airplane's flight and idle time."""
    models = build_lazy_models(spark, data_dir)
    utilization = monthly_airplane_utilization(
        models["stg_trip"], models["dim_airplane"]
    )
    return open_warehouse(spark, root).store("marts.aircraft_utilization", utilization)


def schedule_conflicts(stg_trip: DataFrame) -> DataFrame:
    """Return pairs of overlapping trips on the same airplane. Back-to-back trips do not conflict."""
    return find_overlapping_pairs(
        _airplane_assignments(stg_trip), "airplane_id", "trip_id"
    ).selectExpr(
        "id_a AS trip_id_a",
        "id_b AS trip_id_b",
        "airplane_id",
        "timestamp_seconds(start) AS overlap_start",
        "end - start AS overlap_seconds",
    )


def aircraft_schedule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of trips scheduled on the same airplane at the same time."""
    return schedule_conflicts(build_lazy_models(spark, data_dir)["stg_trip"])


def load_factors(
    stg_trip: DataFrame, orders: DataFrame, dim_airplane: DataFrame
) -> DataFrame:
    """Return every trip with its seats sold, revenue, load factor and overbooking flag."""
    trip_sales = orders.filter(IS_SOLD).groupBy("trip_id")
    trip_sales = trip_sales.agg(
        expr("count(1) AS seats_sold"), total("price_eur").alias("revenue_eur")
    )
    trips = stg_trip.join(trip_sales, "trip_id", "left").fillna(
        0, ["seats_sold", "revenue_eur"]
    )
    return lookup(trips, dim_airplane, "airplane_id").selectExpr(
        "trip_id",
        "airplane_id",
        "trip_start_date",
        "max_seats",
        "seats_sold",
        "revenue_eur",
        "IF(max_seats > 0, seats_sold / max_seats, NULL) AS load_factor",
        "IF(max_seats > 0, seats_sold > max_seats, NULL) AS overbooked",
    )


def trip_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trip's sold seats with its airplane's capacity, and flag overbooking."""
    models = build_lazy_models(spark, data_dir)
    return load_factors(models["stg_trip"], models.orders(), models["dim_airplane"])


def suggest_model_matches(
    stg_airplane: DataFrame,
    stg_airplane_model: DataFrame,
    max_distance: int = MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Return airplanes with no catalog match and the closest same-manufacturer model within `max_distance` edits, if any."""
    model_cols = ["manufacturer", "model"]
    unmatched = materialize(
        lookup(
            stg_airplane,
            stg_airplane_model.select("model_key"),
            "model_key",
            "left_anti",
        )
    )
    catalog = stg_airplane_model.selectExpr(
        "manufacturer", "model AS suggested_model", "model_key AS suggested_model_key"
    )
    best_matches = (
        join_within_edit_distance(
            unmatched.select(*model_cols).distinct(),
            catalog,
            ["manufacturer"],
            "model",
            "suggested_model",
            max_distance,
        )
        .groupBy(*model_cols)
        .agg(
            expr("min(struct(distance, suggested_model, suggested_model_key)) AS best")
        )
    )
    return lookup(unmatched, best_matches, model_cols).select(
        "airplane_id",
        *model_cols,
        "best.suggested_model",
        "best.suggested_model_key",
        "best.distance",
    )


def match_unknown_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest catalog model for airplanes whose entered model name has no exact match."""
    models = build_lazy_models(spark, data_dir)
    return suggest_model_matches(models["stg_airplane"], models["stg_airplane_model"])


def median_route_durations(stg_trip: DataFrame) -> DataFrame:
    """Compute the lower median flight duration, as `seconds`, for each origin and destination pair.

    Flights are pre-aggregated by duration, so the window only sorts each route's distinct durations.
    """
    route_cols = ["origin_city", "destination_city"]
    flights = _valid_trip_intervals(stg_trip).filter(
        "origin_city != '' AND destination_city NOT IN ('', origin_city)"
    )
    route_window = Window.partitionBy(*route_cols)
    is_at_or_above_median = F.sum("count").over(
        route_window.orderBy("seconds")
    ) * 2 >= F.sum("count").over(route_window)
    return (
        flights.groupBy(*route_cols, expr("end - start AS seconds"))
        .count()
        .withColumn("reaches_middle", is_at_or_above_median)
        .filter("reaches_middle")
        .groupBy(*route_cols)
        .agg(F.min("seconds").alias("seconds"))
    )


def city_connections(stg_trip: DataFrame) -> DataFrame:
    """Return the minimum number of legs and the minimum flight time for each reachable pair of cities."""
    paths = shortest_paths(
        median_route_durations(stg_trip).toDF("source", "target", "cost")
    )
    return paths.toDF("origin_city", "destination_city", "legs", "flight_seconds")


def route_fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the city pairs connected by the route network, ignoring schedules and layovers."""
    return city_connections(build_lazy_models(spark, data_dir)["stg_trip"])
