"""Forecast the seats sold per origin city and day."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, expr, lit, posexplode

from seatlake.models.curated import IS_SOLD
from seatlake.models.full_refresh import build_lazy_models
from seatlake.session import materialize

TRAINING_START = date(2025, 1, 1)
FORECAST_START = date(2025, 6, 15)
HORIZON_DAYS = 14


def forecast_network_demand(history: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast a daily series using a linear trend with multiplicative weekly seasonality.

    Both are estimated from medians, so short spikes such as festival traffic don't inflate the forecast.
    """
    days = np.arange(len(history) + horizon)
    past_days = days[: len(history)]
    future_days = days[len(history) :]
    lag = len(history) // 14 * 7
    if lag == 0 or np.median(history) == 0:
        return np.full(horizon, history.mean())
    slope = np.median(history[lag:] - history[:-lag]) / lag
    trend = np.maximum(np.median(history - slope * past_days) + slope * days, 1.0)
    seasonality = np.array(
        [np.median((history / trend[past_days])[weekday::7]) for weekday in range(7)]
    )
    return trend[future_days] * seasonality[future_days % 7]


def forecast_city_demand(
    fct_orders: DataFrame, training_start: date, forecast_start: date, horizon: int
) -> DataFrame:
    """Return forecast and actual order counts per city and day, for `horizon` days from `forecast_start`.

    Most cities have too few daily flights to estimate their own trend, so the forecast is top-down:
    network-wide daily totals are forecast, then allocated to cities by their historical share.
    """
    training_days = (forecast_start - training_start).days
    last_day = forecast_start + timedelta(days=horizon - 1)
    daily_counts_df = materialize(
        fct_orders.filter(f"{IS_SOLD} AND origin_city != ''")
        .filter(col("order_trip_start_date").between(training_start, last_day))
        .groupBy(
            "origin_city",
            datediff("order_trip_start_date", lit(training_start)).alias("day"),
        )
        .count()
    )
    training_df = daily_counts_df.filter(col("day") < training_days)
    network_totals = dict(training_df.groupBy("day").sum("count").collect())
    history = np.array(
        [network_totals.get(day, 0) for day in range(training_days)], dtype=float
    )
    scale_factors = forecast_network_demand(history, horizon) / max(history.sum(), 1)
    return (
        training_df.groupBy("origin_city")
        .agg(F.sum("count").alias("past_orders"))
        .select(
            "*", posexplode(lit(scale_factors.tolist())).alias("step", "per_past_order")
        )
        .withColumn("day", col("step") + training_days)
        .join(daily_counts_df, ["origin_city", "day"], "left")
        .select(
            "origin_city",
            date_add(lit(forecast_start), "step").alias("forecast_date"),
            expr("past_orders * per_past_order AS forecast_orders"),
            expr("coalesce(count, 0) AS actual_orders"),
        )
    )


def forecast_daily_orders(
    spark: SparkSession,
    data_dir: str,
    training_start: date = TRAINING_START,
    forecast_start: date = FORECAST_START,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast daily seats sold per origin city from the history before `forecast_start`, alongside actuals."""
    return forecast_city_demand(
        build_lazy_models(spark, data_dir)["fct_orders"],
        training_start,
        forecast_start,
        horizon,
    )
