"""ML models: holdout accuracy, data leakage, and inputs with insufficient training data."""

from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from seatlake.learning import anomalies, cancellations, demand, prices, segments, sql
from seatlake.models.full_refresh import build_lazy_models
from seatlake.sources.raw import FEEDS, read_raw
from tests.support import (
    assert_matches_sql,
    assert_rows,
    parse_timestamp,
    job_name,
    rows_of,
    run_sql,
    write_inputs,
)

# Maps each job to its prediction column and the reference SQL for its other columns.
PREDICTION_CASES = {
    cancellations.predict_cancellation: ("cancel_probability", sql.NEW_ORDER_OUTCOMES),
    prices.impute_missing_prices: ("estimated_price", sql.ORDERS_TO_PRICE),
    segments.segment_customers: ("segment", sql.CUSTOMER_RFM),
    demand.forecast_daily_orders: ("forecast_orders", sql.ACTUAL_DAILY_ORDERS),
}


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", PREDICTION_CASES, ids=job_name)
def test_every_row_gets_finite_non_negative_prediction(spark, request, job, folder):
    data_dir, (prediction_col, expected_sql) = (
        request.getfixturevalue(folder),
        PREDICTION_CASES[job],
    )
    result = job(spark, data_dir)
    assert_matches_sql(result.drop(prediction_col), data_dir, expected_sql)
    assert all(
        0 <= value < float("inf") for (value,) in rows_of(result.select(prediction_col))
    )


def test_cancelled_orders_score_higher(spark, large_sample_dir):
    scored = to_pandas(
        cancellations.predict_cancellation(spark, large_sample_dir)
    ).dropna()
    cancelled = scored.outcome == 1
    auc = (
        scored.cancel_probability.rank()[cancelled].mean() - (cancelled.sum() + 1) / 2
    ) / (~cancelled).sum()
    assert auc > 0.66
    assert scored.cancel_probability.mean() == pytest.approx(cancelled.mean(), abs=0.03)


def test_future_records_do_not_leak_into_cancellation_scores(spark, sample_dir):
    raw = read_raw(spark, sample_dir)
    cutoff = cancellations.TRAINING_CUTOFF
    early_scores = dict(
        rows_of(
            cancellations.predict_cancellation_risk(
                raw.loaded_before(parse_timestamp("2025-06-01")), cutoff
            ).drop("outcome")
        )
    )
    final_scores = dict(
        rows_of(cancellations.predict_cancellation_risk(raw, cutoff).drop("outcome"))
    )
    assert early_scores and early_scores == pytest.approx(
        {order_id: final_scores[order_id] for order_id in early_scores}
    )


def test_estimated_prices_beat_median_baseline(spark, large_sample_dir):
    holdout = to_pandas(
        prices.impute_missing_prices(spark, large_sample_dir).where(
            "row_kind = 'holdout'"
        )
    )
    ((median,),) = rows_of(run_sql(large_sample_dir, sql.MEDIAN_TRAINING_PRICE))
    actual_prices = holdout.price_eur.astype(float)
    assert (actual_prices - holdout.estimated_price).abs().mean() < 0.6 * (
        actual_prices - median
    ).abs().mean()


def test_holdout_prices_do_not_leak_into_estimates(spark, sample_dir):
    models = build_lazy_models(spark, sample_dir)

    def collect_estimates(orders_df):
        estimates_df = prices.estimate_prices(
            orders_df,
            models["stg_trip"],
            models["dim_airplane"],
            prices.TRAINING_CUTOFF,
        )
        return dict(rows_of(estimates_df.select("order_id", "estimated_price")))

    inflated_df = models["fct_orders"].withColumn(
        "price_eur", expr("IF(trip_start_ts < '2025-06-01', 1, 9) * price_eur")
    )
    assert collect_estimates(inflated_df) == pytest.approx(
        collect_estimates(models["fct_orders"])
    )


def test_segments_have_low_inertia_and_are_ordered_by_revenue(spark, large_sample_dir):
    customers = to_pandas(segments.segment_customers(spark, large_sample_dir))
    log_features = np.log1p(customers[list(segments.RFM_COLUMNS)].astype(float))
    z_scores = (log_features - log_features.mean()) / log_features.std(ddof=0)
    by_segment = z_scores.groupby(customers.segment)
    assert sorted(by_segment.groups) == [0, 1, 2, 3, 4]
    assert ((z_scores - by_segment.transform("mean")) ** 2).sum().sum() < 0.35 * (
        z_scores**2
    ).sum().sum()
    assert by_segment.revenue_eur.mean().is_monotonic_increasing


@pytest.mark.parametrize("points", [2, 4, 200])
def test_two_dense_clusters_use_as_many_segments_as_possible(spark, points):
    rfm_df = spark.range(2 * points).selectExpr(
        "1 + id % 2 * 50 AS order_count",
        f"1000 + id % 2 * 90000 + id % {points} / 100 AS revenue_eur",
        "7 AS recency_days",
    )
    segmented = (
        segments.assign_segments(rfm_df)
        .select("revenue_eur", "segment")
        .distinct()
        .collect()
    )
    assert len(segmented) == points
    assert {row.segment for row in segmented} == set(range(min(points, 5)))


def test_forecast_beats_city_mean_baseline_in_every_backtest_window(
    spark, large_sample_dir
):
    error_ratios = []
    for start in (
        demand.FORECAST_START - timedelta(weeks=weeks) for weeks in (0, 5, 10)
    ):
        forecast = to_pandas(
            demand.forecast_daily_orders(spark, large_sample_dir, forecast_start=start)
        )
        city_means = forecast.origin_city.map(
            dict(rows_of(run_sql(large_sample_dir, sql.mean_daily_orders(start))))
        )
        model_sse, baseline_sse = (
            ((predicted - forecast.actual_orders) ** 2).sum()
            for predicted in (forecast.forecast_orders, city_means)
        )
        error_ratios.append(model_sse / baseline_sse)
    assert max(error_ratios) < 0.98
    assert np.mean(error_ratios) < 0.9


def test_network_forecast_captures_trend_and_weekly_seasonality_but_ignores_spike():
    days = np.arange(154)
    true_demand = (300 + 2 * days) * np.array([1.2, 1.0, 0.7, 0.8, 1.0, 1.5, 0.6])[
        days % 7
    ]
    history = true_demand[:140] + np.where(days[:140] > 136, 5000, 0)
    assert demand.forecast_network_demand(history, 14) == pytest.approx(
        true_demand[140:], rel=0.05
    )


def test_flags_only_injected_anomalies(spark):
    rng, num_hours = np.random.default_rng(1), 1200
    row_counts = rng.poisson(400 + np.arange(num_hours) / 10)
    row_counts[500], row_counts[600] = 2000, 20
    unreadable = rng.binomial(row_counts, 0.01)
    incomplete = rng.binomial(row_counts, 0.1)
    unreadable[700], incomplete[800] = 80, 300
    loads = {
        "table_name": ["raw_order"] * num_hours,
        "load_hour": [
            parse_timestamp("2025-01-01") + timedelta(hours=hour)
            for hour in range(num_hours)
        ],
        "number": np.arange(num_hours),
        "row_count": row_counts,
        "unreadable_rows": unreadable,
        "incomplete_rows": incomplete,
    }
    flagged_df = anomalies.score_loads(spark.createDataFrame(pa.table(loads))).where(
        "anomaly IS NOT NULL"
    )
    expected = [
        (500, "surge"),
        (600, "slump"),
        (700, "unreadable"),
        (800, "incomplete"),
    ]
    assert_rows(flagged_df.select("number", "anomaly"), expected)


def test_every_load_is_scored_and_anomaly_rate_is_low(spark, large_sample_dir):
    loads = to_pandas(anomalies.detect_load_anomalies(spark, large_sample_dir))
    row_counts = {
        name: run_sql(large_sample_dir, f"SELECT record_id FROM {name}").num_rows
        for name in FEEDS
    }
    assert loads.groupby("table_name").row_count.sum().to_dict() == row_counts
    non_empty_loads = loads.query("row_count > 0")
    assert 0 < non_empty_loads.anomaly.notna().mean() < 0.02
    # Exclude hours after each feed's last load: some sample feeds really do end a week or two before the others.
    is_feed_active = loads.load_hour <= loads.table_name.map(
        non_empty_loads.groupby("table_name").load_hour.max()
    )
    assert loads[is_feed_active].anomaly.notna().mean() < 0.01


def test_flags_outages_surges_and_parse_error_spikes_in_raw_tables(spark, tmp_path):
    hours = [
        parse_timestamp("2025-01-01") + timedelta(hours=hour) for hour in range(480)
    ]
    row_counts = (
        dict.fromkeys(range(480), 20) | dict.fromkeys(range(400, 448), 0) | {300: 200}
    )
    orders = [
        (
            1000 * hour + n,
            hours[hour],
            str(n),
            "7",
            "1",
            "free" if hour == 350 else "9.90",
            "1A",
            "Booked",
        )
        for hour, row_count in row_counts.items()
        for n in range(row_count)
    ]
    airplanes = [
        (hour, hours[hour], "5", "Kelka 45", "Aldervane") for hour in range(470)
    ]
    loads_df = anomalies.detect_load_anomalies(
        spark, write_inputs(tmp_path, raw_order=orders, raw_airplane=airplanes)
    )
    expected = [
        ("raw_order", hours[300], "surge"),
        ("raw_order", hours[350], "unreadable"),
    ]
    expected += [("raw_order", hour, "outage") for hour in hours[400:448]]
    expected += [("raw_airplane", hour, "outage") for hour in hours[470:]]
    assert_rows(
        loads_df.where("anomaly IS NOT NULL").select(
            "table_name", "load_hour", "anomaly"
        ),
        expected,
    )


def test_detects_every_anomaly_type_in_partner_feed(spark, large_sample_dir):
    loads = to_pandas(anomalies.detect_partner_anomalies(spark, large_sample_dir))
    assert {"outage", "slump", "surge", *anomalies.ERROR_METRICS} <= set(loads.anomaly)
    assert loads.anomaly.notna().mean() < 0.1
