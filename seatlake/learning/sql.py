"""DuckDB reference queries that tests use to check the rows and non-predicted columns of each Spark ML job."""

from __future__ import annotations

from datetime import date

from seatlake.models.sql import ORDER_RECORDS, WITH_MODELS

_IS_SOLD = "order_status IN ('Booked', 'Finished')"
_TRAINING_PRICE_FILTER = "price_eur > 0 AND trip_start_ts < '2025-06-01'"

NEW_ORDER_OUTCOMES = f"""{WITH_MODELS}
SELECT order_id,
    CASE WHEN order_status IN ('Cancelled', 'Refunded') THEN 1 WHEN order_status = 'Finished' THEN 0 END AS outcome
FROM stg_order ANTI JOIN (FROM ({ORDER_RECORDS}) WHERE loaded_at < '2025-05-15') USING (order_id)"""

ORDERS_TO_PRICE = f"""{WITH_MODELS}
SELECT order_id, CASE WHEN price_eur > 0 THEN 'holdout' ELSE 'impute' END AS row_kind, price_eur
FROM mart_orders WHERE ({_TRAINING_PRICE_FILTER}) IS NOT TRUE"""

MEDIAN_TRAINING_PRICE = f"{WITH_MODELS} SELECT median(price_eur::DOUBLE) FROM fct_orders WHERE {_TRAINING_PRICE_FILTER}"

CUSTOMER_RFM = f"""{WITH_MODELS}
SELECT customer_id, count(*) AS order_count, sum(price_eur)::DECIMAL(28, 2) AS revenue_eur,
    greatest(DATE '2025-08-01' - max(order_trip_start_date), 0)::INT AS recency_days
FROM fct_orders WHERE {_IS_SOLD} AND customer_id IS NOT NULL AND price_eur > 0 AND trip_start_ts IS NOT NULL
GROUP BY ALL"""

ACTUAL_DAILY_ORDERS = f"""{WITH_MODELS}, sold AS (
    SELECT origin_city, order_trip_start_date AS day FROM fct_orders WHERE {_IS_SOLD}
)
SELECT *, (SELECT count(*) FROM sold WHERE origin_city = c.origin_city AND day = forecast_date) AS actual_orders
FROM (
    SELECT DISTINCT origin_city, DATE '2025-06-15' + unnest(range(14))::INT AS forecast_date
    FROM sold WHERE origin_city != '' AND day BETWEEN '2025-01-01' AND '2025-06-14'
) c"""


def mean_daily_orders(cutoff: date) -> str:
    """Return the baseline forecast query: mean daily orders per city from the start of the year until `cutoff`."""
    return f"""{WITH_MODELS}
    SELECT origin_city, count(*) / (DATE '{cutoff}' - DATE '2025-01-01') FROM fct_orders
    WHERE {_IS_SOLD} AND trip_start_ts >= '2025-01-01' AND trip_start_ts < '{cutoff}' GROUP BY ALL"""
