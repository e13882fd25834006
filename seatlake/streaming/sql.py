"""DuckDB reference queries for each stream's result over its full input. Tests compare the Spark jobs to them."""

from __future__ import annotations

from seatlake.models.sql import (
    CUSTOMER_RECORDS,
    ORDER_RECORDS,
    TRIP_RECORDS,
    WITH_MODELS,
    duration_minutes,
)


def _build_last_known_values_sql(records_sql: str, key: str, columns: str) -> str:
    aggregations = [
        f"arg_max({name}, (loaded_at, record_id)) AS {name}" for name in columns.split()
    ]
    return f"""
    SELECT {key}, {", ".join(aggregations)}, max(loaded_at) AS last_load
    FROM ({records_sql}) WHERE {key} IS NOT NULL GROUP BY {key}"""


CURRENT_ORDERS = f"""
SELECT DISTINCT ON (order_id) * FROM ({ORDER_RECORDS}) WHERE order_id IS NOT NULL
ORDER BY order_id, loaded_at DESC, record_id DESC"""

HOURLY_ACTIVITY = f"""
SELECT date_trunc('hour', loaded_at) AS hour_start, order_status, count(*) AS record_count,
    count(price_eur) AS priced_count, sum(price_eur)::DECIMAL(28, 2) AS price_total
FROM (SELECT DISTINCT * FROM ({ORDER_RECORDS})) WHERE order_id IS NOT NULL GROUP BY ALL"""

ROUTE_REVENUE = f"""{WITH_MODELS}
SELECT origin_city, destination_city, trip_start_date, count(*) AS seats_sold,
    coalesce(sum(price_eur), 0)::DECIMAL(28, 2) AS revenue_eur
FROM stg_order JOIN stg_trip USING (trip_id) WHERE order_status IN ('Booked', 'Finished') GROUP BY ALL"""

LIVE_FACT = f"""
SELECT order_id, customer_id, trip_id, airplane_id, order_status, price_eur, seat_no,
    origin_city, destination_city, trip_start_ts, trip_end_ts,
    {duration_minutes("trip_start_ts", "trip_end_ts")} AS trip_duration_minutes,
    greatest(o.last_load, t.last_load) AS updated_at
FROM ({_build_last_known_values_sql(ORDER_RECORDS, "order_id", "customer_id trip_id order_status price_eur seat_no")}) o
LEFT JOIN (
    {_build_last_known_values_sql(TRIP_RECORDS, "trip_id", "airplane_id origin_city destination_city trip_start_ts trip_end_ts")}
) t USING (trip_id)"""

ORDERS_AWAITING_TRIP = f"""
SELECT DISTINCT record_id, order_id, trip_id, loaded_at, loaded_at + INTERVAL 3 DAYS AS deadline
FROM ({ORDER_RECORDS}) o
WHERE order_id IS NOT NULL AND trip_id IS NOT NULL AND NOT EXISTS (
    FROM ({TRIP_RECORDS}) t WHERE t.trip_id = o.trip_id AND t.loaded_at <= o.loaded_at + INTERVAL 3 DAYS
)"""

CUSTOMER_HISTORY = f"""
WITH loads AS (
    SELECT *, struct_pack(customer_group_id, customer_name, email, phone_number) AS state
    FROM ({CUSTOMER_RECORDS}) WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, loaded_at ORDER BY record_id DESC) = 1
)
SELECT customer_id, customer_group_id, customer_name, email, phone_number,
    loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS valid_to
FROM (FROM loads QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY loaded_at))"""
