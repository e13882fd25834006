"""Straightforward DuckDB reference queries for the reports. Tests compare the Spark jobs' output against them."""

from __future__ import annotations

from seatlake.functions.sql import epoch_seconds
from seatlake.models.sql import SNAP_AIRPLANE_MODEL, SNAP_CUSTOMER, WITH_MODELS

_IS_SOLD = "order_status IN ('Booked', 'Finished')"
_REVENUE = f"coalesce(sum(price_eur) FILTER ({_IS_SOLD}), 0)::DECIMAL(28, 2)"
_MONTH = "date_trunc('month', trip_start_ts)::DATE"

_WITH_REPORT_INPUTS = f"""{WITH_MODELS}, flown AS (
    SELECT * FROM fct_orders WHERE {_IS_SOLD} AND customer_id IS NOT NULL AND order_trip_start_date IS NOT NULL
), flights AS (
    SELECT *, {epoch_seconds("trip_start_ts")} AS starts, {epoch_seconds("trip_end_ts")} AS ends
    FROM stg_trip WHERE ends > starts
)"""

DASHBOARD_METRICS = f"""{WITH_MODELS}
SELECT order_trip_start_date, order_status, customer_group_type, manufacturer, count(*) AS order_count,
    count(DISTINCT customer_id) AS customer_count, count(DISTINCT trip_id) AS trip_count,
    sum(price_eur)::DECIMAL(28, 2) AS price_total,
    (sum(trip_duration_minutes::DECIMAL(18, 6)) FILTER (trip_duration_minutes > 0))::DOUBLE
        / count(*) FILTER (trip_duration_minutes > 0) AS avg_duration_minutes
FROM mart_orders GROUP BY ALL"""

REVENUE_WITH_SUBTOTALS = f"""{WITH_MODELS}
SELECT (3 - grouping(trip_month) - grouping(manufacturer) - grouping(model))::INT AS depth,
    trip_month, manufacturer, model,
    count(*) AS order_count, count(DISTINCT customer_id) AS customer_count, {_REVENUE} AS revenue_eur
FROM (SELECT *, {_MONTH} AS trip_month FROM mart_orders WHERE {_IS_SOLD})
GROUP BY ROLLUP (trip_month, manufacturer, model)"""

MONTHLY_CITY_SALES = f"""{WITH_MODELS}, placed AS (
    SELECT *, {_MONTH} AS trip_month FROM fct_orders WHERE trip_start_ts IS NOT NULL AND origin_city != ''
), months AS (
    SELECT origin_city, trip_month, count(*) AS order_count, count(*) FILTER ({_IS_SOLD}) AS sold_count,
        count(*) FILTER (order_status IN ('Cancelled', 'Refunded')) AS cancelled_count, {_REVENUE} AS revenue_eur
    FROM placed GROUP BY ALL
), favourites AS (
    SELECT origin_city, trip_month, first(destination_city ORDER BY seats DESC, destination_city) AS top_destination
    FROM (
        SELECT origin_city, trip_month, destination_city, count(*) AS seats
        FROM placed WHERE {_IS_SOLD} AND destination_city != '' GROUP BY ALL
    ) GROUP BY ALL
)
SELECT m.*, earlier.revenue_eur AS previous_revenue_eur,
    (rank() OVER (PARTITION BY m.trip_month ORDER BY m.revenue_eur DESC))::INT AS revenue_rank, top_destination
FROM months m
LEFT JOIN favourites f ON f.origin_city = m.origin_city AND f.trip_month = m.trip_month
LEFT JOIN months earlier ON earlier.origin_city = m.origin_city
    AND earlier.trip_month + INTERVAL 1 MONTH = m.trip_month"""

ORDERS_AS_OF_TRIP_START = f"""{WITH_MODELS}
SELECT order_id, f.customer_id, trip_start_ts, c.valid_from AS customer_valid_from, customer_name, customer_group_id,
    m.valid_from AS model_valid_from, max_seats, engine_type
FROM fct_orders f LEFT JOIN stg_airplane a USING (airplane_id)
LEFT JOIN ({SNAP_CUSTOMER}) c ON c.customer_id = f.customer_id
    AND c.valid_from <= trip_start_ts AND trip_start_ts < coalesce(c.valid_to, 'infinity')
LEFT JOIN ({SNAP_AIRPLANE_MODEL}) m ON m.model_key = a.model_key
    AND m.valid_from <= trip_start_ts AND trip_start_ts < coalesce(m.valid_to, 'infinity')"""

COHORT_RETENTION = f"""{_WITH_REPORT_INPUTS}, cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, min({_MONTH}) AS cohort_month FROM flown GROUP BY ALL)
)
SELECT *, active_customers / cohort_size AS retention
FROM (
    SELECT cohort_month, date_diff('month', cohort_month, {_MONTH})::INT AS months_since, cohort_size,
        count(DISTINCT customer_id) AS active_customers, count(*) AS order_count, {_REVENUE} AS revenue_eur
    FROM flown JOIN cohorts USING (customer_id) GROUP BY ALL
)"""

RANKED_CUSTOMERS = f"""{WITH_MODELS}
SELECT *, rank() OVER (ORDER BY revenue_eur DESC) AS overall_rank,
    CASE WHEN customer_group_id IS NOT NULL
        THEN rank() OVER (PARTITION BY customer_group_id ORDER BY revenue_eur DESC) END AS group_rank
FROM (
    SELECT customer_id, customer_group_id, customer_group_name, count(order_id) AS order_count,
        {_REVENUE} AS revenue_eur,
        min(order_trip_start_date) AS first_trip_date, max(order_trip_start_date) AS last_trip_date
    FROM dim_customer LEFT JOIN (FROM fct_orders WHERE {_IS_SOLD}) USING (customer_id) GROUP BY ALL
)"""

TRAILING_ACTIVE_CUSTOMERS = f"""{_WITH_REPORT_INPUTS}, visits AS (
    SELECT DISTINCT customer_id, order_trip_start_date AS day,
        min(order_trip_start_date) OVER (PARTITION BY customer_id) AS first_day
    FROM flown
)
SELECT activity_date,
    count(DISTINCT customer_id) FILTER (day = activity_date) AS daily_active,
    count(DISTINCT customer_id) FILTER (day > activity_date - 7) AS weekly_active,
    count(DISTINCT customer_id) AS monthly_active,
    count(DISTINCT customer_id) FILTER (first_day = activity_date) AS new_customers
FROM (SELECT DISTINCT day AS activity_date FROM visits) JOIN visits ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY ALL"""

IDENTITY_CLUSTERS = f"""{WITH_MODELS}, contacts AS (
    SELECT customer_id, email AS contact FROM stg_customer WHERE contains(email, '@')
    UNION ALL SELECT customer_id, phone_number FROM stg_customer WHERE length(phone_number) >= 7
), labels(customer_id, cluster_id) USING KEY (customer_id) AS (
    SELECT customer_id, customer_id FROM stg_customer
    UNION ALL
    SELECT customer_id, min(offered)
    FROM (SELECT contact, min(cluster_id) AS offered FROM labels JOIN contacts USING (customer_id) GROUP BY ALL)
    JOIN contacts USING (contact) JOIN recurring.labels USING (customer_id)
    WHERE offered < cluster_id GROUP BY customer_id
)
SELECT customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labels"""

MONTHLY_AIRPLANE_UTILIZATION = f"""{_WITH_REPORT_INPUTS}, events AS (
    SELECT airplane_id, {_MONTH} AS trip_month, unnest([starts, ends]) AS moment, unnest([1, -1]) AS change FROM flights
), stretches AS (
    SELECT airplane_id, trip_month, sum(sum(change)) OVER in_time AS in_the_air,
        lead(moment) OVER in_time - moment AS seconds
    FROM events GROUP BY airplane_id, trip_month, moment
    WINDOW in_time AS (PARTITION BY airplane_id, trip_month ORDER BY moment)
)
SELECT airplane_id, trip_month, model, max_seats,
    trip_count, days_flown, flight_seconds, busy_seconds, longest_idle_seconds
FROM (
    SELECT airplane_id, {_MONTH} AS trip_month, count(*) AS trip_count,
        count(DISTINCT trip_start_date) AS days_flown, sum(ends - starts)::BIGINT AS flight_seconds
    FROM flights GROUP BY ALL
) JOIN (
    SELECT airplane_id, trip_month, (sum(seconds) FILTER (in_the_air > 0))::BIGINT AS busy_seconds,
        coalesce(max(seconds) FILTER (in_the_air = 0), 0) AS longest_idle_seconds
    FROM stretches GROUP BY ALL
) USING (airplane_id, trip_month) LEFT JOIN dim_airplane USING (airplane_id)"""

SCHEDULE_CONFLICTS = f"""{_WITH_REPORT_INPUTS}
SELECT a.trip_id AS trip_id_a, b.trip_id AS trip_id_b, a.airplane_id,
    epoch_ms(greatest(a.starts, b.starts) * 1000) AS overlap_start,
    least(a.ends, b.ends) - greatest(a.starts, b.starts) AS overlap_seconds
FROM flights a JOIN flights b
    ON a.airplane_id = b.airplane_id AND a.trip_id < b.trip_id AND a.starts < b.ends AND b.starts < a.ends"""

LOAD_FACTORS = f"""{WITH_MODELS}
SELECT *, CASE WHEN max_seats > 0 THEN seats_sold / max_seats END AS load_factor,
    CASE WHEN max_seats > 0 THEN seats_sold > max_seats END AS overbooked
FROM (
    SELECT trip_id, airplane_id, trip_start_date, max_seats,
        count(*) FILTER ({_IS_SOLD}) AS seats_sold, {_REVENUE} AS revenue_eur
    FROM stg_trip LEFT JOIN dim_airplane USING (airplane_id) LEFT JOIN stg_order USING (trip_id) GROUP BY ALL
)"""


def _to_single_byte_chars(column: str) -> str:
    """Return SQL mapping each character to its position in `alphabet`, because DuckDB's edit distance counts bytes."""
    return f"array_to_string([chr(list_position(alphabet, c)) FOR c IN regexp_extract_all({column}, '(?s).')], '')"


MODEL_SUGGESTIONS = f"""{WITH_MODELS}, unmatched AS (
    SELECT * FROM stg_airplane ANTI JOIN stg_airplane_model USING (model_key)
), pairs AS (
    SELECT airplane_id, a.model AS typed, c.model AS suggested_model, c.model_key AS suggested_model_key,
        list_distinct(regexp_extract_all(a.model || c.model, '(?s).')) AS alphabet
    FROM unmatched a JOIN stg_airplane_model c USING (manufacturer)
), nearest AS (
    SELECT *, levenshtein({_to_single_byte_chars("typed")}, {_to_single_byte_chars("suggested_model")}) AS edits
    FROM pairs WHERE edits <= 3
    QUALIFY row_number() OVER (PARTITION BY airplane_id ORDER BY edits, suggested_model) = 1
)
SELECT airplane_id, manufacturer, model, suggested_model, suggested_model_key, edits::INT AS distance
FROM unmatched LEFT JOIN nearest USING (airplane_id)"""

CITY_CONNECTIONS = f"""{_WITH_REPORT_INPUTS}, routes AS (
    SELECT origin_city, destination_city, list(ends - starts ORDER BY ends - starts)[(count(*) + 1) // 2] AS seconds
    FROM flights WHERE origin_city != '' AND destination_city != '' AND origin_city != destination_city GROUP BY ALL
), walks AS (
    SELECT origin_city, destination_city, 1 AS legs, seconds FROM routes
    UNION ALL
    SELECT w.origin_city, r.destination_city, legs + 1, min(w.seconds + r.seconds)
    FROM walks w JOIN routes r ON r.origin_city = w.destination_city
    WHERE legs < (SELECT count(DISTINCT origin_city) FROM routes)
    GROUP BY w.origin_city, r.destination_city, legs
)
SELECT origin_city, destination_city, min(legs) AS legs, min(seconds) AS flight_seconds
FROM walks WHERE origin_city != destination_city GROUP BY ALL"""

# Exact values used to validate the sketch-based estimates.
DISTINCT_CUSTOMERS = f"""{_WITH_REPORT_INPUTS}
SELECT origin_city, trip_month, count(*) AS order_count, count(DISTINCT customer_id) AS customers
FROM (SELECT *, {_MONTH} AS trip_month FROM flown WHERE origin_city != '')
GROUP BY ROLLUP (trip_month, origin_city) HAVING count(*) > 0"""

ROUTE_PRICES = f"""{WITH_MODELS}
SELECT origin_city, destination_city, list(price_eur ORDER BY price_eur) AS prices
FROM fct_orders WHERE {_IS_SOLD} AND price_eur > 0 AND origin_city != '' AND destination_city != '' GROUP BY ALL"""
