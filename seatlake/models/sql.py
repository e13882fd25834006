"""DuckDB reference queries for each model over the raw tables. Tests compare the Spark output against them."""

from __future__ import annotations

from seatlake.functions.sql import (
    feed_time,
    integer,
    iso_timestamp,
    non_blank,
    price,
    sheet_integer,
    title_case,
    trimmed,
    epoch_seconds,
)

RUN_TIME = "TIMESTAMP '2025-08-01'"

CUSTOMER_RECORDS = f"""
SELECT {integer("customer_id")} AS customer_id,
    {sheet_integer("customer_group_id")} AS customer_group_id,
    {non_blank("name")} AS customer_name,
    lower({trimmed("email")}) AS email,
    regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone_number,
    record_id, loaded_at
FROM raw_customer"""

CUSTOMER_GROUP_RECORDS = f"""
SELECT {integer("id")} AS customer_group_id,
    {non_blank("name")} AS customer_group_name,
    {non_blank("type")} AS customer_group_type,
    {non_blank("registry_number")} AS registry_number,
    record_id, loaded_at
FROM raw_customer_group"""

AIRPLANE_RECORDS = f"""
SELECT airplane_id, manufacturer, model, md5(concat_ws('||', manufacturer, model)) AS model_key, record_id, loaded_at
FROM (
    SELECT {integer("airplane_id")} AS airplane_id,
        upper({trimmed("manufacturer")}) AS manufacturer,
        upper({trimmed("airplane_model")}) AS model,
        record_id, loaded_at
    FROM raw_airplane
)"""

AIRPLANE_MODEL_RECORDS = f"""
SELECT manufacturer, model, md5(concat_ws('||', manufacturer, model)) AS model_key,
    {integer("max_seats", "INT")} AS max_seats,
    upper({trimmed("engine_type")}) AS engine_type,
    {integer("max_distance", "INT")} AS max_distance,
    {integer("max_weight", "INT")} AS max_weight,
    record_id, loaded_at
FROM (
    SELECT * REPLACE (upper({trimmed("manufacturer")}) AS manufacturer, upper({trimmed("model")}) AS model)
    FROM raw_airplane_model
)"""

TRIP_RECORDS = f"""
SELECT {integer("trip_id")} AS trip_id,
    {title_case("origin_city")} AS origin_city,
    {title_case("destination_city")} AS destination_city,
    {integer("airplane_id")} AS airplane_id,
    {feed_time("start_timestamp")} AS trip_start_ts,
    {feed_time("end_timestamp")} AS trip_end_ts,
    record_id, loaded_at
FROM raw_trip"""

ORDER_RECORDS = f"""
SELECT {integer("order_id")} AS order_id,
    {integer("customer_id")} AS customer_id,
    {integer("trip_id")} AS trip_id,
    {title_case("status")} AS order_status,
    {price("price_eur")} AS price_eur,
    upper({trimmed("seat_no")}) AS seat_no,
    record_id, loaded_at
FROM raw_order"""


def current(records: str, key: str, condition: str = "true") -> str:
    """Return SQL that selects the latest record per key among those matching `condition`."""
    return f"""
    SELECT * EXCLUDE (record_id, loaded_at) FROM ({records}) WHERE {key} IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY loaded_at DESC, record_id DESC) = 1"""


def staged_trips(
    records: str = TRIP_RECORDS, run_time: str = RUN_TIME, condition: str = "true"
) -> str:
    return f"""
    SELECT *, trip_start_ts::DATE AS trip_start_date, {run_time} AS updated_at
    FROM ({current(records, "trip_id", condition)})"""


def staged_orders(
    trips: str,
    records: str = ORDER_RECORDS,
    run_time: str = RUN_TIME,
    condition: str = "true",
) -> str:
    return f"""
    SELECT o.*, t.trip_start_ts AS order_trip_start_ts, t.trip_start_date AS order_trip_start_date,
        {run_time} AS updated_at
    FROM ({current(records, "order_id", condition)}) o LEFT JOIN ({trips}) t ON o.trip_id = t.trip_id"""


def customer_dimension(condition: str = "true") -> str:
    return f"""
    SELECT customer_id, c.customer_group_id, customer_group_name, customer_group_type,
        registry_number AS customer_group_registry_number, customer_name
    FROM ({current(CUSTOMER_RECORDS, "customer_id", condition)}) c
    LEFT JOIN ({current(CUSTOMER_GROUP_RECORDS, "customer_group_id", condition)}) USING (customer_group_id)"""


def airplane_dimension(condition: str = "true") -> str:
    return f"""
    SELECT airplane_id, a.manufacturer, a.model, max_seats, engine_type, max_distance, max_weight, a.model_key
    FROM ({current(AIRPLANE_RECORDS, "airplane_id", condition)}) a
    LEFT JOIN ({current(AIRPLANE_MODEL_RECORDS, "model_key", condition)}) USING (model_key)"""


def duration_minutes(start: str, end: str) -> str:
    return f"round(({epoch_seconds(end)} - {epoch_seconds(start)}) / 60, 6)"


def order_fact(orders: str, trips: str) -> str:
    return f"""
    SELECT order_id, customer_id, o.trip_id, airplane_id, order_status, price_eur, seat_no,
        origin_city, destination_city, trip_start_ts, trip_end_ts, order_trip_start_ts, order_trip_start_date,
        {duration_minutes("trip_start_ts", "trip_end_ts")} AS trip_duration_minutes,
        greatest(o.updated_at, t.updated_at) AS updated_at
    FROM ({orders}) o LEFT JOIN ({trips}) t ON o.trip_id = t.trip_id"""


def orders_mart(fact: str, condition: str = "true") -> str:
    return f"""
    SELECT order_id, f.customer_id, trip_id, f.airplane_id,
        customer_name, c.* EXCLUDE (customer_id, customer_name), a.* EXCLUDE (airplane_id),
        f.* EXCLUDE (order_id, customer_id, trip_id, airplane_id)
    FROM ({fact}) f
    LEFT JOIN ({customer_dimension(condition)}) c ON f.customer_id = c.customer_id
    LEFT JOIN ({airplane_dimension(condition)}) a ON f.airplane_id = a.airplane_id"""


def monthly_history(records: str, key: str, tracked_columns: str) -> str:
    """Return SQL for the SCD Type 2 history across all monthly snapshots.

    A new version starts whenever the tracked columns differ from the previous month.
    """
    months = [f"TIMESTAMP '2025-{month:02d}-01'" for month in range(2, 9)]
    cutoffs = [*[f"loaded_at < {month}" for month in months[:-1]], "true"]
    snapshots = " UNION ALL ".join(
        f"SELECT *, {month} AS valid_from FROM ({current(records, key, cond)})"
        for month, cond in zip(months, cutoffs)
    )
    return f"""
    SELECT * EXCLUDE (valid_from),
        md5({key} || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S')) AS scd_id,
        valid_from, lead(valid_from) OVER (PARTITION BY {key} ORDER BY valid_from) AS valid_to
    FROM (
        SELECT * FROM ({snapshots})
        QUALIFY struct_pack({tracked_columns})
            IS DISTINCT FROM lag(struct_pack({tracked_columns})) OVER (PARTITION BY {key} ORDER BY valid_from)
    )"""


STG_CUSTOMER = current(CUSTOMER_RECORDS, "customer_id")
STG_CUSTOMER_GROUP = current(CUSTOMER_GROUP_RECORDS, "customer_group_id")
STG_AIRPLANE = current(AIRPLANE_RECORDS, "airplane_id")
STG_AIRPLANE_MODEL = current(AIRPLANE_MODEL_RECORDS, "model_key")
STG_TRIP = staged_trips()
STG_ORDER = staged_orders(STG_TRIP)
DIM_CUSTOMER = customer_dimension()
DIM_AIRPLANE = airplane_dimension()
FCT_ORDERS = order_fact(STG_ORDER, STG_TRIP)
MART_ORDERS = orders_mart(FCT_ORDERS)

MODEL_SQL = {
    "stg_customer": STG_CUSTOMER,
    "stg_customer_group": STG_CUSTOMER_GROUP,
    "stg_airplane": STG_AIRPLANE,
    "stg_airplane_model": STG_AIRPLANE_MODEL,
    "stg_trip": STG_TRIP,
    "stg_order": staged_orders("FROM stg_trip"),
    "dim_customer": DIM_CUSTOMER,
    "dim_airplane": DIM_AIRPLANE,
    "fct_orders": order_fact("FROM stg_order", "FROM stg_trip"),
    "mart_orders": orders_mart("FROM fct_orders"),
    "order_status": "SELECT unnest(['Booked', 'Cancelled', 'Pending', 'Refunded', 'Failed', 'Finished']) AS status",
}

# WITH clause that exposes every fully refreshed model as a CTE of the same name.
WITH_MODELS = "WITH RECURSIVE " + ",\n".join(
    f"{name} AS ({query})" for name, query in MODEL_SQL.items()
)

SNAP_CUSTOMER = monthly_history(
    CUSTOMER_RECORDS,
    "customer_id",
    "customer_name, customer_group_id, email, phone_number",
)
SNAP_AIRPLANE_MODEL = monthly_history(
    AIRPLANE_MODEL_RECORDS,
    "model_key",
    "max_seats, engine_type, max_distance, max_weight",
)

TRIP_STARTS_BY_FORMAT = f"""
SELECT DISTINCT record_id, start_timestamp, {iso_timestamp("start_timestamp")} AS default_ts,
    CASE WHEN regexp_replace({trimmed("start_timestamp")}, '[0-9]', '9', 'g') = '99.99.9999 99:99'
        THEN try_strptime({trimmed("start_timestamp")}, '%d.%m.%Y %H:%M') END AS formatted_ts
FROM raw_trip"""

BOOKING_KEYS = f"""{WITH_MODELS}
SELECT order_id, booking_key, count(*) OVER (PARTITION BY booking_key) AS orders_with_key
FROM (SELECT order_id, md5(concat(trip_id, '||', seat_no, '||', customer_id)) AS booking_key FROM stg_order)"""
