"""Expected results of sequences of pipeline runs, in DuckDB SQL. Tests compare the Spark jobs against them."""

from __future__ import annotations

from typing import NamedTuple

from seatlake.functions.sql import integer
from seatlake.models import columns
from seatlake.models import sql as models
from seatlake.models.definitions import MODELS

# Each incremental model's unique key and the watermark column used to select its batch.
INCREMENTAL_MODELS = {
    "stg_trip": ("trip_id", "trip_start_ts"),
    "stg_order": ("order_id", "order_trip_start_ts"),
    "fct_orders": ("order_id", "updated_at"),
    "mart_orders": ("order_id", "updated_at"),
}


class ScheduledRun(NamedTuple):
    """A midnight run over previously loaded records (all if `sees_all`), with an optional trip-start backfill window."""

    date: str
    sees_all: bool = False
    window: tuple[str, str] | None = None


def _upsert_sql(model_name: str, target: str, source: str) -> str:
    key = INCREMENTAL_MODELS[model_name][0]
    new_rows = f"SELECT * FROM {source}"
    if model_name == "fct_orders":
        select_list = ", ".join(
            f"coalesce(n.{column}, s.{column}) AS {column}"
            for column in columns.FCT_ORDERS.names
        )
        new_rows = f"SELECT {select_list} FROM {source} n LEFT JOIN {target} s ON n.{key} = s.{key}"
    return (
        f"{new_rows} UNION ALL SELECT * FROM {target} ANTI JOIN {source} USING ({key})"
    )


def build_run_ctes(
    *runs: ScheduledRun,
    staging_lookback: str = "3 days",
    later_lookback: str = "24 hours",
) -> str:
    """Build a WITH clause defining `<model>_<n>`, the state of each model after run n.

    Incremental runs also define `<model>_<n>_bound` (the lower bound) and `<model>_<n>_taken` (the batch).
    """
    ctes = {"trip_records": models.TRIP_RECORDS, "order_records": models.ORDER_RECORDS}
    for run_number, run in enumerate(runs, 1):
        run_ts = f"TIMESTAMP '{run.date}'"
        load_filter = "true" if run.sees_all else f"loaded_at < {run_ts}"
        sources = {
            "stg_trip": models.staged_trips("FROM trip_records", run_ts, load_filter),
            "stg_order": models.staged_orders(
                f"FROM stg_trip_{run_number}", "FROM order_records", run_ts, load_filter
            ),
            "fct_orders": models.order_fact(
                f"FROM stg_order_{run_number}", f"FROM stg_trip_{run_number}"
            ),
            "mart_orders": models.orders_mart(
                f"FROM fct_orders_{run_number}", load_filter
            ),
        }
        for name, source in sources.items():
            table = f"{name}_{run_number}"
            previous_table = f"{name}_{run_number - 1}"
            watermark_col = INCREMENTAL_MODELS[name][1]
            if run_number == 1:
                ctes[table] = source
                continue
            is_staging = name.startswith("stg_")
            lower_bound = f"max({watermark_col}) - INTERVAL '{staging_lookback if is_staging else later_lookback}'"
            ctes[f"{table}_bound"] = (
                f"SELECT coalesce({lower_bound}, TIMESTAMP '1970-01-01') FROM {previous_table}"
            )
            batch_filter = f"{watermark_col} >= (FROM {table}_bound)"
            if is_staging and run.window:
                batch_filter = f"{watermark_col} >= '{run.window[0]}' AND {watermark_col} < '{run.window[1]}'"
            if name == "stg_order":
                batch_filter += f" OR {watermark_col} IS NULL"
            ctes[f"{table}_taken"] = f"SELECT * FROM ({source}) WHERE {batch_filter}"
            ctes[table] = _upsert_sql(name, previous_table, f"{table}_taken")
    return "WITH " + ",\n".join(
        f"{name} AS MATERIALIZED ({query})" for name, query in ctes.items()
    )


SCHEDULE = (
    ScheduledRun("2025-05-01"),
    ScheduledRun("2025-06-10"),
    ScheduledRun("2025-08-01", sees_all=True),
)
WITH_SCHEDULE = build_run_ctes(*SCHEDULE)
WITH_BACKFILL = build_run_ctes(
    *SCHEDULE,
    ScheduledRun("2025-08-02", sees_all=True, window=("2025-06-01", "2025-06-10")),
)
WITH_BACKLOG = build_run_ctes(
    *[ScheduledRun(f"2025-06-0{day}") for day in range(1, 7)],
    SCHEDULE[-1],
    staging_lookback="7 days",
    later_lookback="72 hours",
)

INCREMENTAL_TRIPS = f"{WITH_SCHEDULE} SELECT * FROM stg_trip_3"
INCREMENTAL_ORDERS = f"{WITH_SCHEDULE} SELECT * FROM stg_order_3"
INCREMENTAL_FACT = f"{WITH_SCHEDULE} SELECT * FROM fct_orders_3"
INCREMENTAL_MART = f"{WITH_SCHEDULE} SELECT * FROM mart_orders_3"
ROLLED_BACK_MART = f"{WITH_SCHEDULE} SELECT * FROM mart_orders_2"
BACKFILLED_TRIPS = f"{WITH_BACKFILL} SELECT * FROM stg_trip_4"
BACKFILLED_ORDERS = f"{WITH_BACKFILL} SELECT * FROM stg_order_4"
BACKFILLED_MART = f"{WITH_BACKFILL} SELECT * FROM mart_orders_4"
CAUGHT_UP_MART = f"{WITH_BACKLOG} SELECT * FROM mart_orders_7"

BACKFILLED_FACT = f"""{WITH_SCHEDULE}, replayed AS (
    SELECT * FROM ({models.order_fact("FROM stg_order_3", "FROM stg_trip_3")})
    WHERE updated_at >= '2025-06-10' AND updated_at < '2025-08-01'
)
{_upsert_sql("fct_orders", "fct_orders_1", "replayed")}"""


def _run_log_sql(run_number: int, model_name: str) -> str:
    select_prefix = f"SELECT TIMESTAMP '{SCHEDULE[run_number - 1].date}' AS run_ts, '{model_name}' AS model_name"
    if run_number == 1:
        return f"""{select_prefix}, 'full' AS run_mode, NULL::TIMESTAMP AS lower_bound,
            count(*) AS inserted, 0::BIGINT AS updated, count(*) AS row_count FROM {model_name}_1"""
    key = INCREMENTAL_MODELS[model_name][0]
    return f"""{select_prefix}, 'incremental', (FROM {model_name}_{run_number}_bound),
        count(*) - count(s.{key}), count(s.{key}), (SELECT count(*) FROM {model_name}_{run_number})
        FROM {model_name}_{run_number}_taken n LEFT JOIN {model_name}_{run_number - 1} s ON n.{key} = s.{key}"""


RUN_LOG = WITH_SCHEDULE + " UNION ALL ".join(
    _run_log_sql(run_number, name)
    for run_number in (1, 2, 3)
    for name in INCREMENTAL_MODELS
)

REWRITTEN_DATES = f"""{WITH_SCHEDULE}
SELECT order_trip_start_date,
    count(*) FILTER (kind = 'before') AS rows_before, count(*) FILTER (kind = 'removed') AS rows_removed,
    count(*) FILTER (kind = 'added') AS rows_added, count(*) FILTER (kind = 'after') AS rows_after
FROM (
    SELECT order_trip_start_date, 'before' AS kind FROM stg_order_2
    UNION ALL SELECT order_trip_start_date, 'removed' FROM stg_order_2 SEMI JOIN stg_order_3_taken USING (order_id)
    UNION ALL SELECT order_trip_start_date, 'added' FROM stg_order_3_taken
    UNION ALL SELECT order_trip_start_date, 'after' FROM stg_order_3
)
GROUP BY ALL HAVING rows_removed + rows_added > 0"""

MART_WITH_ROUTE = f"""{WITH_SCHEDULE}
SELECT * EXCLUDE (max_weight),
    CASE WHEN order_id IN (SELECT order_id FROM mart_orders_3_taken)
        THEN origin_city || ' - ' || destination_city END AS route
FROM mart_orders_3"""

REPAIRED_MART_ROWS = f"""{WITH_SCHEDULE}
{models.orders_mart(f"SELECT {', '.join(columns.FCT_ORDERS.names)} FROM mart_orders_3")}
EXCEPT SELECT * FROM mart_orders_3"""

FACT_BY_DATE = f"""{WITH_SCHEDULE}
SELECT order_trip_start_date, count(*) AS row_count, min(order_id) AS min_order_id, max(order_id) AS max_order_id,
    max(updated_at) AS last_updated_at, sum(price_eur)::DECIMAL(28, 2) AS price_total
FROM fct_orders_3 GROUP BY ALL"""


def _table_stats_sql(layer: str, table_name: str, query: str) -> str:
    return f"""
    SELECT '{layer}' AS layer, '{table_name}' AS table_name, len(filled)::INT AS column_count, row_count,
        (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells
    FROM (
        SELECT row_count, list_value(*COLUMNS(* EXCLUDE (row_count))) AS filled
        FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ({query}))
    )"""


BUILT_TABLES = models.WITH_MODELS + " UNION ALL ".join(
    [
        *[
            _table_stats_sql(model.layer, name, f"FROM {name}")
            for name, model in MODELS.items()
        ],
        *[
            _table_stats_sql(
                "snapshots",
                f"snap_{entity}",
                f"SELECT *, 'id', 'from', NULL FROM stg_{entity}",
            )
            for entity in ("customer", "airplane_model")
        ],
        _table_stats_sql("seed_data", "order_status", "FROM order_status"),
    ]
)

TRIP_SHEET_AS_TEXT = """
SELECT trip_id::VARCHAR AS trip_id, origin_city, destination_city,
    CASE WHEN NOT isnan(airplane_id) THEN airplane_id::VARCHAR END AS airplane_id,
    replace(strftime(start_timestamp, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS start_timestamp,
    replace(strftime(end_timestamp, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS end_timestamp
FROM trip_sheet"""

CONTACTS_AFTER_ERASURE = f"""
WITH contacts AS (
    SELECT 'raw_customer' AS table_name, {integer("customer_id")} AS customer_id, loaded_at AS row_ts,
        email, phone_number
    FROM raw_customer
    UNION ALL SELECT 'stg_customer', customer_id, NULL, email, phone_number FROM ({models.STG_CUSTOMER})
    UNION ALL SELECT 'snap_customer', customer_id, valid_from, email, phone_number FROM ({models.SNAP_CUSTOMER})
), active AS (
    SELECT {integer("customer_id")} AS id
    FROM (SELECT customer_id, loaded_at FROM raw_customer UNION ALL SELECT customer_id, loaded_at FROM raw_order)
    WHERE loaded_at >= '2025-05-01'
)
SELECT table_name, customer_id, row_ts, IF(kept, email, NULL) AS email, IF(kept, phone_number, NULL) AS phone_number
FROM (SELECT *, IF(customer_id IS NULL, row_ts >= '2025-05-01', customer_id IN (FROM active)) AS kept FROM contacts)"""
