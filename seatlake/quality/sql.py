"""DuckDB reference SQL for data quality checks and audits, used by tests to validate the Spark jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from seatlake.functions.sql import feed_time, integer, non_blank, price, sheet_integer
from seatlake.models import columns
from seatlake.models import sql as models
from seatlake.models.definitions import MODELS
from seatlake.models.snapshots import SNAPSHOTS
from seatlake.models.sql import ORDER_RECORDS, TRIP_RECORDS, WITH_MODELS
from seatlake.plans.sql import INCREMENTAL_MODELS, SCHEDULE, WITH_SCHEDULE
from seatlake.sources.raw import FEEDS
from seatlake.sources.seeds import MANUFACTURERS


def _union(queries: Iterable[str]) -> str:
    return "\nUNION ALL ".join(queries)


def _check_sql(
    table: str, name: str, column: str, failure_condition: str, severity: str = "error"
) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{name}' AS check_name, '{column}' AS column_name, '{severity}' AS severity,
        count(*) AS failures, CASE WHEN count(*) = 0 THEN 'pass' ELSE '{severity}' END AS status
    FROM (SELECT 1 FROM {table} WHERE {failure_condition})"""


def _not_null_checks_sql(required_columns: Mapping[str, str]) -> list[str]:
    return [
        _check_sql(table, "not_null", column, f"{column} IS NULL")
        for table, column_names in required_columns.items()
        for column in column_names.split()
    ]


def _unique_check_sql(table: str, column: str, *scope_columns: str) -> str:
    group_by = ", ".join([column, *scope_columns])
    return _check_sql(
        table,
        "unique",
        column,
        f"{column} IS NOT NULL GROUP BY {group_by} HAVING count(*) > 1",
    )


def _orphan_key_predicate(column: str, target: str) -> str:
    return f"{column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {target})"


def _relationship_check_sql(table: str, column: str, target: str) -> str:
    return _check_sql(
        table, "relationships", column, _orphan_key_predicate(column, target)
    )


_UNKNOWN_STATUS = "order_status NOT IN (SELECT status FROM order_status)"
_UNKNOWN_MANUFACTURERS = f"manufacturer NOT IN {MANUFACTURERS} GROUP BY manufacturer"

_STAGING_REFERENCES = (
    ("stg_airplane", "model_key", "stg_airplane_model"),
    ("stg_trip", "airplane_id", "stg_airplane"),
    ("stg_order", "customer_id", "stg_customer"),
    ("stg_order", "trip_id", "stg_trip"),
)
_STAR_REFERENCES = (
    ("fct_orders", "customer_id", "dim_customer"),
    ("mart_orders", "customer_id", "dim_customer"),
    ("mart_orders", "airplane_id", "dim_airplane"),
)

_SOURCE_CHECKS = [
    *_not_null_checks_sql(
        {
            "raw_customer": "customer_id name",
            "raw_customer_group": "id name type",
            "raw_airplane": "airplane_id manufacturer airplane_model",
            "raw_airplane_model": "manufacturer model max_seats",
            "raw_trip": "trip_id origin_city destination_city airplane_id start_timestamp end_timestamp",
            "raw_order": "order_id customer_id trip_id status price_eur",
        }
    ),
    *[
        _unique_check_sql(name, feed.key, "loaded_at")
        for name, feed in FEEDS.items()
        if feed.key
    ],
]
_STAGING_CHECKS = [
    *_not_null_checks_sql(
        {
            "stg_customer": "customer_id customer_name",
            "stg_customer_group": "customer_group_id customer_group_name",
            "stg_airplane": "airplane_id manufacturer model model_key",
            "stg_airplane_model": "model_key manufacturer model",
            "stg_trip": "trip_id origin_city destination_city airplane_id trip_start_ts trip_end_ts updated_at",
            "stg_order": "order_id customer_id trip_id price_eur updated_at",
        }
    ),
    *[
        _unique_check_sql(name, model.key)
        for name, model in MODELS.items()
        if model.layer == "staging"
    ],
    *[_relationship_check_sql(*reference) for reference in _STAGING_REFERENCES],
    _check_sql("stg_order", "relationships", "order_status", _UNKNOWN_STATUS, "warn"),
    _check_sql(
        "stg_airplane_model",
        "accepted_values",
        "manufacturer",
        _UNKNOWN_MANUFACTURERS,
        "warn",
    ),
    _check_sql(
        "stg_trip",
        "end_after_start",
        "trip_end_ts",
        "trip_end_ts <= trip_start_ts",
        "warn",
    ),
    _check_sql("stg_order", "positive", "price_eur", "price_eur <= 0"),
]
_STAR_CHECKS = [
    *_not_null_checks_sql(
        {
            "dim_airplane": "airplane_id manufacturer model",
            "dim_customer": "customer_id customer_name",
            "fct_orders": "order_id customer_id price_eur updated_at",
            "mart_orders": "order_id customer_id updated_at",
        }
    ),
    *[
        _unique_check_sql(name, model.key)
        for name, model in MODELS.items()
        if model.layer != "staging"
    ],
    *[_relationship_check_sql(*reference) for reference in _STAR_REFERENCES],
    _check_sql("fct_orders", "relationships", "order_status", _UNKNOWN_STATUS, "warn"),
]

SOURCE_REPORT = f"SELECT * EXCLUDE (severity) FROM ({_union(_SOURCE_CHECKS)})"
STAGING_REPORT = WITH_MODELS + _union(_STAGING_CHECKS)
CURATED_AND_MART_REPORT = WITH_MODELS + _union(_STAR_CHECKS)


def _quality_gate_cte(name: str) -> str:
    blocked_condition = " OR ".join(
        (
            f"(SELECT status != 'passed' FROM {parent}_gate)"
            if parent in MODELS
            else f"EXISTS (FROM outcomes WHERE table_name = '{parent}' AND status = 'error')"
        )
        for parent in MODELS[name].inputs
    )
    skipped_target_filter = "".join(
        f" AND NOT (check_name = 'relationships' AND column_name = '{column}'"
        f" AND (SELECT status = 'skipped' FROM {target}_gate))"
        for table, column, target in (*_STAGING_REFERENCES, *_STAR_REFERENCES)
        if table == name
    )
    return f"""{name}_gate AS MATERIALIZED (
        SELECT '{name}' AS model_name,
            CASE WHEN blocked THEN 'skipped' WHEN errors > 0 THEN 'failed' ELSE 'passed' END AS status,
            CASE WHEN NOT blocked THEN (SELECT count(*) FROM {name}) END AS row_count,
            CASE WHEN NOT blocked THEN errors::INT END AS error_checks,
            CASE WHEN NOT blocked THEN warnings::INT END AS warn_checks
        FROM (
            SELECT {blocked_condition} AS blocked,
                count(*) FILTER (status = 'error') AS errors, count(*) FILTER (status = 'warn') AS warnings
            FROM outcomes WHERE table_name = '{name}'{skipped_target_filter}
        )
    )"""


QUALITY_GATES = f"""{WITH_MODELS},
outcomes AS MATERIALIZED ({_union([*_SOURCE_CHECKS, *_STAGING_CHECKS, *_STAR_CHECKS])}),
{", ".join(map(_quality_gate_cte, dict.fromkeys(["stg_airplane_model", *MODELS])))}
{_union(f"SELECT * FROM {name}_gate" for name in MODELS)}"""

MISSING_VALUES = WITH_MODELS + _union(
    f" SELECT '{table}' AS table_name, {key} AS row_id, '{column}' AS column_name FROM {table} WHERE {column} IS NULL"
    for table, key, required_columns in (
        (
            "stg_trip",
            "trip_id",
            "origin_city destination_city airplane_id trip_start_ts trip_end_ts",
        ),
        ("stg_order", "order_id", "customer_id trip_id price_eur"),
    )
    for column in required_columns.split()
)

REPEATED_ORDER_KEYS = f"""
SELECT loaded_at, order_id, count(*) AS row_count, count(DISTINCT record_id) AS record_count,
    CASE WHEN min(record_id) = max(record_id) THEN 'retry' ELSE 'conflict' END AS kind,
    max(record_id) AS winning_record_id
FROM ({ORDER_RECORDS}) WHERE order_id IS NOT NULL GROUP BY loaded_at, order_id HAVING count(*) > 1"""

DANGLING_REFERENCES = WITH_MODELS + _union(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{target}' AS target_table,
        {column}::VARCHAR AS missing_value, count(*) AS row_count
    FROM {table} WHERE {_orphan_key_predicate(column, target)} GROUP BY {column}"""
    for table, column, target in _STAGING_REFERENCES
)

UNLISTED_VALUES = f"""{WITH_MODELS}
SELECT 'stg_airplane_model' AS table_name, 'manufacturer' AS column_name,
    manufacturer AS bad_value, count(*) AS row_count
FROM stg_airplane_model WHERE {_UNKNOWN_MANUFACTURERS}
UNION ALL
SELECT 'stg_order', 'order_status', order_status, count(*)
FROM stg_order WHERE {_UNKNOWN_STATUS} GROUP BY order_status"""

ORDER_STATUS_USAGE = f"""{WITH_MODELS}
SELECT status, count(order_id) AS order_count
FROM order_status v LEFT JOIN stg_order o ON o.order_status = v.status GROUP BY status"""

TRIPS_WITHOUT_DURATION = f"""{WITH_MODELS}
SELECT trip_id, airplane_id, trip_start_ts, trip_end_ts FROM stg_trip WHERE trip_end_ts <= trip_start_ts"""

NON_POSITIVE_PRICES = f"""{WITH_MODELS}
SELECT order_id, customer_id, order_status, price_eur FROM stg_order WHERE price_eur <= 0"""

DOUBLE_BOOKED_SEATS = f"""{WITH_MODELS}
SELECT trip_id, seat_no, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
    min(order_id) AS first_order_id, max(order_id) AS last_order_id
FROM stg_order WHERE order_status IN ('Booked', 'Finished') AND trip_id IS NOT NULL AND seat_no != ''
GROUP BY ALL HAVING count(*) > 1"""

MALFORMED_EMAILS = rf"""{WITH_MODELS}
SELECT customer_id, email, CASE WHEN email = '' THEN 'blank' ELSE 'malformed' END AS reason
FROM stg_customer WHERE NOT regexp_full_match(email, '[a-z0-9._%+-]+@[a-z0-9-]+(\.[a-z0-9-]+)+')"""

_TYPED_COLUMNS = {
    "raw_customer": {"customer_id": integer, "customer_group_id": sheet_integer},
    "raw_customer_group": {"id": integer},
    "raw_airplane": {"airplane_id": integer},
    "raw_airplane_model": dict.fromkeys(
        ("max_seats", "max_distance", "max_weight"), lambda name: integer(name, "INT")
    ),
    "raw_trip": {
        "trip_id": integer,
        "airplane_id": integer,
        "start_timestamp": feed_time,
        "end_timestamp": feed_time,
    },
    "raw_order": {
        "order_id": integer,
        "customer_id": integer,
        "trip_id": integer,
        "price_eur": price,
    },
}

UNREADABLE_VALUES = _union(
    f"""
    SELECT DISTINCT '{table}' AS table_name, record_id, '{column}' AS column_name, {column} AS raw_value,
        CASE WHEN {non_blank(column)} IS NULL THEN 'missing_key' ELSE 'unreadable' END AS reason,
        {f"({integer(FEEDS[table].key)}) IS NULL" if FEEDS[table].key else "false"} AS record_dropped
    FROM {table} WHERE ({parser(column)}) IS NULL AND ({non_blank(column)} IS NOT NULL OR {column == FEEDS[table].key})"""
    for table, parsers in _TYPED_COLUMNS.items()
    for column, parser in parsers.items()
)

CONSTRAINED_ORDERS = f"""{WITH_MODELS}
SELECT order_id, price_eur, CASE WHEN broken = '' THEN 'accepted' ELSE 'rejected' END AS destination,
    nullif(broken, '') AS violations
FROM (
    SELECT *, concat_ws(',',
        CASE WHEN customer_id IS NULL THEN 'customer_required' END,
        CASE WHEN price_eur IS NULL THEN 'price_required' END,
        CASE WHEN price_eur <= 0 THEN 'price_positive' END,
        CASE WHEN trip_end_ts <= trip_start_ts THEN 'end_after_start' END) AS broken
    FROM fct_orders
)"""


def _symmetric_difference_sql(a: str, b: str, column_names: list[str]) -> str:
    select_list = ", ".join(name for name in column_names if name != "updated_at")
    return f"""{WITH_SCHEDULE}
    SELECT *, true AS in_a, false AS in_b FROM (SELECT {select_list} FROM {a} EXCEPT SELECT {select_list} FROM {b})
    UNION ALL SELECT *, false, true FROM (SELECT {select_list} FROM {b} EXCEPT SELECT {select_list} FROM {a})"""


def _row_diff_summary_sql(a: str, b: str) -> str:
    select_list = ", ".join(
        name for name in MODELS[a].schema.names if name != "updated_at"
    )
    left, right = (f"SELECT {select_list} FROM {name}_3" for name in (a, b))
    return f"""
    SELECT '{a}' AS table_a, '{b}' AS table_b, in_a, in_b, count(*) AS row_count
    FROM (
        SELECT true AS in_a, true AS in_b FROM ({left} INTERSECT {right})
        UNION ALL SELECT true, false FROM ({left} EXCEPT {right})
        UNION ALL SELECT false, true FROM ({right} EXCEPT {left})
    ) GROUP BY in_a, in_b"""


LAYER_SUMMARY = WITH_SCHEDULE + _union(
    [
        _row_diff_summary_sql("stg_order", "fct_orders"),
        _row_diff_summary_sql("fct_orders", "mart_orders"),
    ]
)
STAGING_VS_FACT = _symmetric_difference_sql(
    "stg_order_3", "fct_orders_3", columns.STG_ORDER.names
)
FACT_VS_MART = _symmetric_difference_sql(
    "fct_orders_3", "mart_orders_2", columns.FCT_ORDERS.names
)

_WITH_MODELS_AND_SCHEDULE = f"{WITH_MODELS}, {WITH_SCHEDULE.removeprefix('WITH ')}"

DATES_TO_BACKFILL = f"""{_WITH_MODELS_AND_SCHEDULE}
SELECT wanted.order_trip_start_date,
    count(*) - count(staged.order_id) AS missing_orders, count(staged.order_id) AS outdated_orders
FROM (SELECT * EXCLUDE (updated_at) FROM stg_order EXCEPT SELECT * EXCLUDE (updated_at) FROM stg_order_3) wanted
LEFT JOIN stg_order_3 staged ON staged.order_id = wanted.order_id GROUP BY ALL"""

_DRIFT_COUNTS = _union(
    f"""
    SELECT '{name}' AS model_name,
        (SELECT count(*) FROM (
            SELECT * EXCLUDE (updated_at) FROM {name}_3 INTERSECT SELECT * EXCLUDE (updated_at) FROM {name}
        )) AS identical,
        count(*) AS all_keys, count(*) - count(b.{key}) AS only_incremental, count(*) - count(a.{key}) AS only_full
    FROM {name}_3 a FULL JOIN {name} b ON a.{key} = b.{key}"""
    for name, (key, _) in INCREMENTAL_MODELS.items()
)
DRIFT_FROM_FULL_REFRESH = f"""{_WITH_MODELS_AND_SCHEDULE}
SELECT model_name, identical, all_keys - identical - only_incremental - only_full AS changed,
    only_incremental, only_full, identical / nullif(all_keys, 0) AS match_share
FROM ({_DRIFT_COUNTS})"""

DRIFT_BY_COLUMN = _WITH_MODELS_AND_SCHEDULE + _union(
    f"""
    SELECT '{name}' AS column_name, count(*) FILTER (x = y) AS equal_values,
        count(*) FILTER (x IS NULL AND y IS NULL) AS both_null, count(y) FILTER (x IS NULL) AS null_in_incremental,
        count(x) FILTER (y IS NULL) AS null_in_full, count(*) FILTER (x != y) AS different_values
    FROM (SELECT a.{name} AS x, b.{name} AS y FROM mart_orders_3 a JOIN mart_orders b USING (order_id))"""
    for name in columns.MART_ORDERS.names
    if name not in ("order_id", "updated_at")
)

_ORDER_COUNTS = _union(
    f"""
    SELECT TIMESTAMP '{day.date}' AS run_ts, count(DISTINCT order_id) AS src_count,
        (SELECT count(*) FROM stg_order_{run}) AS stg_count
    FROM order_records WHERE {day.sees_all} OR loaded_at < '{day.date}'"""
    for run, day in enumerate(SCHEDULE, 1)
)
ORDER_DRIFT = f"""{WITH_SCHEDULE}
SELECT *, src_count - stg_count AS missing, CASE WHEN stg_count < src_count THEN 'error' ELSE 'pass' END AS status
FROM ({_ORDER_COUNTS})"""

_LAST_LOADS = _union(
    f"""
    SELECT checked_at, '{name}' AS table_name,
        (SELECT max(loaded_at) FROM {name} WHERE loaded_at < checked_at) AS max_loaded_at
    FROM generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2025-07-31', INTERVAL 1 DAY) days(checked_at)"""
    for name in FEEDS
)
FRESHNESS = f"""
SELECT *, CASE WHEN age_seconds <= 24 * 3600 THEN 'pass'
    WHEN age_seconds <= 48 * 3600 THEN 'warn' ELSE 'error' END AS status
FROM (SELECT *, (epoch_us(checked_at) - epoch_us(max_loaded_at)) // 1000000 AS age_seconds FROM ({_LAST_LOADS}))"""

ORDER_LINEAGE = f"""
WITH orders AS (
    SELECT order_id, last(trip_id ORDER BY loaded_at, record_id) AS trip_id,
        last(record_id ORDER BY loaded_at, record_id) AS order_record_id,
        count(DISTINCT record_id) AS order_records, min(loaded_at) AS order_first_loaded_at
    FROM ({ORDER_RECORDS}) WHERE order_id IS NOT NULL GROUP BY order_id
), trips AS (
    SELECT trip_id, last(record_id ORDER BY loaded_at, record_id) AS trip_record_id,
        min(loaded_at) AS trip_first_loaded_at
    FROM ({TRIP_RECORDS}) GROUP BY trip_id
)
SELECT o.*, trip_record_id, trip_first_loaded_at,
    (epoch_us(trip_first_loaded_at) - epoch_us(least(trip_first_loaded_at, order_first_loaded_at))) // 1000000
        AS waited_seconds,
    CASE WHEN t.trip_id IS NULL THEN 'no_trip'
        WHEN order_first_loaded_at < trip_first_loaded_at THEN 'order_first' ELSE 'trip_first' END AS arrival
FROM orders o LEFT JOIN trips t ON o.trip_id = t.trip_id"""

DAILY_ORDER_ERRORS = f"""{WITH_MODELS}, flagged AS (
    SELECT loaded_at::DATE AS load_date, copies, order_id IS NULL AS no_key,
        coalesce(price_eur <= 0, true) AS no_price, coalesce({_UNKNOWN_STATUS}, true) AS no_status,
        NOT EXISTS (FROM ({TRIP_RECORDS}) t WHERE t.trip_id = o.trip_id AND t.loaded_at <= o.loaded_at) AS no_trip
    FROM (SELECT *, count(*) AS copies FROM ({ORDER_RECORDS}) GROUP BY ALL) o
), days AS (
    SELECT load_date, count(*) AS record_count, (sum(copies) - count(*))::BIGINT AS repeated_rows,
        count(*) FILTER (no_key) AS bad_key, count(*) FILTER (no_price) AS bad_price,
        count(*) FILTER (no_status) AS bad_status, count(*) FILTER (no_trip) AS trip_unknown,
        count(*) FILTER (no_key OR no_price OR no_status OR no_trip) AS faulty
    FROM flagged GROUP BY load_date
)
SELECT *, sum(faulty) OVER week / sum(record_count) OVER week AS fault_rate_7d
FROM days WINDOW week AS (ORDER BY load_date RANGE INTERVAL 6 DAYS PRECEDING)"""

LOOKBACK_COVERAGE = f"""{WITH_MODELS}, delays AS (
    SELECT epoch_us(last_load) - epoch_us(order_trip_start_ts) AS micros
    FROM stg_order
    JOIN (SELECT order_id, max(loaded_at) AS last_load FROM ({ORDER_RECORDS}) GROUP BY ALL) USING (order_id)
)
SELECT *, late_orders / nullif(order_count, 0) AS late_share
FROM (
    SELECT lookback_days, (SELECT count(micros) FROM delays) AS order_count,
        (SELECT count(*) FROM delays WHERE micros > lookback_days * 86400000000) AS late_orders
    FROM unnest([1, 3, 7, 14, 30]) choices(lookback_days)
)"""


def _model_queries_after_run(run: int) -> dict[str, str]:
    load_filter = (
        "true"
        if SCHEDULE[run - 1].sees_all
        else f"loaded_at < '{SCHEDULE[run - 1].date}'"
    )
    return {
        "stg_customer": models.current(
            models.CUSTOMER_RECORDS, "customer_id", load_filter
        ),
        "stg_customer_group": models.current(
            models.CUSTOMER_GROUP_RECORDS, "customer_group_id", load_filter
        ),
        "stg_airplane": models.current(
            models.AIRPLANE_RECORDS, "airplane_id", load_filter
        ),
        "stg_airplane_model": models.current(
            models.AIRPLANE_MODEL_RECORDS, "model_key", load_filter
        ),
        "dim_customer": models.customer_dimension(load_filter),
        "dim_airplane": models.airplane_dimension(load_filter),
        **{name: f"FROM {name}_{run}" for name in INCREMENTAL_MODELS},
    }


def _mismatched_order_count_sql(a: str, b: str) -> str:
    select_list = ", ".join(
        name for name in MODELS[a].schema.names if name != "updated_at"
    )
    left, right = (f"SELECT {select_list} FROM {name}" for name in (a, b))
    return f"(SELECT count(DISTINCT order_id) FROM (({left} EXCEPT {right}) UNION ALL ({right} EXCEPT {left})))"


def _snapshot_row_count_sql(run: int, name: str) -> str:
    """Build SQL for a snapshot's row count. Each run adds the rows that are new or changed since the previous run."""
    model = SNAPSHOTS[name].model
    tracked = ", ".join(SNAPSHOTS[name].tracked)
    states = [
        f"SELECT {model.key}, {tracked} FROM ({_model_queries_after_run(n)[model.name]})"
        for n in range(1, run + 1)
    ]
    change_queries = [
        states[0],
        *[
            f"{current} EXCEPT {previous}"
            for previous, current in zip(states, states[1:])
        ],
    ]
    return " + ".join(f"(SELECT count(*) FROM ({query}))" for query in change_queries)


def _daily_log_sql(run: int) -> str:
    """Build SQL for the expected log of one daily run.

    Audit failures are blocking only in the last run. Every model downstream of an audited model is also audited.
    """
    audits = {
        "stg_order": f"(SELECT src_count - stg_count FROM ({_ORDER_COUNTS}) WHERE run_ts = '{SCHEDULE[run - 1].date}')",
        "fct_orders": _mismatched_order_count_sql("stg_order", "fct_orders"),
        "mart_orders": _mismatched_order_count_sql("fct_orders", "mart_orders"),
    }
    blocking = run == len(SCHEDULE)
    upstream_audits = ["0"]
    log_queries = []
    for name in (*MODELS, *SNAPSHOTS):
        audit = audits.get(name, "0")
        skipped = f"{blocking and name in audits} AND {' + '.join(upstream_audits)} > 0"
        row_count = (
            _snapshot_row_count_sql(run, name)
            if name in SNAPSHOTS
            else f"(SELECT count(*) FROM {name})"
        )
        previous_row_count = (
            f"(SELECT count(*) FROM {name}_{run - 1})"
            if blocking and name in audits
            else "NULL"
        )
        failures_sql = f"SELECT coalesce(sum(failures), 0)::BIGINT FROM outcomes WHERE table_name = '{name}'"
        log_queries.append(f"""
        SELECT TIMESTAMP '{SCHEDULE[run - 1].date}' AS run_ts, '{name}' AS table_name,
            CASE WHEN {skipped} THEN 'skipped' WHEN {blocking} AND {audit} > 0 THEN 'failed' ELSE 'built' END AS status,
            IF({skipped}, {previous_row_count}, {row_count}) AS row_count,
            IF({skipped}, NULL, ({failures_sql} AND severity = 'error')) AS error_failures,
            IF({skipped}, NULL, ({failures_sql} AND severity = 'warn')) AS warn_failures,
            IF({skipped}, NULL, {audit})::BIGINT AS audit_failures""")
        upstream_audits.append(audit)
    ctes = _model_queries_after_run(run) | {
        "order_status": models.MODEL_SQL["order_status"]
    }
    ctes["outcomes"] = _union([*_STAGING_CHECKS, *_STAR_CHECKS])
    return f"(WITH {', '.join(f'{name} AS MATERIALIZED ({query})' for name, query in ctes.items())} {_union(log_queries)})"


DAILY_LOG = WITH_SCHEDULE + _union(
    f" SELECT * FROM {_daily_log_sql(run)}" for run in (1, 2, 3)
)
