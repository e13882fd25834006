"""Monitor the raw feeds: freshness, column profiles, error rates and late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, to_date, try_divide, when

from seatlake.functions.text import sql_text
from seatlake.functions.times import (
    as_utc,
    elapsed_seconds,
    explode_following_days,
    sql_timestamp,
)
from seatlake.models.staging import (
    current_trips,
    clean_order_records,
    clean_trip_records,
)
from seatlake.operators.joins import lookup, union_all
from seatlake.operators.records import newest
from seatlake.quality.checks import ERROR, PASS, WARN
from seatlake.session import create_literal_df
from seatlake.sources.raw import FEEDS, RawTables, read_raw
from seatlake.sources.seeds import ORDER_STATUSES
from seatlake.storage.warehouse import open_warehouse

DAILY_CHECK_TIMES = tuple(datetime(2025, 7, day) for day in range(1, 32))
WARN_AFTER = timedelta(hours=24)
ERROR_AFTER = timedelta(hours=48)

ERROR_RATE_WINDOW_DAYS = 7
LOOKBACK_CHOICES = (1, 3, 7, 14, 30)

# The error is about 1% for distinct counts, and at most 0.1% of all rows for the count of a frequent value.
DISTINCT_SKETCH_BITS = 14
MAX_TRACKED_VALUES = 3000


def compute_freshness(
    raw_tables: RawTables,
    check_times: Sequence[datetime],
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return each raw table's latest load before each check time, with its age and freshness status.

    Each record is assigned to the first check time after its load, so all checks share one single-column scan.
    """
    utc_times = sorted({as_utc(ts) for ts in check_times})
    next_check_cases = " ".join(
        f"WHEN loaded_at < {ts} THEN {ts}" for ts in map(sql_timestamp, utc_times)
    )
    loads_df = union_all(
        raw_tables[name].selectExpr(
            f"CASE {next_check_cases} END AS checked_at",
            f"'{name}' AS table_name",
            "loaded_at",
        )
        for name in FEEDS
    )
    check_rows = [
        {"checked_at": ts, "table_name": name} for ts in utc_times for name in FEEDS
    ]
    checks_df = create_literal_df(
        loads_df.sparkSession, check_rows, "checked_at timestamp, table_name string"
    )
    age = col("age_seconds")
    running_window = Window.partitionBy("table_name").orderBy("checked_at")
    status = when(age <= warn_after.total_seconds(), PASS).when(
        age <= error_after.total_seconds(), WARN
    )
    return (
        union_all([loads_df, checks_df])
        .groupBy("checked_at", "table_name")
        .agg(F.max("loaded_at").alias("max_loaded_at"))
        .filter("checked_at IS NOT NULL")
        .withColumn("max_loaded_at", F.max("max_loaded_at").over(running_window))
        .withColumn("age_seconds", elapsed_seconds("max_loaded_at", "checked_at"))
        .withColumn("status", status.otherwise(ERROR))
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    check_times: Sequence[datetime] = DAILY_CHECK_TIMES,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Report the freshness of each raw table at each of `check_times`. No prior load gives status 'error'."""
    return compute_freshness(
        read_raw(spark, data_dir), check_times, warn_after, error_after
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each string column: null and blank counts, max length, distinct count and most frequent value.

    The last two are estimated with fixed-size sketches, so one scan is enough and no raw values are shuffled.
    """
    stats_exprs = ", ".join(f"""struct(
            {sql_text(name)} AS column_name,
            count(1) AS row_count,
            count(1) - count({name}) AS null_count,
            count_if(trim({name}) = '') AS blank_count,
            max(length({name})) AS max_length,
            hll_sketch_estimate(hll_sketch_agg(nullif({name}, ''), {DISTINCT_SKETCH_BITS}))
                + least(count_if({name} = ''), 1) AS approx_distinct,
            approx_top_k({name}, 2, {MAX_TRACKED_VALUES}) AS frequent
        )""" for name in columns)
    return (
        df.selectExpr(f"inline(array({stats_exprs}))")
        .withColumn(
            "hottest", expr("get(filter(frequent, value -> value.item IS NOT NULL), 0)")
        )
        .selectExpr(
            "* EXCEPT (frequent, hottest)",
            "hottest.item AS hot_value",
            "hottest.count AS hot_count",
        )
    )


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every business column of the raw tables, to catch missing values and key skew before they affect a job."""
    raw_tables = read_raw(spark, data_dir)
    return union_all(
        profile_columns(raw_tables[name], feed.columns).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, feed in FEEDS.items()
    )


def get_trip_arrivals(raw_trip_df: DataFrame) -> DataFrame:
    """Return the first load time and the latest record ID for each trip."""
    return (
        clean_trip_records(raw_trip_df)
        .groupBy("trip_id")
        .agg(
            expr("max(struct(loaded_at, record_id)).record_id AS trip_record_id"),
            expr("min(loaded_at) AS trip_first_loaded_at"),
        )
    )


def late_arrival_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each order to its raw records, and report how long after the order its trip was first loaded."""
    raw_tables = read_raw(spark, data_dir)
    records_df = (
        clean_order_records(raw_tables["raw_order"])
        .select("order_id", "record_id", "loaded_at", "trip_id")
        .distinct()
    )
    orders_df = records_df.groupBy("order_id").agg(
        expr("max(struct(loaded_at, record_id, trip_id)).trip_id AS trip_id"),
        expr("max(struct(loaded_at, record_id, trip_id)).record_id AS order_record_id"),
        expr("count(1) AS order_records"),
        expr("min(loaded_at) AS order_first_loaded_at"),
    )
    delay_seconds = elapsed_seconds("order_first_loaded_at", "trip_first_loaded_at")
    arrival_expr = """CASE
        WHEN trip_first_loaded_at IS NULL THEN 'no_trip'
        WHEN order_first_loaded_at < trip_first_loaded_at THEN 'order_first'
        ELSE 'trip_first'
    END"""
    return lookup(
        orders_df, get_trip_arrivals(raw_tables["raw_trip"]), "trip_id"
    ).withColumns(
        {
            "waited_seconds": when(delay_seconds < 0, 0).otherwise(delay_seconds),
            "arrival": expr(arrival_expr),
        }
    )


def lookback_coverage(
    spark: SparkSession, data_dir: str, lookback_days: Sequence[int] = LOOKBACK_CHOICES
) -> DataFrame:
    """Count the orders last updated more than N days after their trip's start, for each N in `lookback_days`.

    Use this to choose a lookback window.
    """
    raw_tables = read_raw(spark, data_dir)
    orders_df = lookup(
        clean_order_records(raw_tables["raw_order"], newest),
        current_trips(raw_tables["raw_trip"]),
        "trip_id",
        "inner",
    )
    lookback_exprs = ", ".join(f"""struct(
            {days} AS lookback_days,
            count(trip_start_ts) AS order_count,
            count_if(loaded_at > trip_start_ts + INTERVAL {days} DAYS) AS late_orders
        )""" for days in lookback_days)
    counts_df = orders_df.selectExpr(f"inline(array({lookback_exprs}))")
    return counts_df.withColumn("late_share", try_divide("late_orders", "order_count"))


def compute_daily_order_errors(
    raw_order_df: DataFrame, raw_trip_df: DataFrame
) -> DataFrame:
    """Count order records by error type for each load date, and compute the rolling error rate."""
    row_error_conditions = {
        "bad_key": "order_id IS NULL",
        "bad_price": "(price_eur > 0) IS NOT TRUE",
        "bad_status": f"(order_status IN ({', '.join(map(sql_text, ORDER_STATUSES))})) IS NOT TRUE",
    }
    error_cols = [*row_error_conditions, "trip_unknown"]
    error_flags = [
        expr(f"{condition} AS {name}")
        for name, condition in row_error_conditions.items()
    ]
    records_df = (
        clean_order_records(raw_order_df, keyed_only=False)
        .groupBy("record_id", "loaded_at", "trip_id", *error_flags)
        .count()
    )
    daily_df = (
        lookup(records_df, get_trip_arrivals(raw_trip_df), "trip_id")
        .withColumn(
            "trip_unknown", expr("(trip_first_loaded_at <= loaded_at) IS NOT TRUE")
        )
        .groupBy(to_date("loaded_at").alias("day"))
        .agg(
            expr("count(1) AS record_count"),
            expr("sum(count - 1) AS repeated_rows"),
            *[count_if(name).alias(name) for name in error_cols],
            expr(f"count_if({' OR '.join(error_cols)}) AS faulty"),
        )
    )
    same_day_metrics = [
        expr(f"max(IF(day = load_date, {name}, NULL)) AS {name}")
        for name in daily_df.columns[1:]
    ]
    return (
        daily_df.withColumn(
            "load_date", explode_following_days("day", ERROR_RATE_WINDOW_DAYS)
        )
        .groupBy("load_date")
        .agg(
            *same_day_metrics, expr("sum(faulty) / sum(record_count) AS fault_rate_7d")
        )
        .filter("record_count IS NOT NULL")
    )


def quality_metrics_daily(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the data quality dashboard's table with daily error metrics for the order feed."""
    raw_tables = read_raw(spark, data_dir)
    metrics_df = compute_daily_order_errors(
        raw_tables["raw_order"], raw_tables["raw_trip"]
    )
    return open_warehouse(spark, root).store("quality.order_metrics_daily", metrics_df)
