"""Detailed failure reports for source owners, one for each kind of check.

Each job writes its findings to the `quality` schema. Findings never cause a job to fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, isnull, lit, struct, when

from seatlake.functions.parsing import is_unparseable
from seatlake.functions.text import blank_to_null, sql_text
from seatlake.models.curated import IS_SOLD
from seatlake.models.full_refresh import build_lazy_models
from seatlake.models.staging import clean_order_records
from seatlake.operators.joins import lookup, union_all
from seatlake.operators.records import find_duplicate_keys
from seatlake.quality import declared
from seatlake.quality.checks import (
    WARN,
    AcceptedValues,
    TableLoader,
    find_rule_failures,
    store_findings,
)
from seatlake.sources.raw import FEEDS, Feed, read_raw
from seatlake.sources.seeds import ORDER_STATUS_TABLE, ORDER_STATUSES, order_status_seed
from seatlake.sources.sheets import with_header
from seatlake.sources.uploads import SHEET_FEEDS, filter_selected_uploads, read_uploads
from seatlake.storage.warehouse import open_warehouse


def _build_staging_loader(spark: SparkSession, data_dir: str) -> TableLoader:
    """Build a staging table loader that skips the order-to-trip join, as no check reads an order's trip start."""
    models = build_lazy_models(spark, data_dir)
    return lambda name: models.orders() if name == "stg_order" else models[name]


def missing_values(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """List each null in the required columns of staged trips and orders."""
    loader = _build_staging_loader(spark, data_dir)
    missing_df = union_all(
        find_rule_failures(loader(rules[0].table), rules).selectExpr(
            f"'{rules[0].table}' AS table_name", f"{key} AS row_id", "column_name"
        )
        for key, rules in (
            ("trip_id", declared.TRIP_NOT_NULL_CHECKS),
            ("order_id", declared.ORDER_NOT_NULL_CHECKS),
        )
    )
    return store_findings(open_warehouse(spark, root), "missing_values", missing_df)


def repeated_order_keys(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find duplicate order IDs within a load: a harmless 'retry' of one record, or a 'conflict' between records."""
    records_df = clean_order_records(read_raw(spark, data_dir)["raw_order"])
    agg_exprs = expr("count(DISTINCT record_id) AS record_count"), expr(
        "max(record_id) AS winner"
    )
    duplicates_df = find_duplicate_keys(
        records_df, ["loaded_at", "order_id"], *agg_exprs
    ).selectExpr(
        "* EXCEPT (winner)",
        "IF(record_count = 1, 'retry', 'conflict') AS kind",
        "winner AS winning_record_id",
    )
    return store_findings(
        open_warehouse(spark, root), "repeated_order_keys", duplicates_df
    )


def dangling_references(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find foreign keys in staging that reference missing airplane models, airplanes, customers or trips."""
    loader = _build_staging_loader(spark, data_dir)
    dangling_df = union_all(
        check.missing_values(loader).selectExpr(
            f"'{check.table}' AS table_name",
            f"'{check.column}' AS column_name",
            f"'{check.target}' AS target_table",
            f"CAST({check.column} AS STRING) AS missing_value",
            "row_count",
        )
        for check in declared.STAGING_RELATIONSHIP_CHECKS
    )
    return store_findings(
        open_warehouse(spark, root), "dangling_references", dangling_df
    )


def unlisted_values(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find manufacturers and order statuses that are not among the accepted values."""
    loader = _build_staging_loader(spark, data_dir)
    invalid_df = union_all(
        check.failing(loader).selectExpr(
            f"'{check.table}' AS table_name",
            f"'{check.column}' AS column_name",
            f"{check.column} AS bad_value",
            "row_count",
        )
        for check in (
            declared.KNOWN_MANUFACTURER_CHECK,
            AcceptedValues("stg_order", "order_status", ORDER_STATUSES),
        )
    )
    return store_findings(
        open_warehouse(spark, root), "unlisted_values", invalid_df, WARN
    )


def order_status_usage(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the order status seed table, and count the current orders in each of its statuses."""
    statuses_df = open_warehouse(spark, root).store(
        ORDER_STATUS_TABLE, order_status_seed(spark)
    )
    counts_df = (
        build_lazy_models(spark, data_dir)
        .orders()
        .groupBy(expr("order_status AS status"))
        .count()
    )
    return lookup(statuses_df, counts_df, "status").selectExpr(
        "status", "coalesce(count, 0) AS order_count"
    )


def trips_without_duration(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """List the trips that end at or before their start."""
    trips_df = declared.END_AFTER_START_CHECK.failing(
        _build_staging_loader(spark, data_dir)
    )
    findings_df = trips_df.select(
        "trip_id", "airplane_id", "trip_start_ts", "trip_end_ts"
    )
    return store_findings(
        open_warehouse(spark, root), "trips_without_duration", findings_df, WARN
    )


def non_positive_prices(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """List the orders whose price, rounded to cents, is zero or less."""
    orders_df = declared.POSITIVE_PRICE_CHECK.failing(
        _build_staging_loader(spark, data_dir)
    )
    findings_df = orders_df.select(
        "order_id", "customer_id", "order_status", "price_eur"
    )
    return store_findings(
        open_warehouse(spark, root), "non_positive_prices", findings_df
    )


def double_booked_seats(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find seats assigned to more than one sold order on the same trip."""
    sold_seats_df = (
        build_lazy_models(spark, data_dir)
        .orders()
        .filter(f"{IS_SOLD} AND trip_id IS NOT NULL AND seat_no != ''")
    )
    duplicates_df = find_duplicate_keys(
        sold_seats_df,
        ["trip_id", "seat_no"],
        expr("count(DISTINCT customer_id) AS customer_count"),
        expr("min(order_id) AS first_order_id"),
        expr("max(order_id) AS last_order_id"),
    ).withColumnRenamed("row_count", "order_count")
    return store_findings(
        open_warehouse(spark, root), "double_booked_seats", duplicates_df
    )


def malformed_emails(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """List the customers whose email is 'blank' or 'malformed'. The list holds personal data."""
    customers_df = declared.EMAIL_FORMAT_CHECK.failing(
        _build_staging_loader(spark, data_dir)
    )
    findings_df = customers_df.selectExpr(
        "customer_id", "email", "IF(email = '', 'blank', 'malformed') AS reason"
    )
    return store_findings(open_warehouse(spark, root), "malformed_emails", findings_df)


def sheet_column_problems(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """List the 'missing', 'duplicate' and 'unexpected' columns in uploaded sheets before ingestion."""
    map_entries = [
        f"'{feed.landing_table}', array({', '.join(map(sql_text, feed.columns))})"
        for feed in SHEET_FEEDS
    ]
    problem_expr = """CASE
        WHEN NOT array_contains(found, column_name) THEN 'missing'
        WHEN size(array_remove(found, column_name)) < size(found) - 1 THEN 'duplicate'
        WHEN NOT array_contains(declared, column_name) THEN 'unexpected'
    END"""
    findings_df = (
        with_header(filter_selected_uploads(read_uploads(spark, data_dir), SHEET_FEEDS))
        .selectExpr(
            "*",
            f"map({', '.join(map_entries)})[table_name] AS declared",
            "nvl(column_names, array()) AS found",
        )
        .selectExpr("*", "explode(array_union(declared, found)) AS column_name")
        .selectExpr(
            "file_id", "table_name", "column_name", f"{problem_expr} AS problem"
        )
        .filter("problem IS NOT NULL")
    )
    return store_findings(
        open_warehouse(spark, root), "sheet_column_problems", findings_df
    )


def find_unparseable_values(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per unparseable value or missing key in each record. Only the error rows are shuffled."""

    def build_error_struct(column: str) -> Column:
        reason = when(is_unparseable(column, feed.readers[column]), "unreadable")
        if column == feed.key:
            reason = reason.when(isnull(blank_to_null(column)), "missing_key")
        return struct(
            lit(column).alias("column_name"),
            col(column).alias("raw_value"),
            reason.alias("reason"),
        )

    is_dropped = isnull(feed.readers[feed.key](feed.key)) if feed.key else lit(False)
    return (
        raw_df.select("*", inline(array(*map(build_error_struct, feed.readers))))
        .filter("reason IS NOT NULL")
        .select(
            "record_id",
            "column_name",
            "raw_value",
            "reason",
            is_dropped.alias("record_dropped"),
        )
        .distinct()
    )


def quarantine_unreadable_values(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine every raw value that staging cannot parse, and flag whether its record is dropped."""
    raw_tables = read_raw(spark, data_dir)
    errors_df = union_all(
        find_unparseable_values(raw_tables[name], feed).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, feed in FEEDS.items()
    )
    return store_findings(
        open_warehouse(spark, root), "quarantined_values", errors_df, WARN
    )
