"""Staging layer: clean the raw feeds and cast them to typed columns.

The `clean_*_records` functions clean every record with a parseable id, and keep `record_id` and
`loaded_at`. With `pick=newest` they deduplicate by id first and clean only the latest record.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, to_date

from seatlake.functions.keys import natural_key
from seatlake.functions.parsing import Parser, evaluate_once, read_id, read_time
from seatlake.functions.text import (
    blank_to_null,
    digits_only,
    lower_trimmed,
    title_trimmed,
    upper_trimmed,
)
from seatlake.operators.id_sets import IdSet
from seatlake.operators.incremental import TimeBounds
from seatlake.operators.joins import (
    BROADCAST_KEY_LIMIT,
    LookupFn,
    lookup,
    with_stored_keys_in,
)
from seatlake.operators.records import INGESTION_ORDER, newest
from seatlake.sources.raw import (
    AIRPLANE,
    AIRPLANE_MODEL,
    CUSTOMER,
    CUSTOMER_GROUP,
    ORDER,
    TRIP,
    Feed,
)

RecordSelector = Callable[[DataFrame, Sequence[str]], DataFrame]


@cache
def _cached_clean_expr(column: str, clean: Parser) -> Column:
    """Cache a cleaning expression, since building it takes many JVM calls and every run needs the same ones."""
    return clean(column)


def _parse_records(
    raw_df: DataFrame,
    feed: Feed,
    pick: RecordSelector | None,
    keyed_only: bool = True,
    **text_rules: Parser,
) -> DataFrame:
    """Parse the feed's ids, numbers, prices and timestamps, and apply `text_rules`."""
    exprs = {
        name: _cached_clean_expr(name, parser)
        for name, parser in {**feed.readers, **text_rules}.items()
    }
    records = raw_df.selectExpr(*INGESTION_ORDER, *feed.columns)
    if feed.key:
        records = records.withColumn(feed.key, evaluate_once(exprs.pop(feed.key)))
        if keyed_only:
            records = records.filter(f"{feed.key} IS NOT NULL")
    if pick:
        records = pick(records, [feed.key])
    return records.withColumns(exprs)


def clean_customer_records(
    raw_customer: DataFrame, pick: RecordSelector | None = None
) -> DataFrame:
    """Clean customer records: lowercase emails and strip non-digits from phone numbers."""
    rules = {"name": blank_to_null, "email": lower_trimmed, "phone_number": digits_only}
    return _parse_records(raw_customer, CUSTOMER, pick, **rules).withColumnRenamed(
        "name", "customer_name"
    )


def clean_customer_group_records(
    raw_customer_group: DataFrame, pick: RecordSelector | None = None
) -> DataFrame:
    """Clean customer group records: trim text and convert blanks to null, preserving case."""
    rules = dict.fromkeys(("name", "type", "registry_number"), blank_to_null)
    records = _parse_records(raw_customer_group, CUSTOMER_GROUP, pick, **rules)
    return records.withColumnsRenamed(
        {name: f"customer_group_{name}" for name in ("id", "name", "type")}
    )


def clean_trip_records(
    raw_trip: DataFrame, pick: RecordSelector | None = None
) -> DataFrame:
    """Clean trip records: title-case cities and parse timestamps from epoch milliseconds or ISO strings."""
    records = _parse_records(
        raw_trip, TRIP, pick, origin_city=title_trimmed, destination_city=title_trimmed
    )
    return records.withColumnsRenamed(
        {"start_timestamp": "trip_start_ts", "end_timestamp": "trip_end_ts"}
    )


def clean_order_records(
    raw_order: DataFrame, pick: RecordSelector | None = None, keyed_only: bool = True
) -> DataFrame:
    """Clean order records: title-case the status, uppercase the seat and parse the price to cent precision.

    If `keyed_only` is false, records with an unparseable id are kept with a null id.
    """
    records = _parse_records(
        raw_order, ORDER, pick, keyed_only, status=title_trimmed, seat_no=upper_trimmed
    )
    return records.withColumnRenamed("status", "order_status")


def current_customers(
    raw_customer: DataFrame, pick: RecordSelector = newest
) -> DataFrame:
    """Return the latest record for each customer."""
    return clean_customer_records(raw_customer, pick).drop(*INGESTION_ORDER)


def current_customer_groups(raw_customer_group: DataFrame) -> DataFrame:
    """Return the latest record for each customer group."""
    return clean_customer_group_records(raw_customer_group, newest).drop(
        *INGESTION_ORDER
    )


def _with_model_key(records: DataFrame) -> DataFrame:
    return records.withColumn("model_key", natural_key("manufacturer", "model"))


def current_airplanes(raw_airplane: DataFrame) -> DataFrame:
    """Return the latest record for each airplane, with its model key."""
    airplanes = _parse_records(
        raw_airplane,
        AIRPLANE,
        newest,
        manufacturer=upper_trimmed,
        airplane_model=upper_trimmed,
    )
    return _with_model_key(airplanes.withColumnRenamed("airplane_model", "model")).drop(
        *INGESTION_ORDER
    )


def current_airplane_models(raw_airplane_model: DataFrame) -> DataFrame:
    """Return the latest record for each airplane model.

    The catalog has no id column, so manufacturer and model form the natural key.
    """
    rules = dict.fromkeys(("manufacturer", "model", "engine_type"), upper_trimmed)
    records = _with_model_key(
        _parse_records(raw_airplane_model, AIRPLANE_MODEL, None, **rules)
    )
    return newest(records, ["model_key"]).drop(*INGESTION_ORDER)


def current_trips(raw_trip: DataFrame, pick: RecordSelector = newest) -> DataFrame:
    """Return the latest record for each trip, with its start date."""
    trips = clean_trip_records(raw_trip, pick).drop(*INGESTION_ORDER)
    return trips.withColumn("trip_start_date", to_date("trip_start_ts"))


def get_latest_orders(raw_order: DataFrame, pick: RecordSelector = newest) -> DataFrame:
    """Return the latest record for each order."""
    return clean_order_records(raw_order, pick).drop(*INGESTION_ORDER)


def with_order_trip_start(orders: DataFrame) -> DataFrame:
    """Add `order_trip_start_ts` and `order_trip_start_date` to orders already joined to their trips."""
    return orders.selectExpr(
        "*",
        "trip_start_ts AS order_trip_start_ts",
        "to_date(trip_start_ts) AS order_trip_start_date",
    )


def select_order_keys(raw_order: DataFrame) -> DataFrame:
    """Select each record's order and trip id to estimate the distribution of current orders without a shuffle."""
    return raw_order.select(
        *(
            _cached_clean_expr(name, read_id).alias(name)
            for name in ("order_id", "trip_id")
        )
    )


def orders_with_trip_start(
    raw_order: DataFrame,
    stg_trip: DataFrame,
    pick: RecordSelector = newest,
    join: LookupFn = lookup,
) -> DataFrame:
    """Return the latest orders with their trip start, which is null until the trip appears in `stg_trip`."""
    trip_starts = stg_trip.select("trip_id", "trip_start_ts")
    joined = join(
        get_latest_orders(raw_order, pick),
        trip_starts,
        "trip_id",
        spread_nulls_by="order_id",
    )
    return with_order_trip_start(joined).drop("trip_start_ts")


def _ids(column: str) -> Column:
    return evaluate_once(_cached_clean_expr(column, read_id)).alias("_id")


def _filter_records_by_ids(raw_df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Return the raw records whose parsed `column` value is in `ids`."""
    return with_stored_keys_in(raw_df.select("*", _ids(column)), ids.distinct()).drop(
        "_id"
    )


def trip_inputs_within(bounds: TimeBounds, raw_trip: DataFrame) -> list[DataFrame]:
    """Return all records for trips that have at least one record starting within `bounds`.

    No other trip can qualify for the load. Out-of-bounds records of these trips must be kept,
    because the latest record determines whether a trip qualifies.
    """
    candidates = raw_trip.filter(
        bounds.hold(_cached_clean_expr("start_timestamp", read_time))
    )
    return [
        _filter_records_by_ids(raw_trip, "trip_id", candidates.select(_ids("trip_id")))
    ]


def order_inputs_within(
    bounds: TimeBounds, raw_order: DataFrame, stg_trip: DataFrame
) -> list[DataFrame]:
    """Return all records for orders that have any record whose trip start is within `bounds` or unknown.

    The two id columns are scanned across the full history, but only its distinct trip ids are shuffled.
    Also return the trips that these records reference, so that only those enter the lookup.
    """
    excluded_trips = stg_trip.filter(~bounds.hold(col("trip_start_ts")))
    excluded_trip_ids = IdSet.of(
        excluded_trips.select("trip_id").dropna(), BROADCAST_KEY_LIMIT
    )
    candidate_trip_ids = excluded_trip_ids.search(
        raw_order.select(_ids("trip_id")).distinct(), "_id", "left_anti"
    )
    candidate_order_ids = _filter_records_by_ids(
        raw_order, "trip_id", candidate_trip_ids
    ).select(_ids("order_id"))
    records = _filter_records_by_ids(
        raw_order, "order_id", candidate_order_ids.dropna()
    )
    return [
        records,
        IdSet.of(records.select(_ids("trip_id")), BROADCAST_KEY_LIMIT).search(
            stg_trip, "trip_id"
        ),
    ]
