"""Data quality check definitions for the raw tables and each model."""

from __future__ import annotations

from collections.abc import Collection

from seatlake.models.definitions import MODELS
from seatlake.quality.checks import (
    WARN,
    AcceptedValues,
    ReconciliationAudit,
    Check,
    CompletenessAudit,
    Relationship,
    RowRule,
    Unique,
    greater_than,
    in_range,
    matches,
    not_null,
)
from seatlake.sources.raw import FEEDS, TRIP
from seatlake.sources.seeds import MANUFACTURERS

# The name checks use to reference the order status lookup table.
STATUS_VOCABULARY = "order_status"

EMAIL_PATTERN = r"[a-z0-9._%+-]++@[a-z0-9-]++(?:\.[a-z0-9-]++)++"


def primary_key_checks(table: str, key: str) -> list[Check]:
    """Build the not-null and uniqueness checks for a primary key."""
    return [*not_null(table, key), Unique(table, key)]


def _known_status_check(table: str) -> Relationship:
    return Relationship(
        table, "order_status", STATUS_VOCABULARY, "status", severity=WARN
    )


KNOWN_MANUFACTURER_CHECK = AcceptedValues(
    "stg_airplane_model", "manufacturer", MANUFACTURERS, severity=WARN
)
END_AFTER_START_CHECK = greater_than(
    "stg_trip", "trip_end_ts", "trip_start_ts", name="end_after_start", severity=WARN
)
POSITIVE_PRICE_CHECK = in_range(
    "stg_order", "price_eur", low=0, strictly=True, name="positive"
)
EMAIL_FORMAT_CHECK = matches("stg_customer", "email", EMAIL_PATTERN)

TRIP_NOT_NULL_CHECKS = not_null(
    "stg_trip",
    "origin_city",
    "destination_city",
    "airplane_id",
    "trip_start_ts",
    "trip_end_ts",
)
ORDER_NOT_NULL_CHECKS = not_null("stg_order", "customer_id", "trip_id", "price_eur")

STAGING_RELATIONSHIP_CHECKS = (
    Relationship("stg_airplane", "model_key", "stg_airplane_model"),
    Relationship("stg_trip", "airplane_id", "stg_airplane"),
    Relationship("stg_order", "customer_id", "stg_customer"),
    Relationship("stg_order", "trip_id", "stg_trip"),
)

# Sources resend an entity whenever it changes, so IDs are unique only within a single load.
SOURCE_CHECKS = (
    *not_null("raw_customer", "customer_id", "name"),
    *not_null("raw_customer_group", "id", "name", "type"),
    *not_null("raw_airplane", "airplane_id", "manufacturer", "airplane_model"),
    *not_null("raw_airplane_model", "manufacturer", "model", "max_seats"),
    *not_null("raw_trip", *TRIP.columns),
    *not_null("raw_order", "order_id", "customer_id", "trip_id", "status", "price_eur"),
    *[
        Unique(feed.name, feed.key, within=("loaded_at",))
        for feed in FEEDS.values()
        if feed.key
    ],
)

MODEL_CHECKS = (
    *[
        check
        for model in MODELS.values()
        for check in primary_key_checks(model.name, model.key)
    ],
    *not_null("stg_customer", "customer_name"),
    *not_null("stg_customer_group", "customer_group_name"),
    *not_null("stg_airplane", "manufacturer", "model", "model_key"),
    *not_null("stg_airplane_model", "manufacturer", "model"),
    KNOWN_MANUFACTURER_CHECK,
    *TRIP_NOT_NULL_CHECKS,
    *not_null("stg_trip", "updated_at"),
    END_AFTER_START_CHECK,
    *ORDER_NOT_NULL_CHECKS,
    *not_null("stg_order", "updated_at"),
    POSITIVE_PRICE_CHECK,
    _known_status_check("stg_order"),
    *STAGING_RELATIONSHIP_CHECKS,
    *not_null("dim_customer", "customer_name"),
    *not_null("dim_airplane", "manufacturer", "model"),
    *not_null("fct_orders", "customer_id", "price_eur", "updated_at"),
    Relationship("fct_orders", "customer_id", "dim_customer"),
    _known_status_check("fct_orders"),
    *not_null("mart_orders", "customer_id", "updated_at"),
    Relationship("mart_orders", "customer_id", "dim_customer"),
    Relationship("mart_orders", "airplane_id", "dim_airplane"),
)

LAYER_AUDITS = (
    ReconciliationAudit("fct_orders", "order_id", "stg_order"),
    ReconciliationAudit("mart_orders", "order_id", "fct_orders"),
)
AUDITS = (CompletenessAudit("stg_order", "order_id", "raw_order"), *LAYER_AUDITS)

FACT_CONSTRAINTS = (
    RowRule(
        "fct_orders", "customer_id", "customer_id IS NOT NULL", name="customer_required"
    ),
    RowRule("fct_orders", "price_eur", "price_eur IS NOT NULL", name="price_required"),
    RowRule("fct_orders", "price_eur", "price_eur > 0", name="price_positive"),
    RowRule(
        "fct_orders",
        "trip_end_ts",
        "trip_end_ts > trip_start_ts",
        name="end_after_start",
    ),
)


def get_checks_for_tables(*tables: str, absent: Collection[str] = ()) -> list[Check]:
    """Return the checks declared for the given raw tables or models, skipping any that reference an `absent` table."""
    return [
        check
        for check in (*SOURCE_CHECKS, *MODEL_CHECKS)
        if check.table in tables
        and not (isinstance(check, Relationship) and check.target in absent)
    ]


def get_referenced_tables(table: str) -> list[str]:
    """Return the tables referenced by a table's relationship checks."""
    return [
        check.target
        for check in get_checks_for_tables(table)
        if isinstance(check, Relationship)
    ]
