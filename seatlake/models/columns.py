"""Data dictionary and table schemas. Each column has the same type and meaning across all tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from seatlake.sources.raw import get_pii_tags

ID = LongType()
FIGURE = IntegerType()
TEXT = StringType()
TIME = TimestampType()
DATE = DateType()

DATA_DICTIONARY = {
    "customer_id": (ID, "The traveller's account."),
    "customer_name": (TEXT, "The traveller's name; null if it was left blank."),
    "email": (TEXT, "The traveller's email address, in lower case."),
    "phone_number": (TEXT, "The digits of the traveller's phone number."),
    "customer_group_id": (ID, "The group that the traveller flies with, if any."),
    "customer_group_name": (TEXT, "What the group calls itself."),
    "customer_group_type": (
        TEXT,
        "The kind of group, such as Company, spelt as the source sent it.",
    ),
    "registry_number": (
        TEXT,
        "The group's number in an official register, if it has one.",
    ),
    "customer_group_registry_number": (
        TEXT,
        "The number of the traveller's group in an official register.",
    ),
    "airplane_id": (ID, "One airplane of an operator."),
    "manufacturer": (TEXT, "Who built the airplane, in upper case."),
    "model": (TEXT, "The airplane's type, in upper case."),
    "model_key": (
        TEXT,
        "A hash of manufacturer and model that links airplanes to the catalog.",
    ),
    "max_seats": (FIGURE, "How many passengers the model seats."),
    "engine_type": (TEXT, "The model's engine, in upper case."),
    "max_distance": (FIGURE, "How far the model flies, in kilometres."),
    "max_weight": (FIGURE, "What the model may weigh at take-off, in kilograms."),
    "trip_id": (ID, "One scheduled flight."),
    "origin_city": (TEXT, "Where the trip starts, in title case."),
    "destination_city": (TEXT, "Where the trip ends, in title case."),
    "route": (TEXT, "Origin and destination as one label."),
    "trip_start_ts": (TIME, "When the trip is scheduled to start, in UTC."),
    "trip_end_ts": (TIME, "When the trip is scheduled to end, in UTC."),
    "trip_start_date": (DATE, "The UTC day of the start, by which trips are laid out."),
    "trip_duration_minutes": (
        DoubleType(),
        "Minutes from scheduled start to scheduled end.",
    ),
    "order_id": (ID, "One order for one seat."),
    "order_status": (TEXT, "Where the order stands, such as Booked, in title case."),
    "price_eur": (DecimalType(18, 2), "The seat's price in euros, rounded to cents."),
    "seat_no": (TEXT, "The seat, such as 3B, in upper case."),
    "order_trip_start_ts": (
        TIME,
        "The trip's start as it was known when the order was staged.",
    ),
    "order_trip_start_date": (
        DATE,
        "The UTC day of that start, by which orders are laid out.",
    ),
    "updated_at": (
        TIME,
        "The run that last staged the row or one that it is built from.",
    ),
    "scd_id": (TEXT, "A hash that names this version."),
    "valid_from": (TIME, "When this version was first seen."),
    "valid_to": (
        TIME,
        "When the next version replaced this one; null while it is current.",
    ),
}


def build_schema(column_names: str) -> StructType:
    """Build a schema from whitespace-separated column names, with column comments and PII tags."""
    fields = []
    for name in column_names.split():
        data_type, description = DATA_DICTIONARY[name]
        fields.append(
            StructField(
                name, data_type, metadata={"comment": description, **get_pii_tags(name)}
            )
        )
    return StructType(fields)


def pii_columns(schema: StructType) -> list[str]:
    """The columns that are tagged as personal data."""
    return [field.name for field in schema if field.metadata.get("pii")]


STG_CUSTOMER = build_schema(
    "customer_id customer_group_id customer_name email phone_number"
)
STG_CUSTOMER_GROUP = build_schema(
    "customer_group_id customer_group_name customer_group_type registry_number"
)
STG_AIRPLANE = build_schema("airplane_id manufacturer model model_key")
STG_AIRPLANE_MODEL = build_schema(
    "manufacturer model model_key max_seats engine_type max_distance max_weight"
)
STG_TRIP = build_schema(
    "trip_id origin_city destination_city airplane_id trip_start_ts trip_end_ts trip_start_date updated_at"
)
STG_ORDER = build_schema("""order_id customer_id trip_id order_status price_eur seat_no
    order_trip_start_ts order_trip_start_date updated_at""")
DIM_CUSTOMER = build_schema(
    """customer_id customer_group_id customer_group_name customer_group_type
    customer_group_registry_number customer_name"""
)
DIM_AIRPLANE = build_schema(
    "airplane_id manufacturer model max_seats engine_type max_distance max_weight model_key"
)
FCT_ORDERS = build_schema("""order_id customer_id trip_id airplane_id
    order_status price_eur seat_no origin_city destination_city trip_start_ts trip_end_ts
    order_trip_start_ts order_trip_start_date trip_duration_minutes updated_at""")
MART_ORDERS = build_schema("""order_id customer_id trip_id airplane_id
    customer_name customer_group_id customer_group_name customer_group_type customer_group_registry_number
    manufacturer model max_seats engine_type max_distance max_weight model_key
    order_status price_eur seat_no origin_city destination_city trip_start_ts trip_end_ts
    order_trip_start_ts order_trip_start_date trip_duration_minutes updated_at""")
