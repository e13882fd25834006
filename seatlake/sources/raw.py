"""Schemas and readers for the six raw feeds. Business columns land as strings, with multiple records per entity."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from seatlake.functions.parsing import (
    Parser,
    read_figure,
    read_id,
    read_price,
    read_sheet_id,
    read_time,
    assert_parseable,
)
from seatlake.functions.times import sql_timestamp
from seatlake.session import configure, tune_shuffle_partitions
from seatlake.storage.files import Folder

# PII type of each column that contains personal data.
PII_TYPES = {"email": "email", "phone_number": "phone"}

# Raw column descriptions. A column name has the same meaning across all feeds.
COLUMN_DESCRIPTIONS = {
    "record_id": "The number that the record got at landing; a retried delivery repeats it.",
    "loaded_at": "The load that brought the record, in UTC.",
    "customer_id": "The traveller's account number, as text.",
    "name": "The name of the traveller or group, as typed.",
    "customer_group_id": "The number of the traveller's group, if any; it may end in .0.",
    "email": "The traveller's email address, as typed.",
    "phone_number": "The traveller's phone number, in any format.",
    "id": "The group's number, as text.",
    "type": "The kind of group, such as Company.",
    "registry_number": "The group's number in an official register, if it has one.",
    "airplane_id": "The airplane's number, as text.",
    "airplane_model": "The airplane's type, as its operator typed it.",
    "manufacturer": "Who builds the airplane, as typed.",
    "model": "The type's name in the catalog.",
    "engine_type": "The name of the type's engine.",
    "max_distance": "How far the type flies, in kilometres, as text.",
    "max_seats": "How many passengers the type seats, as text.",
    "max_weight": "What the type may weigh at take-off, in kilograms, as text.",
    "trip_id": "The flight's number, as text.",
    "origin_city": "Where the trip starts, as typed.",
    "destination_city": "Where the trip ends, as typed.",
    "start_timestamp": "The scheduled start, in epoch milliseconds or ISO text.",
    "end_timestamp": "The scheduled end, in epoch milliseconds or ISO text.",
    "order_id": "The order's number, as text.",
    "price_eur": "The seat's price in euros, as text; closing records often omit it.",
    "seat_no": "The seat, such as 3B, as typed.",
    "status": "Where the order stands, such as Booked, in any case.",
}


def get_pii_tags(column: str) -> dict[str, object]:
    """The metadata that marks `column` as personal data; empty if it is none."""
    return {"pii": True, "pii_type": PII_TYPES[column]} if column in PII_TYPES else {}


def get_raw_column_metadata(column: str) -> dict[str, object]:
    """Return the description and PII tags stored in a raw column's metadata."""
    return {
        "comment": COLUMN_DESCRIPTIONS.get(
            column, "A column that only some uploads have."
        ),
        **get_pii_tags(column),
    }


@dataclass(frozen=True)
class Feed:
    """A source table definition. `readers` maps typed columns to their parsers; `key` is the business key column."""

    domain: str
    entity: str
    columns: tuple[str, ...]
    key: str | None
    readers: Mapping[str, Parser]

    @property
    def name(self) -> str:
        return f"raw_{self.entity}"

    @property
    def landing_table(self) -> str:
        """The name of the landing table for this feed's uploaded files."""
        return f"{self.domain}.{self.entity}"

    @property
    def schema(self) -> StructType:
        types = {"record_id": LongType(), "loaded_at": TimestampType()} | dict.fromkeys(
            self.columns, StringType()
        )
        return StructType(
            [
                StructField(name, dtype, metadata=get_raw_column_metadata(name))
                for name, dtype in types.items()
            ]
        )


CUSTOMER = Feed(
    "demand",
    "customer",
    columns=("customer_id", "name", "customer_group_id", "email", "phone_number"),
    key="customer_id",
    readers={"customer_id": read_id, "customer_group_id": read_sheet_id},
)
CUSTOMER_GROUP = Feed(
    "demand",
    "customer_group",
    columns=("id", "type", "name", "registry_number"),
    key="id",
    readers={"id": read_id},
)
AIRPLANE = Feed(
    "supply",
    "airplane",
    columns=("airplane_id", "airplane_model", "manufacturer"),
    key="airplane_id",
    readers={"airplane_id": read_id},
)
AIRPLANE_MODEL = Feed(
    "supply",
    "airplane_model",
    columns=(
        "manufacturer",
        "model",
        "engine_type",
        "max_distance",
        "max_seats",
        "max_weight",
    ),
    key=None,
    readers={
        "max_seats": read_figure,
        "max_distance": read_figure,
        "max_weight": read_figure,
    },
)
TRIP = Feed(
    "operations",
    "trip",
    columns=(
        "trip_id",
        "origin_city",
        "destination_city",
        "airplane_id",
        "start_timestamp",
        "end_timestamp",
    ),
    key="trip_id",
    readers={
        "trip_id": read_id,
        "airplane_id": read_id,
        "start_timestamp": read_time,
        "end_timestamp": read_time,
    },
)
ORDER = Feed(
    "operations",
    "order",
    columns=("order_id", "customer_id", "trip_id", "price_eur", "seat_no", "status"),
    key="order_id",
    readers={
        "order_id": read_id,
        "customer_id": read_id,
        "trip_id": read_id,
        "price_eur": read_price,
    },
)

FEEDS = {
    feed.name: feed
    for feed in (CUSTOMER, CUSTOMER_GROUP, AIRPLANE, AIRPLANE_MODEL, TRIP, ORDER)
}


def tune_shuffles_for_input(spark: SparkSession, data_dir: str, pattern: str) -> None:
    """Tune the shuffle partition count for the tables in `data_dir` whose names match the glob `pattern`."""
    folder = Folder(spark, data_dir)
    tune_shuffle_partitions(
        spark,
        lambda: sum(
            folder.usage(name)[1] for name in folder.names(f"{pattern}.parquet")
        ),
    )


def read_input(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str | None
) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet`, using `schema` if provided."""
    reader = configure(spark).read
    return (reader.schema(schema) if schema else reader).parquet(
        f"{data_dir.rstrip('/')}/{name}.parquet"
    )


class RawTables:
    """Lazily loaded raw tables, accessed by name, such as `raw["raw_order"]`.

    `load` is any callable that maps a table name to a DataFrame, such as `spark.table` or a dict's `get`.
    """

    def __init__(self, load: Callable[[str], DataFrame]):
        self._load = cache(load)

    def __getitem__(self, name: str) -> DataFrame:
        return self._load(name)

    def loaded_before(self, cutoff: datetime | None) -> RawTables:
        """Filter the tables to records loaded strictly before `cutoff`. None disables the filter."""
        if cutoff is None:
            return self
        return RawTables(
            lambda name: self[name].filter(f"loaded_at < {sql_timestamp(cutoff)}")
        )

    def loaded_since(self, cutoff: datetime | None) -> RawTables:
        """Filter the tables to records loaded at or after `cutoff`. None disables the filter."""
        if cutoff is None:
            return self
        return RawTables(
            lambda name: self[name].filter(f"loaded_at >= {sql_timestamp(cutoff)}")
        )

    def strict(self) -> RawTables:
        """Return the tables with assertions that fail the reading job on any value that staging cannot parse."""

        def load_validated(name: str) -> DataFrame:
            df = self[name]
            for column, parser in FEEDS[name].readers.items():
                df = df.filter(assert_parseable(column, parser))
            return df

        return RawTables(load_validated)


def read_raw(spark: SparkSession, data_dir: str) -> RawTables:
    """Return the raw Parquet tables in `data_dir` and tune shuffle partitions for their size."""
    tune_shuffles_for_input(spark, data_dir, "raw_*")
    return RawTables(lambda name: read_input(spark, data_dir, name, FEEDS[name].schema))
