"""Definitions of the ten models: inputs, keys, storage layout and refresh strategy."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from seatlake.functions.times import timestamp_literal
from seatlake.models import columns, curated, marts, staging
from seatlake.operators.incremental import upsert, upsert_keeping_known
from seatlake.operators.schema import enforce_schema
from seatlake.storage.daywise import lookup_by_day
from seatlake.storage.layout import Layout, PartitionScheme
from seatlake.storage.merge import FAIL, SYNC_ALL_COLUMNS, MergeStrategy
from seatlake.storage.packed_operators import (
    lookup_all_packed,
    lookup_packed,
    newest_packed,
    paired_packed,
)


@dataclass(frozen=True)
class IncrementalConfig:
    """Incremental load settings for a materialized model.

    Each run selects rows whose `column` falls in the time window named by `window`, plus rows where
    it is null if `keep_nulls` is set. `narrow(bounds, *inputs)` may prune input rows that cannot
    contribute to that selection when Spark cannot push the filter down itself. The merge first
    checks key uniqueness unless `one_row_per_key` declares that the model guarantees it.

    A model that produces one row per row of its first input, and looks up the other inputs by integer
    key, may define `taken(bounds, *inputs)` to return the rows of that input selected by a lookback.
    Rows that were already merged and have not changed since are then counted but not merged again.
    """

    column: str
    window: str
    keep_nulls: bool = False
    combine: MergeStrategy = upsert
    on_schema_change: str = FAIL
    narrow: Callable[..., Sequence[DataFrame]] | None = None
    one_row_per_key: bool = False
    taken: Callable[..., DataFrame] | None = None


@dataclass(frozen=True)
class Model:
    """Definition of a warehouse table.

    `derive` receives the DataFrames named in `inputs`. If `stamped` is set, `updated_at` is set to the
    run timestamp. Without an `increment`, every run is a full refresh. Bump `revision` whenever the
    output of `derive` changes, so that the next release rebuilds the model. Set `compacted` on
    read-heavy models to compact small files and refresh SQL statistics after each write.

    `derive` may trigger Spark jobs to size its inputs. `view` returns the same rows as a single lazy
    plan, which lets Spark prune the columns that a report doesn't read.
    """

    name: str
    layer: str
    description: str
    schema: StructType
    key: str
    inputs: tuple[str, ...]
    derive: Callable[..., DataFrame]
    date_column: str | None = None
    stamped: bool = False
    increment: IncrementalConfig | None = None
    compacted: bool = False
    revision: int = 1
    view: Callable[..., DataFrame] | None = None

    @property
    def table(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def fingerprint(self) -> str:
        """Hash of the revision, inputs, key and schema, used to detect definition changes."""
        definition = repr(
            (self.revision, self.inputs, self.key, self.schema.simpleString())
        )
        return hashlib.sha256(definition.encode()).hexdigest()[:16]

    @property
    def notes(self) -> dict[str, object]:
        """Model metadata recorded with every table version."""
        return {
            "description": self.description,
            "fingerprint": self.fingerprint,
            "analyzed": self.compacted,
        }

    def layout(self, scheme: PartitionScheme) -> Layout:
        """Return a layout partitioned by date and key, or an unpartitioned one if there is no date column."""
        watermark_column = self.increment.column if self.increment else None
        if self.date_column is None:
            return Layout(mark=watermark_column)
        date_layout = scheme.by_date(self.date_column, self.key, mark=watermark_column)
        return (
            replace(date_layout, packed=True, alike="trip_id")
            if scheme.packs_models
            else date_layout
        )

    def rows(self, inputs: Sequence[DataFrame], run_ts: datetime) -> DataFrame:
        """Build the model from `inputs` and enforce its declared schema."""
        df = self.derive(*inputs)
        if self.stamped:
            df = df.withColumn("updated_at", timestamp_literal(run_ts))
        return enforce_schema(df, self.schema, self.table)


def _build_stg_order(raw_order: DataFrame, stg_trip: DataFrame) -> DataFrame:
    """Build `stg_order`, sizing the lookup from the raw records so that deduplication runs only once."""
    join = partial(lookup_packed, sized_by=staging.select_order_keys(raw_order))
    return staging.orders_with_trip_start(raw_order, stg_trip, newest_packed, join)


Models = Mapping[str, Model]

_MODELS = (
    Model(
        "stg_customer",
        "staging",
        "One cleaned row per traveller, with contact data.",
        columns.STG_CUSTOMER,
        key="customer_id",
        inputs=("raw_customer",),
        derive=partial(staging.current_customers, pick=newest_packed),
        view=staging.current_customers,
    ),
    Model(
        "stg_customer_group",
        "staging",
        "One cleaned row per group of travellers.",
        columns.STG_CUSTOMER_GROUP,
        key="customer_group_id",
        inputs=("raw_customer_group",),
        derive=staging.current_customer_groups,
    ),
    Model(
        "stg_airplane",
        "staging",
        "One cleaned row per airplane, with the key of its model.",
        columns.STG_AIRPLANE,
        key="airplane_id",
        inputs=("raw_airplane",),
        derive=staging.current_airplanes,
    ),
    Model(
        "stg_airplane_model",
        "staging",
        "One typed row per model of the catalog.",
        columns.STG_AIRPLANE_MODEL,
        key="model_key",
        inputs=("raw_airplane_model",),
        derive=staging.current_airplane_models,
    ),
    Model(
        "stg_trip",
        "staging",
        "One typed row per trip, kept fresh by a lookback on its start.",
        columns.STG_TRIP,
        key="trip_id",
        inputs=("raw_trip",),
        derive=partial(staging.current_trips, pick=newest_packed),
        view=staging.current_trips,
        date_column="trip_start_date",
        stamped=True,
        increment=IncrementalConfig(
            "trip_start_ts",
            window="operations",
            narrow=staging.trip_inputs_within,
            one_row_per_key=True,
        ),
    ),
    Model(
        "stg_order",
        "staging",
        "One typed row per order. Orders without a trip start are retried in every run.",
        columns.STG_ORDER,
        key="order_id",
        inputs=("raw_order", "stg_trip"),
        derive=_build_stg_order,
        view=staging.orders_with_trip_start,
        date_column="order_trip_start_date",
        stamped=True,
        increment=IncrementalConfig(
            "order_trip_start_ts",
            window="operations",
            keep_nulls=True,
            narrow=staging.order_inputs_within,
            one_row_per_key=True,
        ),
    ),
    Model(
        "dim_customer",
        "curated",
        "Travellers and their groups as they are now, without contact data.",
        columns.DIM_CUSTOMER,
        key="customer_id",
        inputs=("stg_customer", "stg_customer_group"),
        derive=partial(curated.customer_dimension, join=lookup_packed),
        view=curated.customer_dimension,
    ),
    Model(
        "dim_airplane",
        "curated",
        "Airplanes and the figures of their models as they are now.",
        columns.DIM_AIRPLANE,
        key="airplane_id",
        inputs=("stg_airplane", "stg_airplane_model"),
        derive=curated.airplane_dimension,
    ),
    Model(
        "fct_orders",
        "curated",
        "One row per order with its trip. A merge never erases a known value with null.",
        columns.FCT_ORDERS,
        key="order_id",
        inputs=("stg_order", "stg_trip"),
        derive=partial(
            curated.order_fact,
            join=partial(
                lookup_by_day,
                date="order_trip_start_date",
                reference_date="trip_start_date",
            ),
        ),
        date_column="order_trip_start_date",
        increment=IncrementalConfig(
            "updated_at",
            window="fact",
            combine=partial(
                upsert_keeping_known, overwrite=["updated_at"], pair=paired_packed
            ),
            narrow=curated.fact_inputs_within,
            one_row_per_key=True,
            taken=curated.changed_orders,
        ),
        compacted=True,
    ),
    Model(
        "mart_orders",
        "marts",
        "One wide row per order, with trip, traveller and airplane, for dashboards.",
        columns.MART_ORDERS,
        key="order_id",
        inputs=("fct_orders", "dim_customer", "dim_airplane"),
        derive=partial(marts.orders_mart, join=lookup_all_packed),
        date_column="order_trip_start_date",
        increment=IncrementalConfig(
            "updated_at",
            window="mart",
            on_schema_change=SYNC_ALL_COLUMNS,
            narrow=marts.mart_inputs_within,
            one_row_per_key=True,
            taken=marts.changed_facts,
        ),
        compacted=True,
    ),
)

MODELS: Models = {model.name: model for model in _MODELS}

# The next release after `MODELS`: adds `route` to the mart and drops `max_weight`.
ROUTE_RELEASE: Models = {
    **MODELS,
    "mart_orders": replace(
        MODELS["mart_orders"],
        schema=StructType(
            [field for field in columns.MART_ORDERS if field.name != "max_weight"]
            + columns.build_schema("route").fields
        ),
        derive=partial(marts.orders_mart_with_route, join=lookup_all_packed),
        revision=2,
    ),
}


def models_in_layers(*layers: str) -> list[str]:
    """Return the names of the models in the given layers."""
    return [model.name for model in MODELS.values() if model.layer in layers]


def with_upstream(names: Iterable[str], models: Models = MODELS) -> list[str]:
    """Return the given models and all their upstream models, in dependency order."""
    selected = set(names)
    for model in reversed(list(models.values())):
        if model.name in selected:
            selected.update(model.inputs)
    return [name for name in models if name in selected]


def with_downstream(names: Iterable[str], models: Models = MODELS) -> list[str]:
    """Return the given models and all their downstream models, in dependency order."""
    selected = set(names)
    for model in models.values():
        if selected.intersection(model.inputs):
            selected.add(model.name)
    return [name for name in models if name in selected]


def resolve_selectors(selectors: Iterable[str]) -> list[str]:
    """Resolve layer and model selectors to model names. '+name' adds upstream models, 'name+' downstream ones."""
    names = []
    for selector in selectors:
        base_names = models_in_layers(selector.strip("+")) or [selector.strip("+")]
        names += with_upstream(base_names) if selector.startswith("+") else []
        names += base_names
        names += with_downstream(base_names) if selector.endswith("+") else []
    return list(dict.fromkeys(names))
