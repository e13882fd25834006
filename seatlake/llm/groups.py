"""Skew-resistant aggregates for groups that may contain a large share of a table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from seatlake.llm.corpus import get_shuffle_partitions
from seatlake.operators.graph import connected_components

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add per-group aggregates, such as `first=(F.min, "doc_id")`, to each row with non-null `keys`.

    A plain window would send each group to a single task. Instead, groups are salted on `salt_by` into
    as many buckets as there are shuffle partitions, and only the partial aggregates are merged. Each
    function must therefore be able to merge its own partial results: `F.sum`, `F.min` or `F.max`.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(get_shuffle_partitions(df)))
    )
    partials = salted.groupBy(*keys, "_salt").agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()]
    )
    group_window = Window.partitionBy(*keys)
    totals = partials.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.join(totals, [*keys, "_salt"]).drop("_salt")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the edges (`a`, `b`), with the smallest id in its component as `component_id`."""
    components = with_group_aggregates(
        connected_components(edges), ["component"], "node", component_id=(F.min, "node")
    )
    return components.select("node", "component_id")
