"""Monetary aggregations using exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, defaulting to 0. The decimal type stays fixed across re-aggregation."""
    return coalesce(F.sum(amount), lit(0)).cast("decimal(28,2)")
