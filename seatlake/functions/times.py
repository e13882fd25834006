"""Timestamp literals and arithmetic. Naive Python datetimes are treated as UTC."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_add,
    explode,
    expr,
    greatest,
    sequence,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC."""
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def to_micros(moment: datetime) -> int:
    """Convert a datetime to epoch microseconds."""
    return (as_utc(moment) - EPOCH) // MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a naive UTC datetime."""
    return EPOCH + micros * MICROSECOND


def sql_timestamp(moment: datetime | None) -> str:
    """Return a SQL timestamp expression independent of time zone settings, or a typed null for None."""
    return (
        "CAST(NULL AS TIMESTAMP)"
        if moment is None
        else f"timestamp_micros({to_micros(moment)})"
    )


def timestamp_literal(moment: datetime | None) -> Column:
    """Return `sql_timestamp` as a Column."""
    return expr(sql_timestamp(moment))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in seconds, flooring each timestamp to whole seconds before subtracting."""
    return unix_seconds(end) - unix_seconds(start)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in seconds, flooring the difference to whole seconds."""
    micros = unix_micros(end) - unix_micros(start)
    return unix_seconds(timestamp_micros(micros))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return `seconds_between` in minutes, rounded to six decimals, or null if either timestamp is null."""
    return F.round(seconds_between(start, end) / 60, 6)


def latest_change_timestamp(*timestamps: Column | str) -> Column:
    """Return the latest of the change timestamps, treating nulls as the epoch."""
    return greatest(*[coalesce(ts, timestamp_literal(EPOCH)) for ts in timestamps])


def explode_following_days(day: Column | str, num_days: Column | int) -> Column:
    """Explode into `num_days` consecutive dates starting at `day`, one per trailing window that contains it."""
    return explode(sequence(day, date_add(day, num_days - 1)))
