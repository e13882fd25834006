"""Hash keys that are deterministic across runs and engines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, date_format, lit, md5

SEPARATOR = "||"


def natural_key(*parts: Column | str) -> Column:
    """Return the MD5 of the parts joined by '||'. Null parts are skipped along with their separator."""
    return md5(concat_ws(SEPARATOR, *parts))


def surrogate_key(*parts: Column | str) -> Column:
    """Return the MD5 of the parts joined by '||'. Null parts become empty strings and keep their position."""
    columns = [col(part) if isinstance(part, str) else part for part in parts]
    return natural_key(
        *[coalesce(column.cast("string"), lit("")) for column in columns]
    )


def version_key(key: str, valid_from: Column | str) -> Column:
    """Return an MD5 identifying an entity version: its key and `valid_from` (to the second), joined by '|'."""
    valid_from_str = date_format(valid_from, "yyyy-MM-dd HH:mm:ss")
    return md5(concat_ws("|", col(key).cast("string"), valid_from_str))
