"""Text cleaning. Trimming removes only leading and trailing spaces; tabs and line breaks are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    initcap,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    upper,
)


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def blank_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def lower_trimmed(text: Column | str) -> Column:
    """Trim and lowercase the text. Used to normalize emails."""
    return lower(trim(text))


def upper_trimmed(text: Column | str) -> Column:
    """Trim and uppercase the text. Used to normalize codes and model names."""
    return upper(trim(text))


def title_trimmed(text: Column | str) -> Column:
    """Trimmed text with a capital after each space only: 'NEW-YORK city' gives 'New-york City'."""
    return initcap(trim(text))


def digits_only(text: Column | str) -> Column:
    """Remove everything except ASCII digits, returning an empty string if there are none."""
    return regexp_replace(text, "[^0-9]+", "")


def safe_name(text: Column | str) -> Column:
    """Normalize a free-form header into a column name: 'Price (EUR)' becomes 'price_eur'.

    The result contains only lowercase letters, numbers and single underscores, and starts with a
    letter or an underscore.
    """
    stripped = regexp_replace(text, r"(?U)^\s++|(?<!\s)\s++\z", "")
    sanitized = regexp_replace(lower(stripped), r"[^\p{L}\p{N}_ /\\.-]+", "")
    snake_case = regexp_replace(sanitized, r"[_ /\\.-]+", "_")
    return regexp_replace(snake_case, r"^(?![\p{L}_])", "_")
