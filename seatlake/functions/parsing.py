"""Parse typed values from raw string columns.

Each parser accepts one documented format and returns null for anything else, regardless of the
session's ANSI mode. Spark's casts are more lenient ('1e3' as a price, '2025' as a timestamp), so the
format is validated first. Filter on `assert_parseable` to fail the job on malformed input instead.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    raise_error,
    regexp_replace,
    rlike,
    timestamp_seconds,
    trim,
    try_to_timestamp,
    unix_seconds,
    when,
)

from seatlake.functions.text import blank_to_null, lower_trimmed

Parser = Callable[[Column | str], Column]

INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
PRICE_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"
EPOCH_MILLIS_PATTERN = r"^ *[+-]?0*[0-9]{1,15} *\z"
ISO_TIMESTAMP_PATTERN = (
    r"^ *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)? *\z"
)

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

# Accepted string values for a boolean flag.
TRUE_VALUES = ("true", "t", "1", "yes", "y")
FALSE_VALUES = ("false", "f", "0", "no", "n")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so the optimizer cannot inline it into each filter."""
    return explode(array(expr))


def _trim_if_matches(text: Column | str, pattern: str) -> Column:
    return when(rlike(text, lit(pattern)), trim(text))


def _null_if_out_of_range(timestamp: Column) -> Column:
    return when(
        unix_seconds(timestamp).between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), timestamp
    )


def read_id(text: Column | str) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer; ' 7' and '007' are the same ID."""
    return _trim_if_matches(text, INTEGER_PATTERN).try_cast("bigint")


def read_sheet_id(text: Column | str) -> Column:
    """Parse an ID that a spreadsheet may have converted to a float, such as '120.0'."""
    return read_id(regexp_replace(text, r"\.0 *\z", ""))


def read_figure(text: Column | str) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit integer."""
    return _trim_if_matches(text, INTEGER_PATTERN).try_cast("int")


def read_price(text: Column | str) -> Column:
    """Parse a plain decimal number, rounding to cents with ties away from zero (HALF_UP)."""
    return _trim_if_matches(text, PRICE_PATTERN).try_cast("decimal(18,2)")


def read_flag(text: Column | str) -> Column:
    """Parse a boolean case-insensitively, returning null for unrecognized values."""
    normalized = lower_trimmed(text)
    return when(normalized.isin(*TRUE_VALUES), True).when(
        normalized.isin(*FALSE_VALUES), False
    )


def _try_parse_iso(text: Column | str) -> Column:
    return _trim_if_matches(text, ISO_TIMESTAMP_PATTERN).try_cast("timestamp")


def _try_parse_epoch_millis(text: Column | str) -> Column:
    millis = _trim_if_matches(text, EPOCH_MILLIS_PATTERN).cast("bigint")
    return timestamp_seconds(call_function("div", millis, lit(1000)))


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO date with an optional time, fractional seconds (up to six digits) and UTC offset."""
    return _null_if_out_of_range(_try_parse_iso(text))


def read_time(text: Column | str) -> Column:
    """Parse a feed timestamp: epoch milliseconds (truncated toward zero to whole seconds) or an ISO string."""
    return _null_if_out_of_range(
        coalesce(_try_parse_epoch_millis(text), _try_parse_iso(text))
    )


def parse_formatted_timestamp(
    text: Column | str, time_format: str | None = None
) -> Column:
    """Parse a timestamp using a Spark datetime pattern, or as ISO if no pattern is given."""
    if time_format is None:
        return parse_iso_timestamp(text)
    candidate = trim(text)
    field_pattern = r"yyyy|MM(?!M)|dd|HH|mm|ss"
    if re.fullmatch(rf"({field_pattern}|[ ./:-])+", time_format):
        # Each failed parse throws an exception internally, which is slow, so pre-validate with a regex.
        format_regex = re.sub(
            field_pattern,
            lambda match: f"[0-9]{{{len(match[0])}}}",
            re.escape(time_format),
        )
        candidate = _trim_if_matches(candidate, rf"^{format_regex}\z")
    return _null_if_out_of_range(try_to_timestamp(candidate, lit(time_format)))


def is_unparseable(text: Column | str, parser: Parser) -> Column:
    """Return true where the text is non-blank but `parser` returns null."""
    return isnull(parser(text)) & isnotnull(blank_to_null(text))


def assert_parseable(text: Column | str, parser: Parser) -> Column:
    """Return a condition that is true for parseable or blank text and fails the job otherwise."""
    parse_error = raise_error(concat(lit("Unreadable value: "), text))
    return when(is_unparseable(text, parser), parse_error).otherwise(True)
