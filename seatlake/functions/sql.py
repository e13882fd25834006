"""DuckDB equivalents of the cleaning rules, used to build the reference SQL that jobs are tested against."""

from __future__ import annotations

_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_OFFSET_PATTERN = "([+-])([0-9]{2}):([0-5][0-9])"


def trimmed(column: str) -> str:
    return f"trim({column}, ' ')"


def non_blank(column: str) -> str:
    return f"nullif({trimmed(column)}, '')"


def title_case(column: str) -> str:
    words = f"string_split({trimmed(column)}, ' ')"
    return f"array_to_string(list_transform({words}, lambda w: upper(w[1]) || lower(w[2:])), ' ')"


def integer(column: str, sql_type: str = "BIGINT") -> str:
    text = trimmed(column)
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS {sql_type}) END"


def sheet_integer(column: str) -> str:
    return integer(f"regexp_replace({trimmed(column)}, '[.]0$', '')")


def price(column: str) -> str:
    text = trimmed(column)
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast({text} AS DECIMAL(18, 2)) END"


def iso_timestamp(column: str) -> str:
    text = trimmed(column)
    sign, hours, minutes = (
        f"regexp_extract({text}, '{_OFFSET_PATTERN}$', {group})" for group in (1, 2, 3)
    )
    offset = f"coalesce(try_cast({sign} || {hours} AS INT) * 60 + try_cast({sign} || {minutes} AS INT), 0)"
    return f"""CASE
        WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]{_TIME_PATTERN}(Z|{_OFFSET_PATTERN})?)?')
            AND NOT starts_with({text}, '0000')
        THEN try_cast(regexp_replace({text}, '(Z|{_OFFSET_PATTERN})$', '') AS TIMESTAMP) - to_minutes({offset})
    END"""


def feed_time(column: str) -> str:
    seconds = f"({integer(column)}) // 1000"
    in_range = f"{seconds} BETWEEN epoch(DATE '0001-01-01') AND epoch(TIMESTAMP '9999-12-31 23:59:59')"
    return f"CASE WHEN {in_range} THEN epoch_ms({seconds} * 1000) ELSE {iso_timestamp(column)} END"


def epoch_seconds(timestamp: str) -> str:
    return f"CAST(floor(epoch_us({timestamp})::DECIMAL(30, 0) * 0.000001) AS BIGINT)"
