"""Value-level tests for cleaning, parsing and key functions. The malformed input is synthetic."""

import hashlib
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import unix_seconds

from seatlake.functions import keys, parsing, text, times
from tests.support import parse_timestamp, rows_of

CASES = {
    text.blank_to_null: {" a b ": "a b", "  ": None, "": None, "\t": "\t"},
    text.lower_trimmed: {" Éa@B.Test ": "éa@b.test", " ": ""},
    text.upper_trimmed: {" 3b ": "3B", "ø": "Ø"},
    text.title_trimmed: {
        " NEW-YORK  city ": "New-york  City",
        "o'hare": "O'hare",
        "ÖST\tFI": "Öst\tfi",
        "": "",
    },
    text.digits_only: {"+49 (0)30-1": "490301", "n/a": "", "12.0": "120", "٧": ""},
    text.safe_name: {
        "Price (EUR)": "price_eur",
        "Seat No.": "seat_no_",
        "E-mail": "e_mail",
        "2nd Contact": "_2nd_contact",
        "a - (/) - b": "a_b",
        " Größe\t": "größe",
        "": "_",
        "?": "_",
    },
    parsing.read_id: {
        " 7": 7,
        "007": 7,
        "+7": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "12.0": None,
        "7\t": None,
        "7\n": None,
        "1e3": None,
    },
    parsing.read_sheet_id: {
        "120.0 ": 120,
        "120": 120,
        "120.00": None,
        "1.0.0": None,
        ".0": None,
    },
    parsing.read_figure: {
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "4675.0": None,
        " ": None,
    },
    parsing.read_price: {
        "12.345": Decimal("12.35"),
        "-12.345": Decimal("-12.35"),
        " 0.004": Decimal("0.00"),
        "0" * 50 + "1." + "4" * 50: Decimal("1.44"),
        "9999999999999999.995": None,
        "12,50": None,
        ".5": None,
        "1e3": None,
    },
    parsing.read_flag: {
        " YES ": True,
        "t": True,
        "1": True,
        "N": False,
        "0": False,
        "1.0": None,
        "maybe": None,
    },
    parsing.read_time: {
        "1738310400999": parse_timestamp("2025-01-31 08:00"),
        "-1500": parse_timestamp("1969-12-31 23:59:59"),
        "2025": parse_timestamp("1970-01-01 00:00:02"),
        " 2025-01-31": parse_timestamp("2025-01-31"),
        "2025-01-31T08:00:00.25+01:30": parse_timestamp("2025-01-31 06:30:00.25"),
        "2025-01-31 08:00:00Z": parse_timestamp("2025-01-31 08:00"),
        "2025-01-31 08:00": None,
        "2025-01-31 08:00:00.1234567": None,
        "2025-02-30": None,
        "0000-12-31": None,
        "1738310400000.0": None,
        "253402300800000": None,
    },
}


def apply_to_values(spark, function, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(rows_of(df.select("value", function("value"))))


def md5(value):
    return hashlib.md5(value.encode()).hexdigest()


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_returns_expected_values_regardless_of_ansi_mode(
    spark, set_conf, function, ansi
):
    set_conf({"spark.sql.ansi.enabled": ansi})
    expected = {**CASES[function], None: None}
    assert apply_to_values(spark, function, expected) == expected


def test_timestamp_format_requires_exact_match(spark):
    expected = {
        " 31.01.2025 08:00": parse_timestamp("2025-01-31 08:00"),
        "1.1.2025 08:00": None,
        "30.02.2025 08:00": None,
    }
    assert (
        apply_to_values(
            spark,
            lambda name: parsing.parse_formatted_timestamp(name, "dd.MM.yyyy HH:mm"),
            expected,
        )
        == expected
    )


def test_timestamp_format_supports_month_names(spark):
    expected = {"3 Feb 2025": parse_timestamp("2025-02-03"), "tbd": None}
    assert (
        apply_to_values(
            spark,
            lambda name: parsing.parse_formatted_timestamp(name, "d MMM yyyy"),
            expected,
        )
        == expected
    )


def test_only_surrogate_key_preserves_null_positions(spark):
    df = spark.createDataFrame([(1, None, "x")], "a int, b int, c string")
    hashed_df = df.select(
        keys.natural_key("a", "b", "c"), keys.surrogate_key("a", "b", "c")
    )
    assert rows_of(hashed_df) == [(md5("1||x"), md5("1||||x"))]


def test_durations_truncate_timestamps_or_their_difference(spark):
    start = times.timestamp_literal(parse_timestamp("2025-01-01 00:00:00.9"))
    end = times.timestamp_literal(parse_timestamp("2025-01-01 00:00:02.1"))
    durations = spark.range(1).select(
        times.minutes_between(start, end),
        times.elapsed_seconds(start, end),
        times.minutes_between(start, times.timestamp_literal(None)),
    )
    assert rows_of(durations) == [(0.033333, 1, None)]


def test_null_change_timestamp_defaults_to_epoch(spark):
    latest = times.latest_change_timestamp(
        times.timestamp_literal(None),
        times.timestamp_literal(parse_timestamp("1960-01-01")),
    )
    assert rows_of(spark.range(1).select(latest)) == [(times.EPOCH,)]


def test_timestamp_literals_ignore_session_time_zone(spark, set_conf):
    set_conf({"spark.sql.session.timeZone": "Asia/Tokyo"})
    tz_aware_ts = datetime(1970, 1, 1, 2, 1, tzinfo=timezone(timedelta(hours=2)))
    literals = [
        unix_seconds(times.timestamp_literal(ts))
        for ts in (parse_timestamp("1970-01-01 00:01"), tz_aware_ts)
    ]
    assert tuple(spark.range(1).select(*literals).first()) == (60, 60)
