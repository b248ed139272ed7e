"""Column rules on odd values, one case per rule."""

from __future__ import annotations

import datetime as dt

import pytest

from salesmart.functions import (
    NULL_TOKENS,
    in_millions,
    normalize_status,
    nullify_tokens,
    parse_amount,
    parse_amount_decimal_comma,
    parse_number,
    parse_timestamp,
    weekday_name,
)
from salesmart.operators.joins import ColumnCollision, lookup


def _one_col(spark, values, expr, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_timestamp(spark):
    got = _one_col(
        spark,
        [
            "2025-02-10 09:00:00",
            "2025-02-10T09:00:00",
            "2025-02-10",
            "2025-02-10 09:00:00.123456",
            "2025-02-10 09:00:00 ",
            "2025-02-28 24:00:00",
            "2025-02-30 10:00:00",
            "0000-00-00 00:00:00",
            "10/02/2025 09:00",
            "not-a-date",
            "ERR " + "x" * 500,
            "2025-02-10 09:00:00.1234567",
            None,
        ],
        parse_timestamp("s"),
    )
    assert got[:5] == [
        dt.datetime(2025, 2, 10, 9),
        dt.datetime(2025, 2, 10, 9),
        dt.datetime(2025, 2, 10),
        dt.datetime(2025, 2, 10, 9, 0, 0, 123456),
        dt.datetime(2025, 2, 10, 9),
    ]
    assert got[5:] == [None] * 8


def test_parse_amount_rules(spark):
    values = ["$100.00", "€12,50", "1,234.56", "12,50", " 12.50 ", "-11.43", "+5", "1e3", "1.2.3", "abc", "", "1d", "NaN", None]
    strip = _one_col(spark, values, parse_amount("s"))
    assert strip == [100.0, 1250.0, 1234.56, 1250.0, 12.5, -11.43, 5.0, 1000.0, None, None, None, None, None, None]
    decimal = _one_col(spark, values, parse_amount_decimal_comma("s"))
    assert decimal[:4] == [100.0, 12.5, None, 12.5]
    # No symbol is deleted from list prices.
    assert _one_col(spark, ["12.34", "$12.34", "12,34", " ", "oops"], parse_number("s")) == [12.34, None, None, None, None]


def test_status_and_tokens(spark):
    raw = ["paid", "Paid", "PAID", " paid", "refunded", "Refunded", "REFUNDED", "cancelled", "Cancelled", "pending", None]
    assert _one_col(spark, raw, normalize_status("s")) == [
        "paid",
        "paid",
        "paid",
        "unknown",
        "refunded",
        "refunded",
        "unknown",
        "cancelled",
        "unknown",
        "unknown",
        "unknown",
    ]
    df = spark.createDataFrame([(t, 1) for t in NULL_TOKENS] + [("NA ", 2), ("na", 3)], "s string, k int")
    out = nullify_tokens(df).orderBy("k").collect()
    assert all(r["s"] is None for r in out[: len(NULL_TOKENS)])
    assert [r["s"] for r in out[len(NULL_TOKENS) :]] == ["NA ", "na"]


def test_calendar_and_money(spark):
    days = _one_col(spark, [dt.date(2025, 2, 10), dt.date(2025, 2, 16)], weekday_name("d"), "d date")
    assert days == ["Monday", "Sunday"]
    assert _one_col(spark, [2_500_000.0, None], in_millions("x"), "x double") == [2.5, None]


def test_lookup_rejects_name_collision(spark):
    left = spark.createDataFrame([("a", "x")], "k string, country string")
    right = spark.createDataFrame([("a", "y")], "k string, country string")
    with pytest.raises(ColumnCollision):
        lookup(left, right, "k")


def test_parse_timestamp_extra_layouts(spark):
    values = ["2025-02-10 09:00:00", "10/02/2025 09:30", "10/02/2025", "31/02/2025", "10/02/2025 24:00", "02/10/2025"]
    strict = _one_col(spark, values, parse_timestamp("s"))
    assert strict == [dt.datetime(2025, 2, 10, 9)] + [None] * 5
    loose = _one_col(spark, values, parse_timestamp("s", ("dd/MM/yyyy HH:mm", "dd/MM/yyyy")))
    assert loose == [
        dt.datetime(2025, 2, 10, 9),
        dt.datetime(2025, 2, 10, 9, 30),
        dt.datetime(2025, 2, 10),
        None,
        None,
        dt.datetime(2025, 10, 2),
    ]
    with pytest.raises(ValueError):
        parse_timestamp("s", ("MM-dd",))
