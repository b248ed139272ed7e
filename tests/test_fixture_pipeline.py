"""The hand-worked fixture: every cleaning rule and report population."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest

from salesmart.plans import catalog
from salesmart.plans.inputs import MartInputs
from tests.fixture_data import write_fixture


@pytest.fixture(scope="module")
def raw(spark):
    return write_fixture(spark, tempfile.mkdtemp(prefix="salesmart-fixture-"))


def _by(rows, key):
    return {r[key]: r for r in rows}


def test_staged_transactions(spark, raw):
    staged = _by(catalog.stage_transactions(spark, raw).collect(), "txn_id")
    # t1 keeps its first copy; t2 is lost because its first copy lacks a
    # customer; t4 and t5 fail parsing.
    assert sorted(staged) == ["t1", "t3", "t6", "t7", "t8", "t9"]
    assert staged["t1"]["amount"] == 100.0 and staged["t1"]["status"] == "paid"
    # The comma is deleted with the symbols: 12,50 is read as 1250.
    assert staged["t3"]["amount"] == 1250.0 and math.isclose(staged["t3"]["amount_usd"], 1350.0)
    assert staged["t3"]["status"] == "unknown"
    # A currency without a rate is valued at 1.0.
    assert staged["t6"]["rate_to_usd"] == 1.0 and staged["t6"]["amount_usd"] == 1000.0
    assert staged["t9"]["status"] == "unknown"
    assert staged["t8"]["status"] == "refunded"
    assert staged["t3"]["date"] == dt.date(2025, 2, 11)


def test_fact_and_agg(spark, raw):
    fact = _by(catalog.build_fact_transactions(spark, raw).collect(), "txn_id")
    assert math.isclose(sum(r["amount_usd"] for r in fact.values()), 5526.0)
    assert fact["t1"]["region"] == "NORTHAMERICA"
    # Country NA is a null token: the customer's country becomes Unknown.
    assert fact["t6"]["country"] == "Unknown" and fact["t6"]["region"] == "Unknown"
    assert fact["t7"]["country"] is None and fact["t7"]["region"] == "Unknown"
    assert fact["t8"]["category"] is None
    assert fact["t3"]["price_list"] is None
    agg = catalog.build_agg_daily(spark, raw).collect()
    assert len(agg) == 4
    assert math.isclose(sum(r["total_usd"] for r in agg), 5450.0)


def test_reports_population(spark, raw):
    m = MartInputs(spark, raw)
    assert math.isclose(sum(r["amount_usd"] for r in m.report.collect()), 2450.0)
    ins = catalog.report_insights(spark, raw).collect()[0]
    assert ins["top_category"] == "toys"
    assert ins["top_region"] == "EU"
    assert ins["peak_day"] == dt.date(2025, 2, 13)
    assert ins["peak_weekday"] == "Tuesday"
    assert (ins["countries"], ins["categories"]) == (3, 2)
    week = {r["weekday"]: r["total_usd"] for r in catalog.weekday_sales(spark, raw).collect()}
    assert week["Monday"] == 100.0 and week["Tuesday"] == 2350.0
    assert [d for d, v in week.items() if v is None] == ["Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def test_cohorts_and_products(spark, raw):
    cohorts = {r["signup_month"]: r["new_customers"] for r in catalog.signup_cohorts(spark, raw).collect()}
    assert cohorts == {dt.date(2025, 1, 1): 2, dt.date(2025, 2, 1): 1}
    prices = {r["product_id"]: r["price_list"] for r in catalog.stage_products(spark, raw).collect()}
    assert prices == {"p1": 10.0, "p2": None}


def test_decimal_comma_option(spark, raw):
    staged = _by(MartInputs(spark, raw, comma="decimal").transactions.collect(), "txn_id")
    assert math.isclose(staged["t3"]["amount_usd"], 13.5)
    assert "t6" not in staged


def test_funnel_and_quarantine(spark, raw):
    funnel = {r["stage"]: r["rows"] for r in catalog.row_funnel(spark, raw).collect()}
    assert funnel == {
        "raw": 11,
        "after_dedup": 9,
        "after_nulls": 8,
        "after_dates": 7,
        "after_amounts": 6,
        "fact": 6,
        "agg_daily": 4,
    }
    reasons = {r["line_no"]: r["reason"] for r in catalog.reject_quarantine(spark, raw).collect()}
    assert reasons == {2: "duplicate", 3: "null_critical", 4: "duplicate", 6: "bad_ts", 7: "bad_amount"}
    checks = {r["check_name"]: r["passed"] for r in catalog.mart_reconciliation(spark, raw).collect()}
    assert all(checks.values())


def test_missing_raw_table_fails(spark, raw, tmp_path):
    with pytest.raises(FileNotFoundError):
        catalog.stage_transactions(spark, str(tmp_path))
