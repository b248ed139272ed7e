"""Composite results agree with the queries they are made of, and the
duplicate-copy audit agrees with a brute-force pandas version."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from salesmart.functions import NULL_TOKENS
from salesmart.plans import catalog
from salesmart.plans.inputs import MartInputs
from tests.compare import assert_same_rows


def test_clean_and_profile_matches_queries(spark, sf0001):
    prof = {r["metric"]: r["value"] for r in catalog.clean_and_profile(spark, sf0001).collect()}
    dup = catalog.duplicate_txn_count(spark, sf0001).collect()[0]
    nulls = {r["column_name"]: r["nulls"] for r in catalog.critical_null_counts(spark, sf0001).collect()}
    funnel = {r["stage"]: r["rows"] for r in catalog.row_funnel(spark, sf0001).collect()}
    fails = catalog.parse_failure_counts(spark, sf0001).collect()[0]
    outl = catalog.amount_outliers(spark, sf0001).collect()[0]
    usd = catalog.usd_amount_profile(spark, sf0001).collect()[0]
    days = catalog.daily_sales_profile(spark, sf0001).collect()[0]
    cust = catalog.customer_quality_profile(spark, sf0001).collect()[0]
    expected = {
        "raw_rows": dup["raw_rows"],
        "duplicate_rows": dup["duplicate_rows"],
        "null_customer_id": nulls["customer_id"],
        "null_product_id": nulls["product_id"],
        "null_ts": nulls["ts"],
        "null_amount": nulls["amount"],
        "after_nulls": funnel["after_nulls"],
        "bad_dates": fails["bad_dates"],
        "bad_amounts": fails["bad_amounts"],
        "clean_rows": funnel["after_amounts"],
        "outlier_threshold": outl["threshold"],
        "outliers": outl["outliers"],
        "usd_mean": usd["mean"],
        "usd_p50": usd["p50"],
        "days": days["days"],
        "customer_rows": cust["rows"],
        "null_country": cust["null_country"],
        "product_rows": catalog.stage_products(spark, sf0001).count(),
    }
    assert set(prof) == set(expected)
    for k, v in expected.items():
        assert math.isclose(prof[k], float(v), rel_tol=1e-12), k


def test_build_reports_matches_queries(spark, sf0001):
    counts = {r["report"]: r["rows"] for r in catalog.build_reports(spark, sf0001).collect()}
    for name in ("category_summary", "region_by_source", "weekday_sales", "country_category_heatmap", "amount_histogram_p95"):
        assert counts[name] == getattr(catalog, name)(spark, sf0001).count(), name


def _duplicate_conflicts_pandas(raw: pd.DataFrame) -> pd.DataFrame:
    t = raw.copy()
    for c in ["txn_id", "customer_id", "product_id", "ts", "amount", "currency", "status"]:
        t[c] = t[c].where(~t[c].isin(NULL_TOKENS), None)
    t = t[t.txn_id.notna()].sort_values("line_no")
    staged_rules = MartRules()
    t["_ok"] = [staged_rules.ok(r) for r in t.itertuples()]
    cols = ["customer_id", "product_id", "ts", "amount", "currency", "status"]
    out = []
    for tid, g in t.groupby("txn_id", sort=False):
        if len(g) < 2:
            continue
        first = g.iloc[0]
        diff = [c for c in cols if any((x != first[c]) and not (x is None and first[c] is None) for x in g[c])]
        if not diff:
            continue
        out.append((tid, len(g), int(first.line_no), diff, bool(first._ok), bool(g._ok.iloc[1:].any())))
    return pd.DataFrame(out, columns=["txn_id", "copies", "first_line_no", "differing", "first_survives", "later_survives"])


class MartRules:
    """The survival test of cleaning steps 2 to 5, written with Python regexes."""

    import re as _re

    TS = _re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$")
    NUM = _re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")

    def ok(self, r) -> bool:
        if r.customer_id is None or r.product_id is None or r.ts is None or r.amount is None:
            return False
        ts = r.ts.strip(" ")
        if not self.TS.match(ts):
            return False
        try:
            pd.Timestamp(ts.replace("T", " "))
        except ValueError:
            return False
        if len(ts) > 10 and int(ts[11:13]) > 23:
            return False
        amount = r.amount.replace("$", "").replace(",", "").replace("€", "").strip(" ")
        return bool(self.NUM.match(amount))


def test_duplicate_conflicts_brute_force(spark, sf001):
    raw = MartInputs(spark, sf001).raw_transactions.toPandas()
    expected = _duplicate_conflicts_pandas(raw)
    got = catalog.duplicate_conflicts(spark, sf001).toPandas()
    got["differing"] = got["differing"].apply(lambda a: tuple(a))
    expected["differing"] = expected["differing"].apply(tuple)
    assert_same_rows(got, expected)


def test_forecast_beats_flat_mean_on_holdout(spark, sf001):
    fc = catalog.daily_sales_forecast(spark, sf001).toPandas()
    daily = (
        MartInputs(spark, sf001).agg_daily.groupBy("region", "date").sum("total_usd").toPandas().rename(columns={"sum(total_usd)": "y"})
    )
    for region, g in daily.groupby("region"):
        g = g.set_index(pd.to_datetime(g["date"]))["y"].asfreq("D", fill_value=0.0)
        if len(g) <= 56:
            continue
        flat = np.mean(np.abs(g.iloc[:-28].mean() - g.iloc[-28:]))
        mae = fc.loc[fc.region == region, "holdout_mae"].iloc[0]
        assert mae <= flat, (region, mae, flat)
