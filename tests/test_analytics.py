"""Queries without a SQL statement, checked by brute force or by the
properties their results must have."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from salesmart.operators import customers
from salesmart.plans import catalog
from salesmart.plans.inputs import MartInputs


@pytest.fixture(scope="module")
def staged_usd(spark, sf001):
    return np.sort(MartInputs(spark, sf001).transactions.select("amount_usd").toPandas()["amount_usd"].to_numpy())


def test_approx_quantiles_rank_bounds(spark, sf001, staged_usd):
    v, n = staged_usd, len(staged_usd)
    rows = catalog.approx_amount_quantiles(spark, sf001).orderBy("q").collect()
    assert [r["q"] for r in rows] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 0.999]
    values = [r["value"] for r in rows]
    assert values == sorted(values)
    for r in rows:
        below = np.searchsorted(v, r["value"], side="left")
        at_most = np.searchsorted(v, r["value"], side="right")
        assert r["value"] in set(v)
        assert below <= r["q"] * n + 0.001 * n
        assert at_most >= r["q"] * n - 0.001 * n


def test_approx_category_quartiles(spark, sf001):
    report = MartInputs(spark, sf001).report.select("category", "amount_usd").toPandas()
    for r in catalog.approx_category_box_stats(spark, sf001).collect():
        v = np.sort(report.loc[report.category == r["category"], "amount_usd"].to_numpy())
        n = len(v)
        assert r["n"] == n
        assert r["q1"] <= r["median"] <= r["q3"]
        for q, x in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert np.searchsorted(v, x, "left") <= q * n + 0.01 * n
            assert np.searchsorted(v, x, "right") >= q * n - 0.01 * n


def test_approx_distinct_customers(spark, sf001):
    staged = MartInputs(spark, sf001).transactions.select("date", "customer_id").toPandas()
    exact = staged.groupby("date").customer_id.nunique()
    got = {r["date"]: r["customers"] for r in catalog.approx_daily_distinct_customers(spark, sf001).collect()}
    errs = [abs(got[d] - c) / c for d, c in exact.items()]
    assert max(errs) <= 0.10 and sum(errs) / len(errs) <= 0.03


def test_heavy_hitters(spark, sf001):
    staged = MartInputs(spark, sf001).transactions.select("product_id").toPandas()
    counts = staged.product_id.value_counts()
    n = len(staged)
    got = {r["product_id"]: r["est_n"] for r in catalog.approx_top_products(spark, sf001).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def test_density_brute_force(spark, sf001):
    report = MartInputs(spark, sf001).report.select("amount_usd").toPandas()["amount_usd"].to_numpy()
    trimmed = report[report < np.quantile(report, 0.95)]
    n, s = len(trimmed), trimmed.std(ddof=1)
    h = s * n ** (-0.2)
    lo, hi = trimmed.min(), trimmed.max()
    xs = lo + np.arange(200) * (hi - lo) / 199
    dens = np.exp(-(((xs[:, None] - trimmed[None, :]) / h) ** 2) / 2).mean(axis=1) / (h * math.sqrt(2 * math.pi))
    got = catalog.amount_density_p95(spark, sf001).orderBy("point").toPandas()
    assert len(got) == 200
    assert np.allclose(got["x"], xs, rtol=1e-9)
    assert np.allclose(got["density"], dens, rtol=1e-6)
    assert np.allclose(got["scaled"], dens * n * (hi - lo) / 50, rtol=1e-6)


def test_rfm_scores_rule(spark, sf0001):
    got = catalog.rfm_scores(spark, sf0001).toPandas()
    n = len(got)
    for col, score, desc in (("frequency", "f_score", False), ("monetary", "m_score", False), ("recency_days", "r_score", True)):
        v = got[col].to_numpy()
        a = np.array([(v > x).sum() if desc else (v < x).sum() for x in v])
        assert (got[score].to_numpy() == 1 + np.floor(5 * a / n)).all()


def test_spend_segments_fixed_point(spark, sf0001):
    rfm = customers.rfm_scores(MartInputs(spark, sf0001).transactions)
    feats = customers.rfm_features(rfm).toPandas().set_index("customer_id")
    seg = catalog.customer_spend_segments(spark, sf0001).toPandas().set_index("customer_id")
    assert set(seg.index) == set(feats.index)
    x = feats[list(customers.FEATURES)]
    k = seg["segment"].nunique()
    assert k == min(5, len(x)) and set(seg["segment"]) == set(range(k))
    cents = x.groupby(seg["segment"]).mean().sort_index().to_numpy()
    d = np.sqrt(((x.to_numpy()[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2))
    assert (d.argmin(axis=1) == seg.loc[x.index, "segment"].to_numpy()).all()
    assert np.allclose(d.min(axis=1), seg.loc[x.index, "centroid_distance"].to_numpy(), atol=1e-9)


def test_refund_model_held_out(spark, sf001):
    scores = catalog.refund_risk_model(spark, sf001)
    rows = scores.agg({"holdout_auc": "max", "*": "count"}).collect()[0]
    assert rows["count(1)"] == MartInputs(spark, sf001).transactions.count()
    # A constant guess has 0.5, and one standard error is about 0.013. The sign
    # of the amount would give the answer away and is no input.
    assert rows["max(holdout_auc)"] > 0.55
    probs = scores.select("refund_probability").toPandas()["refund_probability"]
    assert probs.between(0, 1).all()


def test_forecast_shape(spark, sf001):
    fc = catalog.daily_sales_forecast(spark, sf001).toPandas()
    regions = MartInputs(spark, sf001).agg_daily.select("region").distinct().count()
    assert len(fc) == 28 * regions
    assert fc.groupby("region").horizon_day.apply(lambda s: sorted(s) == list(range(1, 29))).all()
    assert pd.Series(fc["forecast_usd"]).notna().all()
    # Every region's forecast starts on the day after the last sale of all.
    assert fc.groupby("region").date.min().nunique() == 1
