"""Exact quantiles and ranks against numpy, for few and many buckets."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from salesmart.operators import quantiles as Q


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(3)
    # A long right tail, a value repeated by a third of all rows, a negative
    # value and one huge value.
    v = np.concatenate([rng.lognormal(3, 2, 4000).round(2), np.full(2100, 7.0), [-5.0, 1e6]])
    g = rng.integers(0, 3, len(v)).astype(str)
    pdf = pd.DataFrame({"g": g, "v": v})
    return pdf, spark.createDataFrame(pdf).repartition(5)


QS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.95, 0.99, 0.999, 1.0]


@pytest.mark.parametrize("buckets", [Q.DEFAULT_BUCKETS, 3])
def test_quantiles_match_numpy(values, buckets):
    pdf, df = values
    got = Q.exact_quantiles(df, "v", QS, buckets=buckets).toPandas().sort_values("q")
    assert np.allclose(got["value"], [np.quantile(pdf.v, q) for q in QS], rtol=1e-12, atol=1e-9)
    grouped = Q.exact_quantiles(df, "v", QS, ["g"], buckets=buckets).toPandas()
    for (g, q), val in grouped.set_index(["g", "q"])["value"].items():
        assert np.isclose(val, np.quantile(pdf[pdf.g == g].v, q), rtol=1e-12, atol=1e-9)


@pytest.mark.parametrize("buckets", [Q.DEFAULT_BUCKETS, 3])
def test_rank_below_matches_numpy(values, buckets):
    pdf, df = values
    ranked = Q.rank_below(df, "v", buckets=buckets).toPandas()
    sv = np.sort(pdf.v.to_numpy())
    assert (ranked["_below"].to_numpy() == np.searchsorted(sv, ranked["v"].to_numpy(), side="left")).all()
    assert ranked["_n"].sum() == len(pdf)


def test_empty_and_single(spark):
    empty = spark.createDataFrame([], "v double")
    assert [r["value"] for r in Q.exact_quantiles(empty, "v", [0.5, 0.9]).collect()] == [None, None]
    one = spark.createDataFrame([(4.0,)], "v double")
    assert [r["value"] for r in Q.exact_quantiles(one, "v", [0.0, 0.5, 1.0]).collect()] == [4.0, 4.0, 4.0]
    d = Q.describe(one, "v", {"p50": 0.5}).collect()[0]
    assert d["n"] == 1 and d["std"] is None and d["p50"] == 4.0


def test_only_buckets_with_a_wanted_rank_are_ranked(values, spark):
    _, df = values
    counts = Q.value_counts(df, "v")
    wanted = spark.createDataFrame([([1, 3000],)], "_ranks array<long>")
    every, some = Q.rank_from_counts(counts, "v"), Q.rank_from_counts(counts, "v", wanted=wanted)
    found = {r["v"]: r["_below"] for r in some.collect()}
    assert 0 < len(found) < every.count() / 10
    assert found.items() <= {r["v"]: r["_below"] for r in every.collect()}.items()
    assert any(below < 3000 <= below + n for _, n, below in some.select("v", "_n", "_below").collect())
