"""The sales ledger against a sorted table, and the order of its files."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from salesmart.operators.ledger import running_total
from salesmart.plans import jobs
from salesmart.plans.inputs import MartInputs


def _in_file_order(folder: Path) -> pd.DataFrame:
    return pd.concat([pd.read_parquet(f) for f in sorted(folder.glob("*.parquet"))], ignore_index=True)


@pytest.mark.parametrize("data", ["sf0001", "odd_dir"])
def test_ledger_and_series_are_written_in_order(spark, request, tmp_path, data):
    inputs = MartInputs(spark, request.getfixturevalue(data))
    jobs.publish_ledger(inputs, str(tmp_path))
    found = _in_file_order(tmp_path / "ledger")
    rows = inputs.transactions.select("line_no", "ts", "amount_usd").toPandas().sort_values(["ts", "line_no"])
    assert found["line_no"].tolist() == rows["line_no"].tolist()
    assert found["position"].tolist() == list(range(1, len(rows) + 1))
    assert np.allclose(found["running_usd"], rows["amount_usd"].cumsum(), rtol=1e-9)
    series = _in_file_order(tmp_path / "daily_series")
    assert series["date"].is_monotonic_increasing and series["date"].nunique() == inputs.agg_daily.select("date").distinct().count()


def test_many_ranges_nulls_and_no_rows(spark):
    rows = [(i * 37 % 1000, None if i % 10 == 0 else float(i % 7 - 3)) for i in range(1000)] + [(None, 5.0)]
    df = spark.createDataFrame(rows, "k int, v double").repartition(7)
    found = running_total(df, ["k"], "v", "n", "total").orderBy("n").collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0]))
    assert [r["k"] for r in found] == [k for k, _ in expected]
    assert np.allclose([r["total"] for r in found], np.cumsum([v or 0 for _, v in expected]))
    assert running_total(df.where("false"), ["k"], "v", "n", "total").count() == 0
