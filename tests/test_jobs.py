"""The daily full refresh: reruns and a retry after a failure leave exactly
one copy of every output, equal to the lazily computed mart."""

from __future__ import annotations

import tempfile

import pytest
from salesmart.plans import catalog, jobs
from salesmart.sources import raw as raw_source


def test_refresh_fails_on_missing_input(spark, tmp_path):
    with pytest.raises(raw_source.MissingRawTable):
        jobs.daily_refresh(spark, str(tmp_path), str(tmp_path / "s"), str(tmp_path / "o"))


# Made-up extracts in the layout of seven text columns, with a repeated id, a
# line break inside a text, a day-first time and a decimal comma.
EXTRACTS = {
    "transactions": """txn_id,customer_id,product_id,ts,amount,currency,status
T1,C1,P1,2025-01-02 10:00:00,"12,50",USD,paid
T2,"C
2",P1,05/01/2025 09:30,7.5,EUR,Paid
T1,C1,P1,2025-01-03,99,USD,paid
""",
    "customers": "customer_id,country,signup_ts,marketing_source\nC1,MX,2024-12-01,ads\n\"C\n2\",MX,01/12/2024,email\n",
    "products": "product_id,category,price_list\nP1,toys,10\n",
    "country_region": "country,region\nMX,LATAM\n",
}


@pytest.fixture
def extract_dir(tmp_path):
    for name, text in EXTRACTS.items():
        (tmp_path / f"{name}.csv").write_text(text)
    return str(tmp_path)


def test_failed_report_write_is_retried(spark, sf0001, tmp_path, monkeypatch):
    calls = []
    monkeypatch.setattr(jobs, "reports_from_outputs", lambda *_: {"one": spark.range(3)})
    real = jobs.write_reports

    def flaky(*args):
        calls.append(args)
        if len(calls) == 1:
            raise RuntimeError("simulated failure of a write")
        return real(*args)

    monkeypatch.setattr(jobs, "write_reports", flaky)
    _, tables = jobs.daily_refresh(spark, sf0001, str(tmp_path / "s"), str(tmp_path / "o"))
    assert len(calls) == 2 and tables["one"].count() == 3


@pytest.mark.parametrize("query", [catalog.build_reports, catalog.report_insights])
def test_reports_share_only_the_columns_they_use(spark, sf0001, monkeypatch, query):
    shared = []
    for module in (jobs, catalog):
        real = module.materialize
        monkeypatch.setattr(module, "materialize", lambda df, real=real: shared.append(df.columns) or real(df))
    assert query(spark, sf0001).count() > 0
    report = next(columns for columns in shared if "marketing_source" in columns)
    assert "amount_usd" in report and not {"customer_id", "product_id", "signup_ts", "currency"} & set(report)
