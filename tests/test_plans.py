"""Physical-plan properties of the core jobs: built-in expressions only, small
lookups broadcast, keep-first without a sort by id, and pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from salesmart.operators import cleaning, mart, models, reports
from salesmart.plans import catalog, jobs
from salesmart.plans.inputs import MartInputs
from tests.compare import assert_same_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_fact_plan(spark, sf001, monkeypatch):
    plan = _plan(MartInputs(spark, sf001).fact)
    assert not any(node in plan for node in PYTHON_NODES)
    # Rates, the region map and the ids that repeat are broadcast after their size
    # check; the keep-first compares with their first line and shuffles no row.
    assert plan.count("BroadcastExchange") >= 3
    assert "isnull(_first" in plan
    assert "hashpartitioning(line_no" not in plan
    assert "Window" not in plan
    # With too many repeated ids the later lines are broadcast, and still no row is shuffled.
    monkeypatch.setattr(cleaning, "REPEATED_KEYS_LIMIT", 0)
    plan = _plan(MartInputs(spark, sf001).fact)
    assert not any(node in plan for node in PYTHON_NODES)
    assert plan.count("BroadcastExchange") >= 3
    assert "LeftAnti" in plan
    assert "hashpartitioning(line_no" not in plan
    assert "Window" not in plan


def test_report_scan_is_pruned(spark, sf001):
    plan = _plan(reports.region_totals(MartInputs(spark, sf001).report))
    read_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "landed_at" in line]
    # landed_at is not needed by the report, so no transactions scan reads it.
    assert not read_schemas
    assert "PushedFilters" in plan


@pytest.fixture
def counted_ids(monkeypatch):
    """Grows by one whenever the repeated transaction ids are looked for."""
    calls, real = [], cleaning.repeated_keys
    monkeypatch.setattr(cleaning, "repeated_keys", lambda *args: calls.append(args) or real(*args))
    return calls


def test_refund_features_shuffle_transactions_once_per_key(spark, sf0001):
    m = MartInputs(spark, sf0001)
    plan = _plan(models.refund_features(m.transactions, m.products, m.customers, m.region_map))
    # The joins above the first scan are those of the transactions themselves.
    assert plan.split("Scan ExistingRDD")[0].count("Join") == 3


def test_profile_counts_ids_once(spark, sf0001, tmp_path, counted_ids):
    assert jobs.clean_and_profile(spark, sf0001, str(tmp_path / "s")).count() == len(jobs.PROFILE_METRICS)
    assert len(counted_ids) == 1


def test_reconciliation_counts_ids_once(spark, sf0001, counted_ids):
    assert all(r["passed"] for r in catalog.mart_reconciliation(spark, sf0001).collect() if r["check_name"] == "rows_balance")
    assert len(counted_ids) == 1


def test_daily_aggregate_needs_no_id_text(spark, sf0001):
    m = MartInputs(spark, sf0001)
    marked = mart.without_id_text(m.transactions)
    assert {r[0] for r in marked.select("txn_id").distinct().collect()} <= {"", None}
    assert_same_rows(m.agg_daily.toPandas(), mart.build_agg_daily(m.fact).toPandas())


def test_staged_tables_are_well_compressed(spark, sf0001, tmp_path):
    jobs.stage(spark, sf0001, str(tmp_path), names=("products",))
    assert list((tmp_path / "products").glob("*.zstd.parquet"))
