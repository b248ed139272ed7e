"""Each query with a reference SQL statement gives the same rows as DuckDB
running that statement over the same raw tables."""

from __future__ import annotations

import duckdb
import pytest

from salesmart.plans import catalog, reference_sql
from tests.compare import assert_same_rows

TABLES = ("transactions", "customers", "products", "exchange_rates", "country_region", "rate_scenarios")


def _duck(raw_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return _duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return _duck(odd_dir)


def _check(spark, raw_dir, con, name):
    actual = getattr(catalog, name)(spark, raw_dir).toPandas()
    expected = con.execute(reference_sql.QUERIES[name]).df()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_matches_reference_sql(spark, sf001, duck_sf001, name):
    _check(spark, sf001, duck_sf001, name)


@pytest.mark.parametrize(
    "name",
    [
        "stage_transactions",
        "stage_customers",
        "stage_products",
        "load_region_map",
        "build_fact_transactions",
        "build_agg_daily",
        "row_funnel",
        "reject_quarantine",
        "duplicate_txn_count",
        "critical_null_counts",
        "parse_failure_counts",
        "status_counts",
        "customer_quality_profile",
        "unmatched_references",
        "currency_mix",
        "category_box_stats",
        "country_by_category",
        "region_by_source",
        "amount_parse_audit",
        "amount_usd_quantiles",
        "customer_dim_conflicts",
        "product_dim_conflicts",
        "customers_without_purchases",
        "report_insights",
        "mart_reconciliation",
        "country_category_lift",
        "customer_retention_curve",
        "product_pairs",
        "sales_spike_diagnosis",
        "fx_sensitivity",
        "late_row_restatement",
        "sales_ledger",
    ],
)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    _check(spark, odd_dir, duck_odd, name)
