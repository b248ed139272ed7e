"""Versions of the mart: month ends, restoring, and a publication that fails."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from salesmart.plans import history
from salesmart.plans.inputs import MartInputs
from salesmart.sources.versions import MartVersions
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def raw_dir(spark, sf0001, tmp_path_factory):
    """The transactions that landed in three months."""
    folder = str(tmp_path_factory.mktemp("raw"))
    for name in ("customers", "products", "exchange_rates", "country_region"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    rows = spark.read.parquet(f"{sf0001}/transactions.parquet").where("landed_at < '2025-03-20'")
    rows.write.parquet(f"{folder}/transactions.parquet")
    return folder


@pytest.fixture(scope="module")
def published(spark, raw_dir, tmp_path_factory):
    versions = MartVersions(spark, str(tmp_path_factory.mktemp("mart")))
    dates = history.publish_month_ends(MartInputs(spark, raw_dir), versions)
    return versions, dates


def test_each_version_is_the_mart_of_its_month_end(spark, raw_dir, published, tmp_path):
    versions, dates = published
    assert dates == [date(2025, 2, 1), date(2025, 3, 1), date(2025, 4, 1)]
    summary = {r["version"]: r for r in history.versions_summary(spark, versions, dates).collect()}
    for name in ("customers", "products", "exchange_rates", "country_region"):
        spark.read.parquet(f"{raw_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    for version in dates:
        rows = spark.read.parquet(f"{raw_dir}/transactions.parquet").where(F.col("landed_at") < F.lit(version))
        rows.write.mode("overwrite").parquet(f"{tmp_path}/transactions.parquet")
        then = MartInputs(spark, str(tmp_path))
        expected = then.fact.toPandas()
        assert_same_rows(versions.open(version)["fact_transactions"].toPandas(), expected)
        assert_same_rows(versions.open(version)["agg_daily"].toPandas(), then.agg_daily.toPandas())
        assert summary[version]["fact_n"] == len(expected)
        assert summary[version]["agg_usd"] == pytest.approx(then.agg_daily.agg(F.sum("total_usd")).first()[0])


def test_versions_share_their_rows(spark, tmp_path):
    """Each row is written once, also when an earlier line of its transaction lands later."""
    landed = [(5, "a", "2024-01-03"), (6, "b", "2024-01-04"), (7, "b", "2024-02-04"), (8, "c", "2024-02-05"), (2, "a", "2024-03-06")]
    rows = ", ".join(
        f"({line}L, timestamp_ntz'{day} 10:00:00', '{i}', 'c', 'p', '2024-01-02 10:00:00', '{line}', 'USD', 'paid')"
        for line, i, day in landed
    )
    tables = {
        "transactions": f"{rows} t(line_no, landed_at, txn_id, customer_id, product_id, ts, amount, currency, status)",
        "customers": "('c', 'DE', '2024-01-01', 'web') t(customer_id, country, signup_ts, marketing_source)",
        "products": "('p', 'toys', '1') t(product_id, category, price_list)",
        "exchange_rates": "('USD', 1D) t(currency, rate_to_usd)",
        "country_region": "('DE', 'EU') t(country, region)",
    }
    for name, values in tables.items():
        spark.sql(f"select * from values {values}").write.parquet(f"{tmp_path}/{name}.parquet")
    versions = MartVersions(spark, f"{tmp_path}/mart")
    dates = history.publish_month_ends(MartInputs(spark, str(tmp_path)), versions)
    amounts = [sorted(r["amount"] for r in versions.open(d)["fact_transactions"].collect()) for d in dates]
    assert amounts == [[5, 6], [5, 6, 8], [2, 6, 8]]
    assert [versions.open(d)["agg_daily"].first()["total_usd"] for d in dates] == [11, 19, 16]
    files = spark.read.text(f"{tmp_path}/mart/facts/*/*/*")
    assert files.where("value not like 'txn_id%'").count() == 4
