"""Raw sources: CSV extracts in the older seven-column layout, file order,
and a round trip of the published CSV outputs."""

from __future__ import annotations

import pytest

import math
import os
import tempfile

from salesmart.plans.inputs import MartInputs
from tests.fixture_data import CUSTOMER_ROWS, PRODUCT_ROWS, REGION_ROWS, TXN_ROWS


def _write_csv(path, header, rows):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            fh.write(",".join('"' + v.replace('"', '""') + '"' if ("," in v or '"' in v) else v for v in r) + "\n")


def test_csv_extract_without_line_numbers(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-csv-")
    _write_csv(os.path.join(folder, "transactions.csv"), ["txn_id", "customer_id", "product_id", "ts", "amount", "currency", "status"], TXN_ROWS)
    _write_csv(os.path.join(folder, "customers.csv"), ["customer_id", "country", "signup_ts", "marketing_source"], CUSTOMER_ROWS)
    _write_csv(os.path.join(folder, "products.csv"), ["product_id", "category", "price_list"], PRODUCT_ROWS)
    _write_csv(os.path.join(folder, "country_region.csv"), ["country", "region"], REGION_ROWS)
    m = MartInputs(spark, folder, derive_order=True)
    raw = m.raw_transactions.orderBy("line_no").collect()
    assert [r["line_no"] for r in raw] == list(range(1, len(TXN_ROWS) + 1))
    assert [r["txn_id"] for r in raw] == [r[0] for r in TXN_ROWS]
    staged = {r["txn_id"]: r for r in m.transactions.collect()}
    assert sorted(staged) == ["t1", "t3", "t6", "t7", "t8", "t9"]
    assert staged["t1"]["amount"] == 100.0
    assert math.isclose(sum(r["amount_usd"] for r in m.fact.collect()), 5526.0)


def test_file_order_over_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-order-")
    path = os.path.join(folder, "transactions.csv")
    n = 20000
    _write_csv(path, ["txn_id", "customer_id", "product_id", "ts", "amount", "currency", "status"],
               [(f"T{i:06d}", "c1", "p1", "2025-01-01", "1", "USD", "paid") for i in range(n)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        rows = MartInputs(spark, folder, derive_order=True).raw_transactions.select("line_no", "txn_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["line_no"], r["txn_id"]) for r in rows) == [(i + 1, f"T{i:06d}") for i in range(n)]


def test_an_empty_rate_folder_is_an_error(spark, tmp_path):
    from pyspark.errors import AnalysisException

    from salesmart.sources.raw import DEFAULT_RATES, read_rates

    assert read_rates(spark, str(tmp_path)).count() == len(DEFAULT_RATES)
    (tmp_path / "exchange_rates.parquet").mkdir()
    with pytest.raises(AnalysisException):
        read_rates(spark, str(tmp_path))
