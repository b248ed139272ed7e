"""Results stay whole and exact when one id holds a third of all rows."""

from __future__ import annotations

import datetime as dt
import tempfile

import pandas as pd

from salesmart.operators import cleaning
from salesmart.plans import catalog
from salesmart.plans.inputs import MartInputs


def _write(spark, folder, n=3000):
    # Made-up rows: one hot customer and one hot, repeated transaction id.
    rows = []
    base = dt.datetime(2025, 3, 1)
    for i in range(1, n + 1):
        hot = i % 3 == 0
        txn = "T_HOT" if hot else f"T{i:06d}"
        cust = "C_GUEST" if i % 3 != 2 else f"C{i % 50:03d}"
        ts = (base + dt.timedelta(hours=i)).strftime("%Y-%m-%d %H:%M:%S")
        rows.append((i, base + dt.timedelta(hours=i, minutes=5), txn, cust, "P1", ts, f"{i}.50", "USD", "paid"))
    spark.createDataFrame(
        rows,
        "line_no bigint, landed_at timestamp_ntz, txn_id string, customer_id string, product_id string, "
        "ts string, amount string, currency string, status string",
    ).repartition(6).write.parquet(f"{folder}/transactions.parquet")
    custs = [("C_GUEST", "US", "2024-01-01", "ads")] + [(f"C{i:03d}", "ES", "2024-02-01", "email") for i in range(50)]
    spark.createDataFrame(custs, "customer_id string, country string, signup_ts string, marketing_source string").write.parquet(
        f"{folder}/customers.parquet"
    )
    spark.createDataFrame([("P1", "books", "9.99")], "product_id string, category string, price_list string").write.parquet(
        f"{folder}/products.parquet"
    )
    spark.createDataFrame([("US", "NA"), ("ES", "EU")], "country string, region string").write.parquet(
        f"{folder}/country_region.parquet"
    )
    return rows


def test_hot_keys(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-skew-")
    rows = _write(spark, folder)
    raw = pd.DataFrame(rows, columns=["line_no", "landed_at", "txn_id", "customer_id", "product_id", "ts", "amount", "currency", "status"])
    first = raw.sort_values("line_no").drop_duplicates("txn_id")
    staged = MartInputs(spark, folder).transactions.toPandas()
    assert sorted(staged["line_no"]) == sorted(first["line_no"])
    # The hot id keeps only its first line.
    assert staged.loc[staged.txn_id == "T_HOT", "line_no"].tolist() == [3]
    rev = {r["customer_id"]: r for r in catalog.customer_revenue(spark, folder).collect()}
    expected = first.assign(usd=first.amount.str.replace(",", "").astype(float)).groupby("customer_id").usd.agg(["count", "sum"])
    for cid, row in expected.iterrows():
        assert rev[cid]["n"] == row["count"] and abs(rev[cid]["total_usd"] - row["sum"]) < 1e-6
    dup = catalog.duplicate_txn_count(spark, folder).collect()[0]
    assert (dup["raw_rows"], dup["distinct_ids"], dup["repeated_ids"]) == (3000, 2001, 1)
    q = {r["reason"] for r in catalog.reject_quarantine(spark, folder).collect()}
    assert q == {"duplicate"}


def test_salted_lookup_equals_left_join(spark):
    from salesmart.operators.joins import lookup, lookup_salting_hot_keys
    from tests.compare import assert_same_rows

    # Made-up rows: key "h" holds most rows, some keys are NULL, and the
    # dimension repeats one hot and one cold key.
    facts = spark.createDataFrame(
        [(i, "h" if i % 4 else (None if i % 8 == 0 else f"k{i % 5}")) for i in range(400)], "id int, key string"
    )
    dim = spark.createDataFrame(
        [("h", "x"), ("h", "y"), ("k1", "a"), ("k2", "b"), ("k2", "c"), ("zz", "q")], "key string, val string"
    )
    plain = lookup(facts, dim, "key", broadcast=False).toPandas()
    salted = lookup_salting_hot_keys(facts, dim, "key", share=0.1, salts=8).toPandas()
    assert_same_rows(salted[plain.columns.tolist()], plain)


def test_rows_stay_in_place_when_few_ids_repeat(spark, monkeypatch, capsys):
    """Only the repeated ids are sent around or, when they are many, the numbers of their later rows."""
    rows = [(line, None if line % 50 == 0 else f"t{line // 2 if line < 20 else line}") for line in range(200)]
    df = spark.createDataFrame(rows, "line long, id string")
    first = {}
    for line, key in rows:
        first.setdefault(key, line)
    few = cleaning.keep_first_by_unique_order(df, "id", "line")
    assert sorted(r["line"] for r in few.collect()) == sorted(first.values())
    few.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    monkeypatch.setattr(cleaning, "REPEATED_KEYS_LIMIT", 0)
    many = cleaning.keep_first_by_unique_order(df, "id", "line")
    assert sorted(r["line"] for r in many.collect()) == sorted(first.values())
    many.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    monkeypatch.setattr(cleaning, "LATER_ROWS_LIMIT", 0)
    most = cleaning.keep_first_by_unique_order(df, "id", "line")
    assert sorted(r["line"] for r in most.collect()) == sorted(first.values())
