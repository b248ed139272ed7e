"""Streaming jobs equal the batch jobs, also across a restart with a second
landed file, and a rerun without new data changes nothing."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesmart.plans import catalog
from salesmart.plans.inputs import MartInputs
from salesmart.streaming import hourly, ingest
from tests.compare import assert_same_rows

DIMS = ("customers", "products", "exchange_rates", "country_region")


@pytest.fixture(scope="module")
def landing(spark, sf0001):
    """A landing folder whose transactions arrive as two files by line_no."""
    folder = tempfile.mkdtemp(prefix="salesmart-landing-")
    for t in DIMS:
        spark.read.parquet(f"{sf0001}/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
    txns = spark.read.parquet(f"{sf0001}/transactions.parquet")
    cut = txns.select(F.percentile_approx("line_no", 0.5)).first()[0]
    return folder, txns, cut


def _land(txns, folder, cond, mode):
    txns.where(cond).coalesce(1).write.mode(mode).parquet(f"{folder}/transactions.parquet")


def test_fact_ingest_restart(spark, landing):
    folder, txns, cut = landing
    _land(txns, folder, F.col("line_no") <= cut, "overwrite")
    root = tempfile.mkdtemp(prefix="salesmart-stream-")
    ck = os.path.join(root, "checkpoint")
    first = ingest.run_fact_ingest(spark, folder, root, ck).result(spark).toPandas()
    assert_same_rows(first, MartInputs(spark, folder).fact.toPandas())
    # The second file holds later copies of ids seen in the first one.
    _land(txns, folder, F.col("line_no") > cut, "append")
    after = ingest.run_fact_ingest(spark, folder, root, ck).result(spark).toPandas()
    expected = MartInputs(spark, folder).fact.toPandas()
    assert_same_rows(after, expected)
    again = ingest.run_fact_ingest(spark, folder, root, ck).result(spark).toPandas()
    assert_same_rows(again, expected)


def test_agg_daily_stream_equals_batch(spark, sf0001):
    root = tempfile.mkdtemp(prefix="salesmart-stream-")
    sink = ingest.run_agg_daily(spark, sf0001, root, os.path.join(root, "checkpoint"))
    assert_same_rows(sink.result(spark).toPandas(), MartInputs(spark, sf0001).agg_daily.toPandas())


def test_hourly_windows_brute_force(spark, sf0001):
    root = tempfile.mkdtemp(prefix="salesmart-stream-")
    handler = hourly.run_hourly_sales(spark, sf0001, root, os.path.join(root, "checkpoint"))
    got = handler.result(spark).toPandas()
    staged = MartInputs(spark, sf0001).transactions.select("ts", "landed_at", "amount_usd").toPandas()
    staged["window_start"] = staged["ts"].dt.floor("h")
    on_time = staged["landed_at"] <= staged["window_start"] + pd.Timedelta(hours=49)
    expected = (
        staged.assign(
            n=on_time.astype("int64"),
            total_usd=staged["amount_usd"].where(on_time, 0.0),
            late_n=(~on_time).astype("int64"),
        )
        .groupby("window_start", as_index=False)[["n", "total_usd", "late_n"]]
        .sum()
    )
    assert_same_rows(got[["window_start", "n", "total_usd", "late_n"]], expected, rel=1e-7)


def test_files_in_any_order_and_a_rerun(spark, sf0001):
    """Three files whose modification times run against ``line_no``: every
    registered stream equals its batch job, and a rerun adds nothing."""
    folder = tempfile.mkdtemp(prefix="salesmart-landing-")
    for t in DIMS:
        spark.read.parquet(f"{sf0001}/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
    txns = spark.read.parquet(f"{sf0001}/transactions.parquet")
    low, high = txns.select(F.percentile_approx("line_no", [0.3, 0.7])).first()[0]
    path, seen = f"{folder}/transactions.parquet", set()
    for age, part in enumerate((F.col("line_no") > high, F.col("line_no").between(low, high), F.col("line_no") < low)):
        txns.where(part).coalesce(1).write.mode("append").parquet(path)
        new = {f for f in os.listdir(path) if f.endswith(".parquet")} - seen
        for name in new:
            os.utime(f"{path}/{name}", (1_700_000_000 + 60 * age,) * 2)
        seen |= new
    batch = MartInputs(spark, folder)
    for _ in range(2):
        assert_same_rows(catalog.streaming_fact_ingest(spark, folder).toPandas(), batch.fact.toPandas())
        assert_same_rows(catalog.streaming_agg_daily(spark, folder).toPandas(), batch.agg_daily.toPandas())
    assert catalog.streaming_hourly_sales(spark, folder).agg(F.sum(F.col("n") + F.col("late_n"))).first()[0] == (
        batch.transactions.count()
    )


def test_small_files_share_a_batch(spark, sf0001, tmp_path):
    """Batches follow the amount of data; however it is cut, the rows are the same."""
    for t in DIMS:
        spark.read.parquet(f"{sf0001}/{t}.parquet").write.parquet(f"{tmp_path}/{t}.parquet")
    spark.read.parquet(f"{sf0001}/transactions.parquet").repartition(3).write.parquet(f"{tmp_path}/transactions.parquet")
    expected = MartInputs(spark, str(tmp_path)).fact.toPandas()
    for name, last, options in (("one", 0, {}), ("each", 2, {"batch_bytes": 1})):
        root = f"{tmp_path}/{name}"
        sink = ingest.run_fact_ingest(spark, str(tmp_path), root, f"{root}/checkpoint", **options)
        assert sink.last_batch(spark) == last
        assert_same_rows(sink.result(spark).toPandas(), expected)


def _copies(spark, *rows):
    """Raw transactions, made up for the test: line, landing time, id, time and amount."""
    full = [(n, pd.Timestamp(landed).to_pydatetime(), i, "c", "p", ts, usd, "USD", "paid") for n, landed, i, ts, usd in rows]
    return spark.createDataFrame(full, ingest.RAW_TXN_DDL)


def test_each_batch_publishes(spark):
    """Written tables after each batch: windows when they close, then
    corrections; the aggregate's changed dates; appended fact rows."""
    rates = spark.createDataFrame([("USD", 1.0)], "currency string, rate_to_usd double")
    dims = {
        "products": spark.createDataFrame([("p", "toys", 1.0)], "product_id string, category string, price_list double"),
        "customers": spark.createDataFrame(
            [("c", "DE", None, "web")], "customer_id string, country string, signup_ts timestamp_ntz, marketing_source string"
        ),
        "country_region": spark.createDataFrame([("DE", "EU")], "country string, region string"),
    }
    batches = [
        _copies(spark, (5, "2024-01-01 10:30", "a", "2024-01-01 10:10:00", "10")),
        _copies(spark, (6, "2024-01-09 00:00", "b", "2024-01-08 23:10:00", "7")),
        # A late row, a re-sent copy, and a first copy that lands after its re-sent one.
        _copies(
            spark,
            (7, "2024-01-09 01:00", "c", "2024-01-01 10:50:00", "1"),
            (8, "2024-01-09 01:00", "a", "2024-01-01 10:10:00", "99"),
            (2, "2024-01-09 01:00", "b", "2024-01-07 23:10:00", "3"),
        ),
    ]
    root = tempfile.mkdtemp(prefix="salesmart-stream-")
    windows = hourly.HourlyWindows(f"{root}/hourly", rates)
    agg = ingest.AggDaily(f"{root}/agg", rates, dims)
    read = lambda path, *columns: sorted(
        (r["batch"], *(str(r[c]) for c in columns)) for r in spark.read.parquet(f"{root}/{path}").collect()
    )
    for number, batch in enumerate(batches):
        for _ in range(2):  # a replayed batch changes nothing
            windows(batch, number)
            agg(batch, number)
        if number == 0:
            assert read("hourly/hourly_sales", "n") == []
            assert read("agg/agg_daily", "date", "total_usd") == [(0, "2024-01-01", "10.0")]
    ten = "2024-01-01 10:00:00"
    emitted = read("hourly/hourly_sales", "window_start", "n", "total_usd", "late_n")
    assert emitted == [(1, ten, "1", "10.0", "0"), (2, ten, "1", "10.0", "1")]
    assert read("agg/fact_transactions", "line_no") == [(0, "5"), (1, "6"), (2, "2"), (2, "7")]
    assert read("agg/agg_daily", "date", "total_usd")[2:] == [(2, "2024-01-01", "11.0"), (2, "2024-01-07", "3.0")]
    assert {(str(r["date"]), r["total_usd"]) for r in agg.result(spark).collect()} == {("2024-01-01", 11.0), ("2024-01-07", 3.0)}
    assert {(str(r["window_start"]), r["n"], r["late_n"]) for r in windows.result(spark).collect()} == {
        (ten, 1, 1),
        ("2024-01-07 23:00:00", 1, 0),
    }


def test_first_batch_looks_nothing_up(spark, tmp_path):
    """Only what identifies a copy is kept of it, and without earlier batches
    no id is looked up; the next batch still finds the ids of the first."""
    rates = spark.createDataFrame([("USD", 1.0)], "currency string, rate_to_usd double")
    windows = hourly.HourlyWindows(str(tmp_path), rates)
    windows(_copies(spark, (5, "2024-01-01 10:30", "a", "2024-01-01 10:10:00", "10")), 0)
    assert set(spark.read.parquet(f"{tmp_path}/first_copies").columns) == {"txn_id", "line_no", "landed_at", "batch"}
    assert not os.path.exists(f"{tmp_path}/seen_again")
    windows(_copies(spark, (8, "2024-01-01 11:30", "a", "2024-01-01 10:20:00", "99")), 1)
    assert [tuple(r) for r in windows.result(spark).select("n", "total_usd", "late_n").collect()] == [(1, 10.0, 0)]
