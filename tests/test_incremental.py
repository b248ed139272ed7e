"""Incremental batches equal a full refresh; repeats and restarts are no-ops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.plans.incremental import IncrementalFact
from salesmart.plans.inputs import MartInputs
from salesmart.streaming.ingest import FactTable
from tests.compare import assert_same_rows

DIMENSIONS = ("customers", "products", "exchange_rates", "country_region")


def test_batches_equal_full_refresh(spark, sf0001, tmp_path):
    expected = MartInputs(spark, sf0001).fact.toPandas()
    assert_same_rows(IncrementalFact(spark, sf0001, str(tmp_path), days_per_batch=60).run().toPandas(), expected)
    # Nothing has landed since, so merging everything again has nothing to do.
    again = IncrementalFact(spark, sf0001, str(tmp_path), days_per_batch=60)
    assert again.pending() == []
    assert_same_rows(again.run().toPandas(), expected)


def test_restart_after_stop(spark, sf0001, tmp_path, monkeypatch):
    expected = MartInputs(spark, sf0001).fact.toPandas()
    job = IncrementalFact(spark, sf0001, str(tmp_path), days_per_batch=90)
    before = job.run(most=1).count()
    # The second batch stops before its mark is written.
    write = job.table.write
    monkeypatch.setattr(job.table, "write", lambda df, name, batch: 1 / 0 if name == "published" else write(df, name, batch))
    with pytest.raises(ZeroDivisionError):
        job.run(most=1)
    assert IncrementalFact(spark, sf0001, str(tmp_path)).table.result(spark).count() == before
    # The same batch merged twice is a no-op.
    job = IncrementalFact(spark, sf0001, str(tmp_path), days_per_batch=90)
    (_, rows, days), *_ = job.pending()
    job.table.merge(rows, days)
    job.table.merge(rows, days)
    assert_same_rows(IncrementalFact(spark, sf0001, str(tmp_path), days_per_batch=90).run().toPandas(), expected)


def test_growing_table(spark, sf0001, tmp_path):
    """More days land, in the middle of a batch; then older rows that were missing."""
    raw = spark.read.parquet(f"{sf0001}/transactions.parquet").where("landed_at < '2025-03-20'")
    for name in DIMENSIONS:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/raw/{name}.parquet")
    missing = F.pmod(F.xxhash64("line_no"), F.lit(5)) == 0
    early = (F.col("landed_at") < "2025-01-05") | missing
    steps = [~early & (F.col("landed_at") < "2025-02-15"), ~early, F.lit(True)]
    for step in steps:
        raw.where(step).write.mode("overwrite").parquet(f"{tmp_path}/raw/transactions.parquet")
        spark.catalog.clearCache()
        found = IncrementalFact(spark, f"{tmp_path}/raw", f"{tmp_path}/mart").run()
        assert_same_rows(found.toPandas(), MartInputs(spark, f"{tmp_path}/raw").fact.toPandas())


def test_a_batch_reads_its_own_rows(spark, sf0001, tmp_path):
    job = IncrementalFact(spark, sf0001, str(tmp_path), days_per_batch=60)
    files = [{r[0] for r in rows.select(F.input_file_name()).distinct().collect()} for _, rows, _ in job.pending()]
    assert len(files) > 1
    assert sum(map(len, files)) == len(set.union(*files))


def test_only_repeated_ids_are_looked_up(spark, sf0001, tmp_path, monkeypatch):
    found = []
    real = FactTable.find_seen
    monkeypatch.setattr(FactTable, "find_seen", lambda self, *a: found.append(self.repeated) or real(self, *a))
    job = IncrementalFact(spark, sf0001, str(tmp_path), days_per_batch=60)
    assert_same_rows(job.run().toPandas(), MartInputs(spark, sf0001).fact.toPandas())
    ids = MartInputs(spark, sf0001).repeated_ids[0].count()
    assert found and all(repeated.count() == ids for repeated in found)
    assert job.table.repeated is None
