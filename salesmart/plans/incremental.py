"""Incremental maintenance of the fact table from landed transactions.

A run takes in what has landed since the last one: the landing days whose number
of rows has changed, in batches of consecutive days, while the dimension tables
stay fixed. Each batch is merged by ``txn_id`` into the published fact table:
only the first copy of a transaction counts, whether it was loaded or rejected,
and one that comes to light late takes the place of the copy loaded so far.

The numbers of rows taken in are part of the batch, and its mark is written last.
So a run that stops in the middle of a batch leaves the table as it was, the next
one starts with that batch again, and rows that are read twice change nothing.
After each run the fact table equals a full refresh over all landed rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import cleaning
from salesmart.sources import raw as raw_source
from salesmart.streaming.ingest import COPY_DDL, FactTable, static_dimensions


class LandedBatches(FactTable):
    """The fact table, with the landing days that each batch has taken in."""

    days = "day int, rows long"

    def taken_in(self, spark: SparkSession) -> DataFrame:
        """The number of rows of each landing day when it was last merged."""
        days = self.table(spark, "landing_days", self.days, self.last_batch(spark))
        return days.groupBy("day").agg(F.max_by("rows", "batch").alias("taken"))

    def find_repeated(self, landed: DataFrame) -> None:
        """Find the ids that ``landed`` has several times, or that were seen before, so
        that the batches made of ``landed`` look up only these."""
        spark = landed.sparkSession
        seen = self.table(spark, "first_copies", COPY_DDL, self.last_batch(spark))
        copies = landed.select("txn_id", "line_no").union(seen.select("txn_id", "line_no"))
        repeated, small = cleaning.repeated_keys(copies, "txn_id", "line_no")
        self.repeated = repeated if small else None

    def merge(self, landed: DataFrame, days: DataFrame) -> None:
        """Merge the rows of ``landed`` as the next batch; ``days`` are theirs."""
        batch = self.last_batch(landed.sparkSession) + 1
        self.write(days.select("day", "rows"), "landing_days", batch)
        self(landed, batch)


class IncrementalFact:
    """Batch-by-batch upsert of the fact table under ``root``."""

    def __init__(self, spark: SparkSession, raw_dir: str, root: str, days_per_batch: int = 30):
        self.spark = spark
        self.days_per_batch = days_per_batch
        self.raw = raw_source.read_raw_table(spark, raw_dir, "transactions")
        self.table = LandedBatches(root, raw_source.read_rates(spark, raw_dir), static_dimensions(spark, raw_dir))

    def pending(self) -> list[tuple[int, DataFrame, DataFrame]]:
        """What has landed since the last run: the number of the first day, the
        rows and the days of each batch, in order."""
        # One row a day: a small table, whatever the number of transactions.
        day = F.unix_date(F.col("landed_at").cast("date"))
        landed = self.raw.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("rows"))
        changed = landed.join(self.table.taken_in(self.spark), "day", "left").where("taken is null or taken <> rows")
        days = {r["day"]: r["rows"] for r in changed.select("day", "rows").collect()}
        batches: dict[int, list[int]] = {}
        for d in sorted(days):
            batches.setdefault(d // self.days_per_batch, []).append(d)
        landed = self.by_batch(day, list(days)) if batches else None
        out = []
        for number, group in batches.items():
            rows = landed.where(F.col("landed_batch") == number).drop("landed_batch")
            counted = self.spark.createDataFrame([(d, days[d]) for d in group], LandedBatches.days)
            out.append((group[0], rows, counted))
        return out

    def by_batch(self, day: Column, days: list[int]) -> DataFrame:
        """The rows that landed on ``days``, written in one folder for each batch, so
        that a batch reads its own rows only, however long the history is."""
        rows = cleaning.tokenize_transactions(self.raw.where(day.isin(days)))
        rows = rows.withColumn("landed_batch", F.floor(day / self.days_per_batch).cast("int"))
        folder = f"{self.table.root}/landed"
        writer = rows.write.mode("overwrite").option("compression", "zstd").partitionBy("landed_batch")
        writer.parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def run(self, most: int | None = None) -> DataFrame:
        """Merge what has landed, at most ``most`` batches of it, and return the fact table."""
        batches = self.pending()[:most]
        if len(batches) > 1:
            self.table.find_repeated(reduce(DataFrame.union, [rows for _, rows, _ in batches]))
        try:
            for _, rows, days in batches:
                self.table.merge(rows, days)
        finally:
            self.table.repeated = None  # other rows may follow
        return self.table.result(self.spark)
