"""Hourly USD sales by event hour from the transaction stream, with a
lateness allowance measured on arrival time.

A row belongs to the window ``[hour(ts), hour(ts) + 1h)``. It is on time when
its ``landed_at`` is at most ``allowance`` after the window ends, else late.
The stream's clock is the latest ``landed_at`` of all first copies. When it has
passed a window's end plus the allowance, the window is emitted once; a batch
that changes an emitted window emits it again as a correction, with its new
counts. Windows are counted from the loaded rows of all batches, so neither the
order in which files land nor a restart changes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import hour_start
from salesmart.operators.joins import broadcast_if_small
from salesmart.operators.util import materialize
from salesmart.sources import raw as raw_source
from salesmart.streaming.ingest import COPY_DDL, FirstCopies, run_stream


def _deadline(allowance_hours: int) -> Column:
    """Latest arrival on time for ``window_start``: the window's end plus the allowance."""
    return F.col("window_start") + F.make_dt_interval(hours=F.lit(allowance_hours + 1))


def _windowed(rows: DataFrame, allowance_hours: int) -> DataFrame:
    return (
        rows.withColumn("_on", F.col("landed_at") <= _deadline(allowance_hours))
        .groupBy("window_start")
        .agg(
            F.count_if("_on").alias("n"),
            F.coalesce(F.sum(F.when(F.col("_on"), F.col("amount_usd"))), F.lit(0.0)).alias("total_usd"),
            F.count_if(~F.col("_on")).alias("late_n"),
        )
    )


class HourlyWindows(FirstCopies):
    """Hourly sales: each batch emits the windows that it closes and
    corrections to those that were closed before."""

    rows = "hourly_rows"
    row_schema = "line_no long, window_start timestamp_ntz, landed_at timestamp_ntz, amount_usd double"
    windows = "window_start timestamp_ntz, n long, total_usd double, late_n long"

    def __init__(self, root: str, rates: DataFrame, allowance_hours: int = 48):
        super().__init__(root, rates)
        self.allowance = allowance_hours

    def load(self, staged: DataFrame) -> DataFrame:
        return staged.select("line_no", hour_start("ts").alias("window_start"), "landed_at", "amount_usd")

    def closed(self, spark: SparkSession, last: int) -> Column:
        """Whether a window was closed after batch ``last``."""
        clock = self.table(spark, "first_copies", COPY_DDL, last).agg(F.max("landed_at")).first()[0]
        return F.lit(False) if clock is None else _deadline(self.allowance) < F.lit(str(clock)).cast("timestamp_ntz")

    def publish(self, spark: SparkSession, batch_id: int) -> None:
        before, now = self.closed(spark, batch_id - 1), self.closed(spark, batch_id)
        rows = self.current(spark, batch_id)
        due = rows.where(now & ~before).select("window_start")
        due = due.union(self.touched(spark, batch_id, "window_start").where(before)).distinct()
        # One row an hour: the rows to count stay where they are.
        due, _ = broadcast_if_small(materialize(due))
        counted = _windowed(rows.join(due, "window_start", "left_semi"), self.allowance)
        # A window that has lost its only row is corrected to zero.
        self.write(due.join(counted, "window_start", "left").fillna(0), "hourly_sales", batch_id)

    def emitted(self, spark: SparkSession) -> DataFrame:
        """All windows and corrections so far, with the ``batch`` that emitted them."""
        return self.table(spark, "hourly_sales", self.windows, self.last_batch(spark))

    def result(self, spark: SparkSession) -> DataFrame:
        """One row per window: on-time rows and USD, and late rows. Emitted
        windows are taken as last corrected, open ones as they stand."""
        last = self.last_batch(spark)
        values = F.struct("n", "total_usd", "late_n")
        emitted = self.emitted(spark).groupBy("window_start").agg(F.max_by(values, "batch").alias("last"))
        still_open = self.current(spark, last).where(~self.closed(spark, last))
        return (
            emitted.select("window_start", "last.*")
            .where("n + late_n > 0")
            .unionByName(_windowed(still_open, self.allowance))
        )


def run_hourly_sales(
    spark: SparkSession, raw_dir: str, root: str, checkpoint_dir: str, *, allowance_hours: int = 48, **kw
) -> HourlyWindows:
    """Run the hourly stream; with ``available_now`` process all input and stop."""
    handler = HourlyWindows(root, raw_source.read_rates(spark, raw_dir), allowance_hours)
    run_stream(spark, raw_dir, handler, checkpoint_dir, **kw)
    return handler
