"""Running totals over a whole table in a given order.

A window over all rows would run in one task. Here the rows are sorted in ranges
of the order, each range is summed, and the sums of the ranges before it are added
to the running sums inside it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.util import materialize


def running_total(df: DataFrame, order: Sequence[str], value: str, position: str, total: str) -> DataFrame:
    """Adds each row's ``position`` by ``order``, from 1, and the sum of ``value``
    over all rows up to it as ``total``. NULLs come first and add nothing; rows
    that tie in ``order`` have an unspecified order among themselves."""
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = materialize(ranges.withColumn("_at", F.monotonically_increasing_id()))
    ranges = ranges.withColumn("_range", F.shiftright("_at", 33))
    amount = F.coalesce(F.col(value), F.lit(0))
    sums = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), F.sum(amount).alias("_sum"))
    # One row a range, so a single task can add them up.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_range", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("_rows", "_sum")))
    so_far = Window.partitionBy("_range").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = ranges.join(sums, "_range")
    return rows.select(
        *df.columns,
        (F.col("_rows") + F.count(F.lit(1)).over(so_far)).alias(position),
        (F.col("_sum") + F.sum(amount).over(so_far)).alias(total),
    )


def sales_ledger(staged: DataFrame) -> DataFrame:
    """Every staged transaction in time order with its position and the running
    USD total, in which refunds count as they stand; ties go by line number."""
    rows = running_total(staged.select("line_no", "ts", "amount_usd"), ["ts", "line_no"], "amount_usd", "position", "running_usd")
    return rows.select("position", "line_no", "ts", "amount_usd", "running_usd")
