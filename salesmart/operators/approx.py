"""Approximate aggregates for very large inputs, each a single pass with
mergeable per-task sketches (no exact sort, no distinct-value map).

- quantiles: Greenwald-Khanna summaries (``percentile_approx``); with
  accuracy A the rank error is at most n / A and every answer is an input value;
- distinct counts: HyperLogLog++ (``approx_count_distinct``);
- heavy hitters: per-task partial counts merged by key, then a share cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.util import materialize

APPROX_QS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 0.999)


def approx_quantiles(df: DataFrame, col: str, qs: Sequence[float] = APPROX_QS, accuracy: int = 20_000) -> DataFrame:
    """``(q, value)`` with rank error at most ``n / accuracy``."""
    arr = df.agg(F.percentile_approx(col, list(qs), accuracy).alias("_v"))
    return arr.select(F.posexplode("_v").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"), "value"
    )


def approx_group_quartiles(df: DataFrame, group: str, col: str, accuracy: int = 10_000) -> DataFrame:
    """Per group: exact row count and approximate quartiles (rank error
    ``n / accuracy``), each an input value."""
    per = df.where(F.col(col).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(col, [0.25, 0.5, 0.75], accuracy).alias("_q")
    )
    return per.select(group, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def approx_daily_distinct(df: DataFrame, key: str = "customer_id", rsd: float = 0.01) -> DataFrame:
    """Per date: exact rows and a HyperLogLog++ estimate of distinct ``key``."""
    return df.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct(key, rsd).cast("long").alias("customers")
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.0095) -> DataFrame:
    """Keys whose share of rows is at least ``min_share``, with their counts.

    Counting is one pass with map-side partial counts; the total is the sum
    of the counts. Keys with a share of at least
    1% are always reported and keys under 0.9% never are.
    """
    counts = materialize(df.groupBy(key).agg(F.count(F.lit(1)).alias("est_n")))
    total = counts.select(F.sum("est_n")).scalar()
    return counts.where(F.col("est_n") >= F.lit(min_share) * total)
