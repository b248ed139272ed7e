"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_top(
    df: DataFrame,
    order: Sequence[Column],
    n: int | None = None,
    rank_name: str = "rank",
) -> DataFrame:
    """Add a 1-based ``rank_name`` in ``order`` (ties must be broken by the
    caller's keys), keeping only the first ``n`` rows when ``n`` is given.

    Meant for tables at dimension grain (categories, regions, a top-k cut):
    the limit is planned as ``TakeOrderedAndProject`` (a per-task top-k before
    the merge), and the numbering window runs over at most ``n`` rows.
    """
    base = df.orderBy(*order).limit(n) if n is not None else df
    w = Window.orderBy(*order)
    return base.withColumn(rank_name, F.row_number().over(w))


def top_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_name: str = "rank",
) -> DataFrame:
    """First ``n`` rows of each group in ``order`` with a 1-based rank.

    Planned with ``WindowGroupLimit`` on both sides of the shuffle, so each
    task forwards at most ``n`` rows per group even for a hot group.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's reliable checkpoint folder and return a
    frame that reads it back, cutting the lineage.

    Multi-pass operators (exact quantiles, ranks, density) call this on their
    small pre-aggregated input so that later passes do not recompute the
    cleaning and join plan. The checkpoint folder is the shared one the
    session names in ``spark.checkpoint.dir``; a local folder is set only when
    the session names none.
    """
    from salesmart.sources.locations import shared_dir

    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
    return df.checkpoint(eager=True)
