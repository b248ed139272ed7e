"""Comparison of all members of many groups, some of them very large."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 50_000


def compare_groups(
    members: DataFrame, member: str, tile: int, compare: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Runs ``compare`` on tables of ``members`` (``group``, ``member`` and
    others) in which every two members of a group meet at least once.

    The new column ``tile`` tells which rows of a table to compare. A group of
    over ``tile`` members is cut into parts, and every two parts make a tile of
    their own, so no task holds a whole large group. Groups of one are left out.
    """
    sizes = members.groupBy("group").count().where("count > 1")
    # Each member is copied once for every part of its group.
    rows = sizes.agg(F.sum(F.col("count") * F.ceil(F.col("count") / tile))).first()[0] or 0
    tasks = max(rows // ROWS_PER_TASK, 4 * members.sparkSession.sparkContext.defaultParallelism)
    dealt = (
        members.join(sizes, "group")
        .withColumn("_parts", F.ceil(F.col("count") / tile))
        .withColumn("_own", F.pmod(F.xxhash64(member), F.col("_parts")))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
        .withColumn("tile", F.xxhash64("group", F.least("_own", "_other"), F.greatest("_own", "_other")))
        .drop("_parts", "_own", "_other", "count", "group")
    )
    return dealt.withColumn("_task", F.pmod("tile", F.lit(tasks))).groupBy("_task").applyInArrow(compare, schema)
