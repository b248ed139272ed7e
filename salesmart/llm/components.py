"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.util import materialize


def _nearest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, itself included."""
    both = links.union(links.select(F.col("b"), F.col("a")))
    return both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("low"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``, both long);
    the root is the smallest node that can be reached.

    Every round ties the neighbours of each node to its smallest neighbour:
    first those above the node, then those below it. The links end as stars
    around the roots after about log(n) rounds. Minima are pre-aggregated, and
    no round needs the neighbours of a node in one place. Loops and repeated
    links do no harm; without links the result is empty.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links)
    state = _state(links)
    while state[0]:
        low = _nearest(links)
        both = links.union(links.select(F.col("b"), F.col("a"))).where("b > a")
        large = both.join(low, both["a"] == low["node"]).select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = materialize(large.where("a <> b").distinct())
        below = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        small = large.join(below, large["a"] == below["node"])
        small = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = materialize(small.where("a <> b").distinct())
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b"), F.col("b")).distinct()
    )
