"""A hash tree over a dataset, which proves for each row that it is unchanged.

The rows of each group, such as a source, are the leaves of a tree in which
sixteen nodes at a time give one; the groups' roots are the leaves of a last
tree, whose root stands for the dataset.

Trees are never changed. A row that is found with another value gives a version
of the tree that shares all nodes with the original but for the row's ancestors,
which are copied. Tasks hold aligned blocks of 4096 leaves, three levels of the
tree. A version begins in the block of its row, and goes on above it with the
nodes that the block's task is given: those beside the way to the root. So
neither a large group nor the top of the tree is ever in one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.util import materialize

FAN = 16
BLOCK_LEVELS = 3
BLOCK = FAN**BLOCK_LEVELS

WAY = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
NODE = "tree string, place long, size long, digest string"
ABOVE = "tree string, place long, way array<struct<before: string, after: string>>, roots array<string>"


def digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row's values, each with its length in bytes before it; a
    null is a hyphen, so it differs from every value."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def joined(nodes: Sequence[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


class Block:
    """An aligned block of a tree: all levels above some consecutive leaves."""

    def __init__(self, leaves: list[str], size: int) -> None:
        """``size`` is the number of leaves of the whole tree."""
        self.levels = [leaves]
        while size > 1 and len(self.levels) <= BLOCK_LEVELS:
            below, size = self.levels[-1], -(-size // FAN)
            self.levels.append([joined(below[i : i + FAN]) for i in range(0, len(below), FAN)])

    def way(self, leaf: int) -> list[tuple[str, str]]:
        """What stands before and after each node on the way up from a leaf."""
        out = []
        for level in self.levels[:-1]:
            start = leaf - leaf % FAN
            out.append(("".join(level[start:leaf]), "".join(level[leaf + 1 : start + FAN])))
            leaf //= FAN
        return out


def version(leaf: str, way: list[tuple[str, str]]) -> str:
    """The root of the version in which a leaf has another digest: copies its
    ancestors, and shares the nodes beside them."""
    for before, after in way:
        leaf = joined((before, leaf, after))
    return leaf


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds each row's ``place`` in its ``tree`` by ``order``, and the tree's ``size``.

    Rows are sorted in ranges that may part a tree; the rows before a range
    come from the counts of the others.
    """
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = materialize(ranges.withColumn("at", F.monotonically_increasing_id()))
    ranges = ranges.withColumn("range", F.shiftright("at", 33))
    counts = ranges.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range")) - F.col("n")
    counts = counts.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    placed = ranges.join(counts, ["tree", "range"]).withColumn("place", F.col("at") + F.col("shift"))
    return placed.drop("at", "range", "shift")


def block_tops(nodes: DataFrame) -> DataFrame:
    """The node above each block: the leaves of a smaller tree."""

    def top(table: pa.Table) -> pa.Table:
        first = table.sort_by("place").to_pydict()
        size = first["size"][0]
        (node,) = Block(first["digest"], size).levels[-1]
        row = {"tree": first["tree"][0], "place": first["place"][0] // BLOCK, "size": -(-size // BLOCK), "digest": node}
        return pa.Table.from_pylist([row])

    blocks = nodes.select("tree", "place", "size", "digest").groupBy("tree", F.expr(f"place div {BLOCK}"))
    return blocks.applyInArrow(top, NODE)


def by_block(nodes: DataFrame, above: DataFrame):
    """Each block of nodes together with the one row on what is above it."""
    return nodes.groupBy("tree", F.expr(f"place div {BLOCK}")).cogroup(above.groupBy("tree", "place"))


def ways_up(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """What is above each node, from what is above its block."""

    def extend(table: pa.Table, over: pa.Table) -> pa.Table:
        rows, top = table.sort_by("place").to_pydict(), over.to_pylist()[0]
        block = Block(rows["digest"], rows["size"][0])
        rest = [(w["before"], w["after"]) for w in top["way"]]
        ways = [[{"before": b, "after": a} for b, a in block.way(i) + rest] for i in range(table.num_rows)]
        columns = {"way": pa.array(ways, WAY), "roots": pa.array([top["roots"]] * table.num_rows, pa.list_(pa.string()))}
        return pa.table({"tree": rows["tree"], "place": rows["place"], **columns})

    return by_block(nodes, above).applyInArrow(extend, ABOVE)


def climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, those above their blocks, and so on to one for each tree."""
    floors = [nodes]
    while (floors[-1].agg(F.max("size")).first()[0] or 0) > 1:
        floors.append(materialize(block_tops(floors[-1])))
    return floors


def manifest(
    rows: DataFrame,
    columns: Sequence[str],
    key: str = "doc_id",
    group: str = "source",
    found: Mapping[str, str] | None = None,
) -> DataFrame:
    """The place of each row in the dataset's hash tree, and whether it is unchanged.

    ``columns`` are covered by the row's digest, ``leaf``. Leaves ascend by
    ``key`` within their ``group``; groups ascend as bytes, null first.
    ``subroot`` is the root of the group's tree and ``root`` that of the
    dataset. ``proof_sha256`` is the digest of all nodes beside the way from the
    leaf to the root, which with the leaf prove it.

    ``found`` names, for columns that may have changed since, the columns of
    ``rows`` that hold their present values. ``folded_root`` is the root that
    follows from the row as found, and ``verified`` tells whether it is ``root``.

    Repeated rows are leaves each; rows with the same key are ordered by digest.
    Null keys come first. An empty table gives an empty result; columns that
    aren't named here are ignored.
    """
    present = [F.col((found or {}).get(c, c)) for c in columns]
    tree = F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(
        F.col(key).alias("key"),
        tree.alias("tree"),
        digest([F.col(c) for c in columns]).alias("digest"),
        digest(present).alias("found"),
    )
    leaves = numbered(leaves, ["key", "digest", "found"])
    floors = climb(leaves)
    groups = floors[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    groups = materialize(numbered(groups, ["name"]))
    upper = climb(groups)

    nothing = F.array().cast("array<struct<before: string, after: string>>")
    above = upper[-1].select("tree", "place", nothing.alias("way"), F.array("digest").alias("roots"))
    for floor in reversed(upper[:-1]):
        above = ways_up(floor, above)
    roots = F.concat(F.array("digest"), "roots").alias("roots")
    above = above.drop("tree").join(groups, "place").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "way", roots
    )
    for floor in reversed(floors[1:-1]):
        above = ways_up(floor, above)

    def prove(table: pa.Table, over: pa.Table) -> pa.Table:
        table, top = table.sort_by("place"), over.to_pylist()[0]
        block = Block(table["digest"].to_pylist(), table["size"][0].as_py())
        rest = [(w["before"], w["after"]) for w in top["way"]]
        proofs, roots = [], []
        for i, leaf in enumerate(table["found"].to_pylist()):
            way = block.way(i) + rest
            proofs.append(joined([node for pair in way for node in pair]))
            roots.append(version(leaf, way))
        subroot, root = top["roots"]
        same = {"subroot": [subroot] * len(roots), "root": [root] * len(roots)}
        out = {"key": table["key"], "leaf": table["digest"], **same, "proof_sha256": proofs, "folded_root": roots}
        return pa.table(out)

    kind = leaves.schema["key"].dataType.simpleString()
    texts = "leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    proven = by_block(leaves, above).applyInArrow(prove, f"key {kind}, {texts}")
    unchanged = (F.col("folded_root") == F.col("root")).alias("verified")
    return proven.select(F.col("key").alias(key), *(c.split()[0] for c in texts.split(", ")), unchanged)
