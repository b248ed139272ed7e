"""A prefix tree over conversations, to find turns that many of them share.

The tree is built by cutting conversations short. From the greatest depth down,
the nodes that are left and the conversations that end at this depth are grouped
by their turns, which gives the depth's nodes with the sums over all below them;
then each loses its last turn and is grouped again. Groups are pre-aggregated,
so an opening that a third of all conversations share costs a row in each task.

Turns that no two conversations share need no grouping, and the rounds begin at
the greatest depth that is shared. Nodes are known by 128 bits of hashes, which
don't depend on how the conversation goes on.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import HOT_SHARE, lookup_salting_hot_keys
from salesmart.operators.util import materialize

SEGMENT = 16  # turns that a node carries with it; earlier ones are fetched when it needs them
NODE = ["a", "b", "depth"]
STEPS = "array<struct<a: bigint, b: bigint, words: bigint>>"


def count_words(text: Column) -> Column:
    return F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")).cast("long")


def prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with its depth and the hashes ``a, b`` of all turns up to it.

    These are the turns' own hashes combined by exclusive or, so the last one's
    (in ``steps``, with those before it in its segment) takes it off again.
    """
    turns = turns.where("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    )
    conversation = Window.partitionBy("conv_id")
    in_order = conversation.orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = turns.select("*", F.row_number().over(in_order).alias("depth"), F.count("*").over(conversation).alias("length"))
    own = F.struct(
        F.xxhash64("depth", "role", "text").alias("a"),
        F.xxhash64(F.lit("second"), "text", "role", "depth").alias("b"),
        count_words(F.col("text")).alias("words"),
    )
    rows = rows.select("conv_id", "depth", "length", own.alias("own"))
    by_depth = conversation.orderBy("depth")
    return rows.select(
        "conv_id",
        "depth",
        "length",
        "own",
        F.bit_xor("own.a").over(by_depth).alias("a"),
        F.bit_xor("own.b").over(by_depth).alias("b"),
    )


def with_steps(rows: DataFrame) -> DataFrame:
    """Adds ``steps``: the turns of the row's segment up to it."""
    segment = Window.partitionBy("conv_id", F.expr(f"(depth - 1) div {SEGMENT}")).orderBy("depth")
    return rows.withColumn("steps", F.collect_list("own").over(segment))


def ends_hashes(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node: of the ids that end there, in order.

    Ids are sorted and joined in ranges first, so that the task that has to
    hash a node's ids one after another gets few rows, and holds one at a time.
    """
    ranges = ends.repartitionByRange(*NODE, "conv_id").withColumn("range", F.spark_partition_id())
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    pieces = ranges.groupBy(*NODE, "range").agg(F.array_join(ids, ",").alias("ids"))
    pieces = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "ids")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, total = None, None

        def table(done: list) -> pa.RecordBatch:
            names = [*NODE, "ends_sha256"]
            return pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in done], schema=schema)

        schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("depth", pa.int32()), ("ends_sha256", pa.string())])
        for batch in batches:
            done = []
            for *key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key == node:
                    total.update(b",")
                else:
                    if node:
                        done.append((*node, total.hexdigest()))
                    node, total = key, sha256()
                total.update(text.encode())
            yield table(done)
        if node:
            yield table([(*node, total.hexdigest())])

    return pieces.mapInArrow(digests, "a long, b long, depth int, ends_sha256 string")


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns``
    (``conv_id, turn, role, text``), down from the one without turns.

    ``conv_id`` is the smallest conversation that begins so, ``parent_conv_id``
    that of the opening without its last turn, ``n_convs`` the number of such
    conversations, ``n_children`` that of openings with one more turn, and
    ``n_leaves`` that of whole conversations no other one continues, from here
    on. ``saved_tokens`` counts the words that needn't be stored or computed
    again for this opening and all that continue it. ``ends_sha256`` is the
    digest of the ids, ascending, of the conversations that end here.

    Turns are ordered by ``turn``, nulls first, and then by role and text. A null
    role or text counts as empty. ``ids`` (``conv_id``) may add conversations
    without turns. Rows without a ``conv_id`` belong to no conversation and are
    left out. Without conversations the result is empty.
    """
    rows = materialize(prefixes(turns))
    shared = rows.groupBy(*NODE).count().where("count > 1").agg(F.max("depth")).first()[0] or 1

    # Each conversation enters where it ends, or at the last shared depth.
    stops = with_steps(rows).where((F.col("depth") == F.least("length", F.lit(shared))) | (F.col("depth") % SEGMENT == 0))
    stops = materialize(stops.select("conv_id", "depth", "length", "a", "b", "steps"))
    ends = rows.where("depth = length").select(*NODE, "conv_id")
    known, zero = rows.where("depth = 1").select("conv_id"), F.lit(0).cast("long")
    if ids is not None:
        silent = ids.select("conv_id").where("conv_id is not null").distinct().join(known, "conv_id", "left_anti")
        silent = materialize(silent.select(zero.alias("a"), zero.alias("b"), F.lit(0).alias("depth"), "conv_id"))
        ends = ends.union(silent)

    def entries(at: DataFrame) -> DataFrame:
        goes_on = (F.col("length") > F.col("depth")).cast("long")
        one = F.lit(1).cast("long")
        return at.select(
            "a", "b", "steps", "conv_id", one.alias("n_convs"), goes_on.alias("n_children"), goes_on.alias("n_leaves"), zero.alias("saved")
        )

    levels, left = [], None
    for depth in range(shared, -1, -1):
        if depth:
            new = entries(stops.where((F.col("depth") == depth) & (F.least("length", F.lit(shared)) == depth)))
        elif ids is not None:
            new = entries(silent.select("*", F.lit(0).alias("length"), F.array().cast(STEPS).alias("steps")))
        else:
            new = None
        grouped = new if left is None else left if new is None else left.unionByName(new)
        level = grouped.groupBy("a", "b").agg(
            F.first("steps").alias("steps"),
            F.min("conv_id").alias("conv_id"),
            *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")),
        )
        last = F.try_element_at("steps", F.lit(-1))
        level = level.select(
            "a",
            "b",
            F.lit(depth).alias("depth"),
            F.coalesce(last["a"], zero).bitwiseXOR(F.col("a")).alias("parent_a"),
            F.coalesce(last["b"], zero).bitwiseXOR(F.col("b")).alias("parent_b"),
            F.slice("steps", 1, F.greatest(F.size("steps") - 1, F.lit(0))).alias("steps"),
            "conv_id",
            "n_convs",
            "n_children",
            F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
            (F.col("saved") + (F.col("n_convs") - 1) * F.coalesce(last["words"], zero)).alias("saved"),
        )
        level = materialize(level)
        levels.append(level.drop("steps"))
        left = level.select(
            F.col("parent_a").alias("a"), F.col("parent_b").alias("b"), "steps", "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved"
        )
        if depth > 1 and (depth - 1) % SEGMENT == 0:
            earlier = stops.where(F.col("depth") == depth - 1).select("conv_id", "steps")
            left = left.drop("steps").join(earlier, "conv_id")

    one = F.lit(1).cast("long")
    unshared = rows.where(F.col("depth") > shared).select(
        *NODE,
        F.col("a").bitwiseXOR(F.col("own.a")).alias("parent_a"),
        F.col("b").bitwiseXOR(F.col("own.b")).alias("parent_b"),
        "conv_id",
        one.alias("n_convs"),
        (F.col("length") > F.col("depth")).cast("long").alias("n_children"),
        one.alias("n_leaves"),
        zero.alias("saved"),
    )
    nodes = unshared
    for level in levels:
        nodes = nodes.unionByName(level)
    return described(nodes, ends)


def described(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Adds the parents' conversations and the digests of those that end."""

    def name(a: str, b: str, depth: Column) -> Column:
        return F.concat_ws(".", F.hex(a), F.hex(b), depth)

    nodes = nodes.withColumn("parent", F.when(F.col("depth") > 0, name("parent_a", "parent_b", F.col("depth") - 1)))
    parents = nodes.where("n_children > 0").select(
        name("a", "b", F.col("depth")).alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children"
    )
    # Children are nodes, so at most 1 / HOT_SHARE parents have this share of them.
    many = parents.agg(F.sum("n_children")).first()[0] or 0
    hot = [r[0] for r in parents.where(F.col("n_children") >= max(2, many * HOT_SHARE)).select("parent").collect()]
    nodes = lookup_salting_hot_keys(nodes, parents.drop("n_children"), "parent", keys=hot)
    return nodes.join(ends_hashes(ends), NODE, "left").select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
