"""Removal of repeated and nearly repeated lines across a corpus.

A line of length ``n`` is cut into one segment more than edits are allowed, so
a line within that many edits holds at least one of them unchanged. The index
has the segments of each distinct line by length and number; a line looks up
only the substrings that can stand opposite a segment of a line as long or a
little shorter. Candidates are verified by bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from salesmart.llm.components import components
from salesmart.llm.edits import within
from salesmart.llm.tiles import compare_groups
from salesmart.operators.joins import broadcast_if_small
from salesmart.operators.util import materialize

LINES_AT_ONCE = 1000
TILE = 512  # lines that share a segment and are compared in one task


def cut(length: int, parts: int) -> list[tuple[int, int]]:
    """Start and size of each segment of a line; the last ones may be longer
    by one."""
    size, longer = divmod(length, parts)
    sizes = [size + (k >= parts - longer) for k in range(parts)]
    return [(sum(sizes[:k]), s) for k, s in enumerate(sizes)]


@lru_cache(20_000)
def lookups(length: int, edits: int) -> list[tuple[int, int, int, int]]:
    """``seed, start, size, own`` of the substrings of a line that are compared
    with segments; ``own`` marks the line's own segments. The seed tells the
    length of the other line and the number of the segment."""
    out = []
    for other in range(max(edits + 1, length - edits), length + 1):
        shift = length - other
        for k, (start, size) in enumerate(cut(other, edits + 1)):
            seed = other * (edits + 1) + k
            after = edits - k
            low = max(start - k, start + shift - after, 0)
            high = min(start + k, start + shift + after, length - size)
            out += [(seed, at, size, int(other == length and at == start)) for at in range(low, high + 1)]
    return out


def _segments(lines: DataFrame, edits: int) -> DataFrame:
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        # A line has up to hundreds of substrings to look up, so few lines at a time.
        for part in (b.slice(k, LINES_AT_ONCE) for b in parts for k in range(0, b.num_rows, LINES_AT_ONCE)):
            keys, found, owners, own = part.column(0).to_pylist(), [], [], []
            for key, text in dict(zip(keys, part.column(1).to_pylist(), strict=True)).items():
                plan = lookups(len(text), edits)
                found += [digest(text[at : at + size].encode(), seed) for seed, at, size, _ in plan]
                owners += [key] * len(plan)
                own += [mine for *_, mine in plan]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(found, np.uint64).view(np.int64)), pa.array(owners, pa.int64()), pa.array(own, pa.int8())],
                names=["segment", "line", "own"],
            )

    return lines.mapInArrow(batches, "segment long, line long, own byte")


def near_groups(texts: list[str], edits: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``edits`` edits of each other: a
    text that is close to one member of a group isn't compared with the rest."""
    codes = [np.frombuffer(t.encode("utf-32-le"), np.uint32) % 64 for t in texts]
    letters = np.array([np.bincount(c, minlength=64) for c in codes], np.int32)
    group, links = np.arange(len(texts)), []
    for i, text in enumerate(texts):
        # An edit changes at most two of the counts, each by one.
        for j in np.flatnonzero(np.abs(letters[:i] - letters[i]).sum(axis=1) <= 2 * edits).tolist():
            if group[j] != group[i] and within(text, texts[j], edits):
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def split_large(members: DataFrame, edits: int) -> DataFrame:
    """``members`` (``group, line, text``) with very large groups split so that
    lines within ``edits`` edits still share a group.

    An edit changes the counts of at most two characters. With the characters
    dealt into one class more than that allows, some class has equal counts in
    both lines, so the new groups are the lines with equal counts in a class.
    """
    classes = 2 * edits + 1
    large = materialize(members.groupBy("group").count().where(F.col("count") > classes * TILE).select("group"))
    if large.isEmpty():
        return members
    large, _ = broadcast_if_small(large)
    of_class = lambda k: F.filter(F.split("text", ""), lambda c: F.pmod(F.xxhash64(c), F.lit(classes)) == k)
    keys = F.array(*(F.xxhash64("group", F.lit(k), F.array_join(F.array_sort(of_class(k)), "")) for k in range(classes)))
    marked = members.join(large.withColumn("_large", F.lit(True)), "group", "left")
    groups = F.when(F.col("_large"), keys).otherwise(F.array("group"))
    return materialize(marked.select(F.explode(groups).alias("group"), "line", "text"))


def near_lines(lines: DataFrame, edits: int) -> DataFrame:
    """``a, b``: links between different lines (``line``, the line's key;
    ``text``) from which all groups of lines within ``edits`` edits can be told."""
    segments = _segments(lines, edits)
    shared = segments.groupBy("segment").agg(
        F.max("own").alias("indexed"), F.min("line").alias("low"), F.max("line").alias("high")
    )
    shared, _ = broadcast_if_small(materialize(shared.where("indexed = 1 and low <> high").select("segment")))
    members = materialize(segments.join(shared, "segment").select(F.col("segment").alias("group"), "line").distinct())
    asked, _ = broadcast_if_small(materialize(members.select("line").distinct()))
    texts = materialize(lines.join(asked, "line").dropDuplicates(["line"]))

    def compare(table: pa.Table) -> pa.Table:
        tiles: dict[int, list[tuple[int, str]]] = defaultdict(list)
        for tile, line, text in zip(*(table[c].to_pylist() for c in ("tile", "line", "text")), strict=True):
            tiles[tile].append((line, text))
        found = set()
        for members in tiles.values():
            members.sort(key=lambda m: m[1])
            found.update((members[i][0], members[j][0]) for i, j in near_groups([t for _, t in members], edits))
        return pa.table({k: pa.array([x[n] for x in found], pa.int64()) for n, k in enumerate("ab")})

    return compare_groups(split_large(members.join(texts, "line"), edits), "line", TILE, compare, "a long, b long")


def repeated_lines(rows: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """``row, repeats``: numbers of the lines in each row that repeat an
    earlier line of ``rows`` (``row, doc_id, text``), exactly or nearly."""
    lines = rows.select("row", "doc_id", F.posexplode(F.split("text", "\n")).alias("number", "text"))
    lines = lines.where(F.length("text") >= min_chars).withColumn("line", F.xxhash64("text"))
    places = materialize(lines.select("row", "doc_id", "number", "line"))
    first = places.groupBy("line").agg(F.min(F.struct("doc_id", "row", "number")).alias("first"))
    roots = components(near_lines(lines.select("line", "text"), edits)).withColumnRenamed("node", "line")
    first = materialize(first.join(roots, "line", "left").withColumn("root", F.coalesce("root", "line")))
    kept = first.groupBy("root").agg(F.min("first").alias("kept"))
    kept = first.join(kept, "root").select("line", "kept.row", "kept.number")
    kept = kept.select("line", F.col("row").alias("kept_row"), F.col("number").alias("kept_number"))
    again = places.join(kept, "line").where("row <> kept_row or number <> kept_number")
    return again.groupBy("row").agg(F.collect_set("number").alias("repeats"))


def drop_repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 20) -> DataFrame:
    """``docs`` (any columns, ``doc_id`` and ``text`` among them) with every
    line removed from ``text`` that repeats a line of a document with a smaller
    id, or an earlier line of its own, within ``edits`` edits. The numbers of
    the removed lines stand in the new column ``removed_lines``.

    Chains count: two lines belong together if further lines lead from one to
    the other. Lines under ``min_chars`` characters stay. Null texts stay null,
    empty ones empty. Rows with equal id and text keep the same lines; rows
    with null ids come first.
    """
    row = F.xxhash64("doc_id", "text").alias("row")
    rows = docs.select(row, "doc_id", F.col("text").cast("string").alias("text"))
    # The document stays in one column, so its columns may have any names.
    whole = docs.drop("removed_lines").select(row, F.struct("*").alias("doc"))
    found = whole.join(repeated_lines(rows, edits, min_chars), "row", "left").select("doc", "repeats")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            columns = dict(zip(part["doc"].type.names, part["doc"].flatten(), strict=True))
            texts, removed = columns["text"].to_pylist(), part["repeats"].to_pylist()
            for k, numbers in enumerate(removed):
                if numbers:
                    gone = set(numbers)
                    texts[k] = "\n".join(x for i, x in enumerate(texts[k].split("\n")) if i not in gone)
            columns["text"] = pa.array(texts, pa.string())
            columns["removed_lines"] = pa.array([sorted(x or ()) for x in removed], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    schema = docs.drop("removed_lines").schema.add("removed_lines", ArrayType(IntegerType()))
    return found.mapInArrow(batches, schema)
