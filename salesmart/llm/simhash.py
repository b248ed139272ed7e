"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Two fingerprints at most ``r`` bits apart agree on at least one of ``r + 1``
blocks of bits. A tile holds fingerprints that agree on a block; in it numpy
compares all of them by exclusive-or and bit counts, and skips parts of the
tile whose numbers of set bits lie more than ``r`` apart. A block value that
many fingerprints share is cut into several tiles, which are compared in pairs
by different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import components
from salesmart.llm.text import binary
from salesmart.llm.tiles import compare_groups
from salesmart.operators.util import materialize

TILE = 4096
SIDE = 512  # of the part of a tile that is compared at once


def fingerprint(text: bytes, shingle: int) -> int:
    """A bit is set if it is set in over half the hashes of the word shingles
    (repeats count). Letters A-Z are lower-cased; fewer words than ``shingle``
    are one shingle; no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle, len(words))
    starts = np.r_[0, ends[:-1] + 1][: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], 42) for a, b in zip(starts, ends[width - 1 :].tolist(), strict=True)]
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 20_000):
        part = np.array(hashes[k : k + 20_000], ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, bits``: the fingerprint of each row as a signed long."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            bits = np.array([fingerprint(t, shingle) for t in binary(part.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(batches, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, bits long")


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked members, and all linked to them so far, one label: the
    smallest index."""
    while True:
        x, y = labels[a], labels[b]
        if (x == y).all():
            return
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def tile_links(bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``radius`` bits in one tile: at
    most one for each fingerprint."""
    ones = np.bitwise_count(bits)
    order = np.argsort(ones, kind="stable")
    bits, ones = bits[order], ones[order].astype(np.int16)
    labels = np.arange(len(bits))
    for i in range(0, len(bits), SIDE):
        last = ones[min(i + SIDE, len(bits)) - 1]
        for j in range(i, len(bits), SIDE):
            if ones[j] - last > radius:
                break
            near = np.bitwise_count(bits[i : i + SIDE, None] ^ bits[None, j : j + SIDE]) <= radius
            a, b = np.nonzero(near)
            if len(a) > len(near) or i != j:
                merge(labels, a + i, b + j)
    linked = np.flatnonzero(labels != np.arange(len(bits)))
    return bits[linked], bits[labels[linked]]


def links(distinct: DataFrame, radius: int) -> DataFrame:
    """``a, b``: links between the distinct fingerprints ``bits`` from which
    every group within ``radius`` bits can be told."""
    n = radius + 1
    cuts = [64 * k // n for k in range(n + 1)]
    blocks = F.array(
        *(
            F.struct(F.lit(k).alias("block"), F.shiftrightunsigned("bits", lo).bitwiseAND((1 << (hi - lo)) - 1).alias("value"))
            for k, (lo, hi) in enumerate(zip(cuts, cuts[1:], strict=False))
        )
    )
    parts = distinct.select("bits", F.explode(blocks).alias("key"))
    parts = materialize(parts.select("bits", F.xxhash64("key.block", "key.value").alias("group")))

    def compare(table: pa.Table) -> pa.Table:
        tile, bits = (table.column(k).to_numpy() for k in ("tile", "bits"))
        order = np.argsort(tile, kind="stable")
        tile, bits = tile[order], bits[order].view(np.uint64)
        ends = np.r_[np.flatnonzero(np.diff(tile)) + 1, len(tile)]
        found = [tile_links(bits[a:b], radius) for a, b in zip(np.r_[0, ends[:-1]], ends, strict=True) if b - a > 1]
        a, b = (np.concatenate([np.zeros(0, np.uint64), *(f[k] for f in found)]).view(np.int64) for k in (0, 1))
        return pa.table({"a": a, "b": b})

    return compare_groups(parts, "bits", TILE, compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs``
    (``doc_id, text``).

    Rows whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id that can be reached over links. Null
    and empty texts have fingerprint zero and are linked like others. Repeated
    rows stay. A row with a null id takes part; if all ids of its component
    are null, so is ``component_id``. Further columns are ignored.
    """
    rows = materialize(fingerprints(docs, shingle))
    distinct = materialize(rows.groupBy("bits").agg(F.min("doc_id").alias("first")))
    roots = components(links(distinct.select("bits"), radius)).withColumnRenamed("node", "bits")
    rooted = materialize(distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("bits", "component_id")
    text = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return rows.join(named, "bits").select("doc_id", text.alias("fingerprint"), "component_id")
