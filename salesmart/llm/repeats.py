"""Removal of long byte strings that occur more than once in a corpus.

Prefix-free parsing: a rolling hash triggers the ends of phrases at the same
places wherever the same text stands, so a repetitive corpus has few distinct
phrases. Here every 400-byte window belongs to one trigger, the position with
the lowest hash in it, and neighbouring windows of one trigger make a phrase.

1. The dictionary counts the distinct phrases. A phrase that occurs twice is
   repeated as a whole.
2. Phrases that share their trigger but differ, as at both ends of a repeated
   passage, are cut into smaller and smaller cells at fixed distances from the
   trigger, one copy of each. The same count settles most cells, and in the end
   single windows.
3. Each document's repeated windows are joined into spans and removed.

Positions, counts and hashes are shuffled. Texts move once, for the removal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import BYTE_CODES, RollingHash, binary, chunks, joined, mixed
from salesmart.operators.joins import broadcast_if_small
from salesmart.operators.util import materialize

TRIGGER = 64  # bytes that a trigger's hash covers
CELLS = (64, 8, 1)  # windows in a cell, from round to round
LOW32 = np.uint64(0xFFFFFFFF)


def window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    blocks = -(-len(keys) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keys)] = keys
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    back = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(keys) - width + 1
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def contents(hashes: RollingHash, first: np.ndarray, last: np.ndarray, trigger: np.ndarray, length: int) -> np.ndarray:
    """A hash of all text under the windows from ``first`` up to ``last``, and
    of where they stand beside the trigger."""
    place = (trigger - first).astype(np.uint64) << np.uint64(32) | (last - first).astype(np.uint64)
    return mixed(hashes.of(first, last + length - 1) + mixed(place))


def cells(text: bytes, spans: list[dict], length: int, size: int) -> tuple[np.ndarray, ...]:
    """The windows of ``spans`` in cells of ``size`` windows, with the columns
    of ``phrases``. Cells as far from the same trigger have one key if the text
    that all their windows cover is equal."""
    hashes = RollingHash(BYTE_CODES[np.frombuffer(text, np.uint8)])
    start, end, trigger = (np.array([s[k] for s in spans], np.int64) for k in ("start", "end", "trigger"))
    sizes = end - start
    of = np.repeat(np.arange(len(spans)), sizes)
    window = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + start[of]
    cell = (trigger[of] - window) // size
    first = np.flatnonzero(np.r_[True, (cell[1:] != cell[:-1]) | (of[1:] != of[:-1])])
    last = np.r_[first[1:], len(window)] - 1
    trigger, cell = trigger[of[first]], cell[first]
    first, last = window[first], window[last] + 1
    common = trigger - cell * size
    key = mixed(hashes.of(common, common - size + 1 + length) + mixed(cell.astype(np.uint64)))
    return first, last, trigger, key, contents(hashes, first, last, trigger, length)


def phrases(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """``text number, start, end, trigger, key, content`` of each phrase: its
    first window starts at ``start``, its last before ``end``, ``trigger`` is
    the trigger's place. Phrases with one trigger have one key, and equal
    phrases equal contents."""
    data, starts = joined(texts)
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64,) * 4 + (np.uint64,) * 2)
    hashes = RollingHash(BYTE_CODES[data])
    at = np.arange(len(data) - TRIGGER + 1)
    grams = hashes.of(at, at + TRIGGER)
    # The position stands in the lower half, so the first of equal hashes is the least.
    least = window_minima((grams & ~LOW32) | at.astype(np.uint64), length - TRIGGER + 1)
    trigger = (least & LOW32).astype(np.int64)
    window = np.arange(len(trigger))
    doc = np.searchsorted(starts, window, side="right") - 1
    whole = window + length < starts[doc + 1]  # the line feed behind each text isn't part of it
    new = np.r_[True, (trigger[1:] != trigger[:-1]) | (doc[1:] != doc[:-1]) | (whole[1:] != whole[:-1])]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(window)]
    first, last = first[whole[first]], last[whole[first]]
    doc, trigger = doc[first], trigger[first]
    content = contents(hashes, first, last, trigger, length)
    return doc, first - starts[doc], last - starts[doc], trigger - starts[doc], grams[trigger], content


COLUMNS = "row long, start long, end long, trigger long, key long, content long"


def _batch(row: pa.Array, columns: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [row, *(pa.array(c.view(np.int64)) for c in columns)], names=[c.split()[0] for c in COLUMNS.split(", ")]
    )


def _parse(rows: DataFrame, length: int) -> DataFrame:
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = binary(part["text"])
            for a, b in chunks(texts):
                doc, *columns = phrases(texts[a:b], length)
                yield _batch(part["row"].take(pa.array(doc + a)), columns)

    return rows.mapInArrow(batches, COLUMNS)


def _cut(rows: DataFrame, length: int, size: int) -> DataFrame:
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row, text, spans in zip(part["row"].to_pylist(), binary(part["text"]), part["spans"].to_pylist(), strict=True):
                columns = cells(text, spans, length, size)
                yield _batch(pa.array(np.full(len(columns[0]), row)), columns)

    return rows.mapInArrow(batches, COLUMNS)


def _removed(rows: DataFrame, length: int, id_type: str) -> DataFrame:
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found: list[tuple] = []
            for text, spans in zip(binary(part["text"]), part["spans"].to_pylist(), strict=True):
                kept, upto, removed, runs = [], 0, 0, 0
                run_end = -1
                for span in sorted((s["start"], s["end"] + length - 1) for s in spans or ()):
                    start, end = max(span[0], upto), max(span[1], upto)
                    runs += span[0] > run_end
                    run_end = max(run_end, span[1])
                    kept.append(text[upto:start])
                    removed, upto = removed + end - start, end
                kept.append(text[upto:])
                found.append((len(text), removed, runs, b"".join(kept)))
            columns = list(zip(*found, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    *(pa.array(c, pa.int64()) for c in columns[:3]),
                    pa.array([hashlib.sha256(x).hexdigest() for x in columns[3]], pa.string()),
                ],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    return rows.mapInArrow(
        batches, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def repeated_spans(rows: DataFrame, length: int) -> DataFrame:
    """``row, spans`` for the rows of ``rows`` (``row``, a key; ``text``) that
    hold repeated windows: ranges of their starts, ``end`` exclusive."""
    parts, found = materialize(_parse(rows, length)), None
    for size in (*CELLS, None):
        dictionary = parts.groupBy("key", "content").agg(
            F.count("*").alias("n"), F.min(F.struct("row", "start", "end", "trigger")).alias("one")
        )
        dictionary = materialize(dictionary)
        repeated = parts.join(dictionary.where("n > 1").select("key", "content"), ["key", "content"], "left_semi")
        repeated = repeated.select("row", "start", "end")
        found = repeated if found is None else found.union(repeated)
        if size:
            # Contents that differ under one key may still share some windows; one copy of each is enough to tell.
            unsettled = dictionary.groupBy("key").agg(F.count("*").alias("contents"), F.min("n").alias("least"))
            unsettled = unsettled.where("contents > 1 and least = 1")
            spans = dictionary.join(unsettled, "key", "left_semi").select("one.*").groupBy("row")
            spans = materialize(spans.agg(F.collect_list(F.struct("start", "end", "trigger")).alias("spans")))
            parts = materialize(_cut(rows.join(broadcast_if_small(spans)[0], "row"), length, size))
    return found.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for each row of
    ``docs`` (``doc_id, text``), the text taken as UTF-8.

    Every byte is removed that lies in a string of ``length`` bytes which also
    starts anywhere else, in the same text or another one; strings are judged
    on the input. ``n_spans`` counts the runs removed, ``kept_sha256`` is the
    checksum of the rest. A null text is an empty one; a repeated row repeats
    all of its text; further columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(rows.select("row", "text"), length)
    return _removed(rows.join(spans, "row", "left"), length, rows.schema["doc_id"].dataType.simpleString())
