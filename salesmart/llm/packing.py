"""Packing of tokenised documents into training sequences without padding.

Each task packs its own documents, so nothing is shuffled. Full windows are
cut from long documents; the rests wait in a pool. For each window a subset-sum
over the lengths in the pool (a bit set of reachable sums, with the number of
rests of each length traced back) finds the rests that fill it closest to its
capacity; a gap is closed by cutting one more rest.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import binary

POOL = 1024  # rests that wait, or more while all together are shorter than a window
CACHED_WORDS = 700_000  # about 140 MB in each worker
COLUMNS = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


# A word of letters with punctuation behind it; apostrophes begin parts of their own.
PLAIN_WORD = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]*)")
# Byte-level vocabularies write printable bytes as themselves and number the others from 256.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


class Encoder:
    """Token ids as little-endian 32-bit numbers, for a tokenizer whose tokens
    never hold white space: then a text's ids are those of its words, each of
    which is encoded once while it stays in the cache.

    If the tokenizer lower-cases, and parts letters from punctuation, then the
    vocabulary is asked directly for plain words, without the slower general
    way; sample words tell whether both agree.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}
        samples = ["the", "thing,", "Maße.", "été!!", "ÑANDÚ", "señor***", "word|"]
        self.direct = all(self.plain(w) == x for w, x in zip(samples, self.general(samples), strict=True))

    def general(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch(words, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def plain(self, word: str) -> bytes | None:
        """The ids of a plain word, else none."""
        parts = PLAIN_WORD.fullmatch(word)
        if not parts or not parts[1].isalpha():
            return None
        if not word.isascii() and ("\u0130" in word or "\u03a3" in word or not is_normalized("NFC", word)):
            return None
        return self.part(parts[1].lower()) + (self.part(parts[2]) if parts[2] else b"")

    def part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            letters = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = self.parts[part] = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
        return ids

    def encode(self, text: bytes) -> bytes:
        words = text.split()
        new = set(words).difference(self.known)
        if new:
            if len(self.known) + len(new) > CACHED_WORDS:
                self.known.clear()
                self.parts.clear()
                new = set(words)
            rest = []
            for w in new:
                ids = self.plain(w.decode()) if self.direct else None
                if ids is None:
                    rest.append(w)
                else:
                    self.known[w] = ids
            if rest:
                self.known.update(zip(rest, self.general([w.decode() for w in rest]), strict=True))
        return b"".join(map(self.known.__getitem__, words))


@cache
def encoder(path: str) -> Encoder:
    """One for each worker, which keeps its words from task to task."""
    return Encoder(path)


class Piece(NamedTuple):
    row: tuple  # the document's id and number of tokens
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * length]), self._replace(start=self.start + length, ids=self.ids[4 * length :])


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to take, at most ``counts``, for the largest
    sum within ``capacity``."""
    reach, steps, mask = 1, [], (1 << (capacity + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, part = min(counts[length], capacity // length), 1
        while left:
            part = min(part, left)
            steps.append((length, part, reach))
            reach |= (reach << (length * part)) & mask
            left, part = left - part, part * 2
        if reach >> capacity:
            break
    total, taken = reach.bit_length() - 1, defaultdict(int)
    for length, part, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += part
            total -= length * part
    return taken


class Packer:
    """Takes documents and gives sequences: lists of pieces."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.size = self.waiting = 0  # rests in the pool, and their ids
        self.pool: dict[int, list[Piece]] = defaultdict(list)

    def put(self, piece: Piece) -> None:
        if piece.length:
            self.pool[piece.length].append(piece)
            self.size += 1
            self.waiting += piece.length

    def take(self, length: int) -> Piece:
        pieces = self.pool[length]
        piece = pieces.pop()
        if not pieces:
            del self.pool[length]
        self.size -= 1
        self.waiting -= length
        return piece

    def add(self, row: tuple, ids: bytes) -> Iterator[list[Piece]]:
        rest = Piece(row, 0, ids)
        while rest.length >= self.capacity:
            full, rest = rest.cut(self.capacity)
            yield [full]
        self.put(rest)
        if self.size > POOL:
            while self.size > POOL // 2 and self.waiting >= self.capacity:
                yield self.window(self.capacity)

    def window(self, capacity: int) -> list[Piece]:
        """One full sequence; the pool holds at least ``capacity`` ids."""
        first = self.take(max(self.pool))
        if first.length > capacity:
            first, rest = first.cut(capacity)
            self.put(rest)
        out, gap = [first], capacity - first.length
        for length, n in fullest({k: len(v) for k, v in self.pool.items()}, gap).items():
            out += [self.take(length) for _ in range(n)]
            gap -= length * n
        if gap:
            piece, rest = self.take(max(self.pool)).cut(gap)
            out.append(piece)
            self.put(rest)
        return out

    def close(self) -> Iterator[list[Piece]]:
        """The rest of the pool: full windows, then ever smaller powers of two."""
        while self.waiting:
            yield self.window(min(self.capacity, 1 << (self.waiting.bit_length() - 1)))


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """One row for each piece of a document of ``docs`` (``doc_id, text``).

    A document is its token ids and then ``end_id``; a null or empty text has
    that id alone. ``start`` counts the document's ids before the piece,
    ``offset`` those before it in its sequence. Sequences hold ``capacity``
    ids, a power of two, but for the last ones of each task, which hold smaller
    powers of two: none needs padding. ``ids_crc32`` is the checksum of the
    piece's ids as little-endian 32-bit numbers. Repeated rows are packed each;
    null ids are kept; further columns are ignored.

    The tokenizer's tokens must not hold white space. Its file must be found
    under the same path on all executors. The result depends on how the input
    is split into tasks: write it down before using it twice.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        packer, end = Packer(capacity), np.array([end_id], "<u4").tobytes()
        number, kind = TaskContext.get().partitionId() << 40, None

        def rows(sequences: Iterator[list[Piece]]) -> Iterator[tuple]:
            nonlocal number
            for pieces in sequences:
                offset = 0
                for p in pieces:
                    yield p.row[0], p.start, p.length, zlib.crc32(p.ids), p.row[1], number, offset
                    offset += p.length
                number += 1

        def table(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found, strict=True)) or [()] * 7
            arrays = [pa.array(columns[0], kind), *(pa.array(c, pa.int64()) for c in columns[1:])]
            return pa.RecordBatch.from_arrays(arrays, names=["doc_id", *(c.split()[0] for c in COLUMNS.split(", "))])

        for part in parts:
            kind, found = part.column(0).type, []
            for doc_id, text in zip(part.column(0).to_pylist(), binary(part.column(1)), strict=True):
                ids = encode(text) + end
                found += rows(packer.add((doc_id, len(ids) // 4), ids))
            yield table(found)
        if packer.size:
            yield table(list(rows(packer.close())))

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(batches, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {COLUMNS}")
