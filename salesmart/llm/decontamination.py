"""Benchmark passages in training documents, edited copies included.

Windows as long as a benchmark item are embedded by a random walk (at each
step the current word is written down, and a coin tossed for that step and word
decides whether to go on to the next word), which turns a small edit distance
into a small Hamming distance. Windows and items that agree on sampled places
of a walk are candidates; several walks reach the recall that is asked for.
Candidates are verified by exact word edit distance. Only windows that share an
unbroken run of words with an item are embedded: however the allowed edits fall,
they leave one.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.edits import prefix_distances
from salesmart.llm.licences import TO_WORDS
from salesmart.llm.text import BYTE_CODES, RollingHash, binary, chunks, joined, mixed

COPIES = 16  # edited copies of each item, on which the number of walks is set
SAMPLED = 3  # places of a walk that must agree
MAX_WALKS = 64
ITEMS_PER_SCAN = 20_000  # what is sent to the executors at a time
MIN_ITEM_WORDS = 5
LOW20 = np.uint64((1 << 20) - 1)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of the texts, and the text it stands in. Case
    and punctuation don't count."""
    data, starts = joined([t.translate(TO_WORDS) for t in texts])
    edges = np.flatnonzero(np.diff(np.r_[True, (data == 32) | (data == 10)]))
    words = RollingHash(BYTE_CODES[data]).of(edges[::2], edges[1::2])
    return words, np.searchsorted(starts, edges[::2], side="right") - 1


def walks(windows: np.ndarray, first: int, number: int) -> np.ndarray:
    """The sampled places of ``number`` walks over each row of ``windows``: a
    hash for each walk and row."""
    rows, n = windows.shape
    chance = [np.random.default_rng([k, n]) for k in range(first, first + number)]
    sampled = np.zeros((2 * n, number, 1), bool)
    for k, c in enumerate(chance):
        sampled[c.choice(2 * n, SAMPLED, replace=False), k] = True
    coins = np.stack([c.integers(0, 1 << 63, 2 * n, dtype=np.uint64) for c in chance], axis=1)[:, :, None]
    padded = np.c_[windows, np.zeros(rows, np.uint64)].ravel()
    end = np.arange(rows) * (n + 1) + n
    at = np.broadcast_to(end - n, (number, rows)).copy()
    keys = np.zeros((number, rows), np.uint64)
    for step in range(2 * n):
        word = padded[at]
        if sampled[step].any():
            keys = np.where(sampled[step], mixed(keys + word), keys)
        np.minimum(at + (mixed(word ^ coins[step]) >> np.uint64(63)).astype(np.int64), end, out=at)
    return keys


def runs_of(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = mixed(out + words[k : k + n])
    return out


def member(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is among ``known``, which is sorted and not empty."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


# By length, the places and hashes of the runs that documents share with items.
Shared = dict[int, tuple[np.ndarray, np.ndarray]]


class SameLength:
    """The items of one length in words, ready for the search."""

    def __init__(self, items: list[tuple], similarity: float, recall: float) -> None:
        self.ids, self.words = [i for i, _ in items], np.stack([w for _, w in items])
        self.length = self.words.shape[1]
        self.edits = math.floor((1 - similarity) * self.length + 1e-9)
        self.vocabulary = np.unique(self.words)
        # So many words in a row are left unchanged somewhere, however the edits fall.
        self.run = self.length // (self.edits + 1)
        self.runs = np.unique(np.concatenate([runs_of(w, self.run) for w in self.words]))
        self.keys: list[tuple[np.ndarray, np.ndarray]] = []
        # How often a walk finds an item with the most edits allowed decides how many walks it takes.
        changed = self._edited()
        found = np.zeros(len(changed), bool)
        while found.mean() < recall and len(self.keys) < MAX_WALKS:
            keys = walks(self.words, len(self.keys), 1)[0]
            found |= walks(changed, len(self.keys), 1)[0] == np.repeat(keys, COPIES)
            order = np.argsort(keys)
            self.keys.append((keys[order], order))
        # If so many walks don't reach the recall, all windows that may be close are verified.
        self.reached = found.mean() >= recall

    def _edited(self) -> np.ndarray:
        """Copies of each item with as many edits as allowed."""
        chance, out = np.random.default_rng(self.length), []
        for item in np.repeat(self.words, COPIES, 0).tolist():
            for _ in range(self.edits):
                at, kind = int(chance.integers(len(item))), int(chance.integers(3))
                item[at : at + (kind < 2)] = [int(chance.integers(1 << 62))] * (kind > 0)
            out.append((item + [0] * self.length)[: self.length])
        return np.array(out, np.uint64)

    def _sampled(self, starts: np.ndarray, windows: np.ndarray) -> set[tuple[int, int]]:
        """``start, item`` of the windows that agree with an item on a walk."""
        pairs = set()
        for key, (keys, order) in zip(walks(windows, 0, len(self.keys)), self.keys, strict=True):
            low, high = np.searchsorted(keys, key), np.searchsorted(keys, key, side="right")
            for k in np.flatnonzero(high > low).tolist():
                pairs.update((int(starts[k]), int(i)) for i in order[low[k] : high[k]])
        return pairs

    def _all(self, starts: np.ndarray, windows: np.ndarray) -> set[tuple[int, int]]:
        """``start, item`` of all windows that have the words of an item but for the edits."""
        pairs = set()
        for i, item in enumerate(self.words):
            close = member(np.unique(item), windows).sum(axis=1) >= self.length - self.edits
            pairs.update((start, i) for start in starts[close].tolist())
        return pairs

    def search(self, words: np.ndarray, doc: np.ndarray, shared: Shared) -> Iterator[tuple[int, int, int, int]]:
        """``start, item, length, distance`` of all windows close to an item."""
        n = self.length
        at, runs = shared[self.run]
        at = at[member(self.runs, runs)]
        if not len(at):
            return
        starts = np.unique((at[:, None] - np.arange(n - self.run + self.edits + 1)).ravel())
        starts = starts[starts >= 0]
        index = starts[:, None] + np.arange(n)
        inside = np.minimum(index, len(words) - 1)
        windows = np.where((index < len(words)) & (doc[inside] == doc[starts][:, None]), words[inside], np.uint64(0))
        # A close window has all words of the item but for the edits.
        close = member(self.vocabulary, windows).sum(axis=1) >= n - self.edits
        starts, windows = starts[close], windows[close]
        if not len(starts):
            return
        for start, item in sorted(self._sampled(starts, windows) if self.reached else self._all(starts, windows)):
            end = min(start + n + self.edits, int(np.searchsorted(doc, doc[start], side="right")))
            scores = list(prefix_distances(self.words[item].tolist(), words[start:end].tolist()))
            if min(scores) <= self.edits:
                yield start, item, scores.index(min(scores)), min(scores)


class Benchmark:
    def __init__(self, items: list[tuple], similarity: float, recall: float) -> None:
        words, owner = word_hashes([(text or "").encode() for _, text in items])
        lengths: dict[int, list] = defaultdict(list)
        for k, (item_id, _) in enumerate(items):
            own = words[np.searchsorted(owner, k) : np.searchsorted(owner, k, side="right")]
            if len(own) >= MIN_ITEM_WORDS:
                lengths[len(own)].append((item_id, own))
        self.classes = [SameLength(x, similarity, recall) for x in lengths.values()]
        self.runs = {}
        for run in {c.run for c in self.classes}:
            known = np.unique(np.concatenate([c.runs for c in self.classes if c.run == run]))
            marked = np.zeros(1 << 20, bool)  # a quick first look
            marked[known & LOW20] = True
            self.runs[run] = known, marked

    def shared(self, words: np.ndarray) -> Shared:
        out = {}
        for run, (known, marked) in self.runs.items():
            runs = runs_of(words, run)
            at = np.flatnonzero(marked[runs & LOW20])
            at = at[member(known, runs[at])]
            out[run] = at, runs[at]
        return out

    def find(self, texts: list[bytes]) -> list[tuple]:
        """``text number, item id, first word, words, distance``; of windows of
        an item that overlap, the closest."""
        if not self.classes:
            return []
        out = []
        for a, b in chunks(texts):
            words, doc = word_hashes(texts[a:b])
            first = np.searchsorted(doc, np.arange(b - a))
            shared = self.shared(words)
            for c in self.classes:
                best: dict[tuple, list] = defaultdict(list)
                for start, item, length, distance in c.search(words, doc, shared):
                    best[int(doc[start]), item].append((distance, start, length))
                for (d, item), found in best.items():
                    taken: list[tuple] = []
                    for distance, start, length in sorted(found):
                        if all(start >= s + n or start + length <= s for _, s, n in taken):
                            taken.append((distance, start, length))
                            out.append((a + d, c.ids[item], start - int(first[d]), length, distance))
        return out


def _scans(benchmark: DataFrame, similarity: float, recall: float) -> Iterator[Benchmark]:
    """The items in lots of a bounded size, ready for the search, one lot at a time."""
    rows = benchmark.select("item_id", F.col("text").cast("string"))
    lots = max(1, math.ceil(rows.count() / ITEMS_PER_SCAN))
    lot = F.pmod(F.xxhash64("item_id", "text"), F.lit(lots))
    for k in range(lots):
        yield Benchmark([tuple(r) for r in rows.where(lot == k).collect()], similarity, recall)


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, recall: float = 0.95) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, distance`` for each passage of
    ``docs`` (``doc_id, text``) whose word edit distance to an item of
    ``benchmark`` (``item_id, text``) is at most ``1 - similarity`` of the
    item's length.

    Unchanged passages are always found, edited ones with probability
    ``recall`` at least. Items of fewer than five words, null ones among them,
    match nothing, and null or empty texts have no passages. Repeated rows are
    reported each. The documents are read once for every 20,000 items.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    doc_type, item_type = (t.dataType.simpleString() for t in (rows.schema["doc_id"], benchmark.schema["item_id"]))
    out = None
    for items in _scans(benchmark, similarity, recall):
        sent = docs.sparkSession.sparkContext.broadcast(items)

        def search(parts: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for part in parts:
                found = sent.value.find(binary(part.column(1)))
                columns = list(zip(*found, strict=True)) or [()] * 5
                ids = part.column(0).take(pa.array(columns[0], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(c) if c else pa.nulls(0) for c in columns[1:])],
                    names=["doc_id", "item_id", "first_word", "n_words", "distance"],
                ).cast(pa.schema([("doc_id", ids.type), ("item_id", item_arrow), *((n, pa.int64()) for n in ("first_word", "n_words", "distance"))]))

        item_arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[item_type]
        part = rows.mapInArrow(
            search, f"doc_id {doc_type}, item_id {item_type}, first_word long, n_words long, distance long"
        )
        out = part if out is None else out.union(part)
    return out


def drop_leaked(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, recall: float = 0.95) -> DataFrame:
    """``docs`` without the rows that ``find_leaks`` reports; all columns stay."""
    for items in _scans(benchmark, similarity, recall):
        sent = docs.sparkSession.sparkContext.broadcast(items)

        def clean(parts: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for part in parts:
                leaked = np.zeros(part.num_rows, bool)
                leaked[[f[0] for f in sent.value.find(binary(part.column("text")))]] = True
                yield part.filter(pa.array(~leaked))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
