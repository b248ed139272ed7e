"""Exact token counts of every prefix of a text.

A byte-pair encoding of a longer text keeps the tokens of a shorter one but for
the last few, so the counts follow from a recurrence: the encoding of a prefix
is that of an earlier prefix and one more token. Which token that is follows
from the merges alone: two neighbours stay apart in the encoding of the whole
exactly if no merge across their boundary comes before the merges that made
them. Each word is counted once for each worker; a text's counts are the sums
over its words.

The counts answer how many tokens a truncated text has, and where to cut it for
a budget of tokens, without encoding it again.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache
from itertools import accumulate, pairwise
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import chunks

END = "</w>"  # marks a token that ends a part of a text
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
OTHER_SPACE = re.compile(f"[{SPACE}]".replace(" ", ""))
SPACE_STEP = array("i", [0]).tobytes()
SUFFIX = "'(?:s|t|re|ve|m|ll|d)"
ASCII_PART = re.compile(rf"(?P<suffix>{SUFFIX})|[a-z]+|[0-9]|[^a-z0-9]+")
PART = regex.compile(rf"(?P<suffix>{SUFFIX})|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
# Byte-level vocabularies write printable bytes as themselves and number the others from 256.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
LETTERS = {b: chr(b) for b in PRINTABLE} | {
    b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in PRINTABLE)
}
BATCH_BYTES = 1_000_000
CACHE_BYTES = 128_000_000  # of each of two caches in a worker
CACHED_PAIRS = 1 << 18
KNOWN_PREFIXES = 400_000
SHARED = 24  # letters up to which parts share their prefixes


class Merges:
    """The merges of a vocabulary, by rank, and what they leave apart."""

    def __init__(self, merges: list) -> None:
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.made = {a + b: (rank, a, b) for (a, b), rank in self.ranks.items()}
        self.begun = {t[:n] for t in (x.removesuffix(END) for x in self.made) for n in range(1, len(t) + 1)}
        self.apart = lru_cache(CACHED_PAIRS)(self.stay_apart)
        self.whole = cache(self.stays_whole)
        self.states: dict[str, tuple] = {}
        self.forget()

    def forget(self) -> None:
        """Drops the prefixes of earlier parts."""
        self.known = {"": (None, "", "", 0, 0)}

    def stay_apart(self, a: str, b: str, until: float = float("inf")) -> bool:
        """Whether no merge before rank ``until`` crosses the boundary of the
        neighbours ``a`` and ``b``. Undoes their merges, the latest first, and
        looks at each pair of pieces that meet at the boundary on the way."""
        joins_a = joins_b = until
        while True:
            rank = self.ranks.get((a, b))
            if rank is not None and rank < joins_a and rank <= joins_b and rank < until:
                return False
            rank_a, _, right = self.made.get(a, (-1, "", ""))
            rank_b, left, _ = self.made.get(b, (-1, "", ""))
            if rank_a > rank_b:
                joins_a, a = rank_a, right
            elif rank_b >= 0:
                joins_b, b = rank_b, left
            else:
                return True

    def stays_whole(self, token: str) -> bool:
        """Whether the token's own text is encoded as this one token."""
        if token not in self.made:
            return len(token.removesuffix(END)) == 1
        rank, a, b = self.made[token]
        return self.whole(a) and self.whole(b) and self.stay_apart(a, b, rank)

    def state(self, seen: str) -> tuple[str, list, list]:
        """The longest end of ``seen`` that begins a token, and the tokens that
        end there with their lengths, inside a part and at its end."""
        rest = seen
        while len(rest) > 1 and rest not in self.begun:
            rest = rest[1:]
        ends = [(rest[k:], len(rest) - k) for k in range(len(rest))]
        inner = [(t, n) for t, n in ends if self.whole(t)]
        final = [(t + END, n) for t, n in ends if self.whole(t + END)]
        self.states[seen] = rest, inner, final
        return self.states[seen]

    def steps(self, letters: str) -> list[int]:
        """By how much each letter of a part changes the number of tokens.

        Continues from the longest prefix that an earlier part has had. A known
        prefix is a tuple: the prefix without its last letter, its longest end
        that begins a token, its last token and its number of tokens if more
        letters follow, and its number of tokens if it ends the part.
        """
        known, states, joined = self.known, self.states, self.joined
        start = min(len(letters), SHARED)
        while letters[:start] not in known:
            start -= 1
        at = known[letters[:start]]
        for end in range(start + 1, len(letters) + 1):
            seen = at[1] + letters[end - 1]
            seen, inner, final = states.get(seen) or self.state(seen)
            at = (at, seen, *joined(at, inner), joined(at, final)[1])
            if end <= SHARED:
                known[letters[:end]] = at
        counts = []
        while at:
            counts.append(at[4])
            at = at[0]
        return [b - a for b, a in pairwise(counts)][::-1]

    def joined(self, at: tuple, tokens: list) -> tuple[str, int]:
        """The one of ``tokens``, all of which end a letter behind ``at``, that
        the encoding has as its last, and how many it then has."""
        for token, length in tokens:
            before = at
            for _ in range(length - 1):
                before = before[0]
            if before[0] is None or self.apart(before[2], token):
                return token, before[3] + 1
        raise ValueError("the vocabulary lacks a letter")


class Remembered(dict):
    """Results of ``compute`` by text, all dropped when they hold too much."""

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        self.compute, self.size = compute, 0

    def __missing__(self, text: str) -> bytes:
        if self.size > CACHE_BYTES:
            self.clear()
            self.size = 0
        found = self[text] = self.compute(text)
        self.size += 200 + 5 * len(text)
        return found


class PrefixCounter:
    """Token counts of prefixes, for a tokenizer file of the ``tokenizers``
    library with byte-level merges, word ends, lower-casing and no tokens that
    hold white space."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        if model.get("end_of_word_suffix") != END:
            raise ValueError(f"{path} isn't a vocabulary with word ends")
        self.merges = Merges(model["merges"])
        names = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(names) or "(?!)")
        self.parts, self.words = Remembered(self.part), Remembered(self.word)

    def part(self, part: str) -> bytes:
        """By how much each character of a part changes the count, as 32-bit numbers."""
        if len(self.merges.known) > KNOWN_PREFIXES:
            self.merges.forget()
        if part.isascii():
            return array("i", self.merges.steps(part)).tobytes()
        letters = [c.encode().decode("latin-1").translate(LETTERS) for c in part]
        counts = [0, *accumulate(self.merges.steps("".join(letters)))]
        return steps(counts[n] for n in accumulate(map(len, letters), initial=0))

    def word(self, word: str) -> bytes:
        """The same of a word without white space, and of a space behind it."""
        if self.added.search(word) or not word.isascii() and ("İ" in word or not is_normalized("NFC", word)):
            # A later character may change earlier ones: ask for each prefix.
            prefixes = [word[:k] for k in range(len(word) + 1)]
            found = [len(e.ids) for e in self.tokenizer.encode_batch(prefixes, add_special_tokens=False)]
            return steps(found) + SPACE_STEP
        out, parts = [], ASCII_PART if word.isascii() else PART
        for part in parts.finditer(word.replace("Σ", "σ").lower()):
            found = self.parts[part[0]]
            if part["suffix"] and len(part[0]) > 2:
                # Cut short, it is an apostrophe and a letter.
                found = steps([0, 1, 2, sum(array("i", found))])
            out.append(found)
        return b"".join(out) + SPACE_STEP

    def counts(self, text: str) -> np.ndarray:
        """The number of tokens of each prefix of ``text``, from the first character on."""
        words = OTHER_SPACE.sub(" ", text).split(" ")
        found = np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)
        return np.cumsum(found[:-1], dtype=np.int32)


def steps(counts: Iterable[int]) -> bytes:
    return array("i", [b - a for a, b in pairwise(counts)]).tobytes()


@cache
def counter(path: str) -> PrefixCounter:
    """One for each worker, which keeps its words from task to task."""
    return PrefixCounter(path)


def prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, counts`` for each row of ``docs`` (``doc_id, text``).

    ``counts`` is an array with one entry for each character: how many tokens
    the text has up to and including it. ``n_tokens`` is the last one. A null
    text is taken as empty; an empty one has no entries and no tokens. Repeated
    rows are counted each, null ids are kept, further columns are ignored.
    Nothing is added to a text; the names of special tokens in it count as one
    token each.

    The tokenizer's file must be found under the same path on all executors.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(tokenizer_path).counts
        for part in parts:
            texts = [t or "" for t in part.column(1).to_pylist()]
            sizes = [len(t.encode()) for t in texts]
            for start, end in chunks(texts, BATCH_BYTES):
                found = [count(t) for t in texts[start:end]]
                offsets = np.cumsum([0, *map(len, found)])
                values = pa.array(np.concatenate(found), pa.int32())
                totals = [int(c[-1]) if len(c) else 0 for c in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0)[start:end],
                        pa.array(sizes[start:end], pa.int64()),
                        pa.array(totals, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values),
                    ],
                    names=["doc_id", "n_bytes", "n_tokens", "counts"],
                )

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(batches, f"doc_id {kind}, n_bytes long, n_tokens long, counts array<int>")


def tokens_before(counts: str | Column, length: int | Column) -> Column:
    """How many tokens the first ``length`` characters have."""
    counts = F.col(counts) if isinstance(counts, str) else counts
    length = F.least(F.lit(length) if isinstance(length, int) else length, F.size(counts))
    return F.when(length < 1, F.lit(0)).otherwise(F.try_element_at(counts, length))


def longest_within(counts: str | Column, budget: int | Column) -> Column:
    """How many characters the longest prefix of at most ``budget`` tokens has."""
    budget = F.lit(budget) if isinstance(budget, int) else budget
    return F.coalesce(F.array_max(F.transform(counts, lambda n, i: F.when(n <= budget, i + 1))), F.lit(0))
