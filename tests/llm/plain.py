"""Slow, plain versions of what the text operators compute, as a yardstick."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def quality_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, repeated_lines, len(covered), failed


def _spans(text: str, pattern: str, fits) -> list[tuple[int, int]]:
    return [m.span() for m in re.finditer(pattern, text) if fits(m)]


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def personal_data(text: str | None) -> dict[str, list[tuple[int, int]]]:
    text = text or ""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    return {
        "email": _spans(text, r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": _spans(
            text, r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))
        ),
        "card": _spans(text, r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": _spans(text, r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }


def secrets(text: str | None) -> list[tuple[int, int, str]]:
    text = text or ""
    assign = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = {
        "assign": _spans(text, assign, lambda m: len(m[2]) >= 8),
        "access": _spans(text, r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        "hex": _spans(text, r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
    }
    order = list(found)
    spans = [(a, order.index(k), b) for k, x in found.items() for a, b in x]
    return [(a, b, order[k]) for a, k, b in sorted(spans)]


def removed_repeats(texts: list[str | None], length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\x01" * length
        runs = len(re.findall(b"\x01+", gone))
        kept = bytes(c for c, g in zip(t, gone, strict=True) if not g)
        out.append((len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def fingerprint(text: str | None, shingle: int) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids: list[int], near) -> dict[int, int]:
    """The smallest id that each can reach over pairs of positions for which ``near`` holds."""
    links = defaultdict(set)
    for i in range(len(ids)):
        for j in range(i):
            if near(i, j):
                links[i].add(j)
                links[j].add(i)
    low: dict[int, int] = {}
    for start in sorted(range(len(ids)), key=lambda i: ids[i]):
        waiting = [start]
        while waiting:
            i = waiting.pop()
            if i not in low:
                low[i] = ids[start]
                waiting += links[i]
    return {ids[i]: x for i, x in low.items()}


def edit_distance(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def licences(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        n = len(phrase.split())
        found = [i for i in range(len(words) - n + 1) if words[i : i + n] == phrase.split()]
        places += found
        labels |= {label} if found else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))
