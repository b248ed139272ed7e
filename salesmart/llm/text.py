"""Vectorised helpers over UTF-8 text, used inside Arrow tasks.

Texts are handled as bytes. ``chunks`` bounds how much text a task looks at
in one go, so that its memory depends on the longest text, not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 256_000
MASK64 = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
# A fixed pseudo-random odd number for each byte value.
BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE ** i`` and ``BASE ** -i`` modulo 2**64 for ``i < n``."""
    found = _powers
    if len(found[0]) < n:
        steps = np.full((2, max(n, 2 * CHUNK_BYTES)), [[BASE], [BASE_INVERSE]], np.uint64)
        steps[:, 0] = 1
        found = np.multiply.accumulate(steps, axis=1, out=steps)
        if n <= 2 * CHUNK_BYTES:  # those of a longer text are not kept
            _powers[:] = found
    return found[0][:n], found[1][:n]


class RollingHash:
    """64-bit polynomial hashes of any span of ``data`` in constant time each.

    Equal spans have equal hashes wherever they stand.
    """

    def __init__(self, codes: np.ndarray) -> None:
        up, self.down = powers(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def binary(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null gives an empty text."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of at most ``limit`` bytes together; a
    longer text has a range of its own."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, a line feed after each, and where each starts
    (with one more entry for the end)."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    return data, starts


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs at least twice."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:]] |= same
    out[order[:-1]] |= same
    return out
