"""Bit-parallel edit distance: one machine-word operation handles a whole
column of the distance table, however long the pattern."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence


def prefix_distances(pattern: Sequence[Hashable], other: Sequence[Hashable]) -> Iterator[int]:
    """Edit distance of ``pattern`` to each beginning of ``other``, from the
    empty one to the whole."""
    n = len(pattern)
    score = n
    yield score
    if not n:
        yield from range(1, len(other) + 1)
        return
    where: dict[Hashable, int] = defaultdict(int)
    for i, x in enumerate(pattern):
        where[x] |= 1 << i
    full, top = (1 << n) - 1, 1 << (n - 1)
    up, down = full, 0  # the vertical steps of +1 and of -1 in the current column
    for x in other:
        same = where.get(x, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (full & ~(level | up)), up & level
        score += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1 | 1) & full, fall << 1 & full
        up, down = fall | (full & ~(level | rise)), rise & level
        yield score


def within(a: Sequence[Hashable], b: Sequence[Hashable], limit: int) -> bool:
    """Whether the edit distance is at most ``limit``. Only what lies between
    the common beginning and the common end is compared, and the comparison
    ends once the limit can no longer be kept."""
    if abs(len(a) - len(b)) > limit:
        return False
    start, end, short = 0, 0, min(len(a), len(b))
    while start < short and a[start] == b[start]:
        start += 1
    while end < short - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    for k, score in enumerate(prefix_distances(a, b)):
        if score > limit + len(b) - k:
            return False
    return score <= limit
