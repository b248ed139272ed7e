"""The prefix tree against a plain one. All turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from salesmart.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, a string, depth int, steps string"


def _expected(rows: list[tuple], ids: list[int]) -> list[tuple]:
    talks = defaultdict(list, {i: [] for i in ids})
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            talks[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple((role, text) for *_, role, text in sorted(turns)) for c, turns in talks.items()}
    members = defaultdict(list)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node: tuple) -> tuple[int, int]:
        words = len(node[-1][1].split()) if node else 0
        sums = [below(child) for child in children[node]]
        return max(1, sum(n for n, _ in sums)), (len(members[node]) - 1) * words + sum(s for _, s in sums)

    out = []
    for node, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if talks[c] == node)))
        parent = min(members[node[:-1]]) if node else None
        digest = sha256(ends.encode()).hexdigest()
        out.append((min(convs), len(node), parent, len(convs), len(children[node]), *below(node), digest))
    return out


def _same(spark, rows, ids=None):
    turns = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA).repartition(3)
    extra = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    found = conversations.prefix_tree(turns, extra).collect()
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(tuple, found), key=key) == sorted(_expected(rows, [i for i in ids or [] if i is not None]), key=key)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_talks(spark, seed):
    rng = random.Random(seed)
    rows = [
        (c, t, rng.choice(["user", "user", None]), rng.choice(["hello there", "hello there", "", None, "a b  c"]))
        for c in range(120)
        for t in range(rng.randint(0, 5))
    ]
    _same(spark, rows, ids=[*range(120), 500, 500, None])


def test_long_shared_and_unshared_talks(spark):
    long = [(c, t, "user", f"turn {t}") for c in (7, 8, 9) for t in range(35 - (c == 9))]
    alone = [(1, t, "user", f"other {t}") for t in range(20)]
    _same(spark, long + alone)
    _same(spark, alone)


def test_odd_rows(spark):
    rows = [(1, None, "user", "x y"), (1, 0, None, None), (1, 0, None, None), (None, 0, "user", "z"), (2, 3, "user", "x y"), (3, 1, "user", "x y")]
    _same(spark, rows)
    _same(spark, [], ids=[4, 5])
    _same(spark, [])
