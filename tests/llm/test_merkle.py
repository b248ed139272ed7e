"""The hash tree against a plain version that holds it whole."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest

from salesmart.llm import merkle

SCHEMA = "doc_id long, source string, text string, now string, tree string, place int"


def _digest(texts) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def _fold(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and what stands beside the way up from each leaf, with the
    place of the way's own node."""
    ways = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = nodes[i - i % 16 : i - i % 16 + 16]
            ways[leaf].append((run[: i % 16], run[i % 16 + 1 :]))
            at[leaf] = i // 16
        nodes = [_digest(nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], ways


def _expected(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, source, text, now, *_ in rows:
        groups[source].append((-1 if doc_id is None else doc_id, _leaf(doc_id, source, text), _leaf(doc_id, source, now), doc_id))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_fold([leaf for _, leaf, _, _ in sorted(groups[name], key=lambda r: r[:3])]) for name in names]
    root, upper = _fold([subroot for subroot, _ in trees])
    out = []
    for name, (subroot, ways), top in zip(names, trees, upper, strict=True):
        for (_, leaf, now, doc_id), way in zip(sorted(groups[name], key=lambda r: r[:3]), ways, strict=True):
            beside = [x for before, after in way + top for x in before + after]
            for before, after in way + top:
                now = _digest([*before, now, *after])
            out.append((doc_id, leaf, subroot, root, _digest(beside), now, now == root))
    return out


def _rows(sizes: dict) -> list[tuple]:
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            i += 1
            text = None if i % 11 == 0 else f"Text é {i}" * (i % 3)
            rows.append((i * 7919 % 100_003, source, text, text and text.lower() if i % 5 == 0 else text, "x", 1))
    return rows


@pytest.mark.parametrize(
    "sizes",
    [
        {"one": 1},
        {"a": 1, "b": 1},
        {None: 3, "": 17, "é": 16, "z": 257, "hot": 4100},
        {f"s{i}": 1 + i % 3 for i in range(40)},
    ],
)
def test_equals_the_whole_tree(spark, sizes):
    rows = _rows(sizes)
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), ["doc_id", "source", "text"], found={"text": "now"})
    assert sorted(map(tuple, found.collect())) == sorted(_expected(rows))


def test_repeated_rows_null_keys_and_an_empty_table(spark):
    rows = [(None, "a", "x", "x", "", 0)] * 2 + [(5, "a", "y", "Y", "", 0), (5, "a", "z", "z", "", 0), (5, "a", "z", "z", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = merkle.manifest(docs, ["doc_id", "source", "text"], found={"text": "now"}).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, _expected(rows)))
    assert merkle.manifest(docs.where("false"), ["text"]).count() == 0
