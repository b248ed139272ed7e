"""Repeated lines, passages and near copies against plain versions."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from salesmart.llm import lines, repeats, simhash, tiles
from salesmart.llm.edits import prefix_distances, within
from tests.llm import plain

SCHEMA = "doc_id long, text string"


def _word(rng: random.Random) -> str:
    return "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))


def _changed(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "x", "yz"[: rng.randint(1, 1)]]) + text[at + rng.randint(0, 1) :]
    return text


def test_edit_distance():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ("".join(rng.choice("ab") for _ in range(rng.randint(0, 9))) for _ in range(2))
        assert list(prefix_distances(a, b)) == [plain.edit_distance(a, b[:k]) for k in range(len(b) + 1)]
        assert within(a, b, 2) == (plain.edit_distance(a, b) <= 2)


def test_near_lines(spark):
    rng = random.Random(2)
    bases = [" ".join(_word(rng) for _ in range(6)) for _ in range(25)]
    texts = sorted({_changed(rng, rng.choice(bases), rng.randint(0, 3)) for _ in range(120)} | set(bases))
    rows = spark.createDataFrame(list(enumerate(texts)), "line long, text string")
    found = [tuple(r) for r in lines.near_lines(rows, 2).collect()]
    ids = list(range(len(texts)))
    linked = {frozenset(x) for x in found}
    assert plain.groups(ids, lambda i, j: frozenset((i, j)) in linked) == plain.groups(
        ids, lambda i, j: plain.edit_distance(texts[i], texts[j]) <= 2
    )


def test_repeated_lines_go(spark):
    line = "This line stands in many documents."
    rows = [
        (1, f"first\n{line}\nown text of the first one"),
        (2, f"{line[:-1]}!\nshort\n{line}"),
        (3, None),
        (4, ""),
        (5, "short\nshort"),
    ]
    docs = spark.createDataFrame([(*r, 0) for r in rows], f"{SCHEMA}, removed_lines int")
    out = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in lines.drop_repeated_lines(docs).collect()}
    assert out == {1: (rows[0][1], []), 2: ("short", [0, 2]), 3: (None, []), 4: ("", []), 5: ("short\nshort", [])}
    assert lines.drop_repeated_lines(docs.where("false")).count() == 0


def test_repeated_passages(spark):
    rng = random.Random(3)
    passages = [" ".join(_word(rng) for _ in range(60)) for _ in range(4)]
    texts = [None, "", "a" * 300, "short", "ab" * 90]
    for _ in range(40):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(_word(rng) for _ in range(20)) for _ in range(3)]
        texts.append(_changed(rng, "".join(parts), rng.randint(0, 4)))
    texts.append(texts[-1])
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], f"{SCHEMA}, row string")
    out = {r["doc_id"]: tuple(r)[1:] for r in repeats.remove_repeats(docs, 130).collect()}
    assert [out[i] for i in range(len(texts))] == plain.removed_repeats(texts, 130)


def test_near_copies(spark):
    rng = random.Random(4)
    base = [_word(rng) for _ in range(80)]
    texts = [None, "", "One two", "one TWO", "one two three four five"]
    for _ in range(40):
        words = list(base) if rng.random() < 0.7 else [_word(rng) for _ in range(30)]
        words[rng.randrange(len(words))] = _word(rng)
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(100 - i, t) for i, t in enumerate(texts)], SCHEMA)
    out = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    prints = [plain.fingerprint(t, 4) for t in texts]
    ids = [100 - i for i in range(len(texts))]
    roots = plain.groups(ids, lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    assert out == {d: (f"{p:016x}", roots[d]) for d, p in zip(ids, prints, strict=True)}


def test_large_groups_are_cut_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 4)
    bits = [0b1 << k for k in range(40)] + [(1 << 63) - 1 - (1 << k) for k in range(20)]
    found = simhash.links(spark.createDataFrame([(b,) for b in bits], "bits long"), 4).collect()
    linked = {frozenset(tuple(r)) for r in found}
    roots = plain.groups(bits, lambda i, j: frozenset((bits[i], bits[j])) in linked)
    assert roots == plain.groups(bits, lambda i, j: (bits[i] ^ bits[j]).bit_count() <= 4)


def test_tables_stay_small_however_large_a_group(spark, monkeypatch):
    monkeypatch.setattr(tiles, "ROWS_PER_TASK", 500)
    members = spark.range(400).select(F.lit(1).alias("group"), F.col("id").alias("line"))
    size = lambda table: pa.table({"rows": [table.num_rows]})
    rows = [r["rows"] for r in tiles.compare_groups(members, "line", 4, size, "rows long").collect()]
    assert sum(rows) == 400 * 100 and max(rows) < 1500


def test_lines_with_a_common_segment(spark, monkeypatch):
    monkeypatch.setattr(lines, "TILE", 4)
    rng = random.Random(8)
    texts = [f"{_word(rng)} {_word(rng)} has joined the group today" for _ in range(60)]
    texts = sorted({*texts, *(_changed(rng, t, 2) for t in texts[:20])})
    rows = spark.createDataFrame([(7, i, t) for i, t in enumerate(texts)], "group long, line long, text string")
    split = lines.split_large(rows, 2).groupBy("group").agg(F.collect_set("line").alias("lines")).collect()
    assert max(len(r["lines"]) for r in split) < len(texts)
    linked = {frozenset(tuple(r)) for r in lines.near_lines(rows.drop("group"), 2).collect()}
    ids = list(range(len(texts)))
    assert plain.groups(ids, lambda i, j: frozenset((i, j)) in linked) == plain.groups(
        ids, lambda i, j: plain.edit_distance(texts[i], texts[j]) <= 2
    )
