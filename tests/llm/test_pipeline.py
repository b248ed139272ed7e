"""The stages of the corpus pipeline on odd rows. All texts are made up for the
tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row string, doc long, _match int"


def _prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Ten clean documents, a near copy, a benchmark passage, junk, nulls and a
    repeated row, with extra columns."""
    rng = random.Random(6)
    texts = [_prose(rng, 300) for _ in range(10)]
    item = _prose(rng, 30)
    texts += [texts[0] + " end", f"{_prose(rng, 60)} {item} {_prose(rng, 60)}", "too short", "", None]
    rows = [(i, t, "en", None, len(t or ""), "x", i, None) for i, t in enumerate(texts)]
    rows += [rows[3], (None, _prose(rng, 100), None, None, None, None, None, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_out_its_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = [3, None, *range(12)]
    gone = {"quality rules": [], "line dedup": [], "near duplicates": [10], "benchmark leaks": [11]}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        left = [i for i in left if i not in gone[name]]
        rows = docs.collect()
        assert sorted(str(r["doc_id"]) for r in rows) == sorted(map(str, left)), name
        assert docs.columns == spark.read.parquet(f"{folder}/documents.parquet").columns
        assert all(r["n_chars"] == len(r["text"]) for r in rows if r["doc_id"] is not None)


def test_result_covers_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in packed} == {None, *range(10)}


def test_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_rows_without_an_id_are_judged_one_by_one(spark):
    good = _prose(random.Random(7), 100)
    rows = [(i, t, None, None, None, None, None, None) for i in (None, 1) for t in (good, "too short", None)]
    kept = corpus_pipeline.keep_good(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept) == [("1", good), ("None", good)]
