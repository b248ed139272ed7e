"""Token counts of prefixes against the tokenizer itself. All texts are made up
for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm import prefixes, queries

LETTERS = "abcdefghijklmnopqrstuvwxyzeeeaaaootthh  '''s.,!1239ÄéßΣσЖщ漢字かが\x85\xa0\x1c\x00​🙂\n\tABCİé"
ODD = [None, "", "   ", "it's we're y'all'd''s 'r 're", "x<|endoftext|>y <|EndOfText|>", "café cafés", "a" * 5000]


@pytest.fixture(scope="module")
def path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)


@pytest.fixture(scope="module")
def counted(spark, path):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices(LETTERS, k=rng.randint(1, 60))) for _ in range(300)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "one two", "x", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id int, text string, counts string, n_tokens int")
    return rows, prefixes.prefix_counts(docs, path)


def test_every_prefix_equals_the_tokenizer(counted, path):
    rows, found = counted
    tokenizer, texts = Tokenizer.from_file(path), {r[0]: r[1] or "" for r in rows}
    result = found.collect()
    assert sorted(str(r["doc_id"]) for r in result) == sorted(str(r[0]) for r in rows)
    for r in result:
        text = texts[r["doc_id"]]
        ends = range(1, len(text) + 1) if len(text) < 100 else range(1, len(text) + 1, 499)
        expected = tokenizer.encode_batch([text[:k] for k in ends], add_special_tokens=False)
        assert [r["counts"][k - 1] for k in ends] == [len(e.ids) for e in expected], text
        assert r["n_tokens"] == len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert r["n_bytes"] == len(text.encode()) and len(r["counts"]) == len(text)


def test_questions_about_truncation_and_budget(counted):
    _, found = counted
    asked = found.select(
        "counts", prefixes.tokens_before("counts", 7).alias("cut"), prefixes.longest_within("counts", 3).alias("fits")
    )
    for r in asked.collect():
        counts = [0, *r["counts"]]
        assert r["cut"] == counts[min(7, len(counts) - 1)]
        assert r["fits"] == max(k for k, n in enumerate(counts) if n <= 3)


def test_empty_table_and_other_vocabularies(spark, path):
    assert prefixes.prefix_counts(spark.createDataFrame([], "doc_id string, text string"), path).count() == 0
    with pytest.raises(ValueError):
        prefixes.PrefixCounter(os.path.join(os.path.dirname(path), "byte_bpe_50k.json"))


def test_limit(spark, path, tmp_path):
    docs = spark.createDataFrame([(1, "word " * 2048), (2, "word " * 2049)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {r["doc_id"]: r["over_limit"] for r in queries.token_counts(spark, str(tmp_path)).collect()} == {1: False, 2: True}
    assert queries.token_counts(spark, str(tmp_path)).where(F.col("n_tokens") == 2048).count() == 1
