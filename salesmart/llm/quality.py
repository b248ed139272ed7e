"""Quality rules whose cutoffs follow the data.

A fixed cutoff that suits English news rejects half of a German forum. Here
each document's measures (symbols, capitals, exclamation marks, repeated
lines) are summarised per language and source in mergeable quantile
sketches, a cutoff is read from each sketch as an outlier fence, and the
documents are joined with the cutoffs of their own group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import BYTE_CODES, RollingHash, binary, chunks, joined, mixed, repeated
from salesmart.operators.joins import broadcast_if_small
from salesmart.operators.util import materialize

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Each measure, with the least spread assumed between the quartiles of a group,
# so that a group in which nearly all documents are alike has a usable fence.
MEASURES = {"symbols_per_word": 0.05, "capitals_per_char": 0.05, "shouts_per_word": 0.05, "repeated_line_share": 0.15}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_shouts")


def text_counts(texts: list[bytes]) -> np.ndarray:
    """One row for each text with the columns ``COUNTS``.

    Words are runs of characters other than ASCII white space. A word counts
    as repeated when it stands in a window of eight words that occurs at
    least twice in its text.
    """
    data, starts = joined(texts)
    of_doc = lambda at: np.searchsorted(starts, at, side="right") - 1
    total = lambda mask: np.diff(np.r_[0, np.cumsum(mask)][starts])
    space = SPACE[data]
    edges = np.flatnonzero(np.diff(np.r_[True, space]))  # a word's start, its end, ...
    word_start, word_end = edges[::2], edges[1::2]
    hashes = RollingHash(BYTE_CODES[data])
    word, doc = hashes.of(word_start, word_end), of_doc(word_start)
    n = len(texts)
    out = np.zeros((n, len(COUNTS)), np.int64)
    out[:, 0] = np.bincount(doc, minlength=n)
    out[:, 1] = total(~space & ((data & 0xC0) != 0x80))
    out[:, 2] = total(SYMBOL[data])

    line_end = np.flatnonzero(data == 10)
    line_start = np.r_[0, line_end[:-1] + 1]
    filled = np.searchsorted(word_start, line_end) > np.searchsorted(word_start, line_start)
    line_start, line_end = line_start[filled], line_end[filled]
    line_doc = of_doc(line_start)
    line = mixed(hashes.of(line_start, line_end) + line_doc.astype(np.uint64))
    _, first = np.unique(line, return_index=True)
    out[:, 5] = np.bincount(line_doc, minlength=n)
    out[:, 3] = out[:, 5] - np.bincount(line_doc[first], minlength=n)

    if len(word) >= 8:
        window = np.zeros(len(word) - 7, np.uint64)
        for k in range(8):
            window = mixed(window + word[k : len(word) - 7 + k])
        inside = np.flatnonzero(doc[:-7] == doc[7:])
        again = inside[repeated(window[inside] + mixed(doc[inside].astype(np.uint64)))]
        cover = np.zeros(len(word) + 8, np.int64)
        cover[again] += 1
        cover[again + 8] -= 1
        out[:, 4] = np.bincount(doc[np.cumsum(cover)[: len(word)] > 0], minlength=n)
    out[:, 6] = total((data >= 65) & (data <= 90))
    out[:, 7] = total(data == 33)
    return out


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = binary(batch.column(batch.num_columns - 1))
        counts = [text_counts(texts[a:b]) for a, b in chunks(texts)]
        values = np.concatenate(counts) if counts else np.zeros((0, len(COUNTS)), np.int64)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], *(pa.array(values[:, k]) for k in range(len(COUNTS)))],
            names=["doc_id", "lang", "source", *COUNTS],
        )


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source``, the counts and the measures of each row."""
    rows = docs.select("doc_id", "lang", "source", F.col("text").cast("string").alias("text"))
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:3])
    counted = rows.mapInArrow(_count_batches, f"{kept}, " + ", ".join(f"{c} long" for c in COUNTS))
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return counted.withColumns(
        {
            "symbols_per_word": share("n_symbols", "n_words"),
            "capitals_per_char": share("n_capitals", "word_chars"),
            "shouts_per_word": share("n_shouts", "n_words"),
            "repeated_line_share": share("n_dup_lines", "n_lines"),
        }
    )


def cutoffs(measures: DataFrame, reach: float = 3.0, min_documents: int = 100) -> DataFrame:
    """Per language and source, the highest usual value of each measure.

    Each group's sketches are built from all its documents. The cutoff is the
    third quartile plus ``reach`` times the distance between the quartiles. A
    source with fewer than ``min_documents`` documents in a language takes the
    merged sketch of that language.
    """
    groups = materialize(
        measures.groupBy("lang", "source").agg(
            F.count("*").alias("documents"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)
        )
    )
    whole = groups.groupBy(F.col("lang").alias("whole")).agg(
        *(F.kll_merge_agg_double(m).alias(f"{m}_all") for m in MEASURES)
    )
    joined_up = groups.join(whole, F.col("lang").eqNullSafe(F.col("whole")))
    quartiles = F.array(F.lit(0.25), F.lit(0.75))

    def fence(m: str):
        sketch = F.when(F.col("documents") >= min_documents, F.col(m)).otherwise(F.col(f"{m}_all"))
        q = F.kll_sketch_get_quantile_double(sketch, quartiles)
        return q[1] + reach * F.greatest(q[1] - q[0], F.lit(MEASURES[m]))

    return joined_up.select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *(fence(m).alias(f"max_{m}") for m in MEASURES)
    )


def judge(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id, text, lang, source``) with
    its counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of them repeated. Other
    documents are kept unless a measure lies beyond the cutoff of their
    language and source. A null or empty text has no words and fails; null
    languages and sources form groups of their own; repeated rows are judged
    alike; further columns are ignored.
    """
    rows = materialize(measured(docs))
    limits, _ = broadcast_if_small(materialize(cutoffs(rows)))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    usual = F.lit(True)
    for m in MEASURES:
        usual = usual & (F.col(m) <= F.col(f"max_{m}"))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return (
        rows.join(limits, same, "left")
        .drop("of_lang", "of_source")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True)))
    )
