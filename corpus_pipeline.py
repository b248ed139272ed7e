"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has kept, and its result is
written to the session's shared folder before the next one starts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontamination, lines, packing, quality, queries, simhash
from salesmart.sources.locations import shared_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep; null and empty texts go. Each row
    is judged by itself, also where rows share an id or have none."""
    judged = ("doc_id", "text", "lang", "source")
    # Hashes pass over nulls, so the key also tells which columns are null.
    row = F.xxhash64(*judged, *(F.isnull(c) for c in judged))
    verdicts = quality.judge(docs.select(row.alias("doc_id"), *judged[1:]))
    rejected = verdicts.where("not kept").select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(rejected, row == rejected["_rejected"], "left_anti")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat; ``n_chars`` follows the text."""
    shorter = lines.drop_repeated_lines(docs).drop("removed_lines")
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies. Rows with
    one id are one document and stay together; rows without an id stay."""
    groups = simhash.near_duplicates(docs, shingle=4, radius=4)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.drop_leaked(docs, queries.read(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_lines),
    ("near duplicates", keep_one_copy),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    folder = f"{shared_dir(spark)}/corpus-pipeline-{uuid.uuid4().hex}"
    docs = queries.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
