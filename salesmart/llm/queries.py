"""The jobs of this package over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    decontamination,
    licences,
    lines,
    packing,
    personal,
    prefixes,
    quality,
    repeats,
    secrets,
    simhash,
    urls,
)

URL_RULES = (
    urls.Rule("block", "net"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)
TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, and what was counted in each."""
    return quality.judge(read(spark, folder, "documents"))


def url_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the allow and block rules on each page."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    return urls.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal.summary(personal.find_personal_data(read(spark, folder, "documents")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that repeat."""
    return repeats.remove_repeats(read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that are close to a benchmark item."""
    return decontamination.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without repeated lines: how many went, and a checksum of the rest."""
    docs = lines.drop_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        F.size("removed_lines").cast("long").alias("n_removed"),
        F.array_join(F.col("removed_lines").cast("array<string>"), ",").alias("removed_lines"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packing.pack(read(spark, folder, "documents"), path)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    return secrets.summary(secrets.find_secrets(read(spark, folder, "documents")))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names."""
    return licences.scan(read(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """How many tokens each document has, and whether they exceed ``limit``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    counts = prefixes.prefix_counts(read(spark, folder, "documents"), path)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
