"""The raw zone: extracts are read by column name, with text kept as text.

A raw table is a Parquet file or folder ``<raw_dir>/<name>.parquet``, or a CSV
file or folder ``<raw_dir>/<name>.csv`` with a header row. Text columns are
never inferred or trimmed; a missing table or column is an error.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.csv_records import read_csv, with_file_order

# Columns and Spark types of each raw table. Text stays text: parsing happens
# in the cleaning operators, where each rule is explicit.
RAW_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "transactions": [
        ("line_no", "bigint"),
        ("landed_at", "timestamp_ntz"),
        ("txn_id", "string"),
        ("customer_id", "string"),
        ("product_id", "string"),
        ("ts", "string"),
        ("amount", "string"),
        ("currency", "string"),
        ("status", "string"),
    ],
    "customers": [
        ("customer_id", "string"),
        ("country", "string"),
        ("signup_ts", "string"),
        ("marketing_source", "string"),
    ],
    "products": [
        ("product_id", "string"),
        ("category", "string"),
        ("price_list", "string"),
    ],
    "exchange_rates": [
        ("currency", "string"),
        ("rate_to_usd", "double"),
    ],
    "rate_scenarios": [
        ("scenario", "string"),
        ("currency", "string"),
        ("rate_to_usd", "double"),
    ],
    "country_region": [
        ("country", "string"),
        ("region", "string"),
    ],
}

# Rates used when the raw zone has no exchange-rate table (USD per unit).
DEFAULT_RATES: list[tuple[str, float]] = [
    ("USD", 1.0),
    ("EUR", 1.08),
    ("MXN", 0.058),
    ("BRL", 0.18),
]


class MissingRawTable(FileNotFoundError):
    """A raw extract the job needs is absent from the raw zone."""


def _load_any(spark: SparkSession, raw_dir: str, name: str, number: str | None) -> DataFrame:
    """A table in either format, with its rows numbered in file order as
    ``number`` if it lacks that column. Only a path that isn't there counts as a
    missing table; an empty or unreadable one raises its own error."""
    base = raw_dir.rstrip("/")
    errors = []
    try:
        table = spark.read.parquet(f"{base}/{name}.parquet")
        return with_file_order(table, number) if number and number not in table.columns else table
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        errors.append(str(exc).splitlines()[0])
    try:
        return read_csv(spark, f"{base}/{name}.csv", number)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        errors.append(str(exc).splitlines()[0])
    raise MissingRawTable(f"raw table {name!r} not found under {raw_dir}: {'; '.join(errors)}")


def read_raw_table(
    spark: SparkSession,
    raw_dir: str,
    name: str,
    columns: list[tuple[str, str]] | None = None,
    *,
    derive_order: bool = False,
) -> DataFrame:
    """Read raw table ``name`` by column name, cast to the declared types.

    Extra columns are ignored; a missing column raises ``ValueError``. Text
    columns are returned exactly as stored (no trimming, no null tokens).
    With ``derive_order``, an extract without ``line_no`` gets one from its
    file order (``with_file_order``) and a missing ``landed_at`` is NULL, so
    an extract in the older layout of seven text columns can be staged.
    """
    cols = columns if columns is not None else RAW_SCHEMAS[name]
    derived = derive_order and name == "transactions"
    df = _load_any(spark, raw_dir, name, "line_no" if derived else None)
    if derived and "landed_at" not in df.columns:
        df = df.withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
    present = set(df.columns)
    missing = [c for c, _ in cols if c not in present]
    if missing:
        raise ValueError(f"raw table {name!r} lacks column(s) {missing}")
    return df.select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in cols])


def read_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The exchange-rate table, or the default rates when the zone has none."""
    try:
        return read_raw_table(spark, raw_dir, "exchange_rates")
    except MissingRawTable:
        return spark.createDataFrame(DEFAULT_RATES, "currency string, rate_to_usd double")


def read_region_map_text(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The country-to-region map as plain text, with no null tokens applied."""
    return read_raw_table(spark, raw_dir, "country_region")
