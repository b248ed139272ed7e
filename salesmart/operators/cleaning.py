"""Cleaning operators and the staging transformations of each raw table.

Transactions go through these steps, in this order:

1. null tokens become NULL in every text column;
2. keep-first dedup by ``txn_id`` (smallest ``line_no`` wins, NULL ids form
   one group; ``line_no`` is unique), before any validation, so a broken
   first copy loses the transaction even when a later copy is good;
3. drop rows missing ``customer_id``, ``product_id``, ``ts`` or ``amount``;
4. normalise ``status`` by an exact map;
5. parse ``ts`` (drop failures), then parse ``amount`` (drop failures);
6. convert to USD with the rate of the exactly equal currency (1.0 otherwise)
   and derive the calendar ``date``.

Revenue keeps every status, sign and size: refunds and cancellations count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import (
    NULL_TOKENS,
    REGION_NULL_TOKENS,
    calendar_date,
    calendar_month,
    normalize_status,
    nullify,
    nullify_tokens,
    parse_amount,
    parse_amount_decimal_comma,
    parse_number,
    parse_timestamp,
    to_usd,
)
from salesmart.operators.joins import broadcast_if_small, lookup
from salesmart.operators.util import materialize

# Most repeated keys that are broadcast; each takes about 100 bytes.
REPEATED_KEYS_LIMIT = 1_000_000

# Most later rows that are broadcast by their number alone; each takes about 50 bytes.
LATER_ROWS_LIMIT = 5_000_000

CRITICAL_COLUMNS: tuple[str, ...] = ("customer_id", "product_id", "ts", "amount")

STAGED_TXN_COLUMNS: tuple[str, ...] = (
    "line_no",
    "landed_at",
    "txn_id",
    "customer_id",
    "product_id",
    "ts",
    "amount",
    "currency",
    "status",
    "rate_to_usd",
    "amount_usd",
    "date",
)


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """Keep, per key, the first row by ``order_by`` (NULL keys form one group).

    Planned as ``WindowGroupLimit`` before and after the shuffle: each map task
    keeps at most one row per key, so a hot key (even a third of all rows)
    ships one row per task instead of all of its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_keep_rank", F.row_number().over(w)).where(F.col("_keep_rank") == 1).drop("_keep_rank")


def keep_first_by_unique_order(
    df: DataFrame, key: str, order_col: str, *, repeated: tuple[DataFrame, bool] | None = None
) -> DataFrame:
    """Keep, per ``key``, the row with the smallest ``order_col``, when
    ``order_col`` is unique (NULL keys form one group).

    Most keys have one row, so only those that repeat are broadcast, with their
    first ``order_col``, and the rows stay where they are. If too many repeat, the
    ``order_col`` of every later row is broadcast instead. ``repeated`` may be given
    when the ``repeated_keys`` are already known.
    """
    repeated, small = repeated or repeated_keys(df, key, order_col)
    if not small:
        return df.join(later_rows(df, key, order_col, repeated), order_col, "left_anti")
    marked = df.join(repeated, F.col(key).eqNullSafe(F.col("_key")), "left")
    return marked.where(F.col("_first").isNull() | (F.col(order_col) == F.col("_first"))).select(*df.columns)


def repeated_keys(df: DataFrame, key: str, order_col: str) -> tuple[DataFrame, bool]:
    """The keys with several rows as ``_key``, with their smallest ``order_col`` as
    ``_first``, and whether they are few enough to be broadcast. A hash aggregate
    with map-side partial aggregation, run once and written down."""
    groups = df.groupBy(F.col(key).alias("_key")).agg(F.min(order_col).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    return broadcast_if_small(materialize(groups.where("_rows > 1").drop("_rows")), REPEATED_KEYS_LIMIT)


def later_rows(df: DataFrame, key: str, order_col: str, repeated: DataFrame) -> DataFrame:
    """The ``order_col`` of all rows but the first of each repeated key. Only keys and
    ``order_col`` are shuffled to find them. Beyond ``LATER_ROWS_LIMIT`` they aren't
    broadcast, and the planner joins them as it sees fit."""
    rows = df.select(F.col(key).alias("_own"), order_col)
    later = rows.join(repeated, F.col("_own").eqNullSafe(F.col("_key"))).where(F.col(order_col) > F.col("_first"))
    return broadcast_if_small(materialize(later.select(order_col)), LATER_ROWS_LIMIT)[0]


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    return df.dropna(subset=list(cols))


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs column by column."""
    return df.fillna(dict(defaults))


def recode(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Whole-value replacement in one column; other values pass through."""
    c = F.col(col)
    expr = c
    for src, dst in mapping.items():
        expr = F.when(c == F.lit(src), F.lit(dst)).otherwise(expr)
    return df.withColumn(col, expr)


def select_existing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project ``cols`` in order, skipping any that ``df`` lacks."""
    present = set(df.columns)
    return df.select(*[c for c in cols if c in present])


# --- transactions -----------------------------------------------------------


def tokenize_transactions(raw: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Raw transactions with null tokens turned into NULL in every text column."""
    return nullify_tokens(raw, tokens)


def repeated_txn_ids(raw: DataFrame, tokens=NULL_TOKENS) -> tuple[DataFrame, bool]:
    """``repeated_keys`` of the raw transactions, for jobs with several steps that
    need them: ids are then counted once."""
    return repeated_keys(tokenize_transactions(raw, tokens), "txn_id", "line_no")


def with_status(df: DataFrame) -> DataFrame:
    return df.withColumn("status", normalize_status("status"))


def with_parsed_ts(df: DataFrame, formats: tuple[str, ...] = ()) -> DataFrame:
    return df.withColumn("ts", parse_timestamp("ts", formats))


def with_parsed_amount(df: DataFrame, comma: str = "strip") -> DataFrame:
    """Parse ``amount``; ``comma="decimal"`` reads a comma as a decimal point."""
    parser = parse_amount if comma == "strip" else parse_amount_decimal_comma
    return df.withColumn("amount", parser("amount"))


def with_rate(txns: DataFrame, rates: DataFrame, default_rate: float = 1.0) -> DataFrame:
    """Attach ``rate_to_usd`` of the exactly equal currency (``default_rate`` otherwise)."""
    joined = lookup(txns, rates.select("currency", "rate_to_usd"), "currency", null_safe=False)
    return joined.withColumn("rate_to_usd", F.coalesce(F.col("rate_to_usd"), F.lit(float(default_rate))))


def convert_currency(txns: DataFrame, rates: DataFrame, default_rate: float = 1.0) -> DataFrame:
    """Attach ``rate_to_usd`` and ``amount_usd = amount * rate``."""
    return with_rate(txns, rates, default_rate).withColumn("amount_usd", to_usd("amount", "rate_to_usd"))


def stage_transactions(
    raw: DataFrame,
    rates: DataFrame,
    *,
    tokens=NULL_TOKENS,
    comma: str = "strip",
    formats: tuple[str, ...] = (),
    default_rate: float = 1.0,
    repeated: tuple[DataFrame, bool] | None = None,
) -> DataFrame:
    """Clean raw transactions into staged transactions (one row per survivor)."""
    t = tokenize_transactions(raw, tokens)
    t = keep_first_by_unique_order(t, "txn_id", "line_no", repeated=repeated)
    return clean_first_copies(t, rates, comma=comma, formats=formats, default_rate=default_rate)


def stage_readings(raw: DataFrame, rates: DataFrame, readings: Mapping[str, Mapping], *, tokens=NULL_TOKENS) -> DataFrame:
    """First copies as several readings of their text see them, one row each.

    ``readings`` maps a name to the options ``comma`` and ``formats`` of
    ``stage_transactions``. Each adds ``<name>_date`` and ``<name>_usd``, both NULL
    where that reading would drop the transaction.
    """
    t = keep_first_by_unique_order(tokenize_transactions(raw, tokens), "txn_id", "line_no")
    t = with_rate(drop_incomplete(t, CRITICAL_COLUMNS), rates)
    out = t.select("txn_id", "customer_id", "product_id", "ts", "amount", "rate_to_usd")
    for name, options in readings.items():
        one = with_parsed_ts(out.withColumns({"_ts": F.col("ts"), "_amount": F.col("amount")}), options.get("formats", ()))
        one = with_parsed_amount(one, options.get("comma", "strip"))
        valid = F.col("ts").isNotNull() & F.col("amount").isNotNull()
        one = one.withColumns(
            {
                f"{name}_date": F.when(valid, calendar_date("ts")),
                f"{name}_usd": F.when(valid, to_usd("amount", "rate_to_usd")),
            }
        )
        out = one.drop("ts", "amount").withColumnsRenamed({"_ts": "ts", "_amount": "amount"})
    return out.drop("ts", "amount", "rate_to_usd")


def clean_first_copies(
    first: DataFrame,
    rates: DataFrame,
    *,
    comma: str = "strip",
    formats: tuple[str, ...] = (),
    default_rate: float = 1.0,
) -> DataFrame:
    """Cleaning steps after dedup, for tokenized first copies: drop critical
    NULLs, normalise status, parse time and amount, convert to USD."""
    t = drop_incomplete(first, CRITICAL_COLUMNS)
    t = with_status(t)
    t = with_parsed_ts(t, formats).where(F.col("ts").isNotNull())
    t = with_parsed_amount(t, comma).where(F.col("amount").isNotNull())
    t = convert_currency(t, rates, default_rate)
    t = t.withColumn("date", calendar_date("ts"))
    return t.select(*STAGED_TXN_COLUMNS)


def classify_transactions(
    raw: DataFrame, *, tokens=NULL_TOKENS, comma: str = "strip", repeated: tuple[DataFrame, bool] | None = None
) -> DataFrame:
    """Every raw row with ``reason``: the first cleaning step that removes it
    (``duplicate``, ``null_critical``, ``bad_ts``, ``bad_amount``) or NULL when
    it survives. Raw text columns are kept unchanged.

    Duplicates are found by the first line of each id that repeats or, if these
    are many, by the numbers of all later lines (``line_no`` is unique); so no
    window ever holds all copies of a hot id.
    """
    t = tokenize_transactions(raw, tokens)
    repeated, small = repeated or repeated_keys(t, "txn_id", "line_no")
    if small:
        flagged = raw.join(repeated, nullify("txn_id", tokens).eqNullSafe(F.col("_key")), "left")
        duplicate = F.col("line_no") > F.col("_first")
    else:
        later = later_rows(t, "txn_id", "line_no", repeated).withColumn("_later", F.lit(True))
        flagged = raw.join(later, "line_no", "left")
        duplicate = F.col("_later").isNotNull()
    tok = {c: nullify(F.col(c), tokens) for c in ("customer_id", "product_id", "ts", "amount")}
    parser = parse_amount if comma == "strip" else parse_amount_decimal_comma
    missing_critical = tok["customer_id"].isNull() | tok["product_id"].isNull() | tok["ts"].isNull() | tok["amount"].isNull()
    reason = (
        F.when(duplicate, F.lit("duplicate"))
        .when(missing_critical, F.lit("null_critical"))
        .when(parse_timestamp(tok["ts"]).isNull(), F.lit("bad_ts"))
        .when(parser(tok["amount"]).isNull(), F.lit("bad_amount"))
    )
    return flagged.select(*raw.columns, reason.alias("reason"))


# --- customers, products, region map ----------------------------------------

STAGED_CUSTOMER_COLUMNS = ("customer_id", "country", "signup_ts", "marketing_source", "signup_month")


def stage_customers(
    raw: DataFrame, *, tokens=NULL_TOKENS, unknown: str = "Unknown", formats: tuple[str, ...] = ()
) -> DataFrame:
    """Clean customers: tokens to NULL, NULL country to ``unknown``, parsed
    ``signup_ts`` (a bad value becomes NULL, the row stays) and ``signup_month``.
    One row per input row: repeated rows and ids are kept."""
    c = nullify_tokens(raw, tokens)
    c = c.withColumn("country", F.coalesce(F.col("country"), F.lit(unknown)))
    c = c.withColumn("signup_ts", parse_timestamp("signup_ts", formats))
    c = c.withColumn("signup_month", calendar_month("signup_ts"))
    return c.select(*STAGED_CUSTOMER_COLUMNS)


def stage_products(raw: DataFrame, *, tokens=NULL_TOKENS) -> DataFrame:
    """Clean products: tokens to NULL and a numeric ``price_list`` (a plain
    decimal, end spaces ignored; anything else is NULL, the row stays)."""
    p = nullify_tokens(raw, tokens)
    return p.select("product_id", "category", parse_number("price_list").alias("price_list"))


def load_region_map(
    raw_text: DataFrame,
    *,
    recode_map: Mapping[str, str] | None = None,
    tokens=REGION_NULL_TOKENS,
    unknown: str = "Unknown",
) -> DataFrame:
    """The country-to-region map read verbatim: region ``NA`` becomes
    ``NORTHAMERICA``; then the five short tokens become NULL in both columns;
    then a NULL region becomes ``unknown``. Country ``NA`` (Namibia) stays."""
    mapping = recode_map if recode_map is not None else {"NA": "NORTHAMERICA"}
    m = recode(raw_text, "region", mapping)
    m = m.select(nullify("country", tokens).alias("country"), nullify("region", tokens).alias("region"))
    return m.withColumn("region", F.coalesce(F.col("region"), F.lit(unknown)))
