"""The mart: the transaction fact table, the daily aggregate and report rows.

The fact table left-joins staged transactions to products (``product_id``),
customers (``customer_id``) and the region map (``country``, NULL matching
NULL), in that order. Every match yields a row, so a dimension id listed twice
doubles its transactions; an unmatched reference leaves NULLs, and a missing
region becomes ``Unknown``.

Products and customers grow with the data, so they are joined without a
broadcast hint: the planner picks the strategy and adaptive execution splits a
partition made hot by one id (such as a guest account). The region map is a
small lookup and is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import hot_keys, lookup, lookup_salting_hot_keys

FACT_COLUMNS: tuple[str, ...] = (
    "txn_id",
    "ts",
    "date",
    "status",
    "customer_id",
    "country",
    "region",
    "marketing_source",
    "signup_ts",
    "product_id",
    "category",
    "price_list",
    "amount",
    "currency",
    "amount_usd",
)

AGG_KEYS: tuple[str, ...] = ("date", "region", "country", "category")

# Columns that must all be present for a fact row to enter the reports.
REPORT_REQUIRED: tuple[str, ...] = ("amount_usd", "category", "region", "marketing_source", "country")


def join_products(txns: DataFrame, products: DataFrame, *, hot: list | None = None) -> DataFrame:
    """Add ``category`` and ``price_list`` on ``product_id``; ``hot`` lists
    product ids whose rows are salted over several partitions."""
    dim = products.select("product_id", "category", "price_list")
    if hot:
        return lookup_salting_hot_keys(txns, dim, "product_id", keys=hot)
    return lookup(txns, dim, "product_id", broadcast=False)


def join_customers(df: DataFrame, customers: DataFrame, *, hot: list | None = None) -> DataFrame:
    """Add ``country``, ``marketing_source`` and ``signup_ts`` on
    ``customer_id``; ``hot`` lists customer ids whose rows are salted."""
    dim = customers.select("customer_id", "country", "marketing_source", "signup_ts")
    if hot:
        return lookup_salting_hot_keys(df, dim, "customer_id", keys=hot)
    return lookup(df, dim, "customer_id", broadcast=False)


def join_region(df: DataFrame, region_map: DataFrame, unknown: str = "Unknown") -> DataFrame:
    """Add ``region`` on ``country`` (NULL matches NULL); no match gives ``unknown``."""
    joined = lookup(df, region_map.select("country", "region"), "country", null_safe=True)
    return joined.withColumn("region", F.coalesce(F.col("region"), F.lit(unknown)))


def enrich(
    txns: DataFrame, products: DataFrame, customers: DataFrame, region_map: DataFrame, *, isolate_hot: bool = False
) -> DataFrame:
    """Staged transactions joined with every dimension (all columns kept).

    With ``isolate_hot`` the product and customer ids that hold a large share
    of the transactions are found first (one scan of each key column) and
    their rows are salted over several shuffle partitions (see
    ``lookup_salting_hot_keys``); this suits staged tables read from storage.
    Without it, adaptive execution splits skewed partitions at run time.
    """
    hot_products = hot_keys(txns, "product_id") if isolate_hot else None
    hot_customers = hot_keys(txns, "customer_id") if isolate_hot else None
    with_products = join_products(txns, products, hot=hot_products)
    return join_region(join_customers(with_products, customers, hot=hot_customers), region_map)


def build_fact(
    txns: DataFrame, products: DataFrame, customers: DataFrame, region_map: DataFrame, *, isolate_hot: bool = False
) -> DataFrame:
    """The fifteen-column transaction fact table."""
    return enrich(txns, products, customers, region_map, isolate_hot=isolate_hot).select(*FACT_COLUMNS)


def without_id_text(txns: DataFrame) -> DataFrame:
    """Transactions whose ``txn_id`` is an empty text, or NULL where it was: enough
    to count them, and much less to shuffle."""
    return txns.withColumn("txn_id", F.when(F.col("txn_id").isNotNull(), F.lit("")))


def build_agg_daily(fact: DataFrame, *more: str) -> DataFrame:
    """Per (date, region, country, category), and the columns ``more`` if given:
    ``n_transactions`` (non-NULL ``txn_id``) and ``total_usd``. Rows with a NULL
    key are left out; there is no status, sign or outlier filter."""
    keyed = fact.dropna(subset=list(AGG_KEYS))
    return keyed.groupBy(*AGG_KEYS, *more).agg(
        F.count("txn_id").alias("n_transactions"),
        F.sum("amount_usd").alias("total_usd"),
    )


def report_rows(fact: DataFrame) -> DataFrame:
    """Fact rows with amount, category, region, marketing source and country."""
    return fact.dropna(subset=list(REPORT_REQUIRED))
