"""A small hand-worked raw data set with one case per cleaning rule.

All ids, amounts and dates are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

TXN_ROWS = [
    # txn_id, customer_id, product_id, ts, amount, currency, status
    ("t1", "c1", "p1", "2025-02-10 09:00:00", "$100.00", "USD", "Paid"),
    ("t1", "c1", "p1", "2025-02-10 09:00:00", "999", "USD", "paid"),
    ("t2", "", "p1", "2025-02-10 10:00:00", "5", "USD", "paid"),
    ("t2", "c1", "p1", "2025-02-10 10:00:00", "5", "USD", "paid"),
    ("t3", "c2", "p2", "2025-02-11 23:59:59", "€12,50", "EUR", "REFUNDED"),
    ("t4", "c2", "p1", "not-a-date", "1", "USD", "paid"),
    ("t5", "c2", "p1", "2025-02-11 08:00:00", "abc", "USD", "paid"),
    ("t6", "c3", "p2", "2025-02-11 12:00:00", "1,000.00", "GBP", "cancelled"),
    ("t7", "c9", "p1", "2025-02-12 12:00:00", "100", "BRL", "paid"),
    ("t8", "c1", "p9", "2025-02-12 13:00:00", "1000", "MXN", "Refunded"),
    ("t9", "c4", "p1", "2025-02-13 00:00:00", "3000", "USD", ""),
]

CUSTOMER_ROWS = [
    ("c1", "US", "2025-01-05", "ads"),
    ("c2", "ES", "2025-01-20", "email"),
    ("c3", "NA", "bad", "organic"),
    ("c4", "MX", "2025-02-01", ""),
]

PRODUCT_ROWS = [("p1", "books", "10.0"), ("p2", "toys", "$20")]

REGION_ROWS = [("US", "NA"), ("ES", "EU"), ("MX", "SA")]


def write_fixture(spark: SparkSession, folder: str, with_rates: bool = False) -> str:
    """Write the raw tables as Parquet files under ``folder``; without
    ``with_rates`` the exchange-rate table is absent (default rates apply)."""
    base = dt.datetime(2025, 2, 14, 0, 0, 0)
    txns = [
        (i + 1, base + dt.timedelta(minutes=i), *row) for i, row in enumerate(TXN_ROWS)
    ]
    spark.createDataFrame(
        txns,
        "line_no bigint, landed_at timestamp_ntz, txn_id string, customer_id string, product_id string, "
        "ts string, amount string, currency string, status string",
    ).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "transactions.parquet"))
    spark.createDataFrame(
        CUSTOMER_ROWS, "customer_id string, country string, signup_ts string, marketing_source string"
    ).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "customers.parquet"))
    spark.createDataFrame(PRODUCT_ROWS, "product_id string, category string, price_list string").coalesce(
        1
    ).write.mode("overwrite").parquet(os.path.join(folder, "products.parquet"))
    spark.createDataFrame(REGION_ROWS, "country string, region string").coalesce(1).write.mode(
        "overwrite"
    ).parquet(os.path.join(folder, "country_region.parquet"))
    if with_rates:
        spark.createDataFrame(
            [("USD", 1.0), ("EUR", 1.08), ("MXN", 0.058), ("BRL", 0.18)], "currency string, rate_to_usd double"
        ).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "exchange_rates.parquet"))
    return folder
