"""Lazy access to every intermediate table of the mart built from a raw folder.

``MartInputs(spark, raw_dir)`` reads the raw extracts and exposes the staged
tables, the fact table, the daily aggregate and the report rows as lazy
DataFrames. Nothing runs until an action is called, and each property is built
once per instance so a query that needs several of them shares one plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import cleaning, mart
from salesmart.sources import raw as raw_source


class MartInputs:
    """The tables of one mart, computed from ``raw_dir`` on demand."""

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        *,
        comma: str = "strip",
        formats: tuple[str, ...] = (),
        derive_order: bool = False,
    ):
        self.spark = spark
        self.raw_dir = raw_dir
        self.comma = comma
        self.formats = formats
        self.derive_order = derive_order

    # raw zone
    @cached_property
    def raw_transactions(self) -> DataFrame:
        return raw_source.read_raw_table(self.spark, self.raw_dir, "transactions", derive_order=self.derive_order)

    @cached_property
    def raw_customers(self) -> DataFrame:
        return raw_source.read_raw_table(self.spark, self.raw_dir, "customers")

    @cached_property
    def raw_products(self) -> DataFrame:
        return raw_source.read_raw_table(self.spark, self.raw_dir, "products")

    @cached_property
    def rates(self) -> DataFrame:
        return raw_source.read_rates(self.spark, self.raw_dir)

    @cached_property
    def raw_region_map(self) -> DataFrame:
        return raw_source.read_region_map_text(self.spark, self.raw_dir)

    # staging
    @cached_property
    def repeated_ids(self) -> tuple[DataFrame, bool]:
        """Transaction ids with several copies, counted once for all steps that need them."""
        return cleaning.repeated_txn_ids(self.raw_transactions)

    @cached_property
    def transactions(self) -> DataFrame:
        """Staged transactions."""
        return cleaning.stage_transactions(
            self.raw_transactions, self.rates, comma=self.comma, formats=self.formats, repeated=self.repeated_ids
        )

    @cached_property
    def customers(self) -> DataFrame:
        """Staged customers."""
        return cleaning.stage_customers(self.raw_customers, formats=self.formats)

    @cached_property
    def products(self) -> DataFrame:
        """Staged products."""
        return cleaning.stage_products(self.raw_products)

    @cached_property
    def region_map(self) -> DataFrame:
        return cleaning.load_region_map(self.raw_region_map)

    # mart
    @cached_property
    def fact(self) -> DataFrame:
        return mart.build_fact(self.transactions, self.products, self.customers, self.region_map)

    @cached_property
    def agg_daily(self) -> DataFrame:
        """The daily aggregate. It only counts ids, so none is carried through the joins."""
        txns = mart.without_id_text(self.transactions)
        return mart.build_agg_daily(mart.build_fact(txns, self.products, self.customers, self.region_map))

    @cached_property
    def report(self) -> DataFrame:
        """Report rows: fact rows with every report dimension present."""
        return mart.report_rows(self.fact)
