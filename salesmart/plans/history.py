"""The mart as it stood at the end of each month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators import cleaning, mart
from salesmart.operators.joins import broadcast_if_small
from salesmart.operators.util import materialize
from salesmart.plans.inputs import MartInputs
from salesmart.sources.outputs import write_outputs
from salesmart.sources.versions import SPAN, MartVersions, holds


def month_end() -> Column:
    """The first month end after a row has landed."""
    return F.add_months(F.trunc("landed_at", "MM"), 1)


def first_copy_spans(raw: DataFrame) -> DataFrame:
    """For each transaction id with several rows (``_key``), the lines that are its
    first copy at some month end: ``_line``, and the month end ``until`` which an
    earlier line takes its place, if one lands later."""
    rows = cleaning.tokenize_transactions(raw)
    repeated, _ = cleaning.repeated_keys(rows, "txn_id", "line_no")
    copies = rows.join(repeated, F.col("txn_id").eqNullSafe(F.col("_key")))
    monthly = copies.groupBy("_key", month_end().alias("since")).agg(F.min("line_no").alias("_line"))
    by_month = Window.partitionBy("_key").orderBy("since")
    before = F.min("_line").over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    firsts = monthly.withColumn("_before", before).where("_before is null or _line < _before")
    return firsts.select("_key", "_line", F.lead("since").over(by_month).alias("until"))


def publish_month_ends(inputs: MartInputs, versions: MartVersions) -> list[date]:
    """Publish a version for each month in which transactions landed, dated the
    first day of the next one, from all that had landed by then; returns the dates.

    The customers, products and regions are those of today in every version. All
    rows are staged, joined and written once, with the versions that hold them.
    """
    raw = inputs.raw_transactions.where("landed_at is not null")
    dates = sorted(r[0] for r in raw.select(month_end()).distinct().collect())
    spans, _ = broadcast_if_small(materialize(first_copy_spans(raw)), cleaning.REPEATED_KEYS_LIMIT)
    staged = cleaning.clean_first_copies(cleaning.tokenize_transactions(raw), inputs.rates)
    staged = staged.join(spans, F.col("txn_id").eqNullSafe(F.col("_key")), "left").where("_line is null or _line = line_no")
    rows = mart.enrich(staged.withColumn("since", month_end()), inputs.products, inputs.customers, inputs.region_map)
    facts = versions.share(rows.select(*mart.FACT_COLUMNS, *SPAN))
    daily = materialize(mart.build_agg_daily(versions.shared(facts), *SPAN))
    for version in dates:
        sums = (F.sum(c).alias(c) for c in ("n_transactions", "total_usd"))
        agg = daily.where(holds(version)).groupBy(*mart.AGG_KEYS).agg(*sums)
        versions.publish(version, lambda folder, agg=agg: write_outputs({"agg_daily": agg}, folder), facts)
    return dates


def versions_summary(spark: SparkSession, versions: MartVersions, dates: list[date]) -> DataFrame:
    """The size of each version's outputs: ``version, fact_n, agg_n, agg_usd``."""
    out = spark.createDataFrame([], "version date, fact_n long, agg_n long, agg_usd double")
    for version in dates:
        tables = versions.open(version)
        facts = tables["fact_transactions"].agg(F.count(F.lit(1)).alias("fact_n"))
        totals = (F.coalesce(F.sum(c), F.lit(0)) for c in ("n_transactions", "total_usd"))
        daily = tables["agg_daily"].agg(*(t.alias(c) for t, c in zip(totals, ("agg_n", "agg_usd"), strict=True)))
        row = daily.select(F.lit(version).alias("version"), facts.scalar().alias("fact_n"), "agg_n", F.col("agg_usd").cast("double"))
        out = out.union(row)
    return out
