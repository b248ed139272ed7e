"""Composite jobs: the staging run, the mart build, the reports and the daily
full refresh.

Every write replaces earlier output (never appends), so rerunning a job, or
running it again after a failure at any point, leaves exactly one copy of each
output. Staged tables are written and read back before the mart is built,
which also cuts the lineage of the cleaning plan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import cleaning, distributions, ledger, mart, quality, reports
from salesmart.operators.util import materialize
from salesmart.plans.inputs import MartInputs
from salesmart.sources import raw as raw_source
from salesmart.sources.outputs import FACT_SCHEMA, read_csv_table, read_outputs, write_outputs
from salesmart.sources.staging import read_staging, write_staging

log = logging.getLogger(__name__)


def stage(
    spark: SparkSession, raw_dir: str, staging_dir: str, names=("transactions", "customers", "products"), **options
) -> dict[str, DataFrame]:
    """Clean the raw extracts and write them to staging as Parquet.

    Fails when a raw table or column is missing. ``options`` are those of
    ``MartInputs``: how commas and further timestamp layouts are read, and
    whether transactions without a line number are numbered in file order.
    Returns lazy scans of the written tables.
    """
    return stage_inputs(MartInputs(spark, raw_dir, **options), staging_dir, names)


def stage_inputs(
    inputs: MartInputs, staging_dir: str, names=("transactions", "customers", "products")
) -> dict[str, DataFrame]:
    """``stage`` for a job that also reads the raw tables of ``inputs``."""
    write_staging({name: getattr(inputs, name) for name in names}, staging_dir)
    return read_staging(inputs.spark, staging_dir, names)


def load_staged(spark: SparkSession, staging_dir: str, raw_dir: str) -> dict[str, DataFrame]:
    """The three staged tables plus the region map read verbatim from raw."""
    tables = read_staging(spark, staging_dir)
    tables["country_region"] = cleaning.load_region_map(raw_source.read_region_map_text(spark, raw_dir))
    return tables


def build_mart(tables: dict[str, DataFrame], *, isolate_hot: bool = True) -> dict[str, DataFrame]:
    """Fact table and daily aggregate from the staged tables.

    The staged tables are read from storage, so finding hot product and
    customer ids is a cheap scan of two columns; their rows are salted over
    several partitions.
    """
    fact = mart.build_fact(
        tables["transactions"],
        tables["products"],
        tables["customers"],
        tables["country_region"],
        isolate_hot=isolate_hot,
    )
    return {"fact_transactions": fact, "agg_daily": mart.build_agg_daily(fact)}


def publish_mart(spark: SparkSession, staging_dir: str, raw_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """Build the mart from staging and publish both outputs as CSV folders."""
    built = build_mart(load_staged(spark, staging_dir, raw_dir))
    return write_mart(built["fact_transactions"], output_dir)


def write_mart(fact: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write the fact table, then the daily aggregate from the written rows, so
    that the joins run once; returns both as written."""
    spark = fact.sparkSession
    write_outputs({"fact_transactions": fact}, output_dir)
    written = read_csv_table(spark, f"{output_dir.rstrip('/')}/fact_transactions", FACT_SCHEMA)
    write_outputs({"agg_daily": mart.build_agg_daily(written)}, output_dir)
    return read_outputs(spark, output_dir)


def build_reports(fact: DataFrame, agg_daily: DataFrame, *, share_inputs: bool = True) -> dict[str, DataFrame]:
    """Every report table from the published fact table and daily aggregate.

    With ``share_inputs`` the report rows, with the columns that reports use, and
    the daily aggregate are written once to the checkpoint folder and every report
    reads that copy, instead of each report re-reading and re-filtering the
    published files.
    """
    report = mart.report_rows(fact)
    if share_inputs:
        report = materialize(report.select("txn_id", "ts", *mart.REPORT_REQUIRED))
        agg_daily = materialize(agg_daily)
    return {
        "category_summary": reports.category_summary(report),
        "region_by_source": reports.region_by_source(report),
        "region_totals": reports.region_totals(report),
        "daily_series": reports.daily_series(agg_daily),
        "weekday_sales": reports.weekday_sales(report),
        "country_by_category": reports.country_by_category(report),
        "matrix_shape": reports.matrix_shape(report),
        "top_countries": reports.top_countries(report),
        "country_category_heatmap": reports.country_category_heatmap(report),
        "region_source_millions": reports.region_source_millions(report),
        "weekday_sales_millions": reports.weekday_sales_millions(report),
        "report_insights": reports.report_insights(report, agg_daily),
        "amount_histogram_p95": distributions.amount_histogram_p95(report),
        "amount_density_p95": distributions.amount_density_p95(report),
        "amount_log_histogram": distributions.amount_log_histogram(report),
        "category_box_stats": distributions.category_box_stats(report),
        "category_box_outliers": distributions.category_box_outliers(report),
    }


def reports_from_outputs(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Reload the published outputs (re-typing dates) and build the reports."""
    outs = read_outputs(spark, output_dir)
    return build_reports(outs["fact_transactions"], outs["agg_daily"])


def write_reports(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each report as a Parquet table under ``folder``, replacing the
    earlier one; returns the written tables."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}")
    return {name: df.sparkSession.read.parquet(f"{folder.rstrip('/')}/{name}") for name, df in tables.items()}


def publish_ledger(inputs: MartInputs, folder: str) -> DataFrame:
    """Write the sales ledger and the daily series under ``folder``, replacing
    earlier ones; returns the written ledger. Their files, read in the order of
    their names, give ascending positions and dates."""
    tables = {
        "ledger": ledger.sales_ledger(inputs.transactions).orderBy("position"),
        "daily_series": reports.daily_series(inputs.agg_daily),
    }
    return write_reports(tables, folder)["ledger"]


def report_tables_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """``(report, rows)`` for a set of report tables: one aggregate per table,
    combined into a single result."""
    spark = next(iter(tables.values())).sparkSession
    counts = [df.select(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows")) for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out if counts else spark.createDataFrame([], "report string, rows bigint")


def daily_refresh(
    spark: SparkSession,
    raw_dir: str,
    staging_dir: str,
    output_dir: str,
    *,
    retries: int = 1,
    compute_reports: bool = True,
    **options,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Full refresh: stage, publish the mart, then build the reports from the
    written outputs and write them under ``output_dir/reports``. The whole run,
    report writes included, is retried ``retries`` times on failure; a missing
    raw input fails immediately. ``options`` are those of ``stage``.

    Returns the published daily aggregate and the written report tables.
    """
    attempt = 0
    while True:
        try:
            stage(spark, raw_dir, staging_dir, **options)
            outs = publish_mart(spark, staging_dir, raw_dir, output_dir)
            tables = {}
            if compute_reports:
                tables = write_reports(reports_from_outputs(spark, output_dir), f"{output_dir.rstrip('/')}/reports")
            return outs["agg_daily"], tables
        except (raw_source.MissingRawTable, ValueError):
            raise
        except Exception:
            if attempt >= retries:
                raise
            attempt += 1
            log.warning("daily refresh failed; retrying (%d of %d)", attempt, retries, exc_info=True)


PROFILE_METRICS = (
    "raw_rows",
    "duplicate_rows",
    "null_customer_id",
    "null_product_id",
    "null_ts",
    "null_amount",
    "after_nulls",
    "bad_dates",
    "bad_amounts",
    "clean_rows",
    "outlier_threshold",
    "outliers",
    "usd_mean",
    "usd_p50",
    "days",
    "customer_rows",
    "null_country",
    "product_rows",
)


def clean_and_profile(spark: SparkSession, raw_dir: str, staging_dir: str) -> DataFrame:
    """Stand-alone cleaning run: write the three staged tables and return the
    run's data-quality profile as ``(metric, value)`` rows."""
    inputs = MartInputs(spark, raw_dir)
    staged = stage_inputs(inputs, staging_dir)
    raw_txn, raw_cust, repeated = inputs.raw_transactions, inputs.raw_customers, inputs.repeated_ids
    txns = staged["transactions"]

    dup = quality.duplicate_txn_count(raw_txn)
    nulls = quality.critical_null_counts(raw_txn, repeated=repeated)
    reasons = quality.reason_counts(cleaning.classify_transactions(raw_txn, repeated=repeated))
    fails = quality.parse_failure_counts(raw_txn, repeated=repeated)
    outl = quality.amount_outliers(txns)
    usd = quality.usd_amount_profile(txns)
    days = quality.daily_sales_profile(txns)
    cust = quality.customer_quality_profile(raw_cust)

    def one(df: DataFrame, *cols: str):
        # All fields of a one-row result through one scalar subquery.
        st = df.select(F.struct(*cols)).scalar()
        return [st[c] for c in cols]

    null_counts = nulls.groupBy().pivot("column_name", list(cleaning.CRITICAL_COLUMNS)).agg(F.first("nulls"))
    raw_rows, duplicate_rows = one(dup, "raw_rows", "duplicate_rows")
    n_cust, n_prod, n_ts, n_amount = one(null_counts, *cleaning.CRITICAL_COLUMNS)
    bad_dates, bad_amounts = one(fails, "bad_dates", "bad_amounts")
    threshold, outliers = one(outl, "threshold", "outliers")
    usd_mean, usd_p50 = one(usd, "mean", "p50")
    customer_rows, null_country = one(cust, "rows", "null_country")
    values = {
        "raw_rows": raw_rows,
        "duplicate_rows": duplicate_rows,
        "null_customer_id": n_cust,
        "null_product_id": n_prod,
        "null_ts": n_ts,
        "null_amount": n_amount,
        "after_nulls": reasons.select(F.col("raw") - F.col("duplicate") - F.col("null_critical")).scalar(),
        "bad_dates": bad_dates,
        "bad_amounts": bad_amounts,
        "clean_rows": txns.select(F.count(F.lit(1))).scalar(),
        "outlier_threshold": threshold,
        "outliers": outliers,
        "usd_mean": usd_mean,
        "usd_p50": usd_p50,
        "days": days.select("days").scalar(),
        "customer_rows": customer_rows,
        "null_country": null_country,
        "product_rows": staged["products"].select(F.count(F.lit(1))).scalar(),
    }
    wide = spark.range(1).select(*[values[m].cast("double").alias(m) for m in PROFILE_METRICS])
    args = ", ".join(f"'{m}', `{m}`" for m in PROFILE_METRICS)
    return wide.selectExpr(f"stack({len(PROFILE_METRICS)}, {args}) as (metric, value)")


def write_quarantine(
    spark: SparkSession, raw_dir: str, quarantine_dir: str, *, repeated: tuple[DataFrame, bool] | None = None
) -> DataFrame:
    """Write every raw transaction row that cleaning removes, with its reason,
    as a Parquet table beside staging; returns the written table."""
    raw_txn = raw_source.read_raw_table(spark, raw_dir, "transactions")
    q = quality.quarantine(cleaning.classify_transactions(raw_txn, repeated=repeated))
    q.write.mode("overwrite").parquet(quarantine_dir)
    return spark.read.parquet(quarantine_dir)


def mart_reconciliation(
    raw_txn: DataFrame, quarantined: DataFrame, staged: DataFrame, fact: DataFrame, agg_daily: DataFrame
) -> DataFrame:
    """Five balance checks ``(check_name, expected, actual, passed)`` across
    raw input, rejects, staging, the fact table and the daily aggregate."""
    rows = F.count(F.lit(1)).alias("rows")
    ids = F.count_distinct("txn_id").alias("ids")
    counted = F.col("txn_id").isNotNull()
    for key in mart.AGG_KEYS:
        counted = counted & F.col(key).isNotNull()
    # One pass over each table; each gives one row.
    raw_rows, rejected_rows = raw_txn.count(), quarantined.count()
    clean = staged.agg(rows, ids).first()
    facts = fact.agg(
        rows, ids, F.count_if(counted).alias("counted"), F.sum(F.when(counted, F.col("amount_usd"))).alias("usd")
    ).first()
    daily = agg_daily.agg(F.sum("n_transactions").alias("counted"), F.sum("total_usd").alias("usd")).first()
    pairs = {
        "rows_balance": (raw_rows, rejected_rows + clean["rows"]),
        "fact_coverage": (clean["ids"], facts["ids"]),
        "agg_rows": (facts["counted"], daily["counted"] or 0),
        "agg_usd": (facts["usd"], daily["usd"]),
        "fact_multiplication": (clean["rows"], facts["rows"]),
    }
    checks = []
    for name, (expected, actual) in pairs.items():
        passed = expected == actual
        if name == "agg_usd" and None not in (expected, actual):
            passed = abs(actual - expected) <= 1e-9 * max(abs(expected), 1.0)
        checks.append((name, *(None if x is None else float(x) for x in (expected, actual)), passed))
    return raw_txn.sparkSession.createDataFrame(
        checks, "check_name string, expected double, actual double, passed boolean"
    )
