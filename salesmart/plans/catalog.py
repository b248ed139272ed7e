"""Named queries over a raw-data folder.

Each function takes a ``SparkSession`` and the folder holding the raw
extracts (``transactions``, ``customers``, ``products``, ``exchange_rates``,
``country_region``) and returns a DataFrame. Jobs that publish data write
under the session's shared folder (see ``salesmart.sources.locations``), one
folder per job, replacing what an earlier run wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import (
    approx,
    cleaning,
    customers,
    distributions,
    mart,
    models,
    quality,
    reports,
    restatement,
)
from salesmart.operators.util import materialize
from salesmart.plans import history, jobs
from salesmart.plans.incremental import IncrementalFact
from salesmart.plans.inputs import MartInputs
from salesmart.sources.locations import mart_locations
from salesmart.sources.raw import read_raw_table
from salesmart.sources.versions import MartVersions
from salesmart.streaming import hourly, ingest


def _inputs(spark: SparkSession, raw_dir: str) -> MartInputs:
    return MartInputs(spark, raw_dir)


def _loc(spark: SparkSession, raw_dir: str, job: str):
    return mart_locations(spark, raw_dir, job)


def _published(spark: SparkSession, raw_dir: str, job: str) -> dict[str, DataFrame]:
    """Stage and publish the mart for ``job``; returns the written outputs."""
    loc = _loc(spark, raw_dir, job)
    jobs.stage(spark, raw_dir, loc.staging)
    return jobs.publish_mart(spark, loc.staging, raw_dir, loc.output)


# --- staging ------------------------------------------------------------------


def stage_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged transactions, written to staging as Parquet and read back."""
    loc = _loc(spark, raw_dir, "stage_transactions")
    return jobs.stage(spark, raw_dir, loc.staging, names=("transactions",))["transactions"]


def stage_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged customers, written to staging as Parquet and read back."""
    loc = _loc(spark, raw_dir, "stage_customers")
    return jobs.stage(spark, raw_dir, loc.staging, names=("customers",))["customers"]


def stage_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged products, written to staging as Parquet and read back."""
    loc = _loc(spark, raw_dir, "stage_products")
    return jobs.stage(spark, raw_dir, loc.staging, names=("products",))["products"]


def load_region_map(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The country-to-region map, read verbatim and recoded."""
    return _inputs(spark, raw_dir).region_map


def clean_and_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stand-alone cleaning run and its data-quality profile."""
    loc = _loc(spark, raw_dir, "clean_and_profile")
    return jobs.clean_and_profile(spark, raw_dir, loc.staging)


# --- the mart -----------------------------------------------------------------


def build_fact_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The published fact table (built from staging, written as CSV)."""
    return _published(spark, raw_dir, "build_fact_transactions")["fact_transactions"]


def build_agg_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The published daily aggregate (written as CSV beside the fact table)."""
    return _published(spark, raw_dir, "build_agg_daily")["agg_daily"]


def daily_mart_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full refresh: staging, mart, reports; returns the daily aggregate."""
    loc = _loc(spark, raw_dir, "daily_mart_refresh")
    return jobs.daily_refresh(spark, raw_dir, loc.staging, loc.output)[0]


def build_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every report table from the published outputs; returns one row per
    report with its row count (the tables are written beside the outputs)."""
    loc = _loc(spark, raw_dir, "build_reports")
    _published(spark, raw_dir, "build_reports")
    written = jobs.write_reports(jobs.reports_from_outputs(spark, loc.output), f"{loc.output}/reports")
    return jobs.report_tables_summary(written)


def reject_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw rows removed by cleaning, with the first rule they failed."""
    loc = _loc(spark, raw_dir, "reject_quarantine")
    return jobs.write_quarantine(spark, raw_dir, loc.quarantine)


def mart_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Balance checks across raw input, rejects, staging, fact and aggregate,
    all but the first as written, so a damaged table is noticed."""
    loc = _loc(spark, raw_dir, "mart_reconciliation")
    m = _inputs(spark, raw_dir)
    staged = jobs.stage_inputs(m, loc.staging)["transactions"]
    rejected = jobs.write_quarantine(spark, raw_dir, loc.quarantine, repeated=m.repeated_ids)
    outs = jobs.publish_mart(spark, loc.staging, raw_dir, loc.output)
    return jobs.mart_reconciliation(m.raw_transactions, rejected, staged, outs["fact_transactions"], outs["agg_daily"])


def incremental_fact_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact table maintained by merging landed batches by ``txn_id``."""
    loc = _loc(spark, raw_dir, "incremental_fact_upsert")
    return IncrementalFact(spark, raw_dir, loc.incremental).run()


def sales_ledger(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every staged transaction in time order with the running USD total."""
    loc = _loc(spark, raw_dir, "sales_ledger")
    return jobs.publish_ledger(_inputs(spark, raw_dir), loc.output)


def versioned_mart_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The mart published as it stood at each month end, and the size of each version."""
    loc = _loc(spark, raw_dir, "versioned_mart_history")
    versions = MartVersions(spark, loc.output)
    dates = history.publish_month_ends(_inputs(spark, raw_dir), versions)
    return history.versions_summary(spark, versions, dates)


# --- streaming ----------------------------------------------------------------


def streaming_fact_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows appended by the streaming ingest (all available input)."""
    loc = _loc(spark, raw_dir, "streaming_fact_ingest")
    sink = ingest.run_fact_ingest(spark, raw_dir, loc.streams, f"{loc.streams}/checkpoint")
    return sink.result(spark)


def streaming_agg_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """agg_daily maintained from the transaction stream."""
    loc = _loc(spark, raw_dir, "streaming_agg_daily")
    sink = ingest.run_agg_daily(spark, raw_dir, loc.streams, f"{loc.streams}/checkpoint")
    return sink.result(spark)


def streaming_hourly_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hourly windows from the stream with a 48-hour arrival allowance."""
    loc = _loc(spark, raw_dir, "streaming_hourly_sales")
    handler = hourly.run_hourly_sales(spark, raw_dir, loc.streams, f"{loc.streams}/checkpoint")
    return handler.result(spark)


# --- quality profiles -----------------------------------------------------------


def sales_spike_diagnosis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.sales_spikes(_inputs(spark, raw_dir).transactions)


def fx_sensitivity(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _inputs(spark, raw_dir)
    return quality.fx_sensitivity(m.transactions, m.rates, read_raw_table(spark, raw_dir, "rate_scenarios"))


def late_row_restatement(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _inputs(spark, raw_dir)
    txns = mart.without_id_text(restatement.with_late_landings(m.transactions))
    return restatement.late_rows(mart.enrich(txns, m.products, m.customers, m.region_map))


def parsing_restatement(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily totals under the current parsing and under day-first timestamps
    and decimal commas, before the refresh is switched over."""
    m = _inputs(spark, raw_dir)
    readings = {"current": {}, "documented": {"comma": "decimal", "formats": ("dd/MM/yyyy", "dd/MM/yyyy HH:mm")}}
    txns = mart.without_id_text(cleaning.stage_readings(m.raw_transactions, m.rates, readings))
    return restatement.compare_readings(mart.enrich(txns, m.products, m.customers, m.region_map), *readings)


def row_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows after each step; the raw rows are classified once, and the fact
    rows are built from those that survive."""
    m = _inputs(spark, raw_dir)
    classified = materialize(cleaning.classify_transactions(m.raw_transactions))
    survivors = cleaning.tokenize_transactions(classified.where("reason is null").drop("reason"))
    staged = cleaning.clean_first_copies(survivors, m.rates)
    return quality.row_funnel(classified, mart.build_fact(staged, m.products, m.customers, m.region_map))


def duplicate_txn_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.duplicate_txn_count(_inputs(spark, raw_dir).raw_transactions)


def critical_null_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.critical_null_counts(_inputs(spark, raw_dir).raw_transactions)


def parse_failure_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.parse_failure_counts(_inputs(spark, raw_dir).raw_transactions)


def status_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.status_counts(_inputs(spark, raw_dir).raw_transactions)


def customer_quality_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.customer_quality_profile(_inputs(spark, raw_dir).raw_customers)


def amount_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.amount_profile(_inputs(spark, raw_dir).transactions)


def amount_outliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.amount_outliers(_inputs(spark, raw_dir).transactions)


def usd_amount_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.usd_amount_profile(_inputs(spark, raw_dir).transactions)


def amount_usd_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _inputs(spark, raw_dir)
    return quality.amount_usd_quantiles(m.transactions, m.report)


def daily_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.daily_sales(_inputs(spark, raw_dir).transactions)


def daily_sales_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.daily_sales_profile(_inputs(spark, raw_dir).transactions)


def signup_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.signup_cohorts(_inputs(spark, raw_dir).customers)


def latest_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.latest_cohorts(_inputs(spark, raw_dir).customers)


def currency_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _inputs(spark, raw_dir)
    return quality.currency_mix(m.transactions, m.rates)


def unmatched_references(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _inputs(spark, raw_dir)
    return quality.unmatched_references(m.transactions, m.products, m.customers, m.region_map, m.rates)


def duplicate_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.duplicate_conflicts(_inputs(spark, raw_dir).raw_transactions)


def amount_parse_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.amount_parse_audit(_inputs(spark, raw_dir).raw_transactions)


def late_arrival_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.late_arrival_report(_inputs(spark, raw_dir).transactions)


def customer_dim_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.dim_conflicts(_inputs(spark, raw_dir).customers, "customer_id", "country", "countries")


def product_dim_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.dim_conflicts(_inputs(spark, raw_dir).products, "product_id", "price_list", "prices")


# --- reports --------------------------------------------------------------------


def category_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.category_summary(_inputs(spark, raw_dir).report)


def region_by_source(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.region_by_source(_inputs(spark, raw_dir).report)


def region_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.region_totals(_inputs(spark, raw_dir).report)


def daily_series(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.daily_series(_inputs(spark, raw_dir).agg_daily)


def weekday_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.weekday_sales(_inputs(spark, raw_dir).report)


def country_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.country_by_category(_inputs(spark, raw_dir).report)


def matrix_shape(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.matrix_shape(_inputs(spark, raw_dir).report)


def top_countries(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_countries(_inputs(spark, raw_dir).report)


def country_category_lift(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.country_category_lift(_inputs(spark, raw_dir).report)


def country_category_heatmap(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.country_category_heatmap(_inputs(spark, raw_dir).report)


def region_source_millions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.region_source_millions(_inputs(spark, raw_dir).report)


def weekday_sales_millions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.weekday_sales_millions(_inputs(spark, raw_dir).report)


def top_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_category(_inputs(spark, raw_dir).report)


def top_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_region(_inputs(spark, raw_dir).report)


def peak_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.peak_day(_inputs(spark, raw_dir).agg_daily)


def peak_weekday(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.peak_weekday(_inputs(spark, raw_dir).report)


def report_insights(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The five findings, read from the published outputs (dates re-typed)."""
    outs = _published(spark, raw_dir, "report_insights")
    report = materialize(mart.report_rows(outs["fact_transactions"]).select("ts", *mart.REPORT_REQUIRED))
    return reports.report_insights(report, outs["agg_daily"])


def monthly_sales_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.monthly_sales_by_region(_inputs(spark, raw_dir).agg_daily)


def category_monthly_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.category_monthly_share(_inputs(spark, raw_dir).agg_daily)


def agg_daily_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.agg_daily_rollup(_inputs(spark, raw_dir).fact)


def rolling_7day_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.rolling_7day_sales(quality.daily_sales(_inputs(spark, raw_dir).transactions))


def hourly_sales_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.hourly_sales_profile(_inputs(spark, raw_dir).transactions)


def marketing_source_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.marketing_source_summary(_inputs(spark, raw_dir).report)


def status_mix_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.status_mix_by_category(_inputs(spark, raw_dir).fact)


def daily_status_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per day and status: transactions, USD and share of the day's rows."""
    return reports.daily_status_mix(_inputs(spark, raw_dir).transactions)


def top_products_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_products_by_category(_inputs(spark, raw_dir).report)


def product_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.product_revenue(_inputs(spark, raw_dir).transactions)


def price_vs_list_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.price_vs_list_check(_inputs(spark, raw_dir).fact)


# --- distributions ----------------------------------------------------------------


def amount_histogram_p95(spark: SparkSession, raw_dir: str) -> DataFrame:
    return distributions.amount_histogram_p95(_inputs(spark, raw_dir).report)


def amount_density_p95(spark: SparkSession, raw_dir: str) -> DataFrame:
    return distributions.amount_density_p95(_inputs(spark, raw_dir).report)


def amount_log_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    return distributions.amount_log_histogram(_inputs(spark, raw_dir).report)


def category_box_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    return distributions.category_box_stats(_inputs(spark, raw_dir).report)


def category_box_outliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return distributions.category_box_outliers(_inputs(spark, raw_dir).report)


# --- customers --------------------------------------------------------------------


def customer_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.customer_revenue(_inputs(spark, raw_dir).transactions)


def top_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.top_customers(_inputs(spark, raw_dir).transactions)


def rfm_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.rfm_scores(_inputs(spark, raw_dir).transactions)


def cohort_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.cohort_monthly_revenue(_inputs(spark, raw_dir).fact)


def signup_to_first_purchase(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.signup_to_first_purchase(_inputs(spark, raw_dir).fact)


def customers_without_purchases(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _inputs(spark, raw_dir)
    return customers.customers_without_purchases(m.customers, m.transactions)


def customer_retention_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _inputs(spark, raw_dir)
    return customers.retention_curve(m.customers, m.transactions)


def product_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.product_pairs(_inputs(spark, raw_dir).transactions)


def customer_spend_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    rfm = customers.rfm_scores(_inputs(spark, raw_dir).transactions)
    return customers.spend_segments(customers.rfm_features(rfm))


# --- approximate --------------------------------------------------------------------


def approx_amount_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_quantiles(_inputs(spark, raw_dir).transactions, "amount_usd")


def approx_category_box_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_group_quartiles(_inputs(spark, raw_dir).report, "category", "amount_usd")


def approx_daily_distinct_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_daily_distinct(_inputs(spark, raw_dir).transactions)


def approx_top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.heavy_hitters(_inputs(spark, raw_dir).transactions, "product_id")


# --- models ---------------------------------------------------------------------------


def refund_risk_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refund probability for every staged transaction, with the model's
    held-out AUC on every row."""
    m = _inputs(spark, raw_dir)
    feats = models.refund_features(m.transactions, m.products, m.customers, m.region_map).checkpoint()
    scores, auc = models.refund_risk(feats)
    return scores.withColumn("holdout_auc", F.lit(auc))


def daily_sales_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    return models.daily_sales_forecast(_inputs(spark, raw_dir).agg_daily)
