"""Data-quality profiles of a cleaning run, returned as tables.

They count what cleaning does (duplicates, missing values, parse failures,
statuses), describe the amounts it keeps, and check references against the
dimension tables. Each profile is one aggregation pass over its input where
possible, so profiling does not rescan the data once per number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import (
    NULL_TOKENS,
    ntz_epoch_micros,
    nullify_tokens,
    parse_amount,
    parse_amount_decimal_comma,
    parse_timestamp,
)
from salesmart.operators import cleaning
from salesmart.operators.joins import broadcast_if_small
from salesmart.operators.mart import AGG_KEYS
from salesmart.operators.quantiles import COUNT, describe, exact_quantiles, quantiles_from_counts, value_counts
from salesmart.operators.util import materialize, ranked_top

FUNNEL_STAGES = ("raw", "after_dedup", "after_nulls", "after_dates", "after_amounts", "fact", "agg_daily")


def _stack(df: DataFrame, pairs: list[tuple[str, str]], key: str, value: str, value_type: str) -> DataFrame:
    """Unpivot named one-row columns into ``(key, value)`` rows, in order."""
    args = ", ".join(f"'{label}', cast(`{col}` as {value_type})" for label, col in pairs)
    return df.selectExpr(f"stack({len(pairs)}, {args}) as (`{key}`, `{value}`)")


def reason_counts(classified: DataFrame) -> DataFrame:
    """One row: raw rows and the rows removed by each cleaning step."""
    r = F.col("reason")
    return classified.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(r == "duplicate").alias("duplicate"),
        F.count_if(r == "null_critical").alias("null_critical"),
        F.count_if(r == "bad_ts").alias("bad_ts"),
        F.count_if(r == "bad_amount").alias("bad_amount"),
    )


def row_funnel(classified: DataFrame, fact: DataFrame) -> DataFrame:
    """Seven rows ``(step, stage, rows)``: raw, after each cleaning step, fact
    rows and daily-aggregate rows (both from one pass over ``fact``)."""
    c = reason_counts(classified)
    cells = fact.groupBy(*AGG_KEYS).agg(F.count(F.lit(1)).alias("n"))
    complete = F.forall(F.array(*[F.col(k).isNotNull() for k in AGG_KEYS]), lambda x: x)
    mart_rows = cells.select(
        F.struct(F.coalesce(F.sum("n"), F.lit(0)).alias("fact"), F.count_if(complete).alias("agg_daily"))
    ).scalar()
    after_dedup = F.col("raw") - F.col("duplicate")
    after_nulls = after_dedup - F.col("null_critical")
    after_dates = after_nulls - F.col("bad_ts")
    after_amounts = after_dates - F.col("bad_amount")
    wide = c.select(
        F.col("raw"),
        after_dedup.alias("after_dedup"),
        after_nulls.alias("after_nulls"),
        after_dates.alias("after_dates"),
        after_amounts.alias("after_amounts"),
        mart_rows["fact"].alias("fact"),
        mart_rows["agg_daily"].alias("agg_daily"),
    )
    long = _stack(wide, [(s, s) for s in FUNNEL_STAGES], "stage", "rows", "bigint")
    step = F.array_position(F.array(*[F.lit(s) for s in FUNNEL_STAGES]), F.col("stage")).cast("int")
    return long.select(step.alias("step"), "stage", "rows")


def duplicate_txn_count(raw: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """One row: raw rows, distinct ids (NULL once), surplus rows, repeated ids."""
    ids = nullify_tokens(raw.select("txn_id"), tokens)
    per_id = ids.groupBy("txn_id").agg(F.count(F.lit(1)).alias("_c"))
    out = per_id.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("_c") > 1).alias("repeated_ids"),
    )
    return out.select(
        "raw_rows",
        "distinct_ids",
        (F.col("raw_rows") - F.col("distinct_ids")).alias("duplicate_rows"),
        "repeated_ids",
    )


def critical_null_counts(
    raw: DataFrame, tokens=NULL_TOKENS, *, repeated: tuple[DataFrame, bool] | None = None
) -> DataFrame:
    """Four rows ``(position, column_name, nulls)`` after keep-first dedup."""
    t = cleaning.tokenize_transactions(raw, tokens)
    deduped = cleaning.keep_first_by_unique_order(t, "txn_id", "line_no", repeated=repeated)
    wide = deduped.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cleaning.CRITICAL_COLUMNS])
    long = _stack(wide, [(c, c) for c in cleaning.CRITICAL_COLUMNS], "column_name", "nulls", "bigint")
    pos = F.array_position(F.array(*[F.lit(c) for c in cleaning.CRITICAL_COLUMNS]), F.col("column_name"))
    return long.select(pos.cast("int").alias("position"), "column_name", "nulls")


def parse_failure_counts(
    raw: DataFrame, tokens=NULL_TOKENS, comma: str = "strip", *, repeated: tuple[DataFrame, bool] | None = None
) -> DataFrame:
    """One row: rows with an unparseable ``ts``, then, among the rest, rows
    with an unparseable ``amount`` (after dedup and the critical-null drop)."""
    t = cleaning.tokenize_transactions(raw, tokens)
    t = cleaning.keep_first_by_unique_order(t, "txn_id", "line_no", repeated=repeated)
    t = cleaning.drop_incomplete(t, cleaning.CRITICAL_COLUMNS)
    parser = parse_amount if comma == "strip" else parse_amount_decimal_comma
    bad_ts = parse_timestamp("ts").isNull()
    return t.agg(
        F.count_if(bad_ts).alias("bad_dates"),
        F.count_if(~bad_ts & parser("amount").isNull()).alias("bad_amounts"),
    )


def status_counts(raw: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """``(rank, status, n)`` of the normalised status after dedup and the
    critical-null drop, before time and amount parsing."""
    t = cleaning.tokenize_transactions(raw, tokens)
    t = cleaning.drop_incomplete(cleaning.keep_first_by_unique_order(t, "txn_id", "line_no"), cleaning.CRITICAL_COLUMNS)
    counts = cleaning.with_status(t).groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    return ranked_top(counts, [F.desc("n"), F.asc("status")]).select(F.col("rank").cast("int"), "status", "n")


def customer_quality_profile(raw_customers: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """One row of customer-extract counts (null tokens counted as NULL)."""
    c = nullify_tokens(raw_customers, tokens)
    per_id = c.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_c"))
    ids = per_id.agg(
        F.count(F.lit(1)).alias("distinct_ids"), F.count_if(F.col("_c") > 1).alias("repeated_ids")
    ).select(F.struct("distinct_ids", "repeated_ids")).scalar()
    distinct_rows = c.distinct().select(F.count(F.lit(1))).scalar()
    signup_ok = parse_timestamp("signup_ts").isNotNull()
    base = c.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("country").isNull()).alias("null_country"),
        F.count_if(F.col("signup_ts").isNull()).alias("null_signup"),
        F.count_if(F.col("signup_ts").isNotNull() & ~signup_ok).alias("bad_signup"),
    )
    return base.select(
        "rows",
        ids["distinct_ids"].alias("distinct_ids"),
        ids["repeated_ids"].alias("repeated_ids"),
        (F.col("rows") - distinct_rows).alias("exact_repeats"),
        "null_country",
        "null_signup",
        "bad_signup",
    )


LOCAL_AMOUNT_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def amount_profile(staged: DataFrame) -> DataFrame:
    """Local-currency amounts: n, mean, std, min, p01..p99, max."""
    return describe(staged, "amount", LOCAL_AMOUNT_QUANTILES)


def amount_outliers(staged: DataFrame, q: float = 0.999) -> DataFrame:
    """One row: the ``q`` quantile of local amounts and the number of rows
    strictly above it. No row is removed."""
    counts = value_counts(staged, "amount")
    threshold = quantiles_from_counts(counts, "amount", [q]).select("value").scalar()
    above = F.coalesce(F.sum(F.when(F.col("amount") > threshold, F.col(COUNT))), F.lit(0))
    return counts.agg(above.alias("outliers")).select(threshold.alias("threshold"), "outliers")


def usd_amount_profile(staged: DataFrame) -> DataFrame:
    """USD amounts: n, mean, std, min, quartiles, max."""
    return describe(staged, "amount_usd", QUARTILES)


THRESHOLD_QS = (0.5, 0.9, 0.95, 0.99, 0.999)


def amount_usd_quantiles(staged: DataFrame, report: DataFrame, qs=THRESHOLD_QS) -> DataFrame:
    """``(population, q, value)`` for the staged and the report populations."""
    s = exact_quantiles(staged, "amount_usd", qs).select(F.lit("staged").alias("population"), "q", "value")
    r = exact_quantiles(report, "amount_usd", qs).select(F.lit("report").alias("population"), "q", "value")
    return s.unionByName(r)


def daily_sales(staged: DataFrame) -> DataFrame:
    """Per date: row count and USD total of all staged transactions."""
    return staged.groupBy("date").agg(F.count(F.lit(1)).alias("n"), F.sum("amount_usd").alias("total_usd"))


def daily_sales_profile(staged: DataFrame) -> DataFrame:
    """Distribution of daily USD totals (days without rows are not zeros)."""
    return describe(daily_sales(staged), "total_usd", QUARTILES, count_name="days")


def signup_cohorts(customers: DataFrame) -> DataFrame:
    """New customers per sign-up month (every staged row counts)."""
    return (
        customers.where(F.col("signup_month").isNotNull())
        .groupBy("signup_month")
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )


def latest_cohorts(customers: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` latest cohorts, position 1 for the earliest of them."""
    latest = signup_cohorts(customers).orderBy(F.desc("signup_month")).limit(n)
    return ranked_top(latest, [F.asc("signup_month")], rank_name="position").select(
        F.col("position").cast("int"), "signup_month", "new_customers"
    )


def currency_mix(staged: DataFrame, rates: DataFrame) -> DataFrame:
    """Per currency text: rows, local and USD totals, the rate applied and
    whether the rate table lists the currency."""
    per = staged.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("local_total"),
        F.sum("amount_usd").alias("usd_total"),
        F.max("rate_to_usd").alias("rate_to_usd"),
    )
    listed, _ = broadcast_if_small(rates.select("currency").distinct().withColumn("has_rate", F.lit(True)))
    return per.join(listed, "currency", "left").select(
        "currency",
        "n",
        "local_total",
        "usd_total",
        "rate_to_usd",
        F.coalesce(F.col("has_rate"), F.lit(False)).alias("has_rate"),
    )


UNMATCHED_KINDS = ("product", "customer", "region", "currency")


def unmatched_references(
    staged: DataFrame, products: DataFrame, customers: DataFrame, region_map: DataFrame, rates: DataFrame
) -> DataFrame:
    """Four rows ``(kind, n, usd_total)``: staged transactions whose product,
    customer, region or currency has no exact match."""
    prod_ids = products.select("product_id").distinct().withColumn("_p", F.lit(True))
    map_countries, _ = broadcast_if_small(
        region_map.select("country").where(F.col("country").isNotNull()).distinct().withColumn("_m", F.lit(True))
    )
    cust = (
        customers.select("customer_id", "country")
        .join(map_countries, "country", "left")
        .groupBy("customer_id")
        .agg(F.max(F.coalesce(F.col("_m"), F.lit(False))).alias("_has_region"))
        .withColumn("_c", F.lit(True))
    )
    rate_ids, _ = broadcast_if_small(rates.select("currency").distinct().withColumn("_r", F.lit(True)))
    flagged = (
        staged.select("product_id", "customer_id", "currency", "amount_usd")
        .join(prod_ids, "product_id", "left")
        .join(cust, "customer_id", "left")
        .join(rate_ids, "currency", "left")
    )
    conds = {
        "product": F.col("_p").isNull(),
        "customer": F.col("_c").isNull(),
        "region": F.col("_c").isNotNull() & ~F.col("_has_region"),
        "currency": F.col("_r").isNull(),
    }
    aggs = []
    for kind in UNMATCHED_KINDS:
        aggs += [
            F.count_if(conds[kind]).alias(f"{kind}_n"),
            F.coalesce(F.sum(F.when(conds[kind], F.col("amount_usd"))), F.lit(0.0)).alias(f"{kind}_usd"),
        ]
    wide = flagged.agg(*aggs)
    args = ", ".join(f"'{k}', `{k}_n`, cast(`{k}_usd` as double)" for k in UNMATCHED_KINDS)
    return wide.selectExpr(f"stack({len(UNMATCHED_KINDS)}, {args}) as (kind, n, usd_total)")


def quarantine(classified: DataFrame) -> DataFrame:
    """Raw rows removed by cleaning with the first rule each one failed."""
    return classified.where(F.col("reason").isNotNull()).select(
        "line_no", "reason", "txn_id", "customer_id", "product_id", "ts", "amount", "currency", "status"
    )


DUPLICATE_COMPARED = ("customer_id", "product_id", "ts", "amount", "currency", "status")


def duplicate_conflicts(raw: DataFrame, tokens=NULL_TOKENS, comma: str = "strip") -> DataFrame:
    """Ids whose copies disagree with the first copy, which columns differ, and
    whether the first copy or some later copy would survive cleaning.

    One aggregation per id, with map-side partial aggregation, so a hot id
    never lands whole in one task and nothing is joined back:

    - a column differs from the first copy exactly when its copies hold two
      or more distinct values (NULL counting as a value), i.e. when the
      smallest and largest wrapped value differ;
    - the first copy survives when the row with the smallest ``line_no`` does;
    - some later copy survives when more copies survive than the first alone.
    """
    t = cleaning.tokenize_transactions(raw, tokens).where(F.col("txn_id").isNotNull())
    parser = parse_amount if comma == "strip" else parse_amount_decimal_comma
    survives = (
        F.col("customer_id").isNotNull()
        & F.col("product_id").isNotNull()
        & parse_timestamp("ts").isNotNull()
        & parser("amount").isNotNull()
    )
    per = t.withColumn("_ok", survives).groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("line_no").alias("first_line_no"),
        F.min_by("_ok", "line_no").alias("first_survives"),
        F.count_if("_ok").alias("_n_ok"),
        *[(F.min(F.struct(c)) != F.max(F.struct(c))).alias(f"_d_{c}") for c in DUPLICATE_COMPARED],
    )
    differing = F.filter(
        F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in DUPLICATE_COMPARED]),
        lambda x: x.isNotNull(),
    )
    later = (F.col("_n_ok") - F.col("first_survives").cast("int")) > 0
    return (
        per.where(F.col("copies") > 1)
        .select("txn_id", "copies", "first_line_no", differing.alias("differing"), "first_survives", later.alias("later_survives"))
        .where(F.size("differing") > 0)
    )


def amount_parse_audit(raw: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Per amount shape (digits replaced by 9): rows, the smallest sample and
    how the strip rule and the decimal-comma rule read that sample."""
    a = nullify_tokens(raw.select("amount"), tokens).where(F.col("amount").isNotNull())
    shaped = a.withColumn("shape", F.regexp_replace("amount", "[0-9]", "9"))
    per = shaped.groupBy("shape").agg(F.count(F.lit(1)).alias("n"), F.min("amount").alias("sample"))
    return per.select(
        "shape",
        "n",
        "sample",
        parse_amount("sample").alias("strip_value"),
        parse_amount_decimal_comma("sample").alias("decimal_value"),
    )


def late_arrival_report(staged: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per landing date: rows, rows landing more than ``late_hours`` after
    their ``ts``, their USD total and the largest delay in hours."""
    delay_h = (ntz_epoch_micros("landed_at") - ntz_epoch_micros("ts")) / F.lit(3.6e9)
    late = delay_h > F.lit(late_hours)
    return (
        staged.withColumn("_delay_h", delay_h)
        .groupBy(F.col("landed_at").cast("date").alias("landed_date"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(late).alias("late_n"),
            F.coalesce(F.sum(F.when(late, F.col("amount_usd"))), F.lit(0.0)).alias("late_usd"),
            F.max("_delay_h").alias("max_delay_hours"),
        )
    )


def dim_conflicts(staged_dim: DataFrame, key: str, values_col: str, out_name: str) -> DataFrame:
    """Ids on two or more rows, their row count, sorted distinct non-NULL
    ``values_col`` values and whether all their rows are identical."""
    cols = staged_dim.columns
    per_row = staged_dim.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    per_id = per_row.groupBy(key).agg(
        F.sum("_c").alias("rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.array_sort(F.collect_set(values_col)).alias(out_name),
    )
    return per_id.where(F.col("rows") > 1).select(
        key, F.col("rows").cast("long").alias("rows"), out_name, (F.col("_distinct_rows") == 1).alias("identical")
    )


def sales_spikes(staged: DataFrame) -> DataFrame:
    """Dates whose USD total lies beyond 1.5 interquartile ranges, with what
    may explain them: the usual number of rows, the date's most extreme row and
    the most rows that landed in one hour.

    Rows are counted per date and landing hour first, so a busy date costs one
    partial row per hour and task.
    """
    usd = F.col("amount_usd")
    hourly = staged.groupBy("date", F.date_trunc("hour", F.col("landed_at")).alias("_hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(usd).alias("total_usd"),
        F.min(F.struct((-F.abs(usd)).alias("size"), "line_no", "amount_usd")).alias("top"),
    )
    daily = materialize(
        hourly.groupBy("date").agg(
            F.sum("total_usd").alias("total_usd"),
            F.sum("n").alias("n"),
            F.min("top").alias("top"),
            F.max("n").alias("landing_peak_n"),
        )
    )
    quartile = exact_quantiles(daily, "total_usd", [0.25, 0.75])
    q1, q3 = (quartile.where(F.col("q") == q).select("value").scalar() for q in (0.25, 0.75))
    median_n = exact_quantiles(daily, "n", [0.5]).select("value").scalar()
    fenced = daily.select("*", q1.alias("q1"), q3.alias("q3"))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    kind = F.when(F.col("total_usd") > F.col("q3") + reach, "peak").when(F.col("total_usd") < F.col("q1") - reach, "drop")
    return fenced.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "date",
        "kind",
        "total_usd",
        "n",
        median_n.cast("double").alias("median_n"),
        F.col("top.line_no").alias("top_line_no"),
        F.col("top.amount_usd").alias("top_usd"),
        "landing_peak_n",
    )


def fx_sensitivity(staged: DataFrame, rates: DataFrame, scenarios: DataFrame) -> DataFrame:
    """USD totals of each currency without a rate under alternative rate
    tables; a scenario that doesn't list the currency values it at 1.0.

    Transactions are summed per currency before anything is joined. A currency
    with several rates in a scenario gives a row for each.
    """
    per = staged.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("_local"), F.sum("amount_usd").alias("default_usd")
    )
    unlisted = per.join(rates.select("currency"), "currency", "left_anti")
    names = scenarios.select(F.collect_set("scenario")).scalar()
    grid = unlisted.withColumn("scenario", F.explode(names))
    rate = F.coalesce(F.col("rate_to_usd"), F.lit(1.0))
    return grid.join(scenarios.distinct(), ["scenario", "currency"], "left").select(
        "scenario",
        "currency",
        rate.alias("rate_to_usd"),
        F.col("rate_to_usd").isNotNull().alias("has_rate"),
        "n",
        "default_usd",
        (F.col("_local") * rate).alias("scenario_usd"),
    )
