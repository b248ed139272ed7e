"""Business report tables over the fact table, its report rows and agg_daily.

Report rows are fact rows with amount, category, region, marketing source and
country all present; repeated dimension ids multiply rows and every row counts,
refunds and cancellations included. Matrices are returned in long form with
every (row key, column key) pair, empty cells zero. The grid is built by
exploding the small set of column keys (regions, categories) gathered as one
array, never by a cross join of two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions import WEEKDAYS, calendar_month, in_millions, weekday_position
from salesmart.operators.mart import AGG_KEYS
from salesmart.operators.quantiles import exact_quantiles
from salesmart.operators.util import materialize, ranked_top, top_per_group


def category_summary(report: DataFrame) -> DataFrame:
    """Per category: mean, total and count of USD, ranked by total (ties by name)."""
    per = report.groupBy("category").agg(
        F.avg("amount_usd").alias("mean_usd"),
        F.sum("amount_usd").alias("total_usd"),
        F.count("amount_usd").alias("n"),
    )
    return ranked_top(per, [F.desc("total_usd"), F.asc("category")]).select(
        F.col("rank").cast("int"), "category", "mean_usd", "total_usd", "n"
    )


def _complete_matrix(cells: DataFrame, row_key: str, col_key: str, measure: str, zero) -> DataFrame:
    """Every (row_key, col_key) pair of an aggregated matrix in long form, with
    ``zero`` for the empty cells.

    ``cells`` (one row per non-empty cell) is a materialised table, so the
    report rows are aggregated once. The column keys (regions, categories: few
    values) are gathered into one array by a scalar subquery and exploded
    against the distinct row keys, so the grid needs no cross join.
    """
    col_values = cells.select(F.array_sort(F.collect_set(col_key))).scalar()
    grid = cells.select(row_key).distinct().select(row_key, F.explode(col_values).alias(col_key))
    return grid.join(cells, [row_key, col_key], "left").select(
        row_key,
        col_key,
        F.coalesce(F.col(measure), F.lit(zero)).alias(measure),
    )


def region_by_source(report: DataFrame) -> DataFrame:
    """USD per (region, marketing source), every pair present, empty cells 0."""
    cells = materialize(report.groupBy("region", "marketing_source").agg(F.sum("amount_usd").alias("total_usd")))
    full = _complete_matrix(cells, "marketing_source", "region", "total_usd", 0.0)
    return full.select("region", "marketing_source", "total_usd")


def region_totals(report: DataFrame) -> DataFrame:
    """USD per region (the row sums of the region-by-source matrix)."""
    return report.groupBy("region").agg(F.sum("amount_usd").alias("total_usd"))


def daily_series(agg_daily: DataFrame) -> DataFrame:
    """USD per date from the published daily aggregate (no gap filling), in
    ascending date order, which its files keep when it is written."""
    return agg_daily.groupBy("date").agg(F.sum("total_usd").alias("total_usd")).orderBy("date")


def _weekday_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(WEEKDAYS)], "position int, weekday string"
    )


def weekday_sales(report: DataFrame) -> DataFrame:
    """Seven rows, Monday to Sunday: USD of report rows on that weekday, NULL
    (not zero) for a weekday without rows."""
    sums = report.groupBy(weekday_position("ts").cast("int").alias("position")).agg(
        F.sum("amount_usd").alias("total_usd")
    )
    days = F.broadcast(_weekday_frame(report.sparkSession))
    return days.join(sums, "position", "left").select("position", "weekday", "total_usd")


def _demand(report: DataFrame) -> DataFrame:
    """Row counts of the (country, category) pairs that occur."""
    return materialize(report.groupBy("country", "category").agg(F.count(F.lit(1)).alias("n")))


def _demand_matrix(cells: DataFrame) -> DataFrame:
    full = _complete_matrix(cells, "country", "category", "n", 0)
    return full.select("country", "category", F.col("n").cast("long"))


def country_by_category(report: DataFrame) -> DataFrame:
    """Row counts per (country, category), every pair present, empty cells 0."""
    return _demand_matrix(_demand(report))


def country_category_lift(report: DataFrame) -> DataFrame:
    """Row counts per (country, category) against what the totals of the country
    and the category let expect, every pair present. ``residual`` is positive
    where there is more demand than expected."""
    cells = _demand(report)
    by_country = cells.groupBy("country").agg(F.sum("n").alias("_country_n"))
    by_category = cells.groupBy("category").agg(F.sum("n").alias("_category_n"))
    total = cells.select(F.sum("n")).scalar()
    expected = F.col("_country_n").cast("double") * F.col("_category_n") / total
    return (
        _demand_matrix(cells)
        .join(by_country, "country")
        .join(by_category, "category")
        .withColumn("expected", expected)
        .select(
            "country",
            "category",
            "n",
            "expected",
            (F.col("n") / F.col("expected")).alias("lift"),
            ((F.col("n") - F.col("expected")) / F.sqrt("expected")).alias("residual"),
        )
    )


def matrix_shape(report: DataFrame) -> DataFrame:
    """Distinct countries and categories of the report rows."""
    return report.agg(
        F.count_distinct("country").alias("countries"), F.count_distinct("category").alias("categories")
    )


def top_countries(report: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` countries with the most report rows (ties by country)."""
    counts = report.groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    return ranked_top(counts, [F.desc("n"), F.asc("country")], n).select(F.col("rank").cast("int"), "country", "n")


def country_category_heatmap(report: DataFrame, n: int = 20) -> DataFrame:
    """Country-by-category counts restricted to the top ``n`` countries; every
    category stays, zeros included."""
    cells = _demand(report)
    counts = cells.groupBy("country").agg(F.sum("n").alias("n"))
    top = F.broadcast(counts.orderBy(F.desc("n"), F.asc("country")).limit(n).select("country"))
    return _demand_matrix(cells).join(top, "country", "left_semi")


def region_source_millions(report: DataFrame) -> DataFrame:
    return region_by_source(report).select("region", "marketing_source", in_millions("total_usd").alias("musd"))


def weekday_sales_millions(report: DataFrame) -> DataFrame:
    return weekday_sales(report).select("position", "weekday", in_millions("total_usd").alias("musd"))


def top_category(report: DataFrame) -> DataFrame:
    """The category with the largest USD total (lowest name on ties)."""
    return category_summary(report).where(F.col("rank") == 1).select("category", "total_usd")


def top_region(report: DataFrame) -> DataFrame:
    """The region with the largest USD total (lowest name on ties)."""
    return region_totals(report).orderBy(F.desc("total_usd"), F.asc("region")).limit(1)


def peak_day(agg_daily: DataFrame) -> DataFrame:
    """The date with the largest daily total (earliest on ties)."""
    return daily_series(agg_daily).orderBy(F.desc("total_usd"), F.asc("date")).limit(1)


def peak_weekday(report: DataFrame) -> DataFrame:
    """The weekday with the largest non-NULL total (Monday first on ties)."""
    return (
        weekday_sales(report)
        .where(F.col("total_usd").isNotNull())
        .orderBy(F.desc("total_usd"), F.asc("position"))
        .limit(1)
        .select("weekday", "total_usd")
    )


def report_insights(report: DataFrame, agg_daily: DataFrame) -> DataFrame:
    """The five headline findings in one row; a finding without a row is NULL."""
    shape = matrix_shape(report).select(F.struct("countries", "categories")).scalar()
    return report.sparkSession.range(1).select(
        top_category(report).select("category").scalar().alias("top_category"),
        top_region(report).select("region").scalar().alias("top_region"),
        peak_day(agg_daily).select("date").scalar().alias("peak_day"),
        peak_weekday(report).select("weekday").scalar().alias("peak_weekday"),
        shape["countries"].alias("countries"),
        shape["categories"].alias("categories"),
    )


def monthly_sales_by_region(agg_daily: DataFrame) -> DataFrame:
    """Per month and region: summed transaction counts and USD."""
    return agg_daily.groupBy(calendar_month("date").alias("month"), "region").agg(
        F.sum("n_transactions").cast("long").alias("n_transactions"), F.sum("total_usd").alias("total_usd")
    )


def category_monthly_share(agg_daily: DataFrame) -> DataFrame:
    """Per month and category: USD and its share of the month's total (NULL
    when the month totals 0)."""
    per = agg_daily.groupBy(calendar_month("date").alias("month"), "category").agg(
        F.sum("total_usd").alias("total_usd")
    )
    month_total = F.sum("total_usd").over(Window.partitionBy("month"))
    return per.select(
        "month", "category", "total_usd", F.when(month_total != 0, F.col("total_usd") / month_total).alias("share")
    )


ROLLUP_LEVELS = ("detail", "date_region", "date", "total")


def agg_daily_rollup(fact: DataFrame) -> DataFrame:
    """agg_daily with subtotals per (date, region), per date and a grand total,
    computed in one grouping-sets aggregation."""
    keyed = fact.dropna(subset=list(AGG_KEYS))
    sets = [list(AGG_KEYS), ["date", "region"], ["date"], []]
    agg = keyed.groupingSets(sets, *AGG_KEYS).agg(
        F.count("txn_id").alias("n_transactions"),
        F.sum("amount_usd").alias("total_usd"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "detail")
        .when(F.col("_gid") == 3, "date_region")
        .when(F.col("_gid") == 7, "date")
        .otherwise("total")
    )
    return agg.select(level.alias("level"), *AGG_KEYS, "n_transactions", "total_usd")


def rolling_7day_sales(daily: DataFrame) -> DataFrame:
    """Every calendar date from the first to the last sales date with its USD
    (0 when none) and the 7-day trailing sum and mean.

    The calendar is one row per day (a few hundred a year), so the ordered
    window runs over a small table.
    """
    bounds = daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    filled = calendar.join(daily.select("date", "total_usd"), "date", "left").select(
        "date", F.coalesce(F.col("total_usd"), F.lit(0.0)).alias("day_usd")
    )
    w = Window.orderBy("date").rowsBetween(-6, 0)
    return filled.select(
        "date", "day_usd", F.sum("day_usd").over(w).alias("week_usd")
    ).withColumn("avg_usd", F.col("week_usd") / F.lit(7.0))


def hourly_sales_profile(staged: DataFrame) -> DataFrame:
    """Always 24 rows: rows and USD per hour of ``ts`` (0 when none)."""
    per = staged.groupBy(F.hour("ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount_usd").alias("total_usd")
    )
    hours = F.broadcast(staged.sparkSession.range(24).select(F.col("id").cast("int").alias("hour")))
    return hours.join(per, "hour", "left").select(
        "hour",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.col("total_usd"), F.lit(0.0)).alias("total_usd"),
    )


def marketing_source_summary(report: DataFrame) -> DataFrame:
    """Per marketing source: distinct customers, rows, USD and mean ticket."""
    return report.groupBy("marketing_source").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("n"),
        F.sum("amount_usd").alias("total_usd"),
    ).withColumn("avg_usd", F.col("total_usd") / F.col("n"))


def status_mix_by_category(fact: DataFrame) -> DataFrame:
    """Per (category, status): rows, USD and the share of the category's rows."""
    per = fact.where(F.col("category").isNotNull()).groupBy("category", "status").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount_usd").alias("total_usd")
    )
    cat_total = F.sum("n").over(Window.partitionBy("category"))
    return per.select("category", "status", "n", "total_usd", (F.col("n") / cat_total).alias("share"))


def daily_status_mix(staged: DataFrame) -> DataFrame:
    """Per date and normalised status: rows, USD and the status's share of the
    day's rows, to watch refund and cancellation rates over time."""
    per = staged.groupBy("date", "status").agg(F.count(F.lit(1)).alias("n"), F.sum("amount_usd").alias("total_usd"))
    day_total = F.sum("n").over(Window.partitionBy("date"))
    return per.select("date", "status", "n", "total_usd", (F.col("n") / day_total).alias("share"))


def top_products_by_category(report: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products with the most USD in each category (ties by id)."""
    per = report.groupBy("category", "product_id").agg(F.sum("amount_usd").alias("total_usd"))
    top = top_per_group(per, ["category"], [F.desc("total_usd"), F.asc("product_id")], n)
    return top.select("category", F.col("rank").cast("int"), "product_id", "total_usd")


def product_revenue(staged: DataFrame) -> DataFrame:
    """Per product id: rows, USD, mean USD and refunded rows."""
    return staged.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount_usd").alias("total_usd"),
        F.count_if(F.col("status") == "refunded").alias("refunded_n"),
    ).select("product_id", "n", "total_usd", (F.col("total_usd") / F.col("n")).alias("avg_usd"), "refunded_n")


def price_vs_list_check(fact: DataFrame) -> DataFrame:
    """Per product: rows with a positive list price and the min, median and
    max of ``amount_usd / price_list``."""
    r = fact.where(F.col("price_list") > 0).withColumn("ratio", F.col("amount_usd") / F.col("price_list"))
    stats = r.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("ratio").alias("ratio_min"), F.max("ratio").alias("ratio_max")
    )
    med = exact_quantiles(r, "ratio", [0.5], ["product_id"]).select("product_id", F.col("value").alias("ratio_p50"))
    return stats.join(med, "product_id", "left").select("product_id", "n", "ratio_min", "ratio_p50", "ratio_max")
