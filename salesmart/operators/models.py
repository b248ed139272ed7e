"""Learned models over the mart: refund risk per transaction and a daily
sales forecast per region.

Features are built with DataFrame expressions; training uses Spark ML
(distributed logistic regression); the forecast is made of Spark aggregates
over one row per region and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import weekday_position
from salesmart.operators.joins import broadcast_if_small
from salesmart.operators.util import materialize

# --- refund risk -------------------------------------------------------------

REFUND_TEXTS = ("category", "region", "country", "currency", "marketing_source")
HISTORY = ("customer_id", "product_id")
REFUND_NUMBERS = ("log_abs_usd", "hour", "weekday", "month", *(f"{k}_{x}" for k in HISTORY for x in ("rows", "refunds")))


def _one_per_key(dim: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per key (the smallest value of each column), so joining it
    scores each transaction exactly once even when the key repeats."""
    return dim.groupBy(key).agg(*[F.min(c).alias(c) for c in cols])


def _history(staged: DataFrame, key: str) -> DataFrame:
    """Per ``key`` and date: how many transactions it had before that date and
    the share of them that were refunded, drawn towards a tenth where there
    are few. Days are summed first, so a busy key has one row per day."""
    daily = staged.groupBy(key, "date").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("status") == "refunded").alias("_r")
    )
    earlier = Window.partitionBy(key).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    n, refunded = (F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("_n", "_r"))
    return daily.select(
        key, "date", F.log1p(n).alias(f"{key}_rows"), ((refunded + 1) / (n + 10)).alias(f"{key}_refunds")
    )


def refund_features(staged: DataFrame, products: DataFrame, customers: DataFrame, region_map: DataFrame) -> DataFrame:
    """One row per staged transaction with the model's inputs and its label.

    The sign of the amount is left out: refunds are booked with a negative
    amount, so it is known only when the outcome is.
    """
    staged = materialize(staged)
    prod = _one_per_key(products, "product_id", ["category"])
    cust = _one_per_key(customers, "customer_id", ["country", "marketing_source"])
    regions, _ = broadcast_if_small(_one_per_key(region_map.where(F.col("country").isNotNull()), "country", ["region"]))
    # Every transaction has its key and date in the history, so what is known of the
    # key comes along and the transactions are shuffled once for each key.
    t = staged
    for key, dim in (("product_id", prod), ("customer_id", cust)):
        t = t.join(_history(staged, key).join(dim, key, "left"), [key, "date"], "left")
    t = t.join(regions, "country", "left")
    return t.select(
        "line_no",
        "txn_id",
        "status",
        *[F.coalesce(F.col(c), F.lit("missing")).alias(c) for c in REFUND_TEXTS],
        F.log1p(F.abs("amount_usd")).alias("log_abs_usd"),
        *[F.date_part(F.lit(part), "ts").cast("double").alias(part) for part in ("hour", "month")],
        weekday_position("ts").cast("double").alias("weekday"),
        *[f"{key}_{x}" for key in HISTORY for x in ("rows", "refunds")],
        (F.col("status") == "refunded").cast("double").alias("label"),
        # Deterministic 80/20 split on the transaction's line number.
        (F.pmod(F.xxhash64("line_no"), F.lit(10)) < 8).alias("is_train"),
    )


def refund_risk(
    features: DataFrame, max_iter: int = 50, reg: float = 0.01, width: int = 4096
) -> tuple[DataFrame, float]:
    """Train logistic regression on the training split and score every row.

    Texts are hashed whole into ``width`` features, so free text neither widens
    the model nor passes through the driver. Returns ``(scores, holdout_auc)``;
    scores have ``line_no, txn_id, status, refund_probability, is_train``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import FeatureHasher, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    hashed = FeatureHasher(inputCols=list(REFUND_TEXTS), outputCol="texts", numFeatures=width)
    asm = VectorAssembler(inputCols=[*REFUND_NUMBERS, "texts"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg)
    model = Pipeline(stages=[hashed, asm, lr]).fit(features.where("is_train"))
    scored = model.transform(features)
    holdout = scored.where(~F.col("is_train"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(holdout)
    out = scored.select(
        "line_no",
        "txn_id",
        "status",
        vector_to_array("probability")[1].alias("refund_probability"),
        "is_train",
    )
    return out, float(auc)


# --- daily sales forecast ------------------------------------------------------


# Days of history that a forecast may rest on; None is all of it.
FORECAST_WINDOWS = (None, 84)


def _weekday_medians(days: DataFrame) -> DataFrame:
    """The median of each region's weekdays; a weekday that a short history lacks
    takes the region's overall median."""
    usual = days.groupBy("region").agg(F.median("total_usd").alias("_usual"))
    per = days.groupBy("region", "weekday").agg(F.median("total_usd").alias("_median"))
    every = usual.withColumn("weekday", F.explode(F.sequence(F.lit(1), F.lit(7))))
    return every.join(per, ["region", "weekday"], "left").select(
        "region", "weekday", F.coalesce("_median", "_usual").alias("forecast_usd")
    )


def _errors(days: DataFrame, end: Column, length: int, name: str) -> DataFrame:
    """Per region and window, how far the weekday medians before a test period
    of ``length`` days up to ``end`` are from its days, on average."""
    first = F.date_sub(end, length - 1)
    tested = days.where((F.col("date") >= first) & (F.col("date") <= end))
    before = _over_windows(days.where(F.col("date") < first), first)
    return tested.join(before, ["region", "weekday"]).groupBy("region", "window").agg(
        F.avg(F.abs(F.col("total_usd") - F.col("forecast_usd"))).alias(name)
    )


def _over_windows(days: DataFrame, end: Column) -> DataFrame:
    """The weekday medians over each window of days before ``end``."""
    out = None
    for window in FORECAST_WINDOWS:
        recent = days if window is None else days.where(F.col("date") >= F.date_sub(end, window))
        medians = _weekday_medians(recent).withColumn("window", F.lit(window or 0))
        out = medians if out is None else out.union(medians)
    return out


def daily_sales_forecast(agg_daily: DataFrame, horizon: int = 28, holdout: int = 28) -> DataFrame:
    """Per region: USD sales of the ``horizon`` days after the last date of
    ``agg_daily``, the same days for every region.

    Daily totals are heavy-tailed (bulk orders), so the model is the median of
    each weekday, in which days without sales count as 0: over the region's whole
    history or its last twelve weeks, whichever was closer in the ``holdout`` days
    before the last ``holdout`` days. ``holdout_mae`` is the mean absolute error on
    these last days of a model fitted without them; null for a region whose
    history is no longer than that.
    """
    daily = materialize(agg_daily.groupBy("region", "date").agg(F.sum("total_usd").alias("total_usd")))
    last = F.lit(daily.agg(F.max("date")).first()[0]).cast("date")
    weekday = weekday_position("date").cast("int")
    calendar = daily.groupBy("region").agg(F.explode(F.sequence(F.min("date"), last)).alias("date"))
    days = materialize(
        calendar.join(daily, ["region", "date"], "left").select(
            "region", "date", weekday.alias("weekday"), F.coalesce("total_usd", F.lit(0.0)).alias("total_usd")
        )
    )
    earlier = _errors(days, F.date_sub(last, holdout), holdout, "error")
    chosen = earlier.groupBy("region").agg(F.min_by("window", F.struct("error", "window")).alias("window"))
    # A history too short for a comparison is used whole.
    chosen = days.select("region").distinct().join(chosen, "region", "left").fillna(0, "window")
    chosen = materialize(chosen)
    error = _errors(days, last, holdout, "holdout_mae").join(chosen, ["region", "window"]).drop("window")
    ahead = chosen.withColumn("horizon_day", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    ahead = ahead.withColumn("date", F.date_add(last, F.col("horizon_day"))).withColumn("weekday", weekday)
    return (
        ahead.join(_over_windows(days, F.date_add(last, 1)), ["region", "window", "weekday"])
        .join(error, "region", "left")
        .select("region", "date", "horizon_day", "forecast_usd", "holdout_mae")
    )
