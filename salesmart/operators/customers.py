"""Customer analytics over staged transactions and the fact table.

Aggregates are keyed by the exact ``customer_id`` text (a lower-case or padded
id is another customer; the guest account is one customer). Grouping uses
map-side partial aggregation, so an id holding a large share of all rows costs
one partial row per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import calendar_month
from salesmart.operators.quantiles import rank_scores
from salesmart.operators.util import materialize, ranked_top


def customer_revenue(staged: DataFrame) -> DataFrame:
    """Per customer id: rows, USD, paid USD, refunded rows, first and last ``ts``."""
    return staged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount_usd").alias("total_usd"),
        F.sum(F.when(F.col("status") == "paid", F.col("amount_usd")).otherwise(F.lit(0.0))).alias("paid_usd"),
        F.count_if(F.col("status") == "refunded").alias("refunded_n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def top_customers(staged: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customer ids with the most USD (ties by id)."""
    rev = customer_revenue(staged)
    return ranked_top(rev, [F.desc("total_usd"), F.asc("customer_id")], n).select(
        F.col("rank").cast("int"), "customer_id", "n", "total_usd"
    )


def rfm_scores(staged: DataFrame, levels: int = 5) -> DataFrame:
    """Recency, frequency and monetary value per customer id with scores 1 to
    ``levels``: ``1 + floor(levels * a / N)``, ``a`` being the customers with a
    strictly smaller value (strictly larger recency)."""
    rev = materialize(customer_revenue(staged))
    latest = rev.select(F.max("last_ts").cast("date")).scalar()
    base = rev.select(
        "customer_id",
        F.datediff(latest, F.col("last_ts").cast("date")).cast("int").alias("recency_days"),
        F.col("n").alias("frequency"),
        F.col("total_usd").alias("monetary"),
    )
    n_total = rev.select(F.count(F.lit(1))).scalar()
    scored = rank_scores(base, "recency_days", "r_score", n_total=n_total, levels=levels, descending=True)
    scored = rank_scores(scored, "frequency", "f_score", n_total=n_total, levels=levels)
    scored = rank_scores(scored, "monetary", "m_score", n_total=n_total, levels=levels)
    return scored.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def cohort_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Per (sign-up cohort, purchase month): distinct customers, rows and USD."""
    f = fact.where(F.col("signup_ts").isNotNull())
    cohort = calendar_month("signup_ts")
    month = calendar_month("date")
    per = f.groupBy(cohort.alias("cohort"), month.alias("month")).agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("n"),
        F.sum("amount_usd").alias("total_usd"),
    )
    index = F.months_between("month", "cohort").cast("int")
    return per.select("cohort", "month", index.alias("month_index"), "customers", "n", "total_usd")


def signup_to_first_purchase(fact: DataFrame) -> DataFrame:
    """Per customer id with a known sign-up: earliest sign-up, first purchase
    and the days between their dates (negative when the purchase came first)."""
    per = fact.where(F.col("signup_ts").isNotNull()).groupBy("customer_id").agg(
        F.min("signup_ts").alias("signup_ts"), F.min("ts").alias("first_ts")
    )
    return per.withColumn(
        "lag_days", F.datediff(F.col("first_ts").cast("date"), F.col("signup_ts").cast("date")).cast("int")
    )


def customers_without_purchases(customers: DataFrame, staged: DataFrame) -> DataFrame:
    """Distinct staged customer ids that no staged transaction carries exactly,
    with their row count and earliest sign-up month."""
    per = customers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("signup_month").alias("signup_month")
    )
    buyers = staged.select("customer_id").distinct()
    return per.join(buyers, "customer_id", "left_anti")


def retention_curve(customers: DataFrame, staged: DataFrame) -> DataFrame:
    """Per sign-up cohort and later month with sales: the cohort's size, its
    customers who bought in that month, and those of them who had bought before.

    Purchases are reduced to each customer's set of months, which the length of
    the history bounds, before they are joined with the sign-ups.
    """
    cohorts = materialize(
        customers.where(F.col("customer_id").isNotNull() & F.col("signup_ts").isNotNull())
        .groupBy("customer_id")
        .agg(calendar_month(F.min("signup_ts")).alias("cohort"))
    )
    months = materialize(staged.groupBy("customer_id").agg(F.collect_set(calendar_month("date")).alias("months")))
    all_months = months.select(F.explode("months").alias("m")).distinct().select(F.collect_list("m")).scalar()
    active = (
        months.join(cohorts, "customer_id")
        .select("cohort", F.array_min("months").alias("_first"), F.explode("months").alias("month"))
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("_first") < F.col("month")).alias("returning"))
    )
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.withColumn("month", F.explode(all_months)).where(F.col("month") > F.col("cohort"))
    zero = F.lit(0).cast("long")
    return (
        grid.join(active, ["cohort", "month"], "left")
        .withColumns({"buyers": F.coalesce("buyers", zero), "returning": F.coalesce("returning", zero)})
        .select(
            "cohort",
            "month",
            F.months_between("month", "cohort").cast("int").alias("month_index"),
            "cohort_size",
            "buyers",
            "returning",
            (F.col("returning") / F.col("cohort_size")).alias("retention"),
        )
    )


def product_pairs(staged: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pairs of products that at least ``min_share`` of all customers bought
    both of, and how far that exceeds chance.

    A product that fewer customers bought can't be in such a pair and is left
    out first. What remains is at most ``1 / min_share`` times as many products
    as a usual customer buys, and that bounds the pairs of any one customer.
    """
    bought = materialize(staged.select("customer_id", "product_id").distinct())
    total = bought.select(F.count_distinct("customer_id")).scalar()
    enough = total * F.lit(min_share)
    common = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= enough)
    common = materialize(common)
    baskets = (
        bought.join(common.select("product_id"), "product_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_list("product_id")).alias("basket"))
    )
    first = baskets.select(F.posexplode("basket").alias("_at", "product_a"), "basket")
    later = F.slice("basket", F.col("_at") + 2, F.size("basket"))
    pairs = (
        first.select("product_a", F.explode(later).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("both_n"))
        .where(F.col("both_n") >= enough)
    )
    a, b = (common.select(F.col("product_id").alias(f"product_{x}"), F.col("n").alias(f"{x}_n")) for x in "ab")
    lift = F.col("both_n").cast("double") * total / (F.col("a_n").cast("double") * F.col("b_n"))
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "both_n", "a_n", "b_n", lift.alias("lift")
    )


def rfm_features(rfm: DataFrame) -> DataFrame:
    """Clustering features of customers with positive monetary value."""
    return rfm.where(F.col("monetary") > 0).select(
        "customer_id",
        F.log10(F.lit(1.0) + F.col("monetary")).alias("f_monetary"),
        F.log10(F.col("frequency").cast("double")).alias("f_frequency"),
        (F.col("recency_days") / F.lit(30.0)).alias("f_recency"),
    )


FEATURES = ("f_monetary", "f_frequency", "f_recency")


def _assign(df: DataFrame, centroids: list[tuple[float, ...]]) -> DataFrame:
    """Nearest centroid (ties to the lower segment) and the distance to it."""
    dists = [
        F.sqrt(sum((F.col(f) - F.lit(c[j])) ** 2 for j, f in enumerate(FEATURES))) for c in centroids
    ]
    arr = F.array(*[F.struct(d.alias("d"), F.lit(i).alias("i")) for i, d in enumerate(dists)])
    best = F.array_min(arr)
    return df.withColumn("_best", best).select(
        "*", F.col("_best")["i"].alias("segment"), F.col("_best")["d"].alias("centroid_distance")
    ).drop("_best")


def spend_segments(features: DataFrame, k: int = 5, max_iter: int = 100, seed: int = 7, max_steps: int = 10_000) -> DataFrame:
    """Converged k-means over the RFM features: ``(customer_id, segment,
    centroid_distance)``.

    Spark ML's k-means (k-means|| initialisation) gives the starting centres;
    Lloyd steps then run as DataFrame passes until no customer changes
    segment (it raises if they still do after ``max_steps``), so every customer sits in the segment of its nearest centroid and
    each centroid is the mean of its members. An empty segment is reseeded
    with the point farthest from its centroid. Only the k centroids (k x 3
    numbers) travel to the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    data = features.checkpoint()
    n = data.count()
    if n == 0:
        return data.select("customer_id", F.lit(0).alias("segment"), F.lit(0.0).alias("centroid_distance")).limit(0)
    k = min(k, n)
    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(data)
    model = KMeans(k=k, seed=seed, featuresCol="_features", maxIter=max_iter, tol=0.0).fit(vec)
    centroids = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    previous = None
    for _ in range(max_steps):
        assigned = _assign(data, centroids)
        stats = assigned.groupBy("segment").agg(
            F.count(F.lit(1)).alias("m"), *[F.avg(f).alias(f) for f in FEATURES]
        ).collect()
        present = {r["segment"]: tuple(float(r[f]) for f in FEATURES) for r in stats}
        new = []
        for i in range(k):
            if i in present:
                new.append(present[i])
            else:
                far = assigned.orderBy(F.desc("centroid_distance"), F.asc("customer_id")).first()
                new.append(tuple(float(far[f]) for f in FEATURES))
        changed = previous is None or any(
            not math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) for c1, c2 in zip(new, centroids) for a, b in zip(c1, c2)
        ) or len(present) < k
        centroids = new
        previous = centroids
        if not changed:
            break
    else:
        raise RuntimeError(f"the segments still change after {max_steps} steps")
    final = _assign(data, centroids)
    return final.select("customer_id", F.col("segment").cast("int"), "centroid_distance")
