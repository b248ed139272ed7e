"""Exact quantiles and ranks that never hold a whole group in one task.

Spark's ``percentile`` keeps every distinct value of a group in one task's
memory; over a large table the global quantile would run in a single task.
Here the work is spread out instead:

1. values are counted per distinct ``(group, value)`` (map-side partial
   aggregation, so a hot value costs one row per task) and this small table
   is checkpointed, so the passes below never recompute the input plan;
2. a mergeable approximate sketch (``percentile_approx``) gives each group
   ``buckets - 1`` split points, cutting its distinct values into buckets of
   roughly equal size;
3. bucket sizes are prefix-summed per group (at most ``buckets`` rows each);
4. inside each bucket a window sums the counts of the smaller values.

That yields, for every distinct value, the exact number of values strictly
below it in its group. Quantiles pick the values at the ranks around position
``1 + (n - 1) q`` and interpolate linearly between them; for these, the last
step looks only into the buckets that hold such a rank, usually one for each
quantile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.util import materialize

DEFAULT_BUCKETS = 64
SKETCH_ACCURACY = 10_000
_GLOBAL = "_qgroup"
COUNT = "_n"


def value_counts(df: DataFrame, value: str, groups: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL ``(groups, value)`` with their counts ``_n``, written
    to the checkpoint folder so that later passes read this small table."""
    vc = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias(COUNT))
    return materialize(vc)


def _keys(vc: DataFrame, groups: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if groups:
        return vc, list(groups)
    return vc.withColumn(_GLOBAL, F.lit(0)), [_GLOBAL]


def _attach(df: DataFrame, per_group: DataFrame, keys: list[str]) -> DataFrame:
    """Attach a one-row-per-group table.

    For the single global group the row is read as scalar subqueries (no join
    at all); otherwise it is an equi-join on the group keys, which adaptive
    execution turns into a broadcast join once it sees the side is small.
    """
    if keys == [_GLOBAL]:
        extra = [c for c in per_group.columns if c != _GLOBAL]
        return df.select("*", *[per_group.select(c).scalar().alias(c) for c in extra])
    return df.join(per_group, keys)


def rank_from_counts(
    vc: DataFrame,
    value: str,
    groups: Sequence[str] = (),
    *,
    buckets: int = DEFAULT_BUCKETS,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """From value counts, one row per distinct ``(groups, value)`` with ``_n``
    and ``_below``, the number of values of its group strictly smaller. Groups
    are cut into buckets (see the module notes).

    ``wanted`` may list the ``_ranks`` that each group is asked for. Only the
    buckets that hold one of them are then looked into, and the values of all
    others are left out."""
    vk, g = _keys(vc, groups)
    fracs = [i / buckets for i in range(1, buckets)]
    splits = vk.groupBy(*g).agg(F.percentile_approx(value, fracs, SKETCH_ACCURACY).alias("_splits"))
    v = F.col(value)
    vb = _attach(vk, splits, g).withColumn("_b", F.size(F.filter("_splits", lambda s: s < v))).drop("_splits")
    sizes = vb.groupBy(*g, "_b").agg(F.sum(COUNT).alias("_bn"))
    before = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*g, "_b", "_bn", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_boff"))
    if wanted is not None:
        holds = F.exists("_ranks", lambda r: (r > F.col("_boff")) & (r <= F.col("_boff") + F.col("_bn")))
        offsets = _attach(offsets, wanted, g).where(holds).drop("_ranks")
    offsets = offsets.drop("_bn")
    if g == [_GLOBAL]:
        # At most ``buckets`` rows, which are looked up in a map instead of joined.
        entries = F.map_from_entries(F.collect_list(F.struct("_b", "_boff")))
        ranked = vb.withColumn("_boff", F.try_element_at(offsets.select(entries).scalar(), F.col("_b")))
        ranked = ranked.where("_boff is not null")
    else:
        ranked = vb.join(offsets, [*g, "_b"])
    within = Window.partitionBy(*g, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    out = ranked.select(
        *g,
        value,
        COUNT,
        (F.col("_boff") + F.coalesce(F.sum(COUNT).over(within), F.lit(0))).alias("_below"),
    )
    return out if groups else out.drop(_GLOBAL)


def rank_below(df: DataFrame, value: str, groups: Sequence[str] = (), *, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``rank_from_counts`` over the values of ``df``."""
    return rank_from_counts(value_counts(df, value, groups), value, groups, buckets=buckets)


def quantiles_from_counts(
    vc: DataFrame,
    value: str,
    qs: Sequence[float],
    groups: Sequence[str] = (),
    *,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Exact quantiles from value counts: long table ``(groups..., q, value)``.

    The q quantile of n sorted values is the value at position
    ``1 + (n - 1) q``, interpolated linearly between its neighbours. Without
    groups there is always one row per ``q`` (NULL when there is no value);
    with groups, one row per group that has values and per ``q``.
    """
    vk, g = _keys(vc, groups)
    if groups:
        stats = vk.groupBy(*g).agg(F.sum(COUNT).alias("_cnt"))
    else:
        stats = vk.agg(F.coalesce(F.sum(COUNT), F.lit(0)).alias("_cnt")).withColumn(_GLOBAL, F.lit(0))
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    pos = F.lit(1.0) + (F.col("_cnt") - 1) * F.col("q")
    targets = (
        stats.select(*g, "_cnt", F.explode(q_arr).alias("q"))
        .withColumn("_pos", pos)
        .withColumn("_lo", F.floor("_pos").cast("long"))
        .withColumn("_hi", F.ceil("_pos").cast("long"))
    )
    wanted = targets.where(F.col("_cnt") > 0).groupBy(*g).agg(
        F.array_distinct(F.flatten(F.collect_list(F.array("_lo", "_hi")))).alias("_ranks")
    )
    ranked, _ = _keys(rank_from_counts(vc, value, groups, buckets=buckets, wanted=wanted), groups)
    below, n = F.col("_below"), F.col(COUNT)
    hits = (
        _attach(ranked, wanted, g)
        .where(F.exists("_ranks", lambda r: (r > below) & (r <= below + n)))
        .groupBy(*g)
        .agg(F.collect_list(F.struct("_below", COUNT, F.col(value).alias("v"))).alias("_hits"))
    )

    def at_rank(r: Column) -> Column:
        found = F.filter("_hits", lambda h: (h["_below"] < r) & (r <= h["_below"] + h[COUNT]))
        return F.element_at(found, 1)["v"]

    lo_v, hi_v = at_rank(F.col("_lo")), at_rank(F.col("_hi"))
    out = targets.join(hits, g, "left").select(
        *g,
        "q",
        F.when(F.col("_cnt") > 0, lo_v + (hi_v - lo_v) * (F.col("_pos") - F.col("_lo"))).alias("value"),
    )
    return out if groups else out.drop(_GLOBAL)


def exact_quantiles(
    df: DataFrame,
    value: str,
    qs: Sequence[float],
    groups: Sequence[str] = (),
    *,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Exact quantiles of ``value`` in ``df`` (see ``quantiles_from_counts``)."""
    return quantiles_from_counts(value_counts(df, value, groups), value, qs, groups, buckets=buckets)


def wide_quantiles(long: DataFrame, named_qs: dict[str, float], groups: Sequence[str] = ()) -> DataFrame:
    """One column per name of ``named_qs`` from a long quantile table."""
    aggs = [F.max(F.when(F.col("q") == F.lit(float(q)), F.col("value"))).alias(name) for name, q in named_qs.items()]
    if groups:
        return long.groupBy(*groups).agg(*aggs)
    return long.agg(*aggs)


def describe(
    df: DataFrame,
    value: str,
    named_qs: dict[str, float],
    groups: Sequence[str] = (),
    count_name: str = "n",
) -> DataFrame:
    """Count, mean, sample standard deviation (NULL below two values), min,
    the named exact quantiles and max, per group or overall (always one row).

    Everything is computed from the checkpointed value counts: the mean and
    the spread in two passes (mean first, then squared deviations)."""
    vc = value_counts(df, value, groups)
    v, n = F.col(value), F.col(COUNT)
    first = vc.groupBy(*groups).agg(
        F.sum(n).alias("_cnt"),
        (F.sum(v * n) / F.sum(n)).alias("_mean"),
        F.min(v).alias("_min"),
        F.max(v).alias("_max"),
    )
    if groups:
        with_mean = vc.join(first, list(groups))
    else:
        st = first.select(F.struct("_mean")).scalar()
        with_mean = vc.select("*", st["_mean"].alias("_mean"))
    spread = with_mean.groupBy(*groups).agg(F.sum(n * F.pow(v - F.col("_mean"), 2)).alias("_ss"))
    qcols = wide_quantiles(quantiles_from_counts(vc, value, list(named_qs.values()), groups), named_qs, groups)
    std = F.when(F.col("_cnt") > 1, F.sqrt(F.col("_ss") / (F.col("_cnt") - 1)))
    if groups:
        joined = first.join(spread, list(groups)).join(qcols, list(groups), "left")
    else:
        # Three one-row frames joined on a constant key.
        key = F.lit(0).alias(_GLOBAL)
        joined = (
            first.select("*", key)
            .join(spread.select("*", key), _GLOBAL)
            .join(qcols.select("*", key), _GLOBAL)
            .withColumn("_cnt", F.coalesce(F.col("_cnt"), F.lit(0)))
        )
    return joined.select(
        *groups,
        F.col("_cnt").cast("long").alias(count_name),
        F.col("_mean").alias("mean"),
        std.alias("std"),
        F.col("_min").alias("min"),
        *named_qs.keys(),
        F.col("_max").alias("max"),
    )


def rank_scores(
    df: DataFrame, value: str, score_name: str, *, n_total: Column, levels: int = 5, descending: bool = False
) -> DataFrame:
    """Attach ``score_name = 1 + floor(levels * a / N)`` where ``a`` counts the
    rows with a strictly smaller ``value`` (strictly larger when
    ``descending``). Equal values get equal scores; the count comes from
    ``rank_below``, so no window ever spans the whole frame."""
    key = F.col(value)
    sign_col = "_rank_key"
    base = df.withColumn(sign_col, -key if descending else key)
    ranked = rank_below(base, sign_col).select(sign_col, "_below")
    out = base.join(ranked, sign_col, "left")
    score = (F.lit(1) + F.floor(F.lit(levels) * F.col("_below") / n_total)).cast("int")
    return out.withColumn(score_name, score).drop(sign_col, "_below")
