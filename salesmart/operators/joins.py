"""Dimension lookups (left equi-joins) with explicit broadcast rules.

Dimension keys may repeat: every match yields a row and dimensions are never
deduplicated. A join that would add a column already present raises instead
of silently suffixing it.

A side is broadcast only after its row count has been checked against a
bound; beyond the bound the join is left to the planner (sort-merge join,
with adaptive execution splitting skewed partitions at run time).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.util import materialize

# Largest dimension (in rows) that is ever broadcast explicitly.
BROADCAST_ROW_LIMIT = 200_000


class ColumnCollision(ValueError):
    """A joined table would add a column whose name is already present."""


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, bool]:
    """Return ``(F.broadcast(df), True)`` when ``df`` has at most ``max_rows``
    rows, else ``(df, False)``. The count is an action over ``df`` only, which
    is meant for small lookup tables."""
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df), True
    return df, False


def check_collisions(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ColumnCollision`` if ``right`` brings a non-key column that
    ``left`` already has."""
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    if clash:
        raise ColumnCollision(f"join would duplicate column(s) {sorted(clash)}")


def lookup(
    df: DataFrame,
    dim: DataFrame,
    on: str,
    *,
    null_safe: bool = False,
    broadcast: bool | None = None,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left-join ``dim`` to ``df`` on the exactly equal column ``on``.

    ``null_safe=True`` lets NULL match NULL. ``broadcast=None`` broadcasts the
    dimension only when a row count shows it is within ``max_broadcast_rows``;
    ``True`` forces the check too (and falls back when it fails), ``False``
    never broadcasts and lets the planner choose.
    """
    check_collisions(df, dim, [on])
    right = dim
    if broadcast is None or broadcast:
        right, _ = broadcast_if_small(dim, max_broadcast_rows)
    if not null_safe:
        return df.join(right, on, "left")
    r = right.withColumnRenamed(on, "_lookup_key")
    joined = df.join(r, df[on].eqNullSafe(r["_lookup_key"]), "left")
    return joined.drop("_lookup_key")


# A key is hot when it holds at least this share of the rows; at most
# 1 / HOT_SHARE keys can qualify, which bounds what is collected and broadcast.
HOT_SHARE = 0.002


def hot_keys(df: DataFrame, on: str, share: float = HOT_SHARE) -> list:
    """Keys of ``df`` holding at least ``share`` of its rows (NULL excluded).

    One aggregation with map-side partial counts; at most ``1 / share`` keys
    reach the driver.
    """
    counts = materialize(df.groupBy(on).count())
    total = counts.select(F.sum("count")).scalar()
    hot = counts.where(F.col(on).isNotNull() & (F.col("count") >= F.greatest(F.lit(1), total * F.lit(share))))
    return [r[0] for r in hot.select(on).collect()]


SALTS = 32


def lookup_salting_hot_keys(
    df: DataFrame,
    dim: DataFrame,
    on: str,
    *,
    share: float = HOT_SHARE,
    salts: int = SALTS,
    keys: list | None = None,
) -> DataFrame:
    """``lookup`` that spreads hot keys over ``salts`` shuffle partitions.

    Keys holding at least ``share`` of ``df`` (a guest account, a best seller)
    get a salt, a hash of the whole row modulo ``salts`` (deterministic, so a
    retried task gives every row the same salt); their dimension rows are
    repeated once per salt. All other keys, NULL included, keep salt 0. The
    join on (key, salt) then equals a plain left join, while no partition
    holds more than about ``1 / salts`` of a hot key's rows. The repeated
    dimension rows are bounded by ``salts / share`` times the rows per key.
    ``keys`` may be given when the hot keys are already known.
    """
    check_collisions(df, dim, [on])
    if keys is None:
        keys = hot_keys(df, on, share)
    if not keys:
        return lookup(df, dim, on, broadcast=False)
    hot_df = F.coalesce(F.col(on).isin(keys), F.lit(False))
    salted = df.withColumn(
        "_salt", F.when(hot_df, F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(salts))).otherwise(0)
    )
    hot_dim = F.coalesce(F.col(on).isin(keys), F.lit(False))
    spread = dim.withColumn(
        "_salt", F.explode(F.when(hot_dim, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0))))
    )
    return salted.join(spread, [on, "_salt"], "left").drop("_salt")
