"""Currency arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_usd(amount: Column | str, rate: Column | str) -> Column:
    """Amount in local currency times its USD rate, unrounded."""
    a = F.col(amount) if isinstance(amount, str) else amount
    r = F.col(rate) if isinstance(rate, str) else rate
    return a * r


def in_millions(col: Column | str) -> Column:
    """Divide by one million, unrounded (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return c / F.lit(1_000_000.0)
