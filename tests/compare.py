"""Order-insensitive comparison of a Spark result with a pandas frame."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (pd.Timestamp, datetime.date)):
        return pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else pd.Timestamp(v)
    if isinstance(v, np.generic):
        return v.item()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v
    return v


def _sort_key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6e}") for x in row)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not all(_same(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
