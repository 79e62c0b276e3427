"""Comparing small result sets as multisets of rows, with a tolerance for floating point.

Used to check a Spark report against a reference computation of the same numbers.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(v):
    if v is None:
        return (0, 0, "")
    if isinstance(v, bool):
        return (1, 0, str(v))
    if isinstance(v, int) or (isinstance(v, float) and v.is_integer() and abs(v) < 2**53):
        return (2, int(v), "")
    if isinstance(v, float):
        return (3, 0, f"{v:.6e}")
    if isinstance(v, dt.datetime):
        return (4, 0, v.isoformat())
    if isinstance(v, dt.date):
        return (4, 0, dt.datetime(v.year, v.month, v.day).isoformat())
    return (5, 0, str(v))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    # exact values first, rounded floats last, so float noise never reorders rows
    def key(r):
        ks = [_key(v) for v in r]
        return tuple(k for k in ks if k[0] != 3) + tuple(k for k in ks if k[0] == 3)
    return sorted(out, key=key)


def compare(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-6) -> str | None:
    """None when both frames hold the same rows (any order), else a short description."""
    if sorted(actual.columns) != sorted(expected.columns):
        return f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    cols = list(actual.columns)
    a, e = rows(actual, cols), rows(expected, cols)
    if len(a) != len(e):
        return f"row counts differ: {len(a)} vs {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, va, ve in zip(cols, ra, re_):
            if not _close(va, ve, rel, abs_):
                return f"row {i} column {c}: {va!r} vs {ve!r}\n  actual   {ra}\n  expected {re_}"
    return None
