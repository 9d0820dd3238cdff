"""Comparing a Spark result with a reference result row by row."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd

# Absolute tolerance for floating values. Rounded outputs may differ by one
# unit of the last digit when the unrounded value lies within 1e-9 of a half.
FLOAT_TOL = 1e-6


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, TypeError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str, cols: list[str]) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    got = res.fetchall()
    missing = [c for c in cols if c not in names]
    assert not missing, f"reference lacks columns {missing}; has {names}"
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in got]


def _close(a, b, digits_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return abs(fa - fb) <= digits_tol * max(1.0, abs(fa), abs(fb))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(cols, got, want, tol: float = FLOAT_TOL, max_report: int = 5):
    """Equal multisets of rows, floats compared with a relative tolerance."""
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g = sorted(got, key=_sort_key)
    w = sorted(want, key=_sort_key)
    bad = [(x, y) for x, y in zip(g, w) if not all(_close(a, b, tol) for a, b in zip(x, y))]
    if bad:
        lines = [f"columns {cols}"] + [f"got  {x}\nwant {y}" for x, y in bad[:max_report]]
        raise AssertionError(f"{len(bad)} rows differ\n" + "\n".join(lines))
