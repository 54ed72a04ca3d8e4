"""Comparing a Spark result with a DuckDB result as multisets (or lists) of rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0:
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date() if v.time() == dt.time(0) else v
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf.astype(object).itertuples(index=False, name=None)]


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_sql: str, con, ordered: bool = False, tol: float = 1e-9,
                     round_digits: int = 6):
    got = spark_df.toPandas()
    want = con.execute(duck_sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    if not ordered:
        def sk(r):
            return tuple("" if x is None else (f"{x:.{round_digits}f}" if isinstance(x, float) else str(x))
                         for x in r)
        g, w = sorted(g, key=sk), sorted(w, key=sk)
    bad = [(a, b) for a, b in zip(g, w) if not all(_same(x, y, tol) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} differing rows, e.g. {bad[:3]}"
