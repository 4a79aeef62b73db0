"""Order-insensitive comparison of two result tables, with a tolerance on doubles."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd


def nv(v):
    if v is None or v is pd.NA: return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime): return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v): return None
    if v is pd.NaT: return None
    if isinstance(v, (np.integer,)): return int(v)
    if isinstance(v, (np.floating,)): return None if np.isnan(v) else float(v)
    if isinstance(v, decimal.Decimal): return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None: v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None: v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, np.bool_): return bool(v)
    return v

def rows(df):
    return [tuple(nv(x) for x in r) for r in df.itertuples(index=False, name=None)]

def skey(t):
    out = []
    for v in t:
        if v is None: out.append((1, ""))
        elif isinstance(v, bool): out.append((0, str(v)))
        elif isinstance(v, (int, float)): out.append((0, f"{float(v):+.6e}"))
        else: out.append((0, str(v)))
    return out

def same(x, y):
    if x is None or y is None: return x is None and y is None
    if isinstance(x, float) or isinstance(y, float):
        return math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9)
    return x == y

def compare(a, b, ordered=False):
    if list(a.columns) != list(b.columns): return f"columns differ {list(a.columns)} vs {list(b.columns)}"
    ra, rb = rows(a), rows(b)
    if len(ra) != len(rb): return f"rows {len(ra)} vs {len(rb)}"
    if not ordered:
        ra.sort(key=skey); rb.sort(key=skey)
    for i, (x, y) in enumerate(zip(ra, rb)):
        for c, u, v in zip(a.columns, x, y):
            if not same(u, v): return f"row {i} col {c}: {u!r} vs {v!r}"
    return "OK"
