"""Compare a Spark result with rows from DuckDB as multisets, tolerant of float noise."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_df, con, sql, tol=1e-9, ordered_by=None):
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    cols = spark_df.columns
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if ordered_by is not None:
        idx = [cols.index(c) for c in ordered_by]
        assert [tuple(r[i] for i in idx) for r in got] == [tuple(r[i] for i in idx) for r in want] or all(
            _close(tuple(a[i] for i in idx), tuple(b[i] for i in idx), tol) for a, b in zip(got, want)
        ), "order differs"
    got_s = sorted(got, key=_key)
    want_s = sorted(want, key=_key)
    for g, w in zip(got_s, want_s):
        assert _close(g, w, tol), f"row differs:\n spark {g}\n duck  {w}\n columns {cols}"
