"""Shared helpers for tests: comparing Spark results with DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if abs(v) < 1e-9:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return norm(float(v))
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def duck(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def _coarse(row):
    return tuple(float(f"{v:.5g}") if isinstance(v, float) else v for v in row)


def assert_same_rows(df, con, sql: str, ordered: bool = False):
    """Same rows (as a multiset unless ``ordered``), doubles equal to about
    seven significant digits, NaN equal to NaN."""
    rows = df.collect()
    rel = con.sql(sql)
    assert df.columns == rel.columns
    ref = rel.fetchall()
    got = [tuple(norm(v) for v in r) for r in rows]
    exp = [tuple(norm(v) for v in r) for r in ref]
    assert len(got) == len(exp)
    if not ordered:
        got = sorted(got, key=lambda r: repr(_coarse(r)))
        exp = sorted(exp, key=lambda r: repr(_coarse(r)))
    bad = [(g, e) for g, e in zip(got, exp) if not all(_close(x, y) for x, y in zip(g, e))]
    if bad and not ordered:
        a, b = Counter(got), Counter(exp)
        assert a == b, (list((a - b).elements())[:3], list((b - a).elements())[:3])
    assert not bad, bad[:3]
