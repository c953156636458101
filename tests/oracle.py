"""DuckDB runs of the stated SQL and order-insensitive result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(spark_rows, duck_rows, tol: float = 1e-6) -> None:
    def key(r):
        return tuple((0, "") if v is None else (1, str(round(v, 4)) if isinstance(v, float) else str(v)) for v in r)
    s = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=key)
    d = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=key)
    assert len(s) == len(d), f"row counts differ: spark {len(s)} vs duckdb {len(d)}"
    for x, y in zip(s, d):
        assert len(x) == len(y), f"column counts differ: {x} vs {y}"
        assert all(_same(a, b, tol) for a, b in zip(x, y)), f"rows differ: spark {x} vs duckdb {y}"
