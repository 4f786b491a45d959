"""Compare a Spark job with its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["users", "sessions", "shop_items", "economy_events", "match_events", "match_uploads"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_equal(spark_rows, duck_rows, digits=6):
    a = sorted([tuple(_norm(v, digits) for v in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(v, digits) for v in r) for r in duck_rows], key=_key)
    return a, b


def compare(df, sql: str, root: str, digits: int = 6):
    """Assert the job's rows and column names equal the SQL's, order-insensitively."""
    con = duck(root)
    rel = con.sql(sql)
    cols = rel.columns
    duck_rows = rel.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    spark_rows = [tuple(r) for r in df.collect()]
    a, b = rows_equal(spark_rows, duck_rows, digits)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y, digits), f"{x} != {y}"


def _close(x, y, digits):
    if len(x) != len(y):
        return False
    for p, q in zip(x, y):
        if isinstance(p, float) and isinstance(q, float):
            if not math.isclose(p, q, rel_tol=1e-9, abs_tol=10 ** -digits):
                return False
        elif isinstance(p, float) and isinstance(q, str) or isinstance(q, float) and isinstance(p, str):
            try:
                if not math.isclose(float(p), float(q), rel_tol=1e-9, abs_tol=10 ** -digits):
                    return False
            except ValueError:
                return False
        elif p != q:
            return False
    return True
