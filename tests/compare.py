"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["demand_history", "demand_requests", "plant_sensors", "plant_requests"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            x = float(f"{x:.6g}")
        out.append((x is None, type(x).__name__, str(x) if isinstance(x, tuple) else x))
    return tuple(out)


def same_value(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, rel=1e-6, abs_tol=1e-6, key_cols=None):
    """Rows of ``spark_df`` equal those of ``sql`` as multisets, floats within tolerance."""
    cols, expected = duck(folder, sql)
    got = spark_df.select(*cols).collect()
    got = [tuple(_norm(v) for v in r) for r in got]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    if key_cols:
        idx = [cols.index(k) for k in key_cols]
        def kf(r):
            return _key([r[i] for i in idx])
    else:
        kf = _key
    got.sort(key=kf)
    expected.sort(key=kf)
    for g, e in zip(got, expected):
        assert all(same_value(x, y, rel, abs_tol) for x, y in zip(g, e)), f"{g} != {e}"
