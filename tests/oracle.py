"""Compare a Spark result with a reference SQL query run by DuckDB.

The tables under a folder are registered as DuckDB views under their own
names. Rows are compared as multisets; doubles with a relative tolerance,
NaN equal to NaN, arrays element by element.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        return v
    if isinstance(v, int):
        return v
    return v


def _sort_key(v):
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        if v == 0:
            return (1, "0")
        return (1, f"{v:.5e}")
    if isinstance(v, tuple):
        return (2, tuple(_sort_key(x) for x in v))
    if v is None:
        return (0, "")
    return (3, str(v))


def _close(a, b, rel, abs_tol) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        if isinstance(b, float) and math.isnan(b):
            return False
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel=1e-6, abs_tol=1e-9):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=lambda r: tuple(_sort_key(v) for v in r))
    e = sorted(expected, key=lambda r: tuple(_sort_key(v) for v in r))
    for i, (x, y) in enumerate(zip(a, e)):
        assert _close(x, y, rel, abs_tol), f"row {i} differs:\n  got      {x}\n  expected {y}"


def assert_matches_sql(df, root: str, sql: str, rel=1e-6, abs_tol=1e-9):
    con = duck(root)
    expected_cols = [d[0] for d in con.execute(sql).description]
    assert list(df.columns) == expected_cols, f"columns {df.columns} != {expected_cols}"
    assert_same_rows(rows_of_spark(df), rows_of_sql(con, sql), rel, abs_tol)
