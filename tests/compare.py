"""Helpers to compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("movie_ratings", "movies", "movie_lines", "rating_lines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except Exception:
            return v
    return v


def _key_part(v):
    if v is None:
        return (2, "", 0)
    if isinstance(v, float) and math.isnan(v):
        return (1, "", 0)
    if isinstance(v, (int, float)):
        return (0, "num", float(v))
    return (0, str(type(v)), v)


def _sort_key(row):
    return tuple(_key_part(v) for v in row)


def rows_of_spark(df, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    got = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in got]


def same(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(left, right, rel=1e-9, abs_tol=1e-9):
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    ls = sorted(left, key=_sort_key)
    rs = sorted(right, key=_sort_key)
    for x, y in zip(ls, rs):
        assert all(same(a, b, rel, abs_tol) for a, b in zip(x, y)), f"{x} != {y}"
