"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["raw_transactions", "csv_export_lines", "src_orders", "src_customers", "src_products", "src_locations"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", round(x, 4) if isinstance(x, float) else x)
                 if not isinstance(x, (tuple, list)) else (False, "", str(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_matches(df, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> None:
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    want = [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != reference {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    bad = [(g, w) for g, w in zip(got, want) if not (len(g) == len(w) and all(_close(x, y) for x, y in zip(g, w)))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
