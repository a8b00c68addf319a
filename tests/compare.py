"""Compare a Spark result with the same query run by DuckDB over the same
Parquet tables, as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["quote_ticks", "feed_snapshots", "markup_updates", "excess", "promotions", "banner_requests"]


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


def assert_same(df, root: str, sql: str, max_show: int = 5):
    cols, expected = duck(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of(df.collect())
    want = rows_of(expected)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:max_show]
        missing = [r for r in want if r not in gs][:max_show]
        raise AssertionError(
            f"rows differ: got {len(got)} want {len(want)}\nextra: {extra}\nmissing: {missing}"
        )
