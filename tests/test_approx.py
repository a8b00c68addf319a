"""Approximate queries against exact answers, within their stated error."""

import datetime as dt
import math

import duckdb
import pytest

from conftest import data_root
from tickboard.plans import ingest as I
from tickboard.plans import prices as P


def _q(sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_codes_daily(spark, sf):
    root = data_root(sf)
    exact = dict(_q(f"""SELECT CAST(last_update AS DATE), count(DISTINCT code)
                       FROM '{root}/quote_ticks.parquet' GROUP BY 1"""))
    got = {r.day: r.n_codes for r in P.approx_distinct_codes_daily_job(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_hot_codes(spark, sf):
    root = data_root(sf)
    rows = _q(f"SELECT code, count(*) FROM '{root}/quote_ticks.parquet' GROUP BY code")
    n = sum(c for _, c in rows)
    share = {code: c / n for code, c in rows}
    got = {r.code: r.share for r in P.approx_hot_codes_job(spark, root).collect()}
    assert {c for c, s in share.items() if s > 0.05} <= set(got)
    assert all(share[c] >= 0.04 and abs(got[c] - share[c]) <= 0.01 for c in got)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_price_quantiles(spark, sf):
    root = data_root(sf)
    series = {}
    for code, typ, price in _q(f"SELECT code, type, price FROM '{root}/quote_ticks.parquet' WHERE price IS NOT NULL"):
        series.setdefault((code, typ), []).append(price)
    got = P.approx_price_quantiles_job(spark, root).collect()
    assert {(r.code, r.type) for r in got} == set(series)
    for r in got:
        xs = sorted(series[(r.code, r.type)])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert v in xs
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_retention_approx(spark, sf):
    root = data_root(sf)
    n = _q(f"SELECT count(*) FROM '{root}/quote_ticks.parquet'")[0][0]
    kept = I.retention_prune_approx_job(spark, root)
    cutoff = kept.agg({"last_update": "min"}).first()[0]
    k = kept.count()
    assert abs(k - math.floor(n * 0.1)) <= 0.005 * n
    c = cutoff.replace(tzinfo=dt.timezone.utc)
    assert _q(f"SELECT count(*) FROM '{root}/quote_ticks.parquet' WHERE last_update >= '{c.isoformat()}'")[0][0] == k
