"""Retention keeps exactly floor(n / 10) rows, newest first, ties by code and type."""

import datetime as dt
from decimal import Decimal

import pytest

from compare import rows_of
from tickboard.operators.mutations import keep_count, newest_rows, newest_rows_approx
from tickboard.sources.tables import QUOTE_TICKS


def _table(spark, n):
    base = dt.datetime(2024, 1, 1)
    rows = [
        (f"C{i % 7}", "buy" if i % 2 else "sell", base + dt.timedelta(hours=i // 3), Decimal(i))
        for i in range(n)
    ]
    uniq = {}
    for r in rows:
        uniq.setdefault((r[0], r[1], r[2]), r)
    return spark.createDataFrame(list(uniq.values()), QUOTE_TICKS), list(uniq.values())


def _brute(rows, fraction=0.1):
    ordered = sorted(rows, key=lambda r: (-r[2].timestamp(), r[0], r[1]))
    return ordered[: int(len(rows) * fraction)]


@pytest.mark.parametrize("n,kept", [(0, 0), (9, 0), (10, 1), (25, 2), (30, 3)])
def test_counts(spark, n, kept):
    base = dt.datetime(2024, 1, 1)
    rows = [("X", "buy", base + dt.timedelta(minutes=i), Decimal(1)) for i in range(n)]
    df = spark.createDataFrame(rows, QUOTE_TICKS)
    assert newest_rows(df).count() == kept


@pytest.mark.parametrize("n", [37, 200, 451])
def test_ties_split_like_global_order(spark, n):
    df, rows = _table(spark, n)
    assert rows_of(newest_rows(df).collect()) == rows_of(_brute(rows))


def test_approx_never_splits_a_time(spark):
    df, rows = _table(spark, 451)
    kept = newest_rows_approx(df).collect()
    cutoff = min(r.last_update for r in kept)
    assert rows_of(kept) == rows_of([r for r in rows if r[2] >= cutoff])
    assert abs(len(kept) - keep_count(len(rows), 0.1)) <= 2


@pytest.mark.parametrize("groups,kept", [([100] * 10, 100), ([1] * 5, 0), ([50, 35, 15], 15), ([95, 5], 5), ([], 0)])
def test_approx_takes_the_closer_side_of_a_large_group(spark, groups, kept):
    base = dt.datetime(2024, 1, 1)
    rows = [(f"C{i}", "buy", base + dt.timedelta(hours=h), Decimal(1)) for h, n in enumerate(groups) for i in range(n)]
    assert newest_rows_approx(spark.createDataFrame(rows, QUOTE_TICKS)).count() == kept


@pytest.mark.parametrize("seed", range(6))
def test_random_ties_match_global_order(spark, seed):
    import random

    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    keys = set()
    for _ in range(rng.randint(20, 300)):
        keys.add((
            f"C{rng.randint(0, 6)}",
            rng.choice(["buy", "sell", "mid"]),
            base + dt.timedelta(hours=rng.randint(0, 3) * rng.choice([1, 24])),
        ))
    rows = [(c, t, ts, Decimal(i)) for i, (c, t, ts) in enumerate(sorted(keys))]
    df = spark.createDataFrame(rows, QUOTE_TICKS)
    for fraction in (0.1, 0.37):
        want = sorted(rows, key=lambda r: (-r[2].timestamp(), r[0], r[1]))[: keep_count(len(rows), fraction)]
        assert rows_of(newest_rows(df, fraction).collect()) == rows_of(want)
