"""As-of lookups and banner spans against plain Python."""

import datetime as dt
import random
import re
from decimal import Decimal

import pytest

from compare import rows_of
from conftest import data_root
from tickboard.operators.asof import as_of
from tickboard.plans import banners, markups
from tickboard.sources.tables import BANNER_REQUESTS, read_table

START = dt.datetime(2024, 3, 1)


@pytest.mark.parametrize("seed", range(3))
def test_newest_row_at_or_before_each_time(spark, seed):
    R = random.Random(seed)
    at = lambda: START + dt.timedelta(minutes=R.choice([1, 60, 1440]) * R.randint(0, 12))
    left = [(R.choice(["a", "b", "c", None]), at(), i) for i in range(80)] + [("a", None, 80)]
    right = list({(R.choice(["a", "b", None]), at()): R.choice([None, 1, 2, 3]) for _ in range(40)}.items())
    found = as_of(
        spark.createDataFrame(left, "code string, at timestamp, n int"),
        spark.createDataFrame([(*k, v) for k, v in right], "code string, last_update timestamp, price int"),
        ["code"], "at", "last_update", "tick",
    )
    want = []
    for code, when, n in left:
        before = [(t, v) for (c, t), v in right if code is not None and c == code and when is not None and t <= when]
        want.append((code, when, n, max(before, key=lambda r: r[0], default=None)))
    assert rows_of(found.select("code", "at", "n", "tick").collect()) == rows_of(want)


def test_price_before_and_after_each_markup_change(spark):
    root = data_root("sf0.001")
    ticks = read_table(spark, root, "quote_ticks")
    series = {}
    for r in ticks.collect():
        series.setdefault((r.code, r.type), []).append((r.last_update, r.price))
    by_key = {}
    for r in markups.markup_history_job(spark, root).collect():
        by_key.setdefault((r.code, r.type), []).append(r)
    want = []
    for key, rows in by_key.items():
        rows.sort(key=lambda r: r.valid_from or dt.datetime.min)
        for old, new in zip([None, *rows], rows):
            if new.valid_from is None:
                continue
            time, price = max((t for t in series.get(key, []) if t[0] <= new.valid_from), key=lambda t: t[0], default=(None, None))
            a, b = old and old.value, new.value
            final = [None if price is None else price + (v or Decimal(0)) for v in (a, b)]
            want.append((*key, new.valid_from, a, b, time, price, *final))
    impact = markups.markup_impact_job(spark, root)
    assert rows_of(impact.collect()) == rows_of(want)


def test_few_questions_do_not_shuffle_the_history(spark):
    impact = markups.markup_impact_job(spark, data_root("sf0.001"))
    lines = impact._jdf.queryExecution().sparkPlan().toString().splitlines()
    depth = lambda line: re.search(r"[A-Za-z]", line).start()
    for i, line in enumerate(lines):
        if "FileScan" in line and "price" in line:
            above, at = [], depth(line)
            for upper in reversed(lines[:i]):
                if depth(upper) < at:
                    at = depth(upper)
                    above.append(upper)
            # Nothing but filters and broadcast joins until rows are few: then sums by day or sorted windows.
            first = next(a for a in above if not re.search(r"Project|Filter|ColumnarToRow", a))
            assert "BroadcastHashJoin" in first and "LeftSemi" in first


def spans(requests):
    shown, banner, on = [], None, False
    for _, at, action, text in sorted(set(requests), key=lambda r: r[1]):
        if action == "promo_toggle":
            on = not on
        elif text is None:
            continue
        else:
            banner, on = (text, at), True
        if banner:
            if shown and shown[-1][3] is None:
                shown[-1][3] = at
            if on:
                shown.append([*banner, at, None])
        else:
            on = False
    return shown


@pytest.mark.parametrize("seed", range(4))
def test_banner_spans(spark, seed):
    R = random.Random(seed)
    times = R.sample(range(0, 6 * 24), 40)
    # Made-up requests for the test.
    log = [
        (i, START + dt.timedelta(hours=h), *R.choice([("promo_toggle", None), ("promo_toggle", "x"), ("update_promo_text", "same"), ("update_promo_text", None)]))
        for i, h in enumerate(times)
    ]
    log += log[:5]
    for rows in (log, log[:1], []):
        got = banners.banner_timeline(spark.createDataFrame(rows, BANNER_REQUESTS)).collect()
        assert rows_of(got) == rows_of(spans(rows))
    root = data_root("odd" if seed % 2 else "sf0.001")
    rows = [tuple(r) for r in read_table(spark, root, "banner_requests").collect()]
    assert rows_of(banners.banner_timeline_job(spark, root).collect()) == rows_of(spans(rows))
