"""The feed pipeline against a brute-force reading of the same files."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

import feed_oracle as O
from compare import rows_of
from conftest import data_root
from tickboard.operators import mutations as M
from tickboard.plans import ingest as I
from tickboard.sources.feed import FeedBatch
from tickboard.sources.tables import FEED_SNAPSHOTS, QUOTE_TICKS


def _naive(rows):
    return [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in rows]


def _load(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    snaps = _naive(con.execute(f"select file_name, landed_at, body from '{root}/feed_snapshots.parquet'").fetchall())
    ticks = _naive(con.execute(f"select * from '{root}/quote_ticks.parquet'").fetchall())
    return snaps, ticks


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_feed_stages_match_brute_force(spark, sf):
    root = data_root(sf)
    snaps, ticks = _load(root)
    want = O.stages(snaps)
    assert rows_of(I.snapshot_scan_job(spark, root).collect()) == rows_of(want["scan"])
    assert rows_of(I.snapshot_entries_job(spark, root).collect()) == rows_of(want["entries"])
    assert rows_of(I.unpivot_sides_job(spark, root).collect()) == rows_of(want["sides"])
    assert rows_of(I.snapshot_rejects_job(spark, root).collect()) == rows_of(want["rejects"])
    table = O.insert_ignore(ticks, want["offered"])
    got = I.insert_ignore_job(spark, root).collect()
    assert rows_of(got) == rows_of([(c, t, ts, p) for (c, t, ts), p in table.items()])
    repaired = O.repair(table)
    got = I.ingest_snapshots_job(spark, root).collect()
    assert rows_of(got) == rows_of([(c, t, ts, p) for (c, t, ts), p in repaired.items()])


# Made-up feed bodies for the test, one per kind of dirt.
BODIES = [
    ("landing/a.json", '{"meta": {"time": 1706781600}, "data": {'
     '"a": {"code": "USDIRR", "alis": "60000", "satis": "60500", "tarih": "01-02-2024 10:00:00"},'
     '"b": {"code": "USDIRRt", "alis": 1, "satis": 2, "tarih": "01-02-2024 10:00:00"},'
     '"c": {"code": "EURUSD", "alis": "1.08", "satis": null, "tarih": "01-02-2024 10:00:00"},'
     '"d": {"code": "14AYAR", "alis": "1100", "satis": "1200", "tarih": "01-02-2024 09:58:00", "x": 1},'
     '"e": {"alis": "5", "satis": "6", "tarih": "01-02-2024 10:00:00"}}}'),
    ("landing/b.json", '{"meta": {"time": "17"}, "data": []}'),
    ("landing/c.json", '<html><body>502 Bad Gateway</body></html>'),
    ("landing/d.json", '{"meta": {"time": 1}, "data": {"a": {"code": "X", "alis": "1'),
    ("landing/e.json", '{"data": {"a": {"code": "X", "alis": "1"}}}'),
    ("landing/g.json", '[1, 2]'),
    ("landing/f.json", '{"meta": {"time": 2}, "data": {'
     '"p": {"code": "", "alis": "1,234", "satis": 37408333.10, "tarih": "01-02-2024 11:00:00"},'
     '"q": {"code": "GBPIRR", "alis": "N/A", "satis": "-", "tarih": "2024-02-01 11:00:00"},'
     '"r": {"code": "GBPIRR", "alis": "3", "satis": "4", "tarih": null},'
     '"s": 5}}'),
]


def test_dirty_bodies(spark):
    landed = dt.datetime(2024, 2, 1, 12, 0, 0)
    rows = [(n, landed, b) for n, b in BODIES]
    batch = FeedBatch(spark.createDataFrame(rows, FEED_SNAPSHOTS))
    want = O.stages(rows)
    assert rows_of(batch.scan.drop("members").collect()) == rows_of(want["scan"])
    assert rows_of(batch.entries.collect()) == rows_of(want["entries"])
    assert rows_of(batch.rejects.collect()) == rows_of(want["rejects"])
    status = {r.file_name: r.status for r in batch.scan.collect()}
    assert status == {
        "landing/a.json": "ok", "landing/b.json": "no_data", "landing/c.json": "corrupt",
        "landing/d.json": "corrupt", "landing/e.json": "no_meta", "landing/f.json": "ok",
        "landing/g.json": "no_meta",
    }
    # A bare number keeps its written digits.
    sells = {r.code: r.satis for r in batch.entries.collect()}
    assert sells[""] == "37408333.10"


def test_ingest_case(spark):
    """Eight ticks; the alias and sell mirrors apply; a replay changes nothing."""
    landed = dt.datetime(2024, 2, 1, 12, 0, 0)
    snaps = spark.createDataFrame([(BODIES[0][0], landed, BODIES[0][1])], FEED_SNAPSHOTS)
    empty = spark.createDataFrame([], QUOTE_TICKS)
    once = I.ingest(empty, FeedBatch(snaps)).persist()
    got = {(r.code, r.type): r.price for r in once.collect()}
    assert len(got) == 8
    assert got[("USDIRR", "buy")] == got[("USDIRR", "sell")] == Decimal("60500")
    assert got[("USDIRRt", "buy")] == got[("USDIRRt", "sell")] == Decimal("60500")
    assert got[("EURUSD", "buy")] is None and got[("EURUSD", "sell")] is None
    assert got[("14AYAR", "buy")] == Decimal("1200")
    other = BODIES[0][1].replace("60000", "1").replace("60500", "2")
    again = spark.createDataFrame([("landing/z.json", landed, other)], FEED_SNAPSHOTS)
    twice = I.ingest(once, FeedBatch(again))
    assert rows_of(twice.collect()) == rows_of(once.collect())


def test_first_write_wins_and_late_ticks(spark):
    """A repeated key keeps its first price; an unseen old tick is added and mirrored."""
    t0 = dt.datetime(2024, 1, 1, 0, 0, 0)
    ticks = spark.createDataFrame(
        [("EURIRR", "sell", t0, Decimal("5")), ("EURIRR", "buy", t0, Decimal("4"))], QUOTE_TICKS
    )
    offered = spark.createDataFrame(
        [
            ("f1", 0, "EURIRR", "sell", t0, Decimal("9")),
            ("f1", 1, "TRYIRR", "sell", t0, Decimal("7")),
            ("f2", 0, "TRYIRR", "sell", t0, Decimal("8")),
            ("f2", 1, "TRYIRR", "buy", t0, Decimal("6")),
        ],
        "file_name string, pos int, code string, type string, last_update timestamp, price decimal(20,8)",
    )
    out = {(r.code, r.type): r.price for r in M.repair_mirrors(M.insert_ignore(ticks, offered)).collect()}
    assert out == {
        ("EURIRR", "sell"): Decimal("5"), ("EURIRR", "buy"): Decimal("5"),
        ("TRYIRR", "sell"): Decimal("7"), ("TRYIRR", "buy"): Decimal("7"),
    }


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_feed_spreads_match_brute_force(spark, sf):
    root = data_root(sf)
    snaps, _ = _load(root)
    first = {}
    for fn, pos, code, typ, ts, price in sorted(O.stages(snaps)["offered"], key=lambda r: (r[0], r[1])):
        first.setdefault((code, typ, ts), price)
    per_day = {}
    for (code, typ, ts), buy in first.items():
        if typ != "buy" or buy is None:
            continue
        sell = first.get((code, "sell", ts))
        if sell is None:
            continue
        per_day.setdefault((code, ts.date()), []).append(sell - buy)
    want = [
        (code, day, len(v), min(v), max(v), (sum(v) / len(v)).quantize(Decimal("0.000000000001"), rounding="ROUND_HALF_UP"))
        for (code, day), v in per_day.items()
    ]
    assert rows_of(I.feed_spreads_job(spark, root).collect()) == rows_of(want)


def _sides_with_times(want):
    out = []
    for fn, pos, code, typ, tarih, txt in want["sides"]:
        out.append((fn, pos, code, typ, O.parse_time(tarih)))
    return out


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_feed_reports_match_brute_force(spark, sf):
    root = data_root(sf)
    snaps, ticks = _load(root)
    want = O.stages(snaps)
    landed = {fn: l for fn, l, _ in snaps}
    stored = {(c, t, ts): p for c, t, ts, p in ticks}
    offered = sorted(want["offered"], key=lambda r: (r[0], r[1]))

    # constraint_check
    sides = _sides_with_times(want)
    viol = [("null_time", fn, pos, code, typ, None, 1) for fn, pos, code, typ, ts in sides if ts is None]
    counts = {}
    for fn, pos, code, typ, ts in sides:
        if ts is not None:
            counts[(code, typ, ts)] = counts.get((code, typ, ts), 0) + 1
    viol += [("repeated_key", None, None, c, t, ts, n) for (c, t, ts), n in counts.items() if n > 1]
    assert rows_of(I.constraint_check_job(spark, root).collect()) == rows_of(viol)

    # tick_conflicts
    offers = {}
    for k, p in stored.items():
        offers.setdefault(k, []).append((p, "table"))
    for fn, pos, code, typ, ts, price in offered:
        offers.setdefault((code, typ, ts), []).append((price, "feed"))
    conf = []
    for (c, t, ts), lst in offers.items():
        prices = {p for p, _ in lst}
        if len(lst) > 1 and len(prices) > 1:
            conf.append((c, t, ts, len(lst), len(prices), lst[0][0], lst[0][1]))
    assert rows_of(I.tick_conflicts_job(spark, root).collect()) == rows_of(conf)

    # stream_replay_late
    seen, outcomes = set(), []
    for fn, pos, code, typ, ts, price in offered:
        key = (code, typ, ts)
        outcome = "existing" if key in stored else ("repeat" if key in seen else "inserted")
        seen.add(key)
        age = (landed[fn] - ts) // dt.timedelta(hours=1)
        outcomes.append((fn, pos, code, typ, ts, outcome, age))
    assert rows_of(I.stream_replay_late_job(spark, root).collect()) == rows_of(outcomes)

    # feed_latency
    times = {}
    for fn, pos, code, typ, ts in sides:
        if typ == "buy" and ts is not None:
            times.setdefault(fn, []).append(ts)
    lat = []
    for fn, l, status, _, _ in want["scan"]:
        if status != "ok":
            continue
        ts = times.get(fn)
        newest, oldest = (max(ts), min(ts)) if ts else (None, None)
        lag = (l - newest) // dt.timedelta(seconds=1) if newest else None
        lat.append((fn, l, newest, oldest, lag, None if lag is None else lag > 3600))
    assert rows_of(I.feed_latency_job(spark, root).collect()) == rows_of(lat)

    # feed_coverage_daily
    day = {fn: l.date() for fn, l, _ in snaps}
    cov = {}
    for fn, l, status, _, _ in want["scan"]:
        d = cov.setdefault(day[fn], dict(files=0, ok=0, entries=0, codes=set(), rejects=0, offered=0))
        d["files"] += 1
        d["ok"] += status == "ok"
    for e in want["entries"]:
        cov[day[e[0]]]["entries"] += 1
        cov[day[e[0]]]["codes"].add(e[4])
    for r in want["rejects"]:
        cov[day[r[0]]]["rejects"] += 1
    for r in want["offered"]:
        cov[day[r[0]]]["offered"] += 1
    rows = [(d, v["files"], v["ok"], v["entries"], len(v["codes"]), v["rejects"], v["offered"]) for d, v in cov.items()]
    assert rows_of(I.feed_coverage_daily_job(spark, root).collect()) == rows_of(rows)


def test_read_landing_folder(spark, tmp_path):
    from tickboard.sources.feed import read_landing

    # Made-up landed files for the test.
    files = {
        "landing/2024/02/01/feed-20240201-100000-000000.json": BODIES[0][1],
        "landing/2024/02/01/feed-20240201-100200-000000.json": BODIES[2][1],
    }
    for name, body in files.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body, encoding="utf-8")
    got = {r.file_name: r.body for r in read_landing(spark, str(tmp_path)).collect()}
    assert got == files
    scan = FeedBatch(read_landing(spark, str(tmp_path))).scan.collect()
    assert sorted(r.status for r in scan) == ["corrupt", "ok"]
