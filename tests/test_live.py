"""Live tables against plain Python that applies one file or request after the other."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

import feed_oracle
import log_oracle
from compare import rows_of
from conftest import data_root
from tickboard.plans import live_boards as B
from tickboard.plans import live_history as H
from tickboard.plans.prices import latest_board
from tickboard.sources.live_tables import ChangedMeanwhile, LiveTables
from tickboard.sources.tables import BANNER_REQUESTS, FEED_SNAPSHOTS, PROMOTIONS, QUOTE_TICKS, read_table

CLEAN_AT = dt.datetime(2024, 12, 1)


def fetch(root, table):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(f"SELECT * FROM '{root}/{table}.parquet'").fetchall()
    return [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in rows]


def settle(table, times=None):
    """Each side of a code by itself, in the order in which prices are copied."""
    times = times or {k[2] for k in table}
    buys = lambda code, t: table.update({(code, "buy", t): table[code, "sell", t]}) if {(code, "buy", t), (code, "sell", t)} <= table.keys() else None
    for code in {k[0] for k in table} - {"USDIRRt"}:
        for t in times:
            buys(code, t)
    for t in times:
        for side in ("sell", "buy"):
            if {("USDIRR", side, t), ("USDIRRt", side, t)} <= table.keys():
                table["USDIRRt", side, t] = table["USDIRR", side, t]
        buys("USDIRRt", t)


def offers(snapshots):
    files = {}
    for fn, pos, code, side, at, price in feed_oracle.stages(snapshots)["offered"]:
        files.setdefault(fn, []).append((pos, code, side, at, price))
    return sorted((fn, sorted(ticks, key=lambda t: t[0])) for fn, ticks in files.items())


def take(table, snapshots):
    for _, ticks in offers(snapshots):
        for _, code, side, at, price in ticks:
            table.setdefault((code, side, at), price)
    settle(table)


def as_rows(table):
    return rows_of((*key, price) for key, price in table.items())


def test_history_is_pruned_between_two_ingests(spark, tmp_path):
    root = data_root("sf0.001")
    snapshots = fetch(root, "feed_snapshots")
    table = {r[:3]: r[3] for r in fetch(root, "quote_ticks")}
    take(table, [s for s in snapshots if s[1] < CLEAN_AT])
    newest = sorted(table, key=lambda k: (-k[2].timestamp(), k[0], k[1]))[: len(table) // 10]
    pruned = {k: table[k] for k in newest}
    after = dict(pruned)
    take(after, [s for s in snapshots if s[1] >= CLEAN_AT])

    state = str(tmp_path / "live")
    ticks, feed, excess = (read_table(spark, root, t) for t in ("quote_ticks", "feed_snapshots", "excess"))
    H.create_history(spark, state, ticks)
    early = feed.where(F.col("landed_at") < F.lit(CLEAN_AT))
    for part in (0, 1):
        H.ingest(spark, state, early.where(F.pmod(F.hash("file_name"), F.lit(2)) <= part))
    H.prune(spark, state)
    assert as_rows(pruned) == rows_of(H.read_history(spark, state).collect())
    boards = [latest_board(t, excess).collect() for t in (H.read_heads(spark, state), H.read_history(spark, state))]
    assert rows_of(boards[0]) == rows_of(boards[1])
    H.ingest(spark, state, feed)
    assert as_rows(after) == rows_of(H.read_history(spark, state).collect())
    assert as_rows(after) == rows_of(H.prune_live_history(spark, state + "-whole", ticks, feed).collect())


@pytest.mark.parametrize("n, left", [(0, 0), (9, 0), (10, 1)])
def test_small_histories_can_be_pruned(spark, tmp_path, n, left):
    rows = [("USDIRR", "sell", dt.datetime(2024, 1, 1 + i), Decimal(i)) for i in range(n)]
    H.create_history(spark, str(tmp_path), spark.createDataFrame(rows, QUOTE_TICKS))
    H.prune(spark, str(tmp_path))
    assert H.read_history(spark, str(tmp_path)).count() == H.read_heads(spark, str(tmp_path)).count() == left


def ratio(cur, prev):
    if cur is None:
        return None
    if prev is None:
        return Decimal(0)
    if prev == 0:
        return None
    return Decimal("%.15g" % ((float(cur) - float(prev)) / float(prev))).quantize(Decimal("0.01"), ROUND_HALF_UP)


def entry(table, series, times, markups):
    new = sorted(times, reverse=True)[:2]
    cur, prev = ([table[(*series, t)] for t in new] + [None])[:2]
    final = None if cur is None else cur + (markups.get(series) or 0)
    return final, new[0], ratio(cur, prev)


def test_board_changes_file_by_file(spark, tmp_path):
    root = data_root("sf0.001")
    snapshots = fetch(root, "feed_snapshots")
    markups = {r[:2]: r[2] for r in fetch(root, "excess")}
    table = {r[:3]: r[3] for r in fetch(root, "quote_ticks")}
    settle(table)
    times = {}
    for code, side, at in table:
        times.setdefault((code, side), set()).add(at)
    board = {s: entry(table, s, t, markups) for s, t in times.items()}
    want = []
    for fn, ticks in offers(snapshots):
        new = [(c, s, at, p) for _, c, s, at, p in ticks]
        codes, at_times = {c for c, *_ in new} | {"USDIRRt"}, {r[2] for r in new}
        for code, side, at, price in new:
            table.setdefault((code, side, at), price)
            times.setdefault((code, side), set()).add(at)
        part = {(c, s, t): table[c, s, t] for c in codes | {"USDIRR"} for s in ("buy", "sell") for t in at_times if (c, s, t) in table}
        settle(part, at_times)
        table |= part
        for series in {(c, s) for c, s, _ in part}:
            now = entry(table, series, times[series], markups)
            if series not in board or (board[series][0], board[series][2]) != (now[0], now[2]):
                want.append((fn, *series, *now))
            board[series] = now
    assert want

    ticks, feed, excess = (read_table(spark, root, t) for t in ("quote_ticks", "feed_snapshots", "excess"))
    names = sorted(s[0] for s in snapshots)
    for cuts in ([], [names[len(names) // 3], names[len(names) // 2]]):
        state = str(tmp_path / f"live{len(cuts)}")
        H.create_history(spark, state, ticks)
        for cut in [*cuts, "z"]:
            H.ingest(spark, state, feed.where(F.col("file_name") < cut), excess)
        assert rows_of(want) == rows_of(H.read_changes(spark, state).collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_markup_requests_in_any_division(spark, tmp_path, name):
    root = data_root(name)
    excess, updates = read_table(spark, root, "excess"), read_table(spark, root, "markup_updates")
    validated = log_oracle.validate(fetch(root, "markup_updates"))
    want = rows_of(log_oracle.apply(fetch(root, "excess"), validated))
    for parts in (1, 3):
        state = str(tmp_path / str(parts))
        B.create_markups(spark, state, excess)
        for part in range(parts):
            B.apply_markup_requests(spark, state, updates.where(F.pmod(F.hash("request_id"), F.lit(parts)) <= part))
        number = LiveTables(spark, state).number
        B.apply_markup_requests(spark, state, updates)
        assert LiveTables(spark, state).number == number == parts + 1
        assert rows_of(B.read_markups(spark, state).collect()) == want
        refused = [(*r[:7], r[8]) for r in validated if not r[7]]
        assert rows_of(B.read_refused_items(spark, state).collect()) == rows_of(refused)
    board = B.live_board(spark, state, dt.datetime(2025, 1, 1)).collect()
    assert rows_of((r.code, t, v) for r in board for t, v in r.prices.items()) == want


def test_banner_requests_in_any_division(spark, tmp_path):
    # Made-up banners and requests for the test.
    at = lambda hour: dt.datetime(2024, 5, 1, hour)
    stored = [("old", at(1), None), ("later", at(12), None), ("newest", at(23), False)]
    requests = [
        (1, at(2), "promo_toggle", None), (2, at(3), "update_promo_text", "a"), (2, at(3), "update_promo_text", "a"),
        (3, at(4), "promo_toggle", "stray"), (4, at(5), "update_promo_text", None), (5, at(12), "update_promo_text", "taken"),
        (6, at(13), "promo_toggle", None), (7, at(14), "promo_toggle", None), (8, at(15), "update_promo_text", " b "),
    ]
    rows, seen = [list(r) for r in stored], set()
    for number, when, action, text in requests:
        if number in seen:
            continue
        seen.add(number)
        if action == "promo_toggle":
            on = any(r[2] for r in rows)
            rows = [[*r[:2], not on] for r in rows]
        elif text is not None and when not in [r[1] for r in rows]:
            rows.append([text, when, True])
    table, log = spark.createDataFrame(stored, PROMOTIONS), spark.createDataFrame(requests, BANNER_REQUESTS)
    for hours in ([24], [2, 4, 13, 24], [3, 12, 14, 24, 24]):
        state = str(tmp_path / "-".join(map(str, hours)))
        B.create_banners(spark, state, table)
        for hour in hours:
            B.apply_banner_requests(spark, state, log.where(F.hour("requested_at") <= hour))
        assert rows_of(B.read_banners(spark, state).collect()) == rows_of(rows)
        failed = {r.request_id: r.reason for r in B.read_failed_posts(spark, state).collect()}
        assert failed == {4: "missing_text", 5: "time_taken"}


def test_logs_merge_their_parts_and_two_writers_do_not_mix(spark, tmp_path):
    tables = LiveTables(spark, str(tmp_path))
    for i in range(11):
        tables.append("log", spark.range(i, i + 1))
    assert [n for _, n in tables.logs["log"]] == [8, 2, 1]
    other = LiveTables(spark, str(tmp_path))
    other.append("log", spark.range(5))
    tables.commit()
    with pytest.raises(ChangedMeanwhile):
        other.commit()
    assert sorted(r.id for r in LiveTables(spark, str(tmp_path)).read_log("log", "id bigint").collect()) == list(range(11))


def test_ingest_sends_no_keys_through_the_driver(spark, tmp_path, monkeypatch):
    # One stored tick and two feed files, made up for the test; the first file offers the stored key again.
    state, at = str(tmp_path / "live"), dt.datetime(2024, 5, 1, 10, tzinfo=dt.timezone.utc)
    body = '{"meta": {"time": "x"}, "data": {"A": {"code": "A", "alis": "%d", "satis": "%d", "tarih": "01-05-2024 %d:00:00"}}}'
    files = [("f1", at, body % (7, 7, 10)), ("f2", at, body % (8, 9, 12))]
    feed = spark.createDataFrame(files, FEED_SNAPSHOTS)
    H.create_history(spark, state, spark.createDataFrame([("A", "sell", at, Decimal(5))], QUOTE_TICKS))
    monkeypatch.setattr(F, "broadcast", lambda rows: pytest.fail("keys or file names were broadcast"))
    for _ in range(2):
        H.ingest(spark, state, feed)
    assert sorted(r.file_name for r in H.read_files(spark, state).collect()) == ["f1", "f2"]
    assert sorted((r.type, r.price) for r in H.read_history(spark, state).collect()) == [("buy", 5), ("buy", 9), ("sell", 5), ("sell", 9)]
