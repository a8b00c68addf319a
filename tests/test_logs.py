"""Markup and banner request logs against sequential replays."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

import log_oracle as O
from compare import rows_of
from conftest import data_root
from tickboard.plans import banners as BN
from tickboard.plans import markups as MK
from tickboard.plans.prices import change_history_job
from tickboard.sources.tables import EXCESS, MARKUP_UPDATES, PROMOTIONS, seed_excess


def _fetch(q):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r)
            for r in con.execute(q).fetchall()]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_markups_match_replay(spark, sf):
    root = data_root(sf)
    updates = _fetch(f"select * from '{root}/markup_updates.parquet'")
    excess = _fetch(f"select * from '{root}/excess.parquet'")
    validated = O.validate(updates)
    assert rows_of(MK.validate_markup_updates_job(spark, root).collect()) == rows_of(validated)
    assert rows_of(MK.update_markups_job(spark, root).collect()) == rows_of(O.apply(excess, validated))
    as_of = dt.datetime(2024, 7, 1)
    assert rows_of(MK.markup_state_as_of_job(spark, root).collect()) == rows_of(
        O.apply(excess, validated, as_of)
    )


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_markup_history_laws(spark, sf):
    root = data_root(sf)
    hist = MK.markup_history_job(spark, root).collect()
    latest = {(r.code, r.type): r.value for r in hist if r.valid_to is None}
    final = {(r.code, r.type): r.value for r in MK.update_markups_job(spark, root).collect()}
    assert latest == final
    by_key = {}
    for r in hist:
        by_key.setdefault((r.code, r.type), []).append(r)
    for rows in by_key.values():
        rows.sort(key=lambda r: (r.valid_from is not None, r.valid_from or dt.datetime.min))
        for a, b in zip(rows, rows[1:]):
            assert a.valid_to == b.valid_from


def test_markup_history_in_force(spark):
    t = lambda h: dt.datetime(2024, 1, 1, h)
    excess = spark.createDataFrame([("USDIRR", "buy", Decimal("10"))], EXCESS)
    # Made-up requests for the test.
    updates = spark.createDataFrame(
        [
            (1, 1, 0, t(2), "USDIRR", "buy", "20"),
            (2, 2, 0, t(4), "USDIRR", "buy", "abc"),
            (3, 3, 0, t(6), "USDIRR", "buy", "30"),
        ],
        MARKUP_UPDATES,
    )
    ticks = spark.createDataFrame(
        [("USDIRR", "buy", t(h), Decimal("100")) for h in (1, 2, 5, 7)] + [("EURIRR", "buy", t(1), None)],
        "code string, type string, last_update timestamp, price decimal(20,8)",
    )
    hist = MK.markup_history(excess, MK.validate_markup_updates(updates))
    got = {(r.code, r.last_update.hour): (r.markup, r.final_price)
           for r in MK.marked_up_history(ticks, hist).collect()}
    assert got == {
        ("USDIRR", 1): (Decimal("10"), Decimal("110")),
        ("USDIRR", 2): (Decimal("20"), Decimal("120")),
        ("USDIRR", 5): (Decimal("20"), Decimal("120")),
        ("USDIRR", 7): (Decimal("30"), Decimal("130")),
        ("EURIRR", 1): (None, None),
    }


def test_upsert_example(spark):
    t = dt.datetime(2024, 1, 1)
    # Made-up requests for the test.
    updates = spark.createDataFrame(
        [
            (1, 1, 0, t, "USDIRR", "buy", "10"),
            (2, 1, 1, t, "USDIRR", "buy", "20"),
            (3, 1, 2, t, "14AYAR", "sell", "5"),
        ],
        MARKUP_UPDATES,
    )
    out = MK.update_markups(seed_excess(spark), MK.validate_markup_updates(updates)).collect()
    assert len(out) == 17
    assert {(r.code, r.type): r.value for r in out}[("USDIRR", "buy")] == Decimal("20")


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_banner_replay_matches_sequential(spark, sf):
    root = data_root(sf)
    reqs = _fetch(f"select * from '{root}/banner_requests.parquet'")
    assert rows_of(BN.banner_replay_job(spark, root).collect()) == rows_of(O.banners(reqs))


def test_banner_replay_edge_cases(spark):
    t = lambda m: dt.datetime(2024, 1, 1, 0, m)
    # Made-up requests for the test: toggles on an empty table, a null post,
    # repeated rows and a run of toggles.
    cases = [
        [(1, t(1), "promo_toggle", None), (2, t(2), "update_promo_text", "a"),
         (3, t(3), "update_promo_text", None), (4, t(4), "promo_toggle", "stray"),
         (4, t(4), "promo_toggle", "stray"), (5, t(5), "promo_toggle", None),
         (6, t(6), "update_promo_text", "b")],
        [(1, t(1), "update_promo_text", "a"), (2, t(2), "promo_toggle", None),
         (3, t(3), "promo_toggle", None), (4, t(4), "promo_toggle", None)],
        [(1, t(1), "promo_toggle", None)],
        [],
    ]
    schema = "request_id bigint, requested_at timestamp, action string, textvalue string"
    for reqs in cases:
        got = BN.banner_replay(spark, spark.createDataFrame(reqs, schema)).collect()
        assert rows_of(got) == rows_of(O.banners(reqs))


def test_toggle_examples(spark):
    t = lambda m: dt.datetime(2024, 1, 1, 0, m)
    for flags, want in [([True, False], [False, False]), ([False, None], [True, True]), ([], [])]:
        table = spark.createDataFrame([("x", t(i), f) for i, f in enumerate(flags)], PROMOTIONS)
        got = [r.enabled for r in BN.promo_toggle(table).orderBy("last_update").collect()]
        assert got == want


def test_banner_reads(spark):
    t = lambda m: dt.datetime(2024, 1, 1, 0, m)
    table = spark.createDataFrame([(" old ", t(1), True), ("new", t(2), False)], PROMOTIONS)
    assert [r.textvalue for r in BN.promo_text(table).collect()] == ["new"]
    assert [r.enabled for r in BN.promo_status(table).collect()] == [False]
    empty = spark.createDataFrame([], PROMOTIONS)
    assert BN.promo_text(empty).count() == 0 and BN.promo_status(empty).count() == 0
    appended = BN.promo_append(table, "hi", t(3)).collect()
    assert len(appended) == 3 and [r for r in appended if r.textvalue == "hi"][0].enabled
    with pytest.raises(BN.DuplicateBanner):
        BN.promo_append(table, "again", t(2))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_marked_up_history_equals_interval_join(spark, sf, tmp_path):
    root = data_root(sf)
    hist = str(tmp_path / "hist")
    MK.markup_history_job(spark, root).write.parquet(hist)
    got = rows_of(MK.marked_up_history_job(spark, root).collect())
    want = _fetch(f"""
        SELECT t.code, t.type, t.last_update, t.price, h.value,
               CAST(t.price + COALESCE(h.value, 0) AS DECIMAL(21,8))
        FROM '{root}/quote_ticks.parquet' t LEFT JOIN '{hist}/*.parquet' h
          ON h.code = t.code AND h.type = t.type
         AND (h.valid_from IS NULL OR h.valid_from <= t.last_update)
         AND (h.valid_to IS NULL OR h.valid_to > t.last_update)""")
    assert got == rows_of(want)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_board_history_daily_brute_force(spark, sf):
    root = data_root(sf)
    ticks = _fetch(f"select * from '{root}/quote_ticks.parquet'")
    hist = {}
    for h in MK.markup_history_job(spark, root).collect():
        hist.setdefault((h.code, h.type), []).append(h)
    changes = {(r.code, r.type, r.last_update): r.change_ratio
               for r in change_history_job(spark, root).collect()}
    last = {}
    for c, t, ts, p in ticks:
        k = (c, t, ts.date())
        if k not in last or ts > last[k][0]:
            last[k] = (ts, p)
    want = []
    for (c, t, day), (ts, p) in last.items():
        m = [h.value for h in hist.get((c, t), [])
             if (h.valid_from is None or h.valid_from <= ts) and (h.valid_to is None or h.valid_to > ts)]
        mk = m[0] if m else None
        fp = None if p is None else p + (mk or 0)
        want.append((c, t, day, ts, fp, mk, changes[(c, t, ts)]))
    assert rows_of(MK.board_history_daily_job(spark, root).collect()) == rows_of(want)
