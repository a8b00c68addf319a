"""Small operators on hand-built rows."""

import datetime as dt
import itertools
import random
from decimal import Decimal

from compare import rows_of
from tickboard.operators.mutations import delete_by_keys, mirror_alias, mirror_sell_to_buy, settle_mirrors
from tickboard.operators.series import filter_series
from tickboard.sources.tables import DEALT_BY, QUOTE_TICKS, create_tables, dealt_by_day, read_table

T = dt.datetime(2024, 1, 1)


def _ticks(spark):
    return spark.createDataFrame(
        [
            ("USDIRR", "buy", T, Decimal(1)),
            ("USDIRR", "sell", T, Decimal(2)),
            ("usdirr", "buy", T, Decimal(3)),
            ("EURIRR", "buy", T, None),
        ],
        QUOTE_TICKS,
    )


def test_filter_series(spark):
    t = _ticks(spark)
    assert {(r.code, r.type) for r in filter_series(t, code="USDIRR").collect()} == {
        ("USDIRR", "buy"), ("USDIRR", "sell")}
    assert filter_series(t, side="buy").count() == 3
    assert [r.price for r in filter_series(t, "usdirr", "buy").collect()] == [Decimal(3)]
    assert filter_series(t).count() == 4


def test_delete_by_keys(spark):
    t = _ticks(spark)
    doomed = t.where("code = 'USDIRR'").select("code", "type", "last_update")
    doomed = doomed.unionByName(doomed)
    left = delete_by_keys(t, doomed).collect()
    assert rows_of(left) == rows_of([("usdirr", "buy", T, Decimal(3)), ("EURIRR", "buy", T, None)])


def test_create_tables_keeps_existing(spark, tmp_path):
    root = str(tmp_path)
    create_tables(spark, root)
    assert read_table(spark, root, "quote_ticks").count() == 0
    assert read_table(spark, root, "excess").count() == 16
    assert read_table(spark, root, "promotions").count() == 0
    create_tables(spark, root)
    assert read_table(spark, root, "excess").count() == 16


def test_broadcast_only_under_the_bound(spark):
    from tickboard.operators.sizing import sized_broadcast

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(10).withColumnRenamed("id", "k")
        small = spark.range(3).withColumnRenamed("id", "k")
        under = big.join(sized_broadcast(small, max_rows=3), "k")
        over = big.join(sized_broadcast(small, max_rows=2), "k")
        assert "BroadcastHashJoin" in under._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in over._jdf.queryExecution().executedPlan().toString()
        assert under.count() == over.count() == 3
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _mirrored_by_turns(ticks):
    return mirror_sell_to_buy(mirror_alias(mirror_sell_to_buy(ticks)))


def test_settled_mirrors_equal_the_rules_by_turns(spark):
    r = random.Random(3)
    keys = itertools.product(["USDIRR", "USDIRRt", "EURIRR"], ["buy", "sell", "mid"], range(80))
    rows = [(c, s, T + dt.timedelta(hours=h), r.choice([None, Decimal(r.randint(1, 99))])) for c, s, h in keys if r.random() < 0.6]
    rows += rows[:20]
    ticks = spark.createDataFrame(rows, QUOTE_TICKS)
    want = rows_of(_mirrored_by_turns(ticks).collect())
    assert rows_of(settle_mirrors(ticks).collect()) == want
    for most in (5, 1000):
        dealt = settle_mirrors(dealt_by_day(ticks, most), apart=DEALT_BY)
        assert rows_of(dealt.drop(*DEALT_BY).collect()) == want


def test_settling_shuffles_and_sorts_the_history_once(spark):
    ticks = settle_mirrors(dealt_by_day(_ticks(spark)), apart=DEALT_BY)
    plan = ticks._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort ") == 1
