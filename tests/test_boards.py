"""Boards on small hand-built tables."""

import datetime as dt
from decimal import Decimal

from tickboard.plans import prices
from tickboard.sources.tables import QUOTE_TICKS, seed_excess

T = lambda h: dt.datetime(2024, 2, 1, h)
D = Decimal


def test_latest_board_cases(spark):
    ticks = spark.createDataFrame(
        [
            ("USDIRR", "buy", T(1), D(60000)), ("USDIRR", "buy", T(2), D(61200)),
            ("EURIRR", "sell", T(2), D(65000)),
            ("GBPIRR", "sell", T(1), D(3)), ("GBPIRR", "sell", T(2), None),
            ("USDJPY", "buy", T(1), D(0)), ("USDJPY", "buy", T(2), D(5)),
            ("EURUSD", "buy", T(1), D("1.6")), ("EURUSD", "buy", T(2), D("1.8")),
        ],
        QUOTE_TICKS,
    )
    got = {(r.code, r.type): (r.final_price, r.change_percentage)
           for r in prices.latest_board(ticks, seed_excess(spark)).collect()}
    assert got == {
        ("USDIRR", "buy"): (D(61400), D("0.02")),
        ("EURIRR", "sell"): (D(65150), D("0.00")),
        ("GBPIRR", "sell"): (None, None),
        ("USDJPY", "buy"): (D(5), None),
        ("EURUSD", "buy"): (D("1.8"), D("0.13")),
    }
    rial = {r.code for r in prices.latest_prices(ticks, seed_excess(spark)).collect()}
    other = {r.code for r in prices.latest_parities(ticks, seed_excess(spark)).collect()}
    assert rial == {"USDIRR", "EURIRR", "GBPIRR"} and other == {"USDJPY", "EURUSD"}
