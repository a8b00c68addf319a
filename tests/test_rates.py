"""Daily rates on small histories made up for these tests."""

import datetime as dt
from decimal import Decimal

from tickboard.plans.rates import daily_average_rates, dollar_exposure, suspect_prices


def history(spark, rows):
    ticks = [(code, "sell", dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc), None if price is None else Decimal(price)) for code, day, hour, price in rows]
    return spark.createDataFrame(ticks, "code string, type string, last_update timestamp, price decimal(20,8)")


def test_averages_weigh_by_time_and_carry_over_quiet_days(spark):
    ticks = history(spark, [("A", 1, 0, "100"), ("A", 1, 18, "200"), ("A", 1, 20, None), ("A", 4, 12, "400"), ("B", 2, 6, "7")])
    rows = {(r.code, r.day.day): (r.avg_price, r.n_ticks) for r in daily_average_rates(ticks).collect()}
    assert rows == {("A", 1): (125.0, 2), ("A", 2): (200.0, 0), ("A", 3): (200.0, 0), ("A", 4): (300.0, 1), ("B", 2): (7.0, 1)}
    assert daily_average_rates(ticks.limit(0)).count() == 0


def test_a_lasting_change_is_suspect_only_until_confirmed(spark):
    ticks = history(spark, [("A", 1, 1, "100"), ("A", 2, 1, "10"), ("A", 2, 2, "101"), ("A", 2, 3, "0"), ("A", 2, 4, "101"), ("A", 3, 1, "102"), ("A", 5, 1, "150"), ("A", 6, 1, "151"), ("B", 1, 1, "5"), ("C", 1, 1, "5"), ("C", 2, 1, "9")])
    found = {(r.code, r.last_update.day, int(r.price)) for r in suspect_prices(ticks).collect()}
    assert found == {("A", 2, 10), ("A", 2, 0), ("C", 1, 5), ("C", 2, 9)}


def test_exposure_to_the_dollar(spark):
    dollar = [100, 110, 99, 120]
    rows = [("USDIRR", d + 1, 1, str(p)) for d, p in enumerate(dollar)] + [("EUR", d + 1, 1, str(3 * p)) for d, p in enumerate(dollar)]
    found = {r.code: r for r in dollar_exposure(history(spark, rows + [("FLAT", 1, 1, "5"), ("FLAT", 2, 1, "5"), ("FLAT", 3, 1, "5"), ("LATE", 9, 1, "5")])).collect()}
    for code in ("USDIRR", "EUR"):
        assert found[code].n_changes == 3 and abs(found[code].correlation - 1) < 1e-9 and abs(found[code].beta - 1) < 1e-9
    assert (found["FLAT"].n_changes, found["FLAT"].correlation) == (2, None) and abs(found["FLAT"].beta) < 1e-9
    assert tuple(found["LATE"])[1:] == (0, None, None)
