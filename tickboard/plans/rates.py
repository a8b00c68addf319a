"""Daily rates of the stored history: averages for bookkeeping, prices that are
probably feed errors, and how closely instruments follow the dollar.

Ticks are grouped by series and UTC day, so no task holds more than a day of one
series; what reaches across days works on summaries with one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickboard.operators.sizing import sized_broadcast
from tickboard.sources.tables import read_table

DAY_MICROS = 86_400_000_000
DOLLAR = "USDIRR"


def daily_average_rates(ticks: DataFrame) -> DataFrame:
    """Average price of every series per UTC day, weighted by how long each price stood.

    A price stands until the next one, the last of a series until its day ends. Days
    without ticks carry the earlier price on, with n_ticks 0. Null prices don't count.
    """
    series = ["code", "type"]
    at = F.unix_micros("last_update")
    t = ticks.where("price is not null").select(*series, "price", at.alias("at"), F.to_date("last_update").alias("day"))
    t = t.withColumn("midnight", F.col("at") - F.pmod("at", F.lit(DAY_MICROS)))
    until = F.coalesce(F.lead("at").over(Window.partitionBy(*series, "day").orderBy("at")), F.col("midnight") + DAY_MICROS)
    t = t.withColumn("stood", (until - F.col("at")).cast("decimal(11,0)"))
    days = t.groupBy(*series, "day").agg(
        F.sum(F.col("price") * F.col("stood")).alias("area"),
        F.min(F.col("at") - F.col("midnight")).cast("decimal(11,0)").alias("opening"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        F.max_by("price", "at").alias("close"),
        F.count("*").alias("n_ticks"),
    )
    by_day = Window.partitionBy(*series).orderBy("day")
    days = days.withColumn("carried", F.lag("close").over(by_day)).withColumn("following", F.lead("day").over(by_day))
    area = F.col("area") + F.coalesce(F.col("carried") * F.col("opening"), F.lit(0))
    length = DAY_MICROS - F.when(F.col("carried").isNull(), F.col("opening")).otherwise(0)
    mean = area.cast("double") / length.cast("double")
    # Rounding must not carry the mean past the prices that it is made of.
    mean = F.least(F.greatest(mean, F.least("low", "carried").cast("double")), F.greatest("high", "carried").cast("double"))
    quiet = days.where(F.datediff("following", "day") > 1).select(
        *series, F.explode(F.sequence(F.date_add("day", 1), F.date_sub("following", 1))).alias("day"), F.col("close").cast("double").alias("avg_price"), F.lit(0).cast("bigint").alias("n_ticks")
    )
    return days.select(*series, "day", mean.alias("avg_price"), "n_ticks").union(quiet)


def suspect_prices(ticks: DataFrame, percent: int = 20) -> DataFrame:
    """Ticks that differ by more than ``percent`` from their series' usual price both before and after.

    The usual price of a day is the median of its prices above 0. Each tick is held
    against the nearest earlier and the nearest later day that have one; where only
    one of them exists, that one decides.
    """
    key = ["code", "type", "day"]
    t = ticks.where("price is not null").select("code", "type", "last_update", "price", F.to_date("last_update").alias("day"))
    place = F.row_number().over(Window.partitionBy(*key).orderBy("price"))
    n = F.count("*").over(Window.partitionBy(*key))
    ranked = t.where("price > 0").select(*key, "price", place.alias("place"), n.alias("n"))
    middle = ranked.where(F.col("place").between(F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1))
    usual = middle.groupBy(*key).agg(F.avg("price").cast("decimal(21,9)").alias("usual"))
    by_day = Window.partitionBy("code", "type").orderBy("day")
    days = t.select(*key).distinct().join(usual, key, "left").select(
        *key,
        F.last("usual", True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("price_before"),
        F.first("usual", True).over(by_day.rowsBetween(1, Window.unboundedFollowing)).alias("price_after"),
    )
    off = lambda usual: F.coalesce(100 * F.abs(F.col("price") - F.col(usual)) > percent * F.col(usual), F.lit(True))
    some = F.coalesce("price_before", "price_after").isNotNull()
    return t.join(days, key).where(some & off("price_before") & off("price_after")).select("code", "type", "last_update", "price", "price_before", "price_after")


def dollar_exposure(ticks: DataFrame) -> DataFrame:
    """Correlation and beta of each code's daily sell price changes against the dollar's.

    Changes run between days on which both have a price above 0. Both figures are null
    with fewer than two changes or if the dollar's are all equal, correlation also if
    the code's are.
    """
    sold = ticks.where("type = 'sell' and price > 0").select("code", "price", "last_update", F.to_date("last_update").alias("day"))
    closes = sold.groupBy("code", "day").agg(F.max_by("price", "last_update").cast("double").alias("close"))
    dollar = closes.where(F.col("code") == DOLLAR).select("day", F.col("close").alias("dollar"))
    both = closes.join(sized_broadcast(dollar), "day", "left")
    shared = Window.partitionBy("code", F.col("dollar").isNull()).orderBy("day")
    change = lambda c: F.when(F.col("dollar").isNotNull(), F.col(c) / F.lag(c).over(shared) - 1)
    moves = both.select("code", change("close").alias("own"), change("dollar").alias("usd"))
    varies = lambda c: F.min(c) < F.max(c)
    together = F.covar_pop("own", "usd")
    return moves.groupBy("code").agg(
        F.count("own").alias("n_changes"),
        F.when(varies("usd") & varies("own"), F.try_divide(together, F.stddev_pop("own") * F.stddev_pop("usd"))).alias("correlation"),
        F.when(varies("usd"), F.try_divide(together, F.var_pop("usd"))).alias("beta"),
    )


def daily_average_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_average_rates(read_table(spark, root, "quote_ticks"))


def suspect_prices_job(spark: SparkSession, root: str) -> DataFrame:
    return suspect_prices(read_table(spark, root, "quote_ticks"))


def dollar_exposure_job(spark: SparkSession, root: str) -> DataFrame:
    return dollar_exposure(read_table(spark, root, "quote_ticks"))


# ------------------------------------------- the same queries in SQL, for tests

DAILY_AVERAGE_RATES_SQL = """
WITH t AS (
  SELECT code, type, price, last_update AT TIME ZONE 'UTC' AS ts,
         lead(last_update AT TIME ZONE 'UTC') OVER (PARTITION BY code, type ORDER BY last_update) AS next_ts
  FROM quote_ticks WHERE price IS NOT NULL),
s AS (SELECT *, coalesce(next_ts, date_trunc('day', ts) + INTERVAL 1 DAY) AS ending FROM t),
d AS (
  SELECT code, type, price, ts, ending,
         unnest(generate_series(date_trunc('day', ts), ending - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
  FROM s WHERE ending > ts),
w AS (
  SELECT *, epoch_us(least(ending, day + INTERVAL 1 DAY)) - epoch_us(greatest(ts, day)) AS stood FROM d)
SELECT code, type, CAST(day AS DATE) AS day,
       CAST(sum(price * CAST(stood AS DECIMAL(14,0))) AS DOUBLE) / CAST(sum(stood) AS DOUBLE) AS avg_price,
       count(*) FILTER (WHERE ts >= day) AS n_ticks
FROM w GROUP BY ALL
"""
SUSPECT_PRICES_SQL = """
WITH t AS (
  SELECT code, type, last_update, price, CAST(last_update AT TIME ZONE 'UTC' AS DATE) AS day
  FROM quote_ticks WHERE price IS NOT NULL),
l AS (SELECT code, type, day, list_sort(list(price)) AS p, count(*) AS n FROM t WHERE price > 0 GROUP BY ALL),
u AS (SELECT code, type, day, CAST((p[(n + 1) // 2] + p[n // 2 + 1]) * 0.5 AS DECIMAL(21,9)) AS usual FROM l),
b AS (
  SELECT t.*, (SELECT arg_max(usual, u.day) FROM u WHERE u.code = t.code AND u.type = t.type AND u.day < t.day) AS price_before,
         (SELECT arg_min(usual, u.day) FROM u WHERE u.code = t.code AND u.type = t.type AND u.day > t.day) AS price_after
  FROM t)
SELECT code, type, last_update, price, price_before, price_after FROM b
WHERE coalesce(price_before, price_after) IS NOT NULL
  AND coalesce(abs(price - price_before) > 0.2 * price_before, true)
  AND coalesce(abs(price - price_after) > 0.2 * price_after, true)
"""
DOLLAR_EXPOSURE_SQL = """
WITH c AS (
  SELECT code, CAST(last_update AT TIME ZONE 'UTC' AS DATE) AS day, CAST(arg_max(price, last_update) AS DOUBLE) AS close
  FROM quote_ticks WHERE type = 'sell' AND price > 0 GROUP BY ALL),
m AS (
  SELECT c.code, c.close / lag(c.close) OVER w - 1 AS own, u.close / lag(u.close) OVER w - 1 AS usd
  FROM c JOIN c u ON u.code = 'USDIRR' AND u.day = c.day WINDOW w AS (PARTITION BY c.code ORDER BY c.day)),
f AS (
  SELECT code, count(own) AS n, min(usd) < max(usd) AS usd_varies, min(own) < max(own) AS own_varies,
         covar_pop(own, usd) AS together, var_pop(usd) AS usd_var, var_pop(own) AS own_var
  FROM m WHERE own IS NOT NULL GROUP BY code)
SELECT code, coalesce(n, 0) AS n_changes,
       CASE WHEN usd_varies AND own_varies THEN together / sqrt(usd_var * own_var) END AS correlation,
       CASE WHEN usd_varies THEN together / usd_var END AS beta
FROM (SELECT DISTINCT code FROM c) LEFT JOIN f USING (code)
"""
