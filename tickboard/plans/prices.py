"""The board's price reads over the stored history.

Each query is a function of DataFrames; the ``*_job`` functions read the
stored tables under a root folder and call it.  Filters are written before
any ranking so that they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickboard.functions import expressions as X
from tickboard.operators.asof import as_of
from tickboard.operators.series import latest_two, series_heads, series_stats
from tickboard.operators.sizing import materialize, sized_broadcast
from tickboard.plans.sqlparts import latest_board_sql, ratio_sql, section_sql, slug_sql
from tickboard.sources.tables import read_table

BOARD_COLUMNS = ["code", "type", "final_price", "last_update", "change_percentage"]


def latest_board(ticks: DataFrame, excess: DataFrame, where=None) -> DataFrame:
    """Latest marked-up price and change ratio of every series kept by ``where``.

    final_price is the current price plus the markup of exactly the same code
    and type (none adds 0); the ratio ignores markups.
    """
    t = ticks.select("code", "type", "last_update", "price")
    if where is not None:
        t = t.where(where)
    heads = latest_two(t)
    marks = sized_broadcast(excess.select("code", "type", F.col("value").alias("markup")))
    return heads.join(marks, ["code", "type"], "left").select(
        "code",
        "type",
        X.final_price("cur.price", "markup").cast("decimal(21,8)").alias("final_price"),
        F.col("cur.last_update").alias("last_update"),
        X.change_ratio("cur.price", "prev.price").alias("change_percentage"),
    )


def latest_prices(ticks: DataFrame, excess: DataFrame) -> DataFrame:
    """Latest price and change of every rial series (code containing IRR)."""
    return latest_board(ticks, excess, X.is_rial("code"))


def latest_parities(ticks: DataFrame, excess: DataFrame) -> DataFrame:
    """The same for every other series: parities and gold."""
    return latest_board(ticks, excess, ~X.is_rial("code"))


def board_as_of(ticks: DataFrame, excess: DataFrame, as_of) -> DataFrame:
    """Both latest boards as they read at ``as_of``, with today's markups."""
    b = latest_board(ticks, excess, F.col("last_update") <= F.lit(as_of))
    return b.select(
        "code", "type", X.market("code").alias("market"), "final_price", "last_update",
        "change_percentage",
    )


def top_movers(ticks: DataFrame, excess: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` series with the largest absolute change on the boards."""
    order = [F.abs("change_percentage").desc(), F.col("code").asc(), F.col("type").asc()]
    top = (
        latest_board(ticks, excess)
        .where(F.col("change_percentage").isNotNull())
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "code", "type", "change_percentage", "final_price", "last_update",
    )


def implied_parities(ticks: DataFrame) -> DataFrame:
    """Every quoted sell rate between two currencies next to the one that their
    rial prices at that time imply.

    A parity ``AAABBB`` counts where both ``AAAIRR`` and ``BBBIRR`` are quoted. Many
    parities share a time and a currency, and each such pair is looked up once.
    """
    sells = ticks.where((F.col("type") == "sell") & F.col("price").isNotNull()).select("code", "last_update", "price")
    rial = lambda first: F.concat(F.substring("code", first, 3), F.lit(X.RIAL_TOKEN))
    codes = materialize(sells.select("code").distinct())
    parities = codes.where((F.length("code") == 6) & ~F.col("code").endswith(X.ASSET_SUFFIX)).select("code", rial(1).alias("base"), rial(4).alias("counter"))
    for side in ("base", "counter"):
        parities = parities.join(codes.select(F.col("code").alias(side)), side, "left_semi")
    parities = materialize(parities)
    quotes = sells.join(sized_broadcast(parities), "code")
    rates = sells.select("code", F.col("last_update").alias("quoted_at"), F.col("price").alias("rate"))
    for side in ("base", "counter"):
        prices = rates.withColumnRenamed("code", side)
        quotes = as_of(quotes, prices, [side], "last_update", "quoted_at", f"{side}_quote")
    base, counter = F.col("base_quote.rate"), F.col("counter_quote.rate")
    implied = F.try_divide(base.cast("double"), counter.cast("double"))
    return quotes.select(
        "code", "last_update", "price",
        base.alias("base_price"), counter.alias("counter_price"),
        implied.alias("implied_rate"),
        F.try_divide(F.col("price").cast("double"), implied).alias("ratio"),
    )


def price_candles(ticks: DataFrame) -> DataFrame:
    """Open, high, low and close of every series by UTC hour, day and week (from Monday).

    Ticks are read once and summed up by hour before anything is shuffled. Days and
    weeks are put together from their hours. Ticks without a price don't count.
    """
    time = F.col("last_update")
    hours = ticks.where(F.col("price").isNotNull()).groupBy("code", "type", F.date_trunc("hour", time).alias("hour")).agg(
        F.min_by("price", time).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", time).alias("close"), F.count("*").alias("n_ticks"),
    )
    periods = F.array(*(F.struct(F.lit(p).alias("period"), F.date_trunc(p, "hour").alias("period_start")) for p in ("hour", "day", "week")))
    return hours.select("*", F.inline(periods)).groupBy("code", "type", "period", "period_start").agg(
        F.min_by("open", "hour").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "hour").alias("close"), F.sum("n_ticks").alias("n_ticks"),
    )


def raw_recent(ticks: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` newest ticks over all codes, unmarked (a top-k, not a sort)."""
    return ticks.orderBy(
        F.col("last_update").desc(), F.col("code").asc(), F.col("type").asc()
    ).limit(k).select("code", "type", "price", "last_update")


def distinct_assets(ticks: DataFrame) -> DataFrame:
    return ticks.select("code").distinct()


def code_sections(ticks: DataFrame) -> DataFrame:
    """Board section, market and slug of every code of the history."""
    return distinct_assets(ticks).select(
        "code",
        X.section("code").alias("section"),
        X.asset_slug("code").alias("slug"),
        X.market("code").alias("market"),
    )


def change_history(ticks: DataFrame) -> DataFrame:
    """Every tick with the previous tick of its series and the change ratio.

    The lag runs within (series, day) windows, so no task holds more than
    one day of one series; the first tick of a day takes the last tick of
    the series' latest earlier day from a per-day summary.
    """
    t = ticks.select("code", "type", "last_update", "price").withColumn(
        "day", F.to_date("last_update")
    )
    tick = F.struct("last_update", "price")
    in_day = t.withColumn(
        "p", F.lag(tick).over(Window.partitionBy("code", "type", "day").orderBy("last_update"))
    )
    day_last = t.groupBy("code", "type", "day").agg(
        F.max("last_update").alias("last_update"), F.max_by("price", "last_update").alias("price")
    )
    carry = day_last.select(
        "code", "type", "day",
        F.lag(tick).over(Window.partitionBy("code", "type").orderBy("day")).alias("carry"),
    )
    joined = in_day.join(carry, ["code", "type", "day"], "left").withColumn(
        "p", F.coalesce("p", "carry")
    )
    return joined.select(
        "code", "type", "last_update", "price",
        F.col("p.last_update").alias("prev_last_update"),
        F.col("p.price").alias("prev_price"),
        X.change_ratio("price", "p.price").alias("change_ratio"),
    )


def daily_close(ticks: DataFrame) -> DataFrame:
    """Closing tick of every series and UTC day, with the change from the
    series' previous closing day."""
    t = ticks.select("code", "type", "last_update", "price").withColumn(
        "day", F.to_date("last_update")
    )
    days = t.groupBy("code", "type", "day").agg(
        F.max("last_update").alias("close_ts"),
        F.max_by("price", "last_update").alias("close_price"),
        F.count(F.lit(1)).alias("n_ticks"),
    )
    prev = F.lag("close_price").over(Window.partitionBy("code", "type").orderBy("day"))
    return days.select(
        "code", "type", "day", "close_ts", "close_price", "n_ticks", prev.alias("prev_close_price")
    ).withColumn("change_ratio", X.change_ratio("close_price", "prev_close_price"))


def stale_series(ticks: DataFrame, days: int = 7) -> DataFrame:
    """Series whose newest tick is more than ``days`` older than the newest
    tick of the whole history."""
    t_max = ticks.agg(F.unix_micros(F.max("last_update"))).first()[0]
    stats = series_stats(ticks)
    if t_max is None:
        return stats.limit(0).select("code", "type", "last_update", "n_ticks")
    cutoff = F.timestamp_micros(F.lit(t_max - days * 86_400_000_000))
    return stats.where(F.col("last_update") < cutoff).select(
        "code", "type", "last_update", "n_ticks"
    )


def ragged_series(ticks: DataFrame) -> DataFrame:
    """Codes whose buy and sell sides end at different times."""
    ends = ticks.groupBy("code").agg(
        F.max(F.when(F.col("type") == "buy", F.col("last_update"))).alias("last_buy"),
        F.max(F.when(F.col("type") == "sell", F.col("last_update"))).alias("last_sell"),
    )
    return ends.where(~F.col("last_buy").eqNullSafe(F.col("last_sell")))


def unmarked_series(ticks: DataFrame, excess: DataFrame) -> DataFrame:
    """Series with no markup row of exactly their code and type."""
    keys = sized_broadcast(excess.select("code", "type"))
    return series_stats(ticks).join(keys, ["code", "type"], "left_anti").select(
        "code", "type", "n_ticks", "last_update"
    )


def orphan_markups(ticks: DataFrame, excess: DataFrame) -> DataFrame:
    """Markup rows whose code never occurs in the history."""
    marked = sized_broadcast(excess.select("code").distinct())
    seen = ticks.select("code").join(marked, "code", "left_semi").distinct()
    return excess.join(seen, "code", "left_anti").select("code", "type", "value")


def history_constraint_audit(ticks: DataFrame) -> DataFrame:
    """Rows breaking the history's NOT NULL and primary-key rules."""
    null_key = ticks.where(
        F.col("code").isNull() | F.col("type").isNull() | F.col("last_update").isNull()
    ).select(
        F.lit("null_key").alias("kind"), "code", "type", "last_update", F.lit(1).cast("bigint").alias("n")
    )
    repeated = (
        ticks.groupBy("code", "type", "last_update")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("repeated_key").alias("kind"), "code", "type", "last_update", "n")
    )
    return null_key.unionByName(repeated)


def approx_distinct_codes_daily(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct codes per UTC day, estimated with HyperLogLog++."""
    return ticks.groupBy(F.to_date("last_update").alias("day")).agg(
        F.approx_count_distinct("code", rsd).alias("n_codes")
    )


def approx_hot_codes(ticks: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Codes holding more than ``threshold`` of the history's rows.

    Per-code counts aggregate map-side into one small row per code and
    task, so they are exact at the cost of an estimate."""
    n = ticks.count()
    if n == 0:
        return ticks.select("code", F.lit(0.0).alias("share")).limit(0)
    counts = ticks.groupBy("code").agg(F.count(F.lit(1)).alias("c"))
    return counts.select("code", (F.col("c") / F.lit(float(n))).alias("share")).where(
        F.col("share") > threshold
    )


def approx_price_quantiles(ticks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of each series' non-null prices from mergeable sketches;
    ``accuracy`` bounds the rank error by n / accuracy."""
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (
        ticks.where(F.col("price").isNotNull())
        .groupBy("code", "type")
        .agg(F.count("price").alias("n"), q.alias("q"))
        .select(
            "code", "type", "n",
            F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
        )
    )


# ------------------------------------------------------------------ jobs


def _ticks(spark, root):
    return read_table(spark, root, "quote_ticks")


def _excess(spark, root):
    return read_table(spark, root, "excess")


def latest_prices_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_prices(_ticks(spark, root), _excess(spark, root))


def latest_parities_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_parities(_ticks(spark, root), _excess(spark, root))


BOARD_AS_OF = dt.datetime(2024, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def board_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    return board_as_of(_ticks(spark, root), _excess(spark, root), BOARD_AS_OF)


def top_movers_job(spark: SparkSession, root: str) -> DataFrame:
    return top_movers(_ticks(spark, root), _excess(spark, root))


def implied_parities_job(spark: SparkSession, root: str) -> DataFrame:
    return implied_parities(read_table(spark, root, "quote_ticks"))


def price_candles_job(spark: SparkSession, root: str) -> DataFrame:
    return price_candles(read_table(spark, root, "quote_ticks"))


def raw_recent_job(spark: SparkSession, root: str) -> DataFrame:
    return raw_recent(_ticks(spark, root))


def distinct_assets_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_assets(_ticks(spark, root))


def code_sections_job(spark: SparkSession, root: str) -> DataFrame:
    return code_sections(_ticks(spark, root))


def series_heads_job(spark: SparkSession, root: str) -> DataFrame:
    return series_heads(_ticks(spark, root))


def change_history_job(spark: SparkSession, root: str) -> DataFrame:
    return change_history(_ticks(spark, root))


def daily_close_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_close(_ticks(spark, root))


def stale_series_job(spark: SparkSession, root: str) -> DataFrame:
    return stale_series(_ticks(spark, root))


def ragged_series_job(spark: SparkSession, root: str) -> DataFrame:
    return ragged_series(_ticks(spark, root))


def unmarked_series_job(spark: SparkSession, root: str) -> DataFrame:
    return unmarked_series(_ticks(spark, root), _excess(spark, root))


def orphan_markups_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_markups(_ticks(spark, root), _excess(spark, root))


def history_constraint_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return history_constraint_audit(_ticks(spark, root))


def approx_distinct_codes_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_codes_daily(_ticks(spark, root))


def approx_hot_codes_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_hot_codes(_ticks(spark, root))


def approx_price_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_price_quantiles(_ticks(spark, root))


# ------------------------------------------- the same queries in SQL, for tests

LATEST_PRICES_SQL = latest_board_sql("contains(code, 'IRR')")
LATEST_PARITIES_SQL = latest_board_sql("NOT contains(code, 'IRR')")
BOARD_AS_OF_SQL = latest_board_sql(
    "last_update <= TIMESTAMPTZ '2024-07-01 00:00:00+00'",
    extra=", CASE WHEN contains(c.code, 'IRR') THEN 'rial' ELSE 'other' END AS market",
)
TOP_MOVERS_SQL = f"""
WITH b AS ({latest_board_sql()}),
r AS (SELECT row_number() OVER (ORDER BY abs(change_percentage) DESC, code, type) AS rank, *
      FROM b WHERE change_percentage IS NOT NULL)
SELECT CAST(rank AS INTEGER) AS rank, code, type, change_percentage, final_price, last_update
FROM r WHERE rank <= 20
"""
RAW_RECENT_SQL = """
SELECT code, type, price, last_update FROM quote_ticks
ORDER BY last_update DESC, code, type LIMIT 100
"""
DISTINCT_ASSETS_SQL = "SELECT DISTINCT code FROM quote_ticks"
CODE_SECTIONS_SQL = f"""
SELECT code, {section_sql()} AS section, {slug_sql()} AS slug,
       CASE WHEN contains(code, 'IRR') THEN 'rial' ELSE 'other' END AS market
FROM (SELECT DISTINCT code FROM quote_ticks)
"""
SERIES_HEADS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY code, type ORDER BY last_update DESC) AS rn,
                  count(*) OVER (PARTITION BY code, type) AS n_ticks FROM quote_ticks)
SELECT c.code, c.type, c.last_update AS current_ts, c.price AS current_price,
       p.last_update AS previous_ts, p.price AS previous_price, c.n_ticks
FROM r c LEFT JOIN r p ON p.code = c.code AND p.type = c.type AND p.rn = 2
WHERE c.rn = 1
"""
CHANGE_HISTORY_SQL = f"""
WITH l AS (
  SELECT code, type, last_update, price,
         lag(last_update) OVER w AS prev_last_update, lag(price) OVER w AS prev_price
  FROM quote_ticks WINDOW w AS (PARTITION BY code, type ORDER BY last_update))
SELECT *, {ratio_sql('price', 'prev_price')} AS change_ratio FROM l
"""
DAILY_CLOSE_SQL = f"""
WITH d AS (
  SELECT code, type, CAST(last_update AT TIME ZONE 'UTC' AS DATE) AS day,
         max(last_update) AS close_ts, arg_max(price, last_update) AS close_price,
         count(*) AS n_ticks
  FROM quote_ticks GROUP BY ALL),
c AS (
  SELECT d.code, d.type, d.day, d.close_ts, q.price AS close_price, d.n_ticks
  FROM d JOIN quote_ticks q ON q.code = d.code AND q.type = d.type AND q.last_update = d.close_ts),
l AS (SELECT *, lag(close_price) OVER (PARTITION BY code, type ORDER BY day) AS prev_close_price FROM c)
SELECT *, {ratio_sql('close_price', 'prev_close_price')} AS change_ratio FROM l
"""
STALE_SERIES_SQL = """
SELECT code, type, max(last_update) AS last_update, count(*) AS n_ticks FROM quote_ticks
GROUP BY code, type
HAVING max(last_update) < (SELECT max(last_update) FROM quote_ticks) - INTERVAL 7 DAY
"""
RAGGED_SERIES_SQL = """
SELECT * FROM (
  SELECT code, max(last_update) FILTER (WHERE type = 'buy') AS last_buy,
         max(last_update) FILTER (WHERE type = 'sell') AS last_sell
  FROM quote_ticks GROUP BY code)
WHERE last_buy IS DISTINCT FROM last_sell
"""
UNMARKED_SERIES_SQL = """
SELECT code, type, count(*) AS n_ticks, max(last_update) AS last_update FROM quote_ticks q
WHERE NOT EXISTS (SELECT 1 FROM excess e WHERE e.code = q.code AND e.type = q.type)
GROUP BY code, type
"""
ORPHAN_MARKUPS_SQL = """
SELECT code, type, value FROM excess e
WHERE NOT EXISTS (SELECT 1 FROM quote_ticks q WHERE q.code = e.code)
"""
HISTORY_CONSTRAINT_AUDIT_SQL = """
SELECT 'null_key' AS kind, code, type, last_update, CAST(1 AS BIGINT) AS n FROM quote_ticks
WHERE code IS NULL OR type IS NULL OR last_update IS NULL
UNION ALL
SELECT 'repeated_key', code, type, last_update, count(*) FROM quote_ticks
GROUP BY code, type, last_update HAVING count(*) > 1
"""
IMPLIED_PARITIES_SQL = """
WITH s AS (SELECT code, last_update, price FROM quote_ticks WHERE type = 'sell' AND price IS NOT NULL),
p AS (SELECT *, substr(code, 1, 3) || 'IRR' AS base, substr(code, 4, 3) || 'IRR' AS counter FROM s
      WHERE length(code) = 6 AND code NOT LIKE '%IRR'),
q AS (SELECT p.code, p.last_update, p.price, b.price AS base_price, c.price AS counter_price
      FROM p ASOF LEFT JOIN s b ON p.base = b.code AND p.last_update >= b.last_update
             ASOF LEFT JOIN s c ON p.counter = c.code AND p.last_update >= c.last_update
      WHERE p.base IN (SELECT code FROM s) AND p.counter IN (SELECT code FROM s)),
r AS (SELECT *, CAST(base_price AS DOUBLE) / NULLIF(CAST(counter_price AS DOUBLE), 0) AS implied_rate FROM q)
SELECT *, CAST(price AS DOUBLE) / NULLIF(implied_rate, 0) AS ratio FROM r
"""
PRICE_CANDLES_SQL = """
SELECT code, type, period, timezone('UTC', date_trunc(period, timezone('UTC', last_update))) AS period_start,
       arg_min(price, last_update) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, last_update) AS close, count(*) AS n_ticks
FROM quote_ticks, (VALUES ('hour'), ('day'), ('week')) p(period)
WHERE price IS NOT NULL GROUP BY ALL
"""
