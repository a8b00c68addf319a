"""Per-series operators over the price history.

A series is one ``(code, type)``.  Latest and second-latest ticks come from a
``row_number() <= 2`` window: Spark plans it with a partial
``WindowGroupLimit`` before the shuffle, so each map task sends at most two
rows per series and a hot code costs no more than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickboard.operators.sizing import materialize, sized_broadcast

SIDES = ("buy", "sell")


def top_ticks(ticks: DataFrame, n: int = 2, keys=("code", "type")) -> DataFrame:
    """The ``n`` newest ticks of every series, numbered from 1 in ``rn``."""
    w = Window.partitionBy(*keys).orderBy(F.col("last_update").desc())
    return ticks.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)


def latest_two(ticks: DataFrame) -> DataFrame:
    """One row per series: ``cur`` and ``prev`` as ``struct(last_update, price)``
    (``prev`` null for a single tick)."""
    top = top_ticks(ticks.select("code", "type", "last_update", "price"), 2)
    first, second = F.col("rn") == 1, F.col("rn") == 2
    heads = top.groupBy("code", "type").agg(
        F.max(F.when(first, F.col("last_update"))).alias("cur_ts"),
        F.max(F.when(first, F.col("price"))).alias("cur_price"),
        F.max(F.when(second, F.col("last_update"))).alias("prev_ts"),
        F.max(F.when(second, F.col("price"))).alias("prev_price"),
    )
    return heads.select(
        "code", "type",
        F.struct(F.col("cur_ts").alias("last_update"), F.col("cur_price").alias("price")).alias("cur"),
        F.when(
            F.col("prev_ts").isNotNull(),
            F.struct(F.col("prev_ts").alias("last_update"), F.col("prev_price").alias("price")),
        ).alias("prev"),
    )


def series_stats(ticks: DataFrame) -> DataFrame:
    """Row count and newest time per series (partial aggregation, no skew)."""
    return ticks.groupBy("code", "type").agg(
        F.count(F.lit(1)).alias("n_ticks"), F.max("last_update").alias("last_update")
    )


def series_heads(ticks: DataFrame) -> DataFrame:
    """Current and previous tick of every series, with its length."""
    heads = latest_two(ticks)
    counts = ticks.groupBy("code", "type").agg(F.count(F.lit(1)).alias("n_ticks"))
    return heads.join(counts, ["code", "type"]).select(
        "code",
        "type",
        F.col("cur.last_update").alias("current_ts"),
        F.col("cur.price").alias("current_price"),
        F.col("prev.last_update").alias("previous_ts"),
        F.col("prev.price").alias("previous_price"),
        "n_ticks",
    )


def align_sides(ticks: DataFrame) -> DataFrame:
    """Each code's sell and buy lined up at its newest and second-newest times.

    Sells and buys are ranked separately per code.  A rank-``r`` row is a
    time at which the sell or the buy has rank ``r``; its prices are both
    sides' prices at exactly that time, whatever their own rank.  Only the
    at most four candidate times per code are looked up in the history,
    through a size-checked broadcast semi-join, so the history itself is
    never shuffled.  The result (at most four rows per code) is
    checkpointed, so callers can use it twice without a second scan.

    Columns: code, rank, last_update, sell_price, buy_price.
    """
    t = ticks.where(F.col("type").isin(*SIDES)).select("code", "type", "last_update", "price")
    top = top_ticks(t, 2, keys=("code", "type"))
    ranks = top.groupBy("code", "last_update").agg(
        F.min(F.when(F.col("type") == "sell", F.col("rn"))).alias("sell_rank"),
        F.min(F.when(F.col("type") == "buy", F.col("rn"))).alias("buy_rank"),
    )
    ranks = materialize(ranks)
    at_times = t.join(sized_broadcast(ranks.select("code", "last_update")), ["code", "last_update"])
    prices = at_times.groupBy("code", "last_update").agg(
        F.max(F.when(F.col("type") == "sell", F.col("price"))).alias("sell_price"),
        F.max(F.when(F.col("type") == "buy", F.col("price"))).alias("buy_price"),
    )
    rank_list = F.filter(
        F.array(
            F.when((F.col("sell_rank") == 1) | (F.col("buy_rank") == 1), F.lit(1)),
            F.when((F.col("sell_rank") == 2) | (F.col("buy_rank") == 2), F.lit(2)),
        ),
        lambda r: r.isNotNull(),
    )
    aligned = ranks.join(prices, ["code", "last_update"], "left").select(
        "code", F.explode(rank_list).alias("rank"), "last_update", "sell_price", "buy_price"
    )
    return materialize(aligned)


def filter_series(ticks: DataFrame, code: str | None = None, side: str | None = None) -> DataFrame:
    """The ticks of one code, one side, or one series (both); exact matches,
    pushed down to the Parquet scan as equality filters."""
    out = ticks
    if code is not None:
        out = out.where(F.col("code") == F.lit(code))
    if side is not None:
        out = out.where(F.col("type") == F.lit(side))
    return out
