"""Dealer markup maintenance: validating update requests, applying them
(last write wins per code and side), their validity history, and the
history of ticks with the markup in force at their time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickboard.functions.expressions import final_price
from tickboard.operators.asof import as_of
from tickboard.operators.mutations import upsert_last_wins
from tickboard.operators.sizing import materialize, sized_broadcast
from tickboard.session import new_run_dir
from tickboard.sources.tables import PRICE, read_table

MARKUP_AS_OF = dt.datetime(2024, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
APPLY_ORDER = ["received_at", "request_id", "item_no"]


def validate_markup_updates(updates: DataFrame) -> DataFrame:
    """Check every item; a request with any invalid item is rejected whole.

    Item reasons: 'missing_code', 'missing_type', 'bad_value' (not a finite
    number fitting decimal(20,8)); the other items of a rejected request get
    'request_rejected'.  value is the number rounded half away from zero to
    8 decimals.
    """
    u = updates.dropDuplicates()
    value = F.trim("value").try_cast(PRICE)
    own = (
        F.when(F.col("code").isNull(), "missing_code")
        .when(F.col("type").isNull(), "missing_type")
        .when(F.col("value_num").isNull(), "bad_value")
    )
    checked = u.withColumn("value_num", value).withColumn("own", own)
    bad_request = F.max(F.col("own").isNotNull()).over(Window.partitionBy("request_id"))
    return checked.withColumn("bad", bad_request).select(
        "update_id", "request_id", "item_no", "received_at", "code", "type",
        F.col("value_num").alias("value"),
        (~F.col("bad")).alias("valid"),
        F.when(F.col("bad"), F.coalesce("own", F.lit("request_rejected"))).alias("reason"),
    )


def accepted_items(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("valid"))


def update_markups(excess: DataFrame, validated: DataFrame, as_of=None) -> DataFrame:
    """Apply the accepted items (received up to ``as_of`` when given) to the
    markup table; per exact (code, type) the last item wins."""
    items = accepted_items(validated)
    if as_of is not None:
        items = items.where(F.col("received_at") <= F.lit(as_of))
    return upsert_last_wins(
        excess.select("code", "type", "value"), items, ["code", "type"], APPLY_ORDER
    )


def markup_history(excess: DataFrame, validated: DataFrame) -> DataFrame:
    """Validity intervals of every markup value: the initial rows (from the
    beginning) and one row per key named by each accepted request."""
    initial = excess.select(
        "code", "type", "value", F.lit(None).cast("timestamp").alias("valid_from")
    )
    per_request = (
        accepted_items(validated)
        .groupBy("request_id", "received_at", "code", "type")
        .agg(F.max_by("value", "item_no").alias("value"))
        .select("code", "type", "value", F.col("received_at").alias("valid_from"))
    )
    w = Window.partitionBy("code", "type").orderBy(F.col("valid_from").asc_nulls_first())
    return initial.unionByName(per_request).withColumn(
        "valid_to", F.lead("valid_from").over(w)
    )


def marked_up_history(ticks: DataFrame, history: DataFrame) -> DataFrame:
    """Every tick with the markup in force at its time and its final price.

    An as-of lookup done as an equi-join: each validity interval is listed
    under every UTC day it covers (open ends clipped to the ticks' days), so
    a tick is compared only with the intervals of its own series and day.
    The listing is small next to the ticks; it is broadcast under its size
    bound and otherwise shuffled on (code, type, day), a key no hot series
    can concentrate.
    """
    day = F.to_date("last_update")
    lo, hi = ticks.agg(F.min(day), F.max(day)).first()
    zero = F.lit(0).cast(PRICE)
    if lo is None:
        return ticks.select(
            "code", "type", "last_update", "price", F.lit(None).cast(PRICE).alias("markup"),
            (F.col("price") + zero).cast("decimal(21,8)").alias("final_price"),
        )
    first = F.greatest(F.coalesce(F.to_date("valid_from"), F.lit(lo)), F.lit(lo))
    last = F.least(F.coalesce(F.to_date("valid_to"), F.lit(hi)), F.lit(hi))
    by_day = history.where(first <= last).select(
        F.col("code").alias("h_code"), F.col("type").alias("h_type"),
        F.col("value").alias("markup"), "valid_from", "valid_to",
        F.explode(F.sequence(first, last)).alias("h_day"),
    )
    ts = F.col("last_update")
    cond = (
        (F.col("code") == F.col("h_code"))
        & (F.col("type") == F.col("h_type"))
        & (F.col("t_day") == F.col("h_day"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= ts))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > ts))
    )
    return ticks.withColumn("t_day", day).join(sized_broadcast(materialize(by_day)), cond, "left").select(
        "code", "type", "last_update", "price", "markup",
        (F.col("price") + F.coalesce("markup", zero)).cast("decimal(21,8)").alias("final_price"),
    )


def markup_impact(ticks: DataFrame, history: DataFrame) -> DataFrame:
    """What each accepted markup change did to the quoted price: the final price
    just before and just after it, from the newest tick at that time."""
    before = Window.partitionBy("code", "type").orderBy(F.col("valid_from").asc_nulls_first())
    changes = history.withColumn("old_value", F.lag("value").over(before)).where(F.col("valid_from").isNotNull()).select(
        "code", "type", F.col("valid_from").alias("changed_at"), "old_value", F.col("value").alias("new_value")
    )
    priced = ticks.select("code", "type", F.col("last_update").alias("price_time"), "price")
    quoted = as_of(changes, priced, ["code", "type"], "changed_at", "price_time", "tick")
    final = lambda value: final_price("tick.price", value).cast("decimal(21,8)")
    return quoted.select(
        "code", "type", "changed_at", "old_value", "new_value", "tick.price_time", "tick.price",
        final("old_value").alias("old_final_price"), final("new_value").alias("new_final_price"),
    )


# ------------------------------------------------------------------ jobs


def _validated(spark, root):
    return validate_markup_updates(read_table(spark, root, "markup_updates"))


def validate_markup_updates_job(spark: SparkSession, root: str) -> DataFrame:
    return _validated(spark, root)


def update_markups_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply the whole update log; rejected items go to a side folder and
    the new markup table is written next to it."""
    run = new_run_dir(spark, "markups")
    validated = _validated(spark, root)
    validated.where(~F.col("valid")).write.parquet(f"{run}/rejected")
    update_markups(read_table(spark, root, "excess"), validated).write.parquet(f"{run}/excess")
    return spark.read.parquet(f"{run}/excess")


def markup_state_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    return update_markups(read_table(spark, root, "excess"), _validated(spark, root), MARKUP_AS_OF)


def markup_history_job(spark: SparkSession, root: str) -> DataFrame:
    return markup_history(read_table(spark, root, "excess"), _validated(spark, root))


def markup_impact_job(spark: SparkSession, root: str) -> DataFrame:
    history = markup_history(read_table(spark, root, "excess"), _validated(spark, root))
    return markup_impact(read_table(spark, root, "quote_ticks"), history)


def marked_up_history_job(spark: SparkSession, root: str) -> DataFrame:
    history = markup_history(read_table(spark, root, "excess"), _validated(spark, root))
    return marked_up_history(read_table(spark, root, "quote_ticks"), history)


# ------------------------------------------- the same queries in SQL, for tests

VALIDATE_MARKUP_UPDATES_SQL = """
WITH u AS (SELECT DISTINCT * FROM markup_updates),
c AS (
  SELECT *, TRY_CAST(trim(value) AS DECIMAL(20,8)) AS v,
         CASE WHEN code IS NULL THEN 'missing_code' WHEN type IS NULL THEN 'missing_type'
              WHEN TRY_CAST(trim(value) AS DECIMAL(20,8)) IS NULL
                   OR NOT isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN 'bad_value' END AS own
  FROM u),
r AS (SELECT request_id, bool_or(own IS NOT NULL) AS bad FROM c GROUP BY request_id)
SELECT update_id, request_id, item_no, received_at, code, type, v AS value, NOT bad AS valid,
       CASE WHEN bad THEN COALESCE(own, 'request_rejected') END AS reason
FROM c JOIN r USING (request_id)
"""


def board_history_daily(ticks: DataFrame, history: DataFrame) -> DataFrame:
    """The latest-price board as it read at each UTC day's close.

    One row per series and day with ticks: the day's last tick is the
    current price, the tick before it (same day or earlier) the previous
    one, the markup is the one in force at the current tick's time, and the
    change ratio follows the board's rule.  It combines the per-day lag of
    :func:`change_history` with the day-bucketed markup lookup of
    :func:`marked_up_history`, so no task holds more than one day of one
    series.
    """
    from tickboard.plans.prices import change_history

    changes = change_history(ticks).withColumn("day", F.to_date("last_update"))
    closes = changes.groupBy("code", "type", "day").agg(
        F.max("last_update").alias("last_update"),
        F.max_by(F.struct("price", "prev_price", "change_ratio"), "last_update").alias("c"),
    )
    close_ticks = closes.select("code", "type", "last_update", F.col("c.price").alias("price"))
    marked = marked_up_history(close_ticks, history)
    return closes.join(marked, ["code", "type", "last_update"]).select(
        "code", "type", "day", "last_update", "final_price", "markup",
        F.col("c.change_ratio").alias("change_percentage"),
    )


def board_history_daily_job(spark: SparkSession, root: str) -> DataFrame:
    history = markup_history(read_table(spark, root, "excess"), _validated(spark, root))
    return board_history_daily(read_table(spark, root, "quote_ticks"), history)
