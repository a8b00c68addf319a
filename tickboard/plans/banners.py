"""The promotion banner: posting, switching, reading and replaying requests.

A toggle sets every banner to the same flag, so after a run of requests the
table is simple: banners posted after the last toggle are on, and all older
ones carry the flag the last toggle left.  That flag follows from three
aggregates (the last toggle, the last post before it, the toggles after
that post), so a replay needs no row-by-row loop and no single-task window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickboard.session import new_run_dir
from tickboard.sources.tables import PROMOTIONS, read_table

POST = "update_promo_text"
TOGGLE = "promo_toggle"
BANNER_TEXT = "Rates fixed until noon"
BANNER_NOW = dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


class DuplicateBanner(Exception):
    """A banner already has the timestamp of the new post."""


def any_enabled(table: DataFrame) -> bool:
    """True when some banner is on; null flags and no rows give False."""
    return bool(table.agg(F.coalesce(F.bool_or("enabled"), F.lit(False))).first()[0])


def promo_toggle(table: DataFrame) -> DataFrame:
    """If any banner is on, switch all off; otherwise switch all on."""
    flag = not any_enabled(table)
    return table.select("textvalue", "last_update", F.lit(flag).alias("enabled"))


def promo_append(table: DataFrame, text: str, now) -> DataFrame:
    """Add a banner stamped ``now`` and switched on; older ones keep their flags."""
    stamp = F.lit(now).cast("timestamp")
    if table.where(F.col("last_update") == stamp).limit(1).count():
        raise DuplicateBanner(f"a banner is already stamped {now}")
    row = table.sparkSession.range(1).select(
        F.lit(text).alias("textvalue"), stamp.alias("last_update"), F.lit(True).alias("enabled")
    )
    return table.select("textvalue", "last_update", "enabled").unionByName(row)


def newest_banner(table: DataFrame) -> DataFrame:
    return table.orderBy(F.col("last_update").desc()).limit(1)


def promo_text(table: DataFrame) -> DataFrame:
    """Text of the newest banner, on or off; no rows for an empty table."""
    return newest_banner(table).select("textvalue")


def promo_status(table: DataFrame) -> DataFrame:
    """Flag of the newest banner only; no rows for an empty table."""
    return newest_banner(table).select("enabled")


def apply_banner_requests(table: DataFrame, requests: DataFrame) -> DataFrame:
    """The banner table after ``requests`` in ``requested_at`` order.

    Posts with text append an enabled banner; posts without text are
    ignored; a toggle switches every banner as :func:`promo_toggle` does and
    leaves an empty table alone.  Identical logged rows count once.
    """
    reqs = requests.dropDuplicates()
    micros = F.unix_micros("requested_at")
    posts = reqs.where((F.col("action") == POST) & F.col("textvalue").isNotNull()).select(
        "textvalue", F.col("requested_at").alias("last_update"), micros.alias("t")
    )
    toggles = reqs.where(F.col("action") == TOGGLE).select(micros.alias("t"))
    base = table.select("textvalue", "last_update", "enabled")
    t_last = toggles.agg(F.max("t")).first()[0]
    if t_last is None:
        return base.unionByName(posts.select("textvalue", "last_update", F.lit(True).alias("enabled")))
    last_post = posts.where(F.col("t") < t_last).agg(F.max("t")).first()[0]
    if last_post is not None:
        flag = toggles.where(F.col("t") > last_post).count() % 2 == 0
    else:
        n = toggles.count()
        first = not any_enabled(base)
        flag = first if n % 2 == 1 else not first
    after = F.col("t") > t_last
    return base.select("textvalue", "last_update", F.lit(flag).alias("enabled")).unionByName(
        posts.select(
            "textvalue", "last_update", F.when(after, True).otherwise(F.lit(flag)).alias("enabled")
        )
    )


def banner_replay(spark: SparkSession, requests: DataFrame) -> DataFrame:
    """Rebuild the banner table from empty by replaying the request log."""
    return apply_banner_requests(spark.createDataFrame([], PROMOTIONS), requests)


def banner_timeline(requests: DataFrame) -> DataFrame:
    """Which banner was on display when, by replaying the request log from empty.

    A post goes on display at once. From then on, each switch takes it off or puts it
    back, until the next post. So a span starts with a post, or with an even number of
    switches since the last one, and ends with whatever comes next. Posts and switches
    are counted within UTC days; what a day starts with comes from a row per day.
    """
    time = F.col("requested_at")
    posted = (F.col("action") == POST) & F.col("textvalue").isNotNull()
    post = F.when(posted, F.struct("textvalue", time.alias("posted_at")))
    events = requests.dropDuplicates().where(posted | (F.col("action") == TOGGLE)).select(time, F.to_date(time).alias("day"), post.alias("post"))
    in_day = Window.partitionBy("day").orderBy("requested_at")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = events.withColumn("own", F.last("post", True).over(so_far)).withColumn("place", F.row_number().over(in_day))
    since = F.col("place") - F.coalesce(F.max(F.when(F.col("post").isNotNull(), F.col("place"))).over(so_far), F.lit(0))
    numbered = numbered.select("*", since.alias("switches"), F.lead("requested_at").over(in_day).alias("next"))

    days = numbered.groupBy("day").agg(
        F.min("requested_at").alias("first"), F.max_by(F.struct("own", "switches"), "requested_at").alias("last")
    )
    order = Window.orderBy("day")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("last.switches").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Switches of all days up to here, those before a day's last post left out.
    days = days.withColumn("total", total).withColumn("at_post", F.when(F.col("last.own").isNotNull(), F.col("total") - F.col("last.switches")))
    days = days.select(
        "day",
        F.last("last.own", True).over(earlier).alias("before"),
        (F.col("total") - F.col("last.switches") - F.last("at_post", True).over(earlier)).alias("carried"),
        F.lead("first").over(order).alias("next_day"),
    )
    shown = F.coalesce("own", "before")
    switches = F.col("switches") + F.when(F.col("own").isNull(), F.col("carried")).otherwise(0)
    spans = numbered.join(days, "day").where(shown.isNotNull() & (switches % 2 == 0))
    return spans.select(shown.alias("b"), "requested_at", F.coalesce("next", "next_day").alias("shown_to")).select(
        "b.textvalue", "b.posted_at", F.col("requested_at").alias("shown_from"), "shown_to"
    )


# ------------------------------------------------------------------ jobs


def _banners(spark, root):
    return read_table(spark, root, "promotions")


def promo_text_job(spark: SparkSession, root: str) -> DataFrame:
    return promo_text(_banners(spark, root))


def promo_status_job(spark: SparkSession, root: str) -> DataFrame:
    return promo_status(_banners(spark, root))


def promo_append_job(spark: SparkSession, root: str) -> DataFrame:
    """Copy the banner table, then append the new banner to the copy."""
    path = new_run_dir(spark, "banners") + "/promotions"
    current = _banners(spark, root)
    new = promo_append(current, BANNER_TEXT, BANNER_NOW)
    current.write.parquet(path)
    new.subtract(current).write.mode("append").parquet(path)
    return spark.read.schema(PROMOTIONS).parquet(path)


def promo_toggle_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the switched banner table; a failed write raises."""
    path = new_run_dir(spark, "banners") + "/promotions"
    promo_toggle(_banners(spark, root)).write.parquet(path)
    return spark.read.schema(PROMOTIONS).parquet(path)


def banner_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    return banner_timeline(read_table(spark, root, "banner_requests"))


def banner_replay_job(spark: SparkSession, root: str) -> DataFrame:
    return banner_replay(spark, read_table(spark, root, "banner_requests"))


# ------------------------------------------- the same queries in SQL, for tests

PROMO_TEXT_SQL = "SELECT textvalue FROM promotions ORDER BY last_update DESC LIMIT 1"
PROMO_STATUS_SQL = "SELECT enabled FROM promotions ORDER BY last_update DESC LIMIT 1"
PROMO_TOGGLE_SQL = """
SELECT textvalue, last_update,
       NOT (SELECT COALESCE(bool_or(enabled), false) FROM promotions) AS enabled
FROM promotions
"""
PROMO_APPEND_SQL = """
SELECT textvalue, last_update, enabled FROM promotions
UNION ALL SELECT 'Rates fixed until noon', TIMESTAMPTZ '2025-01-01 00:00:00+00', true
"""
