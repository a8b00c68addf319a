"""The live markup and banner tables: requests change them run by run, and the changes stay.

A run takes the requests of a log that no earlier run took, so the log may be handed
over whole each time, and a request that was logged twice counts once. The table, the
requests taken and those refused are committed together. Requests of one run apply in
the order of their times, and all items of a request arrive together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickboard.operators.sizing import materialize, sized_broadcast
from tickboard.plans import banners, board, markups
from tickboard.sources.live_tables import LiveTables
from tickboard.sources.tables import PROMOTIONS

TAKEN = "request_id bigint"
STAMPED = "code string, type string, value decimal(20,8), received_at timestamp, request_id bigint, item_no int"
REFUSED_ITEMS = (
    "update_id bigint, request_id bigint, item_no int, received_at timestamp, code string, type string, "
    "value decimal(20,8), reason string"
)
FAILED_POSTS = "request_id bigint, requested_at timestamp, textvalue string, reason string"


def _not_taken(tables: LiveTables, requests: DataFrame) -> DataFrame:
    taken = sized_broadcast(tables.read_log("requests", TAKEN))
    return materialize(requests.dropDuplicates().join(taken, "request_id", "left_anti"))


def create_markups(spark: SparkSession, state: str, excess: DataFrame) -> None:
    """Start the live markup table from ``excess``, unless it exists."""
    tables = LiveTables(spark, state)
    if tables.number == 0:
        stamp = [F.lit(None).cast(t).alias(n) for n, t in (("received_at", "timestamp"), ("request_id", "bigint"), ("item_no", "int"))]
        tables.replace("markups", excess.select("code", "type", "value", *stamp))
        tables.commit()


def read_markups(spark: SparkSession, state: str) -> DataFrame:
    return LiveTables(spark, state).read("markups", STAMPED).select("code", "type", "value")


def read_refused_items(spark: SparkSession, state: str) -> DataFrame:
    """Items of all requests that were refused, with reasons."""
    return LiveTables(spark, state).read_log("refused", REFUSED_ITEMS)


def apply_markup_requests(spark: SparkSession, state: str, updates: DataFrame) -> None:
    """Apply the markup requests that no earlier run took; without any, nothing changes.

    Each markup keeps the time of the request that set it, and the latest one wins.
    So even requests that reach a later run than newer ones leave the right table."""
    tables = LiveTables(spark, state)
    new = _not_taken(tables, updates)
    if new.isEmpty():
        return
    checked = materialize(markups.validate_markup_updates(new))
    tables.append("requests", new.select("request_id").distinct())
    refused = checked.where(~F.col("valid")).drop("valid")
    if not refused.isEmpty():
        tables.append("refused", refused)
    columns = ["code", "type", "value", *markups.APPLY_ORDER]
    rows = tables.read("markups", STAMPED).select(*columns).unionByName(markups.accepted_items(checked).select(*columns))
    rest = columns[2:]
    last = rows.groupBy("code", "type").agg(F.max_by(F.struct(*rest), F.struct(*markups.APPLY_ORDER)).alias("last"))
    tables.replace("markups", last.select("code", "type", "last.*"))
    tables.commit()


def live_board(spark: SparkSession, state: str, now=None) -> DataFrame:
    """The board served from the live markup table."""
    return board.manual_board(read_markups(spark, state), now)


def create_banners(spark: SparkSession, state: str, promotions: DataFrame) -> None:
    """Start the live banner table from ``promotions``, unless it exists."""
    tables = LiveTables(spark, state)
    if tables.number == 0:
        tables.replace("banners", promotions.select("textvalue", "last_update", "enabled"))
        tables.commit()


def read_banners(spark: SparkSession, state: str) -> DataFrame:
    return LiveTables(spark, state).read("banners", PROMOTIONS)


def read_failed_posts(spark: SparkSession, state: str) -> DataFrame:
    """Posts that changed nothing: ``missing_text``, or ``time_taken`` where a banner has their time already."""
    return LiveTables(spark, state).read_log("failed", FAILED_POSTS)


def apply_banner_requests(spark: SparkSession, state: str, requests: DataFrame) -> None:
    """Apply the posts and switches that no earlier run took; without any, nothing changes."""
    tables = LiveTables(spark, state)
    new = _not_taken(tables, requests)
    if new.isEmpty():
        return
    table = tables.read("banners", PROMOTIONS)
    posts = new.where(F.col("action") == banners.POST)
    stored = table.select(F.col("last_update").alias("requested_at")).distinct().withColumn("stored", F.lit(True))
    first = F.row_number().over(Window.partitionBy("requested_at").orderBy("request_id")) == 1
    reason = F.when(F.col("textvalue").isNull(), "missing_text").when(F.col("stored").isNotNull() | ~F.col("first"), "time_taken")
    timed = posts.where(F.col("textvalue").isNotNull()).select("request_id", first.alias("first"))
    failed = materialize(
        posts.join(timed, "request_id", "left")
        .join(stored, "requested_at", "left")
        .select("request_id", "requested_at", "textvalue", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
    tables.append("requests", new.select("request_id"))
    if not failed.isEmpty():
        tables.append("failed", failed)
    valid = new.join(failed.select("request_id"), "request_id", "left_anti")
    tables.replace("banners", banners.apply_banner_requests(table, valid))
    tables.commit()
