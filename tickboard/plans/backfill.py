"""Rebuild the price history as the running system would have built it.

The poller ingests every landed file and the cleaner prunes the history to
its newest tenth at midnight UTC on days 1, 4, 7, ... 31 of each month.
Between two cleaner runs, ingesting the polls one by one or as one batch
gives the same table (first writes win in landing order and the mirror
rules are idempotent), so the backfill ingests each interval's files as
one batch and prunes at each cleaner time.  Each step is a distributed job
whose result is written out before the next step reads it; only the final
history is written in the day-partitioned layout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.operators.mutations import insert_ignore, newest_rows, repair_mirrors
from tickboard.operators.sizing import materialize
from tickboard.session import new_run_dir
from tickboard.sources.feed import FeedBatch
from tickboard.sources.tables import read_price_table, read_table, write_price_table

# The cleaner's schedule: midnight UTC on every third day of the month from the 1st.
CLEANER_DAY_STEP = 3
RETAINED_FRACTION = 0.1
OFFERS = "file_name string, pos int, code string, type string, last_update timestamp, price decimal(20,8)"


def cleaner_times(start: dt.datetime, end: dt.datetime) -> list[dt.datetime]:
    """Cleaner runs strictly after ``start`` and at or before ``end`` (UTC)."""
    out = []
    day = dt.datetime(start.year, start.month, start.day, tzinfo=dt.timezone.utc)
    while day <= end:
        if (day.day - 1) % CLEANER_DAY_STEP == 0 and start < day:
            out.append(day)
        day += dt.timedelta(days=1)
    return out


def scheduled_backfill(
    spark: SparkSession, ticks: DataFrame, snapshots: DataFrame, work: str,
    fraction=RETAINED_FRACTION,
) -> DataFrame:
    """The history after replaying every landed file in landing order, with
    the cleaner pruning at each scheduled time between the first and the
    last landing."""
    micros = F.unix_micros("landed_at")
    lo, hi = snapshots.agg(F.min(micros), F.max(micros)).first()
    if lo is None:
        return ticks
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    start = epoch + dt.timedelta(microseconds=lo)
    end = epoch + dt.timedelta(microseconds=hi)
    cuts = [int((c - epoch) / dt.timedelta(microseconds=1)) for c in cleaner_times(start, end)]
    batch = FeedBatch(snapshots)
    landed = batch.scan.select("file_name", sum((micros >= c).cast("int") for c in [lo, *cuts]).alias("interval"))
    # One folder per interval, so that each step reads its own offers only.
    batch.offered.join(landed, "file_name").hint("rebalance", "interval").write.partitionBy("interval").parquet(f"{work}/offered")
    offered = spark.read.schema(f"{OFFERS}, interval int").parquet(f"{work}/offered")
    filled = {r[0] for r in offered.select("interval").distinct().collect()}
    table = ticks
    for i in range(1, len(cuts) + 2):
        if i in filled:
            table = repair_mirrors(insert_ignore(table, offered.where(F.col("interval") == i)))
        if i <= len(cuts):
            table = newest_rows(table, fraction)
        table = materialize(table)
    path = f"{work}/price"
    write_price_table(table, path)
    return read_price_table(spark, path)


def scheduled_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    return scheduled_backfill(
        spark,
        read_table(spark, root, "quote_ticks"),
        read_table(spark, root, "feed_snapshots"),
        new_run_dir(spark, "backfill"),
    )
