"""The live price history: one table that feed files are ingested into and that the cleaner prunes.

Each run takes the landed files that no earlier run took, or prunes, and commits
everything it changed at once: the price table, the two newest ticks of every series,
the list of files taken, the rejects and, if asked for, the changes of the board.
A run that stops midway leaves all of them as they were, so running it again is
enough, in whatever batches the files then arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickboard.functions import expressions as X
from tickboard.operators import mutations as M
from tickboard.operators.series import top_ticks
from tickboard.operators.sizing import materialize, sized_broadcast
from tickboard.plans.ingest import RejectedBatch
from tickboard.session import new_run_dir
from tickboard.sources.feed import FeedBatch
from tickboard.sources.live_tables import LiveTables, days_of
from tickboard.sources.tables import DEALT_BY, QUOTE_TICKS, dealt_by_day, read_table

CLEAN_AT = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
FILES = "file_name string, landed_at timestamp"
REJECTS = "file_name string, pos int, code string, type string, reason string"
CHANGES = (
    "file_name string, code string, type string, final_price decimal(21,8), last_update timestamp, "
    "change_percentage decimal(38,2)"
)
SERIES = ["code", "type"]


def create_history(spark: SparkSession, state: str, ticks: DataFrame) -> None:
    """Start the live tables from ``ticks``, mirrored, unless they exist."""
    tables = LiveTables(spark, state)
    if tables.number == 0:
        tables.replace_days("price", _settled(ticks.select(*M.KEY, "price")))
        tables.replace("heads", _heads(tables.read("price", QUOTE_TICKS)))
        tables.commit()


def _settled(ticks: DataFrame) -> DataFrame:
    """The ticks with both mirror rules applied, dealt out by day for the write."""
    return M.settle_mirrors(dealt_by_day(ticks), apart=DEALT_BY)


def _heads(ticks: DataFrame) -> DataFrame:
    return top_ticks(ticks, 2).select(*M.KEY, "price")


def read_history(spark: SparkSession, state: str) -> DataFrame:
    return LiveTables(spark, state).read("price", QUOTE_TICKS)


def read_heads(spark: SparkSession, state: str) -> DataFrame:
    """The two newest ticks of every series, all that the latest boards need."""
    return LiveTables(spark, state).read("heads", QUOTE_TICKS)


def read_files(spark: SparkSession, state: str) -> DataFrame:
    """The landed files taken so far."""
    return LiveTables(spark, state).read_log("files", FILES)


def read_rejects(spark: SparkSession, state: str) -> DataFrame:
    return LiveTables(spark, state).read_log("rejects", REJECTS)


def read_changes(spark: SparkSession, state: str) -> DataFrame:
    """Changes of the board, as far as files were ingested with markups."""
    return LiveTables(spark, state).read_log("changes", CHANGES)


def ingest(spark: SparkSession, state: str, snapshots: DataFrame, markups: DataFrame | None = None, strict: bool = False) -> None:
    """Take the landed files of ``snapshots`` that were not taken before.

    New ticks are inserted (stored keys win, then the first offer by file and
    position) and mirrored. Only the UTC days that receive ticks are written again.
    With ``markups``, the changes that each file makes to the board are recorded as
    well. With ``strict``, any reject fails the run before it writes. Without new
    files, nothing changes.
    """
    tables = LiveTables(spark, state)
    # Merge joins: file names and keys grow with the history, and a broadcast would send them through the driver in every run.
    new = snapshots.join(tables.read_log("files", FILES).select("file_name").hint("merge"), "file_name", "left_anti").persist()
    try:
        if new.isEmpty():
            return
        batch = FeedBatch(new)
        if strict and not batch.rejects.isEmpty():
            raise RejectedBatch("the batch has rejects; nothing was written")
        tables.append("files", new.select("file_name", "landed_at"))
        if not batch.rejects.isEmpty():
            tables.append("rejects", batch.rejects)
        offers = materialize(M.first_offers(batch.offered, keep=("price", "file_name")))
        stored = tables.read("price", QUOTE_TICKS, days_of(offers))
        fresh = materialize(offers.join(stored.select(*M.KEY).hint("merge"), M.KEY, "left_anti"))
        days = days_of(fresh)
        if days:
            _insert(tables, fresh, days, markups)
        tables.commit()
    finally:
        new.unpersist()


def _insert(tables: LiveTables, fresh: DataFrame, days: list[str], markups: DataFrame | None) -> None:
    stored = tables.read("price", QUOTE_TICKS, days)
    heads = tables.read("heads", QUOTE_TICKS)
    if markups is not None:
        tables.append("changes", board_changes(heads, stored, fresh, markups))
    tables.replace_days("price", _settled(stored.unionByName(fresh.drop("file_name"))), days)
    # Ingest removes no key, so ticks that were not among the newest two before can't be now.
    now = tables.read("price", QUOTE_TICKS, days)
    older = heads.where(~F.to_date("last_update").cast("string").isin(days))
    tables.replace("heads", _heads(older.unionByName(now)))


def price_steps(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Prices as each feed file leaves them, at the times at which it adds ticks.

    ``fresh`` are new ticks with their file_name. A tick can change the price of
    another one of its time through the mirror rules. These only tie the sides of a
    code, and the alias to its source: at most four ticks, so at most four files.
    """
    family = F.when(F.col("code") == X.ALIAS_CODE, X.ALIAS_SOURCE).otherwise(F.col("code")).alias("family")
    files = fresh.select(family, "last_update", F.col("file_name").alias("after")).distinct()
    before = stored.select(*M.KEY, "price", F.lit("").alias("file_name"))
    ticks = before.unionByName(fresh).select("*", family).join(files, ["family", "last_update"])
    seen = ticks.where(F.col("file_name") <= F.col("after"))
    return M.settle_mirrors(seen.select(*M.KEY, "price", "after"), apart=("after",))


def board_changes(heads: DataFrame, stored: DataFrame, fresh: DataFrame, markups: DataFrame) -> DataFrame:
    """What each feed file changes on the latest boards, in the order of their names.

    One row per file and series whose final price or change ratio differs from
    before, or that was not on the board. ``heads`` are the two newest ticks of each
    series before the first file; ``stored`` and ``fresh`` as in :func:`price_steps`.

    Going through a series file by file, the newest tick so far is a running
    maximum. Every other tick was at some point left behind by a newer one or came in
    behind it, and the second-newest is the running maximum of those. Of one tick, the
    price after the latest file counts.
    """
    steps = heads.withColumn("after", F.lit("")).unionByName(price_steps(stored, fresh))
    series = Window.partitionBy(*SERIES)
    in_order = series.orderBy("after", "last_update")
    tick = F.struct("last_update", "after", "price")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until_now = in_order.rowsBetween(Window.unboundedPreceding, -1)
    newest = steps.select(*SERIES, "after", "last_update", tick.alias("tick"), F.max(tick).over(so_far).alias("first"), F.max(tick).over(until_now).alias("earlier"))
    behind = F.when(F.col("last_update") < F.col("earlier.last_update"), F.col("tick")).when(
        F.col("last_update") > F.col("earlier.last_update"), F.col("earlier")
    )
    both = newest.withColumn("second", F.max(behind).over(so_far))
    entries = both.groupBy(*SERIES, "after").agg(F.max_by(F.struct("first", "second"), "last_update").alias("e"))
    marks = sized_broadcast(markups.select(*SERIES, F.col("value").alias("markup")))
    priced = entries.join(marks, SERIES, "left").select(
        F.col("after").alias("file_name"),
        *SERIES,
        X.final_price("e.first.price", "markup").cast("decimal(21,8)").alias("final_price"),
        F.col("e.first.last_update").alias("last_update"),
        X.change_ratio("e.first.price", "e.second.price").alias("change_percentage"),
    )
    shown = F.struct("final_price", "change_percentage")
    before = F.lag(shown).over(series.orderBy("file_name"))
    changed = priced.withColumn("before", before).where((F.col("file_name") != "") & ~F.col("before").eqNullSafe(shown))
    return changed.drop("before")


def prune(spark: SparkSession, state: str, fraction=0.1) -> None:
    """Delete all but the newest tenth of the live history.

    Whole days leave the table without being read; only the day of the cutoff is
    written again. Deleted keys are forgotten: a later file can insert them anew.
    """
    tables = LiveTables(spark, state)
    first, kept = M.newest_cut(tables.read("price", QUOTE_TICKS), fraction)
    held = tables.parts.get("price", {})
    tables.parts["price"] = {day: path for day, path in held.items() if first and day >= str(first)}
    if first:
        tables.replace_days("price", tables.read("price", QUOTE_TICKS, [str(first)]).where(kept), [str(first)])
    # Of each series the newest ticks stay, so its heads are those of before that stay.
    tables.replace("heads", tables.read("heads", QUOTE_TICKS).where(kept))
    tables.commit()


def prune_live_history(spark: SparkSession, state: str, ticks: DataFrame, snapshots: DataFrame, clean_at=CLEAN_AT) -> DataFrame:
    """The live history after ingesting what landed before ``clean_at``, pruning, and ingesting the rest."""
    create_history(spark, state, ticks)
    landed = F.col("landed_at")
    ingest(spark, state, snapshots.where(landed < F.lit(clean_at)))
    prune(spark, state)
    ingest(spark, state, snapshots.where(landed >= F.lit(clean_at)))
    return read_history(spark, state)


def prune_live_history_job(spark: SparkSession, root: str) -> DataFrame:
    ticks, snapshots = (read_table(spark, root, t) for t in ("quote_ticks", "feed_snapshots"))
    return prune_live_history(spark, new_run_dir(spark, "live"), ticks, snapshots)
