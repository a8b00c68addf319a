"""Feed ingest and history maintenance jobs.

Ingest: parse landed files, quarantine what cannot be stored, insert new
ticks (first write wins, stored rows win over offers), then apply the two
mirror rules.  Maintenance: repair the mirrors over the whole history and
prune it to its newest tenth.  Jobs that change a table write the new state
to a fresh folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickboard.operators import mutations as M
from tickboard.operators.sizing import sized_broadcast
from tickboard.session import new_run_dir
from tickboard.sources.feed import FeedBatch, snapshot_entries, snapshot_scan, unpivot_sides
from tickboard.sources.tables import read_price_table, read_table, write_price_table

KEY = M.KEY


class RejectedBatch(Exception):
    """A strict ingest found rejects; nothing was written."""


def ingest(ticks: DataFrame, batch: FeedBatch) -> DataFrame:
    """The next price history: insert the batch's new ticks, then repair
    both mirror rules over the whole result."""
    return M.repair_mirrors(M.insert_ignore(ticks, batch.offered))


def ingest_snapshots(
    spark: SparkSession,
    ticks: DataFrame,
    snapshots: DataFrame,
    target: str,
    rejects_target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest landed files into a new price table at ``target``.

    Rejects are written to ``rejects_target`` when given; with ``strict`` any
    reject fails the batch before anything is written.  Rerunning over the
    same files on the result changes nothing.
    """
    batch = FeedBatch(snapshots)
    if strict and batch.rejects.limit(1).count() > 0:
        raise RejectedBatch("the batch has rejects; nothing was written")
    if rejects_target:
        batch.rejects.write.mode("errorifexists").parquet(rejects_target)
    write_price_table(ingest(ticks, batch), target)
    return read_price_table(spark, target)


def constraint_check(batch: FeedBatch) -> DataFrame:
    """Constraint violations among the offered feed ticks, before a write:
    ticks without a valid time, and keys offered more than once."""
    c = batch.classified
    null_time = c.where(F.col("last_update").isNull()).select(
        F.lit("null_time").alias("kind"),
        "file_name", "pos", "code", "type",
        F.lit(None).cast("timestamp").alias("last_update"),
        F.lit(1).cast("bigint").alias("n"),
    )
    repeated = (
        c.where(F.col("last_update").isNotNull())
        .groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(
            F.lit("repeated_key").alias("kind"),
            F.lit(None).cast("string").alias("file_name"),
            F.lit(None).cast("int").alias("pos"),
            "code", "type", "last_update", "n",
        )
    )
    return null_time.unionByName(repeated)


def tick_conflicts(ticks: DataFrame, batch: FeedBatch) -> DataFrame:
    """Keys offered with different prices by the table and the feed, with
    the price that won (the first offer: stored rows come first)."""
    offered = batch.offered
    keys = offered.select(*KEY).distinct()
    stored = M.existing_keys(ticks, keys, extra=("price",))
    offers = stored.select(
        *KEY, "price", F.lit("table").alias("source"),
        F.struct(F.lit(0).alias("a"), F.lit("").alias("f"), F.lit(0).alias("p")).alias("o"),
    ).unionByName(
        offered.select(
            *KEY, "price", F.lit("feed").alias("source"),
            F.struct(F.lit(1).alias("a"), F.col("file_name").alias("f"), F.col("pos").alias("p")).alias("o"),
        )
    )
    has_null = F.max(F.when(F.col("price").isNull(), 1).otherwise(0))
    return (
        offers.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("n_offers"),
            (F.count_distinct("price") + has_null).alias("n_prices"),
            F.min_by(F.struct("price", "source"), "o").alias("kept"),
        )
        .where(F.col("n_prices") > 1)
        .select(
            *KEY, "n_offers", F.col("n_prices").cast("bigint").alias("n_prices"),
            F.col("kept.price").alias("kept_price"), F.col("kept.source").alias("kept_source"),
        )
    )


def replay_outcomes(ticks: DataFrame, batch: FeedBatch) -> DataFrame:
    """Outcome of every offered tick: 'existing' when its key was stored
    before, else 'repeat' when an earlier offer has the key, else
    'inserted'.  No tick is refused for its age; age_hours is how old it was
    on landing."""
    offered = batch.offered.join(
        batch.snapshots.select("file_name", "landed_at"), "file_name"
    )
    keys = offered.select(*KEY).distinct()
    known = M.existing_keys(ticks, keys).withColumn("known", F.lit(True))
    rank = F.row_number().over(Window.partitionBy(*KEY).orderBy("file_name", "pos"))
    age = F.floor(
        (F.unix_micros("landed_at") - F.unix_micros("last_update")) / F.lit(3_600_000_000)
    ).cast("bigint")
    return (
        offered.withColumn("rank", rank)
        .join(known, KEY, "left")
        .select(
            "file_name", "pos", "code", "type", "last_update",
            F.when(F.col("known"), "existing").when(F.col("rank") > 1, "repeat")
            .otherwise("inserted").alias("outcome"),
            age.alias("age_hours"),
        )
    )


def feed_latency(batch: FeedBatch) -> DataFrame:
    """How late each usable file landed after the newest quote it carries."""
    ok = batch.scan.where(F.col("status") == "ok").select("file_name", "landed_at")
    times = batch.classified.where(F.col("type") == "buy").groupBy("file_name").agg(
        F.max("last_update").alias("newest_quote"), F.min("last_update").alias("oldest_quote")
    )
    lag = F.floor(
        (F.unix_micros("landed_at") - F.unix_micros("newest_quote")) / F.lit(1_000_000)
    ).cast("bigint")
    return ok.join(times, "file_name", "left").select(
        "file_name", "landed_at", "newest_quote", "oldest_quote",
        lag.alias("lag_seconds"),
        (lag > 3600).alias("late"),
    )


def poll_gaps(snapshots: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Outages: consecutive landed files more than ``gap_seconds`` apart.

    The successor of a file is looked up within its landing day; the last
    file of a day takes the first file of the next day with files, from a
    per-day summary.  No task ever holds more than one day of files.
    """
    f = snapshots.select(
        "file_name", "landed_at", F.to_date("landed_at").alias("day")
    )
    order = F.struct("landed_at", "file_name")
    nxt = F.lead(order).over(Window.partitionBy("day").orderBy("landed_at", "file_name"))
    within = f.withColumn("next", nxt)
    firsts = f.groupBy("day").agg(F.min(order).alias("first"))
    carry = firsts.select(
        "day", F.lead("first").over(Window.orderBy("day")).alias("carry")
    )
    pairs = within.join(sized_broadcast(carry), "day", "left").withColumn(
        "next", F.coalesce("next", "carry")
    )
    micros = F.unix_micros("next.landed_at") - F.unix_micros("landed_at")
    gap = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return pairs.where(micros > F.lit(gap_seconds * 1_000_000)).select(
        F.col("file_name").alias("prev_file"),
        F.col("next.file_name").alias("next_file"),
        F.col("landed_at").alias("gap_start"),
        F.col("next.landed_at").alias("gap_end"),
        gap.alias("gap_seconds"),
    )


def feed_coverage_daily(batch: FeedBatch) -> DataFrame:
    """Daily feed health per landing day: files, usable files, entries,
    distinct codes, rejects and offered ticks."""
    day = batch.scan.select("file_name", F.to_date("landed_at").alias("day"), "status")
    files = day.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count(F.when(F.col("status") == "ok", 1)).alias("n_ok"),
    )
    by_file = day.select("file_name", "day")
    entries = batch.entries.join(by_file, "file_name").groupBy("day").agg(
        F.count(F.lit(1)).alias("n_entries"), F.count_distinct("code").alias("n_codes")
    )
    rejects = batch.rejects.join(by_file, "file_name").groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rejects")
    )
    offered = batch.offered.join(by_file, "file_name").groupBy("day").agg(
        F.count(F.lit(1)).alias("n_offered")
    )
    zero = F.lit(0).cast("bigint")
    return (
        files.join(entries, "day", "left")
        .join(rejects, "day", "left")
        .join(offered, "day", "left")
        .select(
            "day",
            F.col("n_files").cast("bigint"), F.col("n_ok").cast("bigint"),
            F.coalesce("n_entries", zero).alias("n_entries"),
            F.coalesce("n_codes", zero).alias("n_codes"),
            F.coalesce("n_rejects", zero).alias("n_rejects"),
            F.coalesce("n_offered", zero).alias("n_offered"),
        )
    )


def duplicate_landings(snapshots: DataFrame) -> DataFrame:
    """Landed files whose body equals that of a file earlier in name order
    (the same response landed twice), with that first file.

    Bodies are compared by SHA-256, so only digests are shuffled."""
    keyed = snapshots.select("file_name", "landed_at", F.sha2("body", 256).alias("h"))
    firsts = (
        keyed.groupBy("h")
        .agg(F.min(F.struct("file_name", "landed_at")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    return keyed.join(firsts, "h").where(F.col("file_name") != F.col("first.file_name")).select(
        "file_name", "landed_at",
        F.col("first.file_name").alias("first_file"),
        F.col("first.landed_at").alias("first_landed_at"),
    )


def feed_spreads(batch: FeedBatch) -> DataFrame:
    """The feed's buy/sell spread per code and UTC quote day, from the first
    offer of each quote, before the mirror rules make buy equal sell.

    One row per (code, day) with at least one quote offering both prices."""
    first = M.first_offers(batch.offered)
    quotes = first.groupBy("code", "last_update").agg(
        F.max(F.when(F.col("type") == "buy", F.col("price"))).alias("buy"),
        F.max(F.when(F.col("type") == "sell", F.col("price"))).alias("sell"),
    ).where(F.col("buy").isNotNull() & F.col("sell").isNotNull())
    spread = (F.col("sell") - F.col("buy")).cast("decimal(21,8)")
    return (
        quotes.withColumn("spread", spread)
        .groupBy("code", F.to_date("last_update").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_quotes"),
            F.min("spread").alias("min_spread"),
            F.max("spread").alias("max_spread"),
            F.avg("spread").cast("decimal(25,12)").alias("avg_spread"),
        )
    )


def retention_casualties(ticks: DataFrame, fraction=0.1) -> DataFrame:
    """Codes that retention would remove entirely."""
    survivors = M.newest_rows(ticks, fraction).select("code").distinct()
    per_code = ticks.groupBy("code").agg(
        F.count(F.lit(1)).alias("n_ticks"), F.max("last_update").alias("last_update")
    )
    return per_code.join(sized_broadcast(survivors), "code", "left_anti")


# ------------------------------------------------------------------ jobs


def _batch(spark, root) -> FeedBatch:
    return FeedBatch(read_table(spark, root, "feed_snapshots"))


def _ticks(spark, root):
    return read_table(spark, root, "quote_ticks")


def snapshot_scan_job(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_scan(read_table(spark, root, "feed_snapshots")).drop("members")


def snapshot_entries_job(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_entries(snapshot_scan(read_table(spark, root, "feed_snapshots")))


def unpivot_sides_job(spark: SparkSession, root: str) -> DataFrame:
    return unpivot_sides(snapshot_entries(snapshot_scan(read_table(spark, root, "feed_snapshots"))))


def snapshot_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return _batch(spark, root).rejects


def constraint_check_job(spark: SparkSession, root: str) -> DataFrame:
    return constraint_check(_batch(spark, root))


def insert_ignore_job(spark: SparkSession, root: str) -> DataFrame:
    return M.insert_ignore(_ticks(spark, root), _batch(spark, root).offered)


def ingest_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "ingest")
    return ingest_snapshots(
        spark,
        _ticks(spark, root),
        read_table(spark, root, "feed_snapshots"),
        f"{run}/price",
        f"{run}/rejects",
    )


def tick_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return tick_conflicts(_ticks(spark, root), _batch(spark, root))


def stream_replay_late_job(spark: SparkSession, root: str) -> DataFrame:
    return replay_outcomes(_ticks(spark, root), _batch(spark, root))


def feed_latency_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_latency(_batch(spark, root))


def poll_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return poll_gaps(read_table(spark, root, "feed_snapshots"))


def feed_coverage_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_coverage_daily(_batch(spark, root))


def duplicate_landings_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_landings(read_table(spark, root, "feed_snapshots"))


def feed_spreads_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_spreads(_batch(spark, root))


def mirror_alias_job(spark: SparkSession, root: str) -> DataFrame:
    return M.mirror_alias(_ticks(spark, root))


def mirror_sell_to_buy_job(spark: SparkSession, root: str) -> DataFrame:
    return M.mirror_sell_to_buy(_ticks(spark, root))


def repair_mirrors_job(spark: SparkSession, root: str) -> DataFrame:
    target = new_run_dir(spark, "repaired") + "/price"
    write_price_table(M.repair_mirrors(_ticks(spark, root)), target)
    return read_price_table(spark, target)


def mirror_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return M.mirror_audit(_ticks(spark, root))


def retention_prune_job(spark: SparkSession, root: str) -> DataFrame:
    target = new_run_dir(spark, "pruned") + "/price"
    write_price_table(M.newest_rows(_ticks(spark, root), 0.1), target)
    return read_price_table(spark, target)


def retention_prune_approx_job(spark: SparkSession, root: str) -> DataFrame:
    target = new_run_dir(spark, "pruned") + "/price"
    write_price_table(M.newest_rows_approx(_ticks(spark, root), 0.1), target)
    return read_price_table(spark, target)


def retention_casualties_job(spark: SparkSession, root: str) -> DataFrame:
    return retention_casualties(_ticks(spark, root))


# ------------------------------------------- the same queries in SQL, for tests

MIRROR_ALIAS_SQL = """
SELECT q.code, q.type, q.last_update,
       CASE WHEN q.code = 'USDIRRt' AND s.code IS NOT NULL THEN s.price ELSE q.price END AS price
FROM quote_ticks q
LEFT JOIN quote_ticks s ON q.code = 'USDIRRt' AND s.code = 'USDIRR'
     AND s.type = q.type AND s.last_update = q.last_update
"""
MIRROR_SELL_TO_BUY_SQL = """
SELECT q.code, q.type, q.last_update,
       CASE WHEN q.type = 'buy' AND s.code IS NOT NULL THEN s.price ELSE q.price END AS price
FROM quote_ticks q
LEFT JOIN quote_ticks s ON q.type = 'buy' AND s.type = 'sell'
     AND s.code = q.code AND s.last_update = q.last_update
"""
REPAIR_MIRRORS_SQL = f"""
WITH a AS ({MIRROR_ALIAS_SQL})
SELECT q.code, q.type, q.last_update,
       CASE WHEN q.type = 'buy' AND s.code IS NOT NULL THEN s.price ELSE q.price END AS price
FROM a q
LEFT JOIN a s ON q.type = 'buy' AND s.type = 'sell'
     AND s.code = q.code AND s.last_update = q.last_update
"""
MIRROR_AUDIT_SQL = f"""
WITH r AS ({REPAIR_MIRRORS_SQL})
SELECT q.code, q.type, q.last_update, q.price AS old_price, r.price AS new_price
FROM quote_ticks q JOIN r ON r.code = q.code AND r.type = q.type AND r.last_update = q.last_update
WHERE q.price IS DISTINCT FROM r.price
"""
RETENTION_PRUNE_SQL = """
SELECT code, type, last_update, price FROM (
  SELECT *, row_number() OVER (ORDER BY last_update DESC, code, type) AS rn,
         count(*) OVER () AS n FROM quote_ticks)
WHERE rn <= floor(n * 0.1)
"""
DUPLICATE_LANDINGS_SQL = """
SELECT f.file_name, f.landed_at, d.first_file, d.first_landed_at
FROM feed_snapshots f
JOIN (SELECT body, min(file_name) AS first_file, arg_min(landed_at, file_name) AS first_landed_at
      FROM feed_snapshots GROUP BY body HAVING count(*) > 1) d ON d.body = f.body
WHERE f.file_name <> d.first_file
"""
RETENTION_CASUALTIES_SQL = f"""
WITH s AS ({RETENTION_PRUNE_SQL})
SELECT code, count(*) AS n_ticks, max(last_update) AS last_update FROM quote_ticks
WHERE code NOT IN (SELECT code FROM s)
GROUP BY code
"""
POLL_GAPS_SQL = """
SELECT prev_file, next_file, gap_start, gap_end,
       CAST(floor(gap_us / 1000000) AS BIGINT) AS gap_seconds
FROM (
  SELECT file_name AS prev_file,
         lead(file_name) OVER w AS next_file,
         landed_at AS gap_start,
         lead(landed_at) OVER w AS gap_end,
         epoch_us(lead(landed_at) OVER w) - epoch_us(landed_at) AS gap_us
  FROM feed_snapshots WINDOW w AS (ORDER BY landed_at, file_name))
WHERE gap_us > 600000000
"""
