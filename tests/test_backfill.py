"""The scheduled backfill: cleaner times, and agreement with a plain ingest
when no cleaner run falls between the landings."""

import datetime as dt

from pyspark.sql import functions as F

from compare import rows_of
from conftest import data_root
from tickboard.operators.mutations import keep_count
from tickboard.plans.backfill import cleaner_times, scheduled_backfill
from tickboard.plans.ingest import ingest
from tickboard.sources.feed import FeedBatch
from tickboard.sources.tables import read_table

UTC = dt.timezone.utc


def test_cleaner_times():
    got = cleaner_times(dt.datetime(2024, 1, 28, 12, tzinfo=UTC), dt.datetime(2024, 2, 5, tzinfo=UTC))
    assert got == [dt.datetime(2024, 1, 31, tzinfo=UTC), dt.datetime(2024, 2, 1, tzinfo=UTC),
                   dt.datetime(2024, 2, 4, tzinfo=UTC)]


def test_between_cleaner_runs_equals_ingest(spark, tmp_path):
    root = data_root("sf0.01")
    ticks = read_table(spark, root, "quote_ticks")
    snaps = read_table(spark, root, "feed_snapshots").where(
        (F.col("landed_at") >= F.lit("2024-11-01 00:00:01").cast("timestamp"))
        & (F.col("landed_at") < F.lit("2024-11-04 00:00:00").cast("timestamp"))
    )
    got = scheduled_backfill(spark, ticks, snaps, str(tmp_path)).collect()
    assert rows_of(got) == rows_of(ingest(ticks, FeedBatch(snaps)).collect())


def test_one_cleaner_run_prunes_once(spark, tmp_path):
    root = data_root("sf0.001")
    ticks = read_table(spark, root, "quote_ticks")
    snaps = read_table(spark, root, "feed_snapshots").where(
        (F.col("landed_at") >= F.lit("2024-11-02 00:00:00").cast("timestamp"))
        & (F.col("landed_at") < F.lit("2024-11-05 00:00:00").cast("timestamp"))
    )
    before = snaps.where(F.col("landed_at") < F.lit("2024-11-04 00:00:00").cast("timestamp"))
    after = snaps.where(F.col("landed_at") >= F.lit("2024-11-04 00:00:00").cast("timestamp"))
    n = ingest(ticks, FeedBatch(before)).count()
    got = scheduled_backfill(spark, ticks, snaps, str(tmp_path))
    assert got.count() >= keep_count(n, 0.1)
    assert got.count() <= keep_count(n, 0.1) + 2 * after.count() * 200
