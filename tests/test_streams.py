"""Streams against the batch jobs over the same input, including a stop
inside a micro-batch and a restart from the checkpoint."""

import os
from unittest import mock

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from compare import rows_of
from conftest import data_root
from tickboard.plans import banners as BN
from tickboard.plans import ingest as I
from tickboard.plans import live_boards as LB
from tickboard.plans import live_history as H
from tickboard.plans import markups as MK
from tickboard.operators.mutations import settle_mirrors
from tickboard.operators.series import top_ticks
from tickboard.sources.live_tables import LiveTables
from tickboard.sources.tables import read_table, table_path
from tickboard.streaming import ingest_stream as S
from tickboard.streaming import log_streams as L


def _landing(root, dest, keep=lambda name: True):
    con = duckdb.connect()
    rows = con.execute(f"select file_name, epoch(landed_at), body from '{root}/feed_snapshots.parquet'").fetchall()
    n = 0
    for name, landed, body in rows:
        if not keep(name):
            continue
        path = os.path.join(dest, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(body)
        os.utime(path, (landed, landed))
        n += 1
    return n


def _stopped(stage):
    """Stops a run once: while it writes, with its manifest still a draft, or right after the commit."""
    name = "replace_days" if stage == "writing" else "commit"
    whole, left = getattr(LiveTables, name), [2]

    def stop(tables, *args):
        if tables.number not in left:
            return whole(tables, *args)
        left.clear()
        if stage == "draft":
            with mock.patch.object(tables, "_manifest", lambda number: "missing/folder/manifest.json"):
                whole(tables, *args)
        whole(tables, *args)
        raise RuntimeError("stopped inside a batch")

    return mock.patch.object(LiveTables, name, stop)


@pytest.mark.parametrize("stage", ["writing", "draft", "committed"])
def test_stream_equals_batch_with_restart(spark, tmp_path, stage):
    root = data_root("sf0.001")
    base = str(tmp_path / "a folder")
    n = _landing(root, base)
    state, ckpt = f"{base}/state", f"{base}/ckpt"
    H.create_history(spark, state, read_table(spark, root, "quote_ticks"))
    start = lambda checkpoint: S.start_ingest_stream(
        spark, f"{base}/landing", base, state, checkpoint, max_files=n // 3 + 1, available_now=True
    ).awaitTermination()
    with _stopped(stage), pytest.raises(StreamingQueryException):
        start(ckpt)
    assert LiveTables(spark, state).number == (3 if stage == "committed" else 2)
    start(ckpt)
    done = LiveTables(spark, state).number
    # Another checkpoint hands all files over again, and none of them counts twice.
    start(ckpt + "-new")
    assert LiveTables(spark, state).number == done == 4
    assert rows_of(H.read_history(spark, state).collect()) == rows_of(settle_mirrors(I.ingest_snapshots_job(spark, root)).collect())
    assert rows_of(H.read_rejects(spark, state).collect()) == rows_of(I.snapshot_rejects_job(spark, root).collect())
    ledger = [r.file_name for r in H.read_files(spark, state).collect()]
    assert len(ledger) == len(set(ledger)) == n
    want = top_ticks(H.read_history(spark, state), 2).drop("rn").collect()
    assert rows_of(H.read_heads(spark, state).collect()) == rows_of(want)


def test_catch_up_runs_take_only_new_files(spark, tmp_path):
    root = data_root("sf0.001")
    base = str(tmp_path)
    state, ckpt = f"{base}/state", f"{base}/ckpt"
    H.create_history(spark, state, read_table(spark, root, "quote_ticks"))
    _landing(root, base, lambda name: name < "landing/2024/12")
    S.start_ingest_stream(spark, f"{base}/landing", base, state, ckpt, available_now=True).awaitTermination()
    _landing(root, base, lambda name: name >= "landing/2024/12")
    for _ in range(2):
        S.start_ingest_stream(spark, f"{base}/landing", base, state, ckpt, available_now=True).awaitTermination()
    assert rows_of(H.read_history(spark, state).collect()) == rows_of(settle_mirrors(I.ingest_snapshots_job(spark, root)).collect())


def test_bundled_responses_are_taken_like_single_files(spark, tmp_path):
    root = data_root("sf0.001")
    feed = read_table(spark, root, "feed_snapshots")
    state = str(tmp_path / "state")
    H.create_history(spark, state, read_table(spark, root, "quote_ticks"))
    cut = sorted(r.file_name for r in feed.select("file_name").collect())[20]
    for part, rows in enumerate((feed.where(F.col("file_name") < cut), feed.where(F.col("file_name") >= cut))):
        rows.repartition(2).write.parquet(str(tmp_path / "landing" / str(part)))
        S.start_ingest_stream(spark, str(tmp_path / "landing"), "", state, str(tmp_path / "ckpt"), available_now=True, bundled=True).awaitTermination()
    assert rows_of(H.read_history(spark, state).collect()) == rows_of(settle_mirrors(I.ingest_snapshots_job(spark, root)).collect())
    assert rows_of(H.read_rejects(spark, state).collect()) == rows_of(I.snapshot_rejects_job(spark, root).collect())
    assert rows_of(H.read_files(spark, state).collect()) == rows_of(feed.select("file_name", "landed_at").collect())


def _chunks(spark, root, table, col, dest, k=4):
    df = read_table(spark, root, table)
    times = sorted(r[0] for r in df.select(col).distinct().collect())
    cuts = [times[len(times) * i // k] for i in range(1, k)]
    for i in range(k):
        lo = cuts[i - 1] if i else None
        hi = cuts[i] if i < k - 1 else None
        part = df
        if lo is not None:
            part = part.where(F.col(col) >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col(col) < F.lit(hi))
        path = f"{dest}/part-{i}"
        part.coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_600_000_000 + i, 1_600_000_000 + i))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_markup_and_banner_streams(spark, tmp_path, sf):
    root = data_root(sf)
    base = str(tmp_path)
    _chunks(spark, root, "markup_updates", "received_at", f"{base}/mu")
    L.start_markup_stream(
        spark, f"{base}/mu/part-*/*.parquet", table_path(root, "excess"), f"{base}/ms",
        f"{base}/mc", max_files=1, available_now=True,
    ).awaitTermination()
    assert rows_of(LB.read_markups(spark, f"{base}/ms").collect()) == rows_of(
        MK.update_markups_job(spark, root).collect()
    )
    _chunks(spark, root, "banner_requests", "requested_at", f"{base}/br")
    L.start_banner_stream(
        spark, f"{base}/br/part-*/*.parquet", f"{base}/bs", f"{base}/bc",
        max_files=1, available_now=True,
    ).awaitTermination()
    assert rows_of(LB.read_banners(spark, f"{base}/bs").collect()) == rows_of(
        BN.banner_replay_job(spark, root).collect()
    )


def test_strict_ingest_writes_nothing(spark, tmp_path):
    import datetime as dt

    from tickboard.sources.tables import FEED_SNAPSHOTS, QUOTE_TICKS

    # Made-up feed bodies for the test: one clean, one with a bad price.
    good = '{"meta": {"time": 1}, "data": {"a": {"code": "USDIRR", "alis": "1", "satis": "2", "tarih": "01-02-2024 10:00:00"}}}'
    bad = '{"meta": {"time": 1}, "data": {"a": {"code": "EURIRR", "alis": "1,5", "satis": "2", "tarih": "01-02-2024 10:00:00"}}}'
    landed = dt.datetime(2024, 2, 1, 12)
    snaps = spark.createDataFrame([("landing/a.json", landed, good), ("landing/b.json", landed, bad)], FEED_SNAPSHOTS)
    ticks = spark.createDataFrame([], QUOTE_TICKS)
    target = str(tmp_path / "price")
    with pytest.raises(I.RejectedBatch):
        I.ingest_snapshots(spark, ticks, snaps, target, str(tmp_path / "rejects"), strict=True)
    assert not os.path.exists(target) and not os.path.exists(tmp_path / "rejects")
    out = I.ingest_snapshots(spark, ticks, snaps.limit(1).where("file_name = 'landing/a.json'"), target, strict=True)
    assert out.count() == 2

    base = str(tmp_path / "stream")
    for name, body in (("landing/a.json", good), ("landing/b.json", bad)):
        p = os.path.join(base, name)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "w", encoding="utf-8") as f:
            f.write(body)
    state = f"{base}/state"
    H.create_history(spark, state, ticks)
    q = S.start_ingest_stream(spark, f"{base}/landing", base, state, f"{base}/ckpt", available_now=True, strict=True)
    with pytest.raises(Exception):
        q.awaitTermination()
    assert H.read_history(spark, state).count() == 0
