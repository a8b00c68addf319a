"""Continuous ingest of landed feed files with Structured Streaming.

Every micro-batch is one run of :func:`tickboard.plans.live_history.ingest`, which
takes each file once, whatever the stream hands over again after a stop or with a new
checkpoint. There is no watermark: a tick of any age is inserted when its key is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickboard.plans import live_history
from tickboard.sources.feed import name_below
from tickboard.sources.tables import EXCESS, FEED_SNAPSHOTS


def landing_stream(spark: SparkSession, landing: str, base: str, max_files: int | None = None) -> DataFrame:
    """Landed JSON files as a stream of ``(file_name, landed_at, body)``;
    ``file_name`` is the path below ``base``."""
    reader = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("maxFileAge", "3650d")
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(landing).select(
        name_below(base).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def bundle_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """The same stream from Parquet files that hold many landed responses each.

    A file of its own for every poll costs the driver a listing entry and the stream a
    read each, however small it is; a long history is better landed in bundles."""
    reader = spark.readStream.schema(FEED_SNAPSHOTS).option("recursiveFileLookup", True).option("maxFileAge", "3650d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def start_ingest_stream(
    spark: SparkSession,
    landing: str,
    base: str,
    state: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = False,
    processing_time: str = "2 minutes",
    strict: bool = False,
    markups_path: str | None = None,
    bundled: bool = False,
) -> StreamingQuery:
    """Start ingesting ``landing`` into the live history under ``state``.

    ``available_now`` drains what has landed and stops (a catch-up run);
    otherwise it polls every ``processing_time``, like the feed's poll. With
    ``markups_path``, a Parquet table of markups, changes of the board are recorded.
    ``bundled`` tells that ``landing`` holds Parquet files of many responses each (see
    :func:`bundle_stream`), which carry their file names themselves."""

    def take(snapshots: DataFrame, batch_id: int) -> None:
        session = snapshots.sparkSession
        markups = session.read.schema(EXCESS).parquet(markups_path) if markups_path else None
        live_history.ingest(session, state, snapshots, markups, strict)

    landed = bundle_stream(spark, landing, max_files) if bundled else landing_stream(spark, landing, base, max_files)
    writer = landed.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
