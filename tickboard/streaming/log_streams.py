"""Streams of markup update requests and banner requests.

Every micro-batch is one run over the live tables (see ``plans.live_boards``), which
know the requests already taken. So a batch that is handed over again, or a stream
that starts with a new checkpoint, applies nothing twice and skips nothing.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickboard.plans import live_boards
from tickboard.sources.tables import BANNER_REQUESTS, EXCESS, MARKUP_UPDATES, PROMOTIONS


def _start(spark, source_dir, schema, apply, state, checkpoint, max_files, available_now) -> StreamingQuery:
    reader = spark.readStream.schema(schema).option("maxFileAge", "3650d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    writer = reader.parquet(source_dir).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda requests, batch_id: apply(requests.sparkSession, state, requests))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_markup_stream(
    spark: SparkSession, source_dir: str, initial_excess_path: str, state: str,
    checkpoint: str, max_files: int | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Apply markup update requests landing as Parquet files in ``source_dir``
    to the live markup table under ``state``, which starts as the Parquet table
    at ``initial_excess_path``."""
    live_boards.create_markups(spark, state, spark.read.schema(EXCESS).parquet(initial_excess_path))
    return _start(spark, source_dir, MARKUP_UPDATES, live_boards.apply_markup_requests, state, checkpoint, max_files, available_now)


def start_banner_stream(
    spark: SparkSession, source_dir: str, state: str, checkpoint: str,
    max_files: int | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Apply banner requests landing as Parquet files in ``source_dir`` to the
    live banner table under ``state``, empty at first."""
    live_boards.create_banners(spark, state, spark.createDataFrame([], PROMOTIONS))
    return _start(spark, source_dir, BANNER_REQUESTS, live_boards.apply_banner_requests, state, checkpoint, max_files, available_now)
