"""Curation of a corpus for training, step by step.

Low-quality documents go first, then all but one of each near-duplicate group, long
passages that documents share, and documents that hold benchmark passages. What is
left is packed into training sequences. Each step is written before the next reads it.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.llm.columns import ROW
from tickboard.llm.decontamination import mark_benchmark
from tickboard.llm.near_duplicates import near_duplicate_groups
from tickboard.llm.packing import pack_documents
from tickboard.llm.quality import fit_quality, score_quality
from tickboard.llm.repeats import remove_repeats
from tickboard.session import new_run_dir
from tickboard.sources.tables import stage, table_path

#: Documents that score lower are left out.
LEAST_QUALITY = 0.3
#: Bytes of texts that an executor sends to Python at a time, unless the session sets them. Both sides hold such a
#: batch whole, and the executor up to three times as much while it grows.
BATCH_BYTES = "8m"


def in_small_batches(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The same step, with texts sent to Python in batches of :data:`BATCH_BYTES`."""

    @wraps(step)
    def run_step(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        setting = "spark.sql.execution.arrow.maxBytesPerBatch"
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, BATCH_BYTES)
        return step(spark, docs, root)

    return run_step


@in_small_batches
def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of sufficient quality, judged by a model of all labelled ones."""
    field = fit_quality(docs, spark.read.parquet(table_path(root, "labels")))
    return score_quality(docs, field).where(F.col("score") >= LEAST_QUALITY).select(docs.columns)


@in_small_batches
def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near duplicates: five-word shingles, similarity of 0.8 or more.

    Rows are grouped by numbers of their own, so it does not matter if they share a
    doc_id or have none. The smallest doc_id of a group stays.
    """
    numbered = stage(docs.withColumn(ROW, F.monotonically_increasing_id()), new_run_dir(spark, "numbered"))
    groups = near_duplicate_groups(numbered, id_column=ROW).select(F.col("doc_id").alias(ROW), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)).alias("first")
    kept = numbered.select(ROW, "doc_id").join(groups, ROW).groupBy("component_id").agg(first).select(f"first.{ROW}")
    return numbered.join(kept, ROW, "left_semi").select(docs.columns)


@in_small_batches
def without_shared_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of 200 bytes that occur more than once; n_chars follows the text."""
    left = remove_repeats(docs)
    # A character that a cut splits becomes a replacement character and goes.
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text"))
    cut = left.withColumn("text", text).withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("bigint"))
    return cut.select(docs.columns)


@in_small_batches
def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return mark_benchmark(docs, spark.read.parquet(table_path(root, "benchmark"))).where("n_hit = 0").select(docs.columns)


@in_small_batches
def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("shared passages", without_shared_passages),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all steps to the documents under `root`."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, step in STAGES:
        docs = stage(step(spark, docs, root), new_run_dir(spark, name.replace(" ", "-")))
    return docs
