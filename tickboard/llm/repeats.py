"""Removal of long passages that a corpus repeats, exact to the byte.

A passage of a given length repeats if the same bytes also start elsewhere, in
whatever document. Each passage is known by its anchor: the short gram in it with
the smallest hash. Equal passages have equal anchors at equal places, so passages
are only compared where anchors agree. Neighbouring passages with one anchor form
a run. A run whose whole content recurs is settled at once. Runs that share an anchor
but not their content are compared in blocks of neighbouring passages: a block is
settled if all of it recurs, and dropped if even the bytes that all of its passages
hold do not. Only what is left is compared passage by passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.llm.columns import REPEATED, ROW
from tickboard.llm.words import chunks, mixed, span_hashes
from tickboard.operators.sizing import sized_broadcast
from tickboard.session import new_run_dir
from tickboard.sources.tables import stage, table_path


#: Neighbouring passages that are compared together.
BLOCK = 16
#: Runs that are sent to all texts, at about 50 bytes each; more of them are joined by a shuffle of the texts.
SENT_RUNS = 1_000_000


def anchored_runs(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of passages with one anchor: text, first passage, number of passages, bytes from there to the anchor, anchor hash and content hash."""
    gram = max(1, length // 4)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    start = np.arange(len(data) - gram + 1)
    hashes = span_hashes(data, start, start + gram)
    # Place of the smallest hash, the last one of equals, in spans of doubling width.
    place, width, reach = start, 1, length - gram + 1
    while width < reach:
        shift = min(width, reach - width)
        left, right = place[:-shift], place[shift:]
        place, width = np.where(hashes[right] <= hashes[left], right, left), width + shift
    text = np.searchsorted(at, np.arange(len(place)), side="right") - 1
    whole = np.flatnonzero(np.arange(len(place)) + length <= at[text + 1])
    if len(whole) == 0:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    place, text = place[whole], text[whole]
    new = np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1]))
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(whole)))
    begin = whole[first]
    return text[first], begin - at[text[first]], count, place[first] - begin, hashes[place[first]], span_hashes(data, begin, begin + count + length - 1)


def find_runs(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, at in chunks(batch, "text"):
                text, begin, count, lead, anchor, content = anchored_runs(data, at, length)
                yield pa.RecordBatch.from_pydict(
                    {
                        "row": part.column("row").take(pa.array(text)),
                        "begin": pa.array(begin, pa.int32()),
                        "count": pa.array(count, pa.int32()),
                        "lead": pa.array(lead, pa.int32()),
                        "anchor": pa.array(anchor.view(np.int64)),
                        "content": pa.array(content.view(np.int64)),
                    }
                )

    return texts.select("row", "text").mapInArrow(run, "row bigint, begin int, count int, lead int, anchor bigint, content bigint")


def with_runs(texts: DataFrame, runs: DataFrame, *columns: str) -> DataFrame:
    """Texts that have any of the runs, with a list of them; texts stay where they are if the runs are few."""
    lists = runs.groupBy("row").agg(F.collect_list(F.struct(*columns)).alias("runs"))
    few = runs.limit(SENT_RUNS + 1).count() <= SENT_RUNS
    return texts.join(F.broadcast(lists) if few else lists, "row").select("row", "text", "runs")


def blocks(runs: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Runs in blocks that lie alike around their anchors: (core, whole, row, begin, count, settled).

    `core` is a hash of the bytes that all passages of such a block hold, and `whole` one
    of all the bytes that those of this run cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, at in chunks(batch, "text"):
                lists = part.column("runs")
                flat = lists.flatten()
                begin, count, lead, settled = (flat.field(k).to_numpy(zero_copy_only=False) for k in range(4))
                text = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
                # Passages have `low` to `lead` bytes before the anchor.
                low = lead - count + 1
                number = lead // BLOCK - low // BLOCK + 1
                r = np.repeat(np.arange(len(count)), number)
                block = low[r] // BLOCK + np.arange(len(r)) - np.repeat(np.cumsum(number) - number, number)
                most, least = np.minimum(lead[r], block * BLOCK + BLOCK - 1), np.maximum(low[r], block * BLOCK)
                anchor = at[text[r]] + begin[r] + lead[r]
                core = span_hashes(data, anchor - block * BLOCK, anchor - block * BLOCK - BLOCK + 1 + length)
                whole = span_hashes(data, anchor - most, anchor - least + length)
                yield pa.RecordBatch.from_pydict(
                    {
                        "core": pa.array((core + mixed(block.astype(np.uint64))).view(np.int64)),
                        "whole": pa.array((whole + mixed(most.astype(np.uint64))).view(np.int64)),
                        "row": part.column("row").take(pa.array(text[r])),
                        "begin": pa.array(begin[r] + lead[r] - most, pa.int32()),
                        "count": pa.array(most - least + 1, pa.int32()),
                        "settled": pa.array(settled[r]),
                    }
                )

    return with_runs(texts, runs, "begin", "count", "lead", "settled").mapInArrow(run, "core bigint, whole bigint, row bigint, begin int, count int, settled boolean")


def passages(runs: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Hash of each passage in some runs: (hash, row, begin); row is null where the run is settled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, at in chunks(batch, "text"):
                runs = part.column("runs")
                first, flat = np.diff(runs.offsets.to_numpy()), runs.flatten()
                text = np.repeat(np.arange(len(part)), first)
                begin, count, settled = (flat.field(k).to_numpy(zero_copy_only=False) for k in range(3))
                which = np.repeat(np.arange(len(count)), count)
                local = begin[which] + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
                for a in range(0, len(which), 1 << 18):
                    w, b = which[a : a + (1 << 18)], local[a : a + (1 << 18)]
                    start = at[text[w]] + b
                    row = part.column("row").to_numpy()[text[w]]
                    yield pa.RecordBatch.from_pydict(
                        {"hash": pa.array(span_hashes(data, start, start + length).view(np.int64)), "row": pa.array(row, mask=settled[w]), "begin": pa.array(b, pa.int32())}
                    )

    return with_runs(texts, runs, "begin", "count", "settled").mapInArrow(run, "hash bigint, row bigint, begin int")


def merged(found: DataFrame) -> DataFrame:
    """The passages found in each text as few lists of neighbours: (row, begins, counts)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begins, counts = [], []
            for runs in batch.column("runs"):
                flat = runs.values
                begin, count = flat.field(0).to_numpy(), flat.field(1).to_numpy()
                order = np.argsort(begin, kind="stable")
                begin, end = begin[order], np.maximum.accumulate((begin + count)[order])
                first = np.flatnonzero(np.append(True, begin[1:] > end[:-1]))
                begins.append(begin[first])
                counts.append(end[np.append(first[1:] - 1, len(end) - 1)] - begin[first])
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(begins, kind), pa.array(counts, kind)], names=["row", "begins", "counts"])

    lists = found.groupBy("row").agg(F.collect_list(F.struct("begin", "count")).alias("runs"))
    return lists.mapInArrow(run, "row bigint, begins array<int>, counts array<int>")


def remove_repeats(docs: DataFrame, length: int = 200, text: str = "text") -> DataFrame:
    """`docs` without the bytes that any repeated passage of `length` bytes covers.

    Adds n_bytes, n_removed, n_spans (unbroken removed stretches) and kept (the bytes
    left, joined; a cut may split a character). All copies go, the first one too, and
    overlapping copies count. Null texts are empty; repeated rows repeat each other.
    """
    spark = docs.sparkSession
    numbered = stage(docs.withColumn(ROW, F.monotonically_increasing_id()), new_run_dir(spark, "texts"))
    texts = numbered.select(F.col(ROW).alias("row"), F.col(text).alias("text"))
    runs = stage(find_runs(texts, length), new_run_dir(spark, "runs"))
    common = runs.groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1").select("anchor")
    shared = stage(runs.join(common, "anchor"), new_run_dir(spark, "shared"))
    contents = shared.groupBy("anchor", "content").agg(
        F.count("*").alias("places"), F.first("row").alias("row"), F.first("begin").alias("begin"), F.first("count").alias("count"), F.first("lead").alias("lead")
    )
    contents = stage(contents, new_run_dir(spark, "contents"))
    settled = shared.join(contents.where("places > 1"), ["anchor", "content"], "left_semi").select("row", "begin", "count")
    several = contents.groupBy("anchor").agg(F.count("*").alias("contents")).where("contents > 1").select("anchor")
    open_runs = stage(contents.join(several, "anchor").select("row", "begin", "count", "lead", (F.col("places") > 1).alias("settled")), new_run_dir(spark, "open-runs"))
    parts = stage(blocks(open_runs, texts, length), new_run_dir(spark, "blocks"))
    cores = parts.groupBy("core").agg(F.count("*").alias("places"), (F.min("whole") == F.max("whole")).alias("alike")).where("places > 1")
    parts = stage(parts.join(cores.select("core", "alike"), "core").drop("core", "whole"), new_run_dir(spark, "shared-blocks"))
    alike = parts.where("alike and not settled").select("row", "begin", "count")
    hashed = stage(passages(parts.where("not alike"), texts, length), new_run_dir(spark, "passages"))
    again = hashed.groupBy("hash").agg(F.count("*").alias("places")).where("places > 1").select("hash")
    single = hashed.where("row is not null").join(again, "hash").select("row", "begin", F.lit(1).alias("count"))
    found = settled.union(alike).union(single)
    found = stage(merged(found), new_run_dir(spark, "found")).select(F.col("row").alias(ROW), F.arrays_zip("begins", "counts").alias(REPEATED))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, at in chunks(batch, text):
                lists = part.column(REPEATED).fill_null([])
                flat = lists.flatten()
                begin, count = flat.field(0).to_numpy(), flat.field(1).to_numpy()
                start = at[np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())] + begin
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + count + length - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                total = np.append(0, np.cumsum(gone))
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                inner = at[:-1][at[:-1] < len(data)]
                opens[inner] = gone[inner]
                spans = np.append(0, np.cumsum(opens))
                kept, left = data[~gone].tobytes(), (at - total[at]).tolist()
                columns = {n: c for n, c in zip(part.schema.names, part.columns) if n not in (ROW, REPEATED)}
                columns |= {
                    "n_bytes": pa.array(np.diff(at), pa.int64()),
                    "n_removed": pa.array(np.diff(total[at]), pa.int64()),
                    "n_spans": pa.array(np.diff(spans[at]), pa.int64()),
                    "kept": pa.array([kept[a:b] for a, b in zip(left, left[1:])], pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    new = ("n_bytes", "n_removed", "n_spans", "kept")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name.lower() not in new]
    joined = numbered.drop(*new).join(sized_broadcast(found), ROW, "left").select(ROW, *(f"`{f.name}`" for f in docs.schema if f.name.lower() not in new), REPEATED)
    return joined.mapInArrow(cut, ", ".join([*fields, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"]))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document under `root` without passages of 200 bytes that occur more than once."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
