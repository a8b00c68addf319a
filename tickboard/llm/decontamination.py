"""Benchmark passages in documents, by a prefix-filtered join of shingles.

A benchmark item is cut into windows of consecutive words. A document that holds
a window holds all of its shingles, so it is enough to look for one of them: the
one that the fewest document places share. Where it stands in a document, the
window's place follows; it must lie within the document, and then each word is
compared. All of this happens where the document is: documents never move.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.llm.words import Words, chunks, shingles_of, words_of
from tickboard.session import new_run_dir
from tickboard.sources.tables import stage, table_path

#: Words in a shingle; a shorter window is one shingle.
SHINGLE = 3
#: Windows looked for in one pass over the documents (about 100 bytes each in every worker).
PASS_WINDOWS = 500_000


@dataclass
class Windows:
    """Distinct windows: their word hashes (zero beyond their length), and items first[i]:first[i + 1] of each."""

    words: np.ndarray
    length: np.ndarray
    first: np.ndarray
    items: np.ndarray

    def shingles(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, window and place there of each shingle."""
        found = []
        for n in np.unique(self.length):
            which = np.flatnonzero(self.length == n)
            flat = self.words[which, :n].ravel()
            hashes, window = shingles_of(Words(np.arange(len(which) + 1) * n, flat, flat, flat), min(SHINGLE, int(n)))
            found.append((hashes, which[window], np.arange(len(hashes)) % (n - min(SHINGLE, n) + 1)))
        return tuple(np.concatenate(x) for x in zip(*found))


def item_windows(benchmark: DataFrame, size: int, item: str, text: str) -> DataFrame:
    """Each distinct window with its items: (words binary, items array)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, at in chunks(batch, "text"):
                words = words_of(data, at)
                rows, owner = [], []
                for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                    starts = range(a, max(a + 1, b - size + 1)) if b > a else ()
                    rows += [words.hashes[s : min(s + size, b)].tobytes() for s in starts]
                    owner += [i] * len(starts)
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), part.column("item").take(pa.array(owner, pa.int64()))], names=["words", "item"])

    rows = benchmark.select(F.col(item).cast("bigint").alias("item"), F.col(text).alias("text")).mapInArrow(cut, "words binary, item bigint")
    return rows.groupBy("words").agg(F.collect_set("item").alias("items"))


def windows_of(rows: list, size: int) -> Windows:
    words, length = np.zeros((len(rows), size), np.uint64), np.zeros(len(rows), np.int64)
    for i, row in enumerate(rows):
        x = np.frombuffer(row["words"], np.uint64)
        words[i, : len(x)], length[i] = x, len(x)
    items = [row["items"] for row in rows]
    return Windows(words, length, np.cumsum([0, *map(len, items)]), np.array([x for xs in items for x in xs], np.int64))


def shingle_places(words: Words, sizes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first word of all shingles of the given sizes."""
    found = []
    for size in sizes:
        hashes, text = shingles_of(words, size)
        found.append((hashes, text, words.first[text] + np.arange(len(text)) - np.searchsorted(text, text)))
    return tuple(np.concatenate(x) for x in zip(*found))


def located(keys: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are among sorted keys, and where they stand there."""
    place = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    known = np.flatnonzero(keys[place] == hashes)
    return known, place[known]


def place_counts(docs: DataFrame, text: str, keys: np.ndarray, sizes: list[int]) -> np.ndarray:
    """In how many places of all documents each shingle of `keys` stands."""
    shared = docs.sparkSession.sparkContext.broadcast(keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for _, data, at in chunks(batch, text):
                hashes, _, _ = shingle_places(words_of(data, at), sizes)
                total += np.bincount(located(shared.value, hashes)[1], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"key": pa.array(some), "n": pa.array(total[some])})

    counts = np.zeros(len(keys), np.int64)
    for row in docs.select(text).mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["key"]] = row["n"]
    return counts


def mark_benchmark(
    docs: DataFrame, benchmark: DataFrame, size: int = 10, text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """`docs` with the words that lie in benchmark passages.

    Adds n_words, n_hit (words inside any occurrence of a window of `size` item
    words), items (ids of the items with such windows) and hit_words (one bit per
    word, first word in the highest bit). An item of fewer words is one window; one
    without words has none. An item without an id marks words but is not listed. A
    null or empty text has no words. Repeated rows are each marked.
    """
    spark = docs.sparkSession
    windows = item_windows(benchmark, size, item, item_text).persist()
    passes = max(1, -(-windows.count() // PASS_WINDOWS))
    marked = docs.withColumns({"hit_words": F.lit(None).cast("binary"), "items": F.lit(None).cast("array<bigint>")})
    for k in range(passes):
        part = windows.where(F.pmod(F.xxhash64("words"), F.lit(passes)) == k).collect()
        marked = _marked(marked, docs, text, windows_of(part, size), spark)
        if k < passes - 1:
            # Written, so that the windows of this pass are not in memory with the next ones.
            marked = stage(marked, new_run_dir(spark, "marked"))
    windows.unpersist()
    return marked


def _marked(marked: DataFrame, docs: DataFrame, text: str, windows: Windows, spark: SparkSession) -> DataFrame:
    """One pass: adds the hits of some windows to those found before."""
    keys = np.zeros(0, np.uint64)
    sizes = np.unique(np.minimum(windows.length, SHINGLE)).tolist() or [1]
    if len(windows.length):
        hashes, window, place = windows.shingles()
        keys = np.unique(hashes)
        rarity = place_counts(docs, text, keys, sizes)[np.searchsorted(keys, hashes)]
        order = np.lexsort((place, rarity, window))
        order = order[np.append(True, window[order][1:] != window[order][:-1])]
        order = order[np.argsort(hashes[order], kind="stable")]
        prefix = (hashes[order], window[order], place[order])
    else:
        prefix = (keys, np.zeros(0, np.int64), np.zeros(0, np.int64))
    shared = spark.sparkContext.broadcast((windows, prefix))

    def search(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, first word and window of each occurrence."""
        index, (key, window, offset) = shared.value
        if len(key) == 0 or len(words.hashes) == 0:
            return (np.zeros(0, np.int64),) * 3
        hashes, owner, at = shingle_places(words, sizes)
        low, high = np.searchsorted(key, hashes), np.searchsorted(key, hashes, side="right")
        n = high - low
        which = np.repeat(np.arange(len(n)), n)
        entry = low[which] + np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
        owner, start, window = owner[which], at[which] - offset[entry], window[entry]
        for k in range(-1, index.words.shape[1]):
            if k < 0:
                same = (start >= words.first[owner]) & (start + index.length[window] <= words.first[owner + 1])
            else:
                there = words.hashes[np.minimum(start + k, len(words.hashes) - 1)]
                same = (k >= index.length[window]) | (there == index.words[window, k])
            owner, start, window = owner[same], start[same], window[same]
        return owner, start, window

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, at in chunks(batch, text):
                words = words_of(data, at)
                owner, start, window = search(words)
                index = shared.value[0]
                change = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + index.length[window], -1)
                hit = np.cumsum(change)[:-1] > 0
                sizes_ = index.first[window + 1] - index.first[window]
                item = index.items[np.repeat(index.first[window] - np.cumsum(sizes_) + sizes_, sizes_) + np.arange(sizes_.sum())]
                owner = np.repeat(owner, sizes_)
                bits, items, n_hit = [], [], []
                cuts = np.searchsorted(owner, np.arange(len(part) + 1)) if np.all(owner[1:] >= owner[:-1]) else None
                if cuts is None:
                    order = np.argsort(owner, kind="stable")
                    owner, item = owner[order], item[order]
                    cuts = np.searchsorted(owner, np.arange(len(part) + 1))
                before_bits, before_items = part.column("hit_words").to_pylist(), part.column("items").to_pylist()
                for i in range(len(part)):
                    own = hit[words.first[i] : words.first[i + 1]]
                    if before_bits[i] is not None:
                        own = own | np.unpackbits(np.frombuffer(before_bits[i], np.uint8), count=len(own)).astype(bool)
                    n_hit.append(int(own.sum()))
                    bits.append(np.packbits(own).tobytes())
                    items.append(np.union1d(item[cuts[i] : cuts[i + 1]], np.array(before_items[i] or [], np.int64)))
                new = {"hit_words": pa.array(bits, pa.binary()), "items": pa.array(items, pa.list_(pa.int64()))}
                new |= {"n_words": pa.array(words.counts(), pa.int64()), "n_hit": pa.array(n_hit, pa.int64())}
                kept = {n: c for n, c in zip(part.schema.names, part.columns) if n not in new}
                yield pa.RecordBatch.from_pydict(kept | new)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in marked.schema if f.name not in ("hit_words", "items", "n_words", "n_hit"))
    return marked.mapInArrow(run, f"{fields}, hit_words binary, items array<bigint>, n_words bigint, n_hit bigint")


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document under `root` lies in benchmark passages, and a digest of the items found."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return mark_benchmark(docs, spark.read.parquet(table_path(root, "benchmark"))).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
