"""Phrases whose words stand together more often than chance has it, language by language.

All phrases of up to five words are counted in a suffix tree that is cut off below five
words and never built whole. Its branches are the words that texts go on with, so the
occurrences of first words tell how large each branch becomes. Branches are put into
groups that fit into a task's memory; one too large for a group is divided by its next
word. Every task then sorts the suffixes of one group into a subtree of its own, and a
phrase's count is the number of leaves below it.

Only words that are frequent themselves can be part of a frequent phrase, so a suffix
ends before the first rare word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickboard.llm.words import Words, chunks, mixed, words_of
from tickboard.session import new_run_dir
from tickboard.sources.tables import stage, table_path

#: Words of the longest phrases.
DEPTH = 5
#: Suffixes that one task sorts together.
GROUP_SUFFIXES = 1 << 21
#: Numbers that the branches of one level are counted under.
BUCKETS = 1 << 16
#: Frequent words that tasks look up in memory, at eight bytes each; beyond it, suffixes hold hashes instead of numbers.
KNOWN_WORDS = 5_000_000
CHUNK_BYTES = 2 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_WORD = bytes(c not in b" \t" + _BREAKS for c in range(256))
_BREAK = bytes(c in _BREAKS for c in range(256))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Words, np.ndarray, pa.DictionaryArray, np.ndarray]]:
    """Per chunk: its bytes, words, the end of each word's piece, languages, and each word's language."""
    for batch in batches:
        for part, data, at in chunks(batch, "text", CHUNK_BYTES):
            words = words_of(data, at, _WORD)
            if len(words.hashes) == 0:
                continue
            breaks = np.cumsum(np.frombuffer(data.tobytes().translate(_BREAK), np.uint8), dtype=np.int64)
            text = np.repeat(np.arange(len(part)), words.counts())
            piece = breaks[words.start]
            last = np.flatnonzero(np.append((piece[1:] != piece[:-1]) | (text[1:] != text[:-1]), True)) + 1
            end = np.repeat(last, np.diff(np.append(0, last)))
            langs = part.column("lang").dictionary_encode()
            yield data, words, end, langs.dictionary, langs.indices.to_numpy()[text]


def _branch(langs: pa.Array, lang: np.ndarray) -> np.ndarray:
    """What the branches of each word's language start from."""
    seeds = np.array([int.from_bytes(x.encode()[:8].ljust(8, b"\0"), "little") ^ len(x) for x in langs.to_pylist()], np.uint64)
    return mixed(seeds)[lang]


def _grow(branch: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed(branch * _STEP + word)


def _bucket(branch: np.ndarray) -> np.ndarray:
    return (branch % np.uint64(BUCKETS)).astype(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """Each word by language: (lang, word, key, bucket, n); the row without a word counts all of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, words, _, langs, lang in _texts(batches):
            order = np.lexsort((words.hashes, lang))
            h, g = words.hashes[order], lang[order]
            begins = np.flatnonzero(np.append(True, (h[1:] != h[:-1]) | (g[1:] != g[:-1])))
            one = order[begins]
            low = data.tobytes().lower()
            total = np.bincount(lang, minlength=len(langs))
            bucket = _bucket(_grow(_branch(langs, lang[one]), words.hashes[one]))
            rest = [None] * len(langs)
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": pa.concat_arrays([langs.take(pa.array(lang[one])), langs]),
                    "word": pa.array([low[a:b] for a, b in zip(words.start[one].tolist(), words.end[one].tolist())] + rest, pa.binary()),
                    "key": pa.array(words.hashes[one].view(np.int64).tolist() + rest, pa.int64()),
                    "bucket": pa.array(bucket.tolist() + rest, pa.int32()),
                    "n": pa.array(np.append(np.diff(np.append(begins, len(h))), total)),
                }
            )

    found = docs.mapInArrow(count, "lang string, word binary, key bigint, bucket int, n bigint")
    return found.groupBy("lang", "word").agg(F.first("key").alias("key"), F.first("bucket").alias("bucket"), F.sum("n").alias("n"))


class Groups:
    """The group of every branch, level by level, and how many words deep each group's branches start."""

    def __init__(self, budget: int):
        self.budget, self.levels, self.salts, self.depth = budget, [], np.zeros(BUCKETS, np.int64), []

    def add_level(self, totals: np.ndarray) -> bool:
        """Put branches of one more word into groups by their sizes; tells whether some are still too large."""
        level, room = np.full(BUCKETS, -1, np.int64), 0
        for bucket in np.flatnonzero((totals > 0) & (totals <= self.budget)).tolist():
            size = int(totals[bucket])
            if size > room:
                self.depth.append(len(self.levels) + 1)
                room = self.budget
            room -= size
            level[bucket] = len(self.depth) - 1
        large = np.flatnonzero(totals > self.budget)
        if len(self.levels) + 1 == DEPTH:
            # Copies of one phrase: any task may count any of them.
            for bucket in large.tolist():
                self.salts[bucket] = -(-int(totals[bucket]) // self.budget)
                level[bucket] = len(self.depth)
                self.depth += [DEPTH + 1] * int(self.salts[bucket])
        self.levels.append(level)
        return len(large) > 0 and len(self.levels) < DEPTH

    def route(self, branch: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The group of each suffix, -1 where it is still open, and the branch that open ones have come to."""
        group = np.full(len(branch), -1, np.int64)
        for d, level in enumerate(self.levels):
            rest = np.flatnonzero(group < 0)
            branch[rest] = _grow(branch[rest], suffixes[rest, d])
            bucket = _bucket(branch[rest])
            group[rest] = level[bucket]
            if d + 1 == DEPTH:
                group[rest] += rest % np.maximum(self.salts[bucket], 1)
        return group, branch


def _suffixes(words: Words, end: np.ndarray, known: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of two frequent words or more, up to DEPTH: where they start, their hashes and their word numbers (0: none)."""
    n = len(words.hashes)
    number = words.hashes | np.uint64(1)
    if known is not None:
        at = np.minimum(np.searchsorted(known, words.hashes), max(len(known) - 1, 0))
        number = np.where(known[at] == words.hashes, at + 1, 0).astype(np.uint32) if len(known) else np.zeros(n, np.uint32)
    place = np.arange(n)
    nexts = np.minimum(place + 1, n - 1)
    start = np.flatnonzero((number > 0) & (place + 1 < end) & (number[nexts] > 0))
    hashes, numbers = np.zeros((len(start), DEPTH), np.uint64), np.zeros((len(start), DEPTH), number.dtype)
    going = np.ones(len(start), bool)
    for d in range(DEPTH):
        i = np.minimum(start + d, n - 1)
        going &= (start + d < end[start]) & (number[i] > 0)
        hashes[:, d] = np.where(going, words.hashes[i], 0)
        numbers[:, d] = np.where(going, number[i], 0)
    return start, hashes, numbers


def count_phrases(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """Phrases of 2 to DEPTH words that occur `least` times or more: (lang, phrase, n); a phrase is its words' keys in a row."""
    spark = docs.sparkSession
    frequent = words.where(F.col("word").isNotNull())
    known = None
    if frequent.limit(KNOWN_WORDS + 1).count() <= KNOWN_WORDS:
        known = np.unique(frequent.select("key").distinct().toPandas()["key"].to_numpy(np.int64).view(np.uint64))
    shared = spark.sparkContext.broadcast(known)
    groups = Groups(GROUP_SUFFIXES)

    def totals(sizes: DataFrame) -> np.ndarray:
        found = np.zeros(BUCKETS, np.int64)
        for r in sizes.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
            found[r["bucket"]] = r["n"]
        return found

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for _, words_, end, langs, lang in _texts(batches):
            start, hashes, _ = _suffixes(words_, end, shared.value)
            group, branch = groups.route(_branch(langs, lang[start]), hashes)
            rest = np.flatnonzero(group < 0)
            found += np.bincount(_bucket(_grow(branch[rest], hashes[rest, len(groups.levels)])), minlength=BUCKETS)
        bucket = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(bucket, pa.int32()), "n": pa.array(found[bucket])})

    more = groups.add_level(totals(frequent))
    while more:
        more = groups.add_level(totals(docs.mapInArrow(measure, "bucket int, n bigint")))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words_, end, langs, lang in _texts(batches):
            start, hashes, numbers = _suffixes(words_, end, shared.value)
            if len(start) == 0:
                continue
            group, _ = groups.route(_branch(langs, lang[start]), hashes)
            owner = group * len(langs) + lang[start]
            order = np.argsort(owner, kind="stable")
            begins = np.flatnonzero(np.append(True, np.diff(owner[order]) > 0))
            one = order[begins]
            ends = np.append(begins[1:], len(order))
            numbers = numbers[order]
            yield pa.RecordBatch.from_pydict(
                {
                    "group": pa.array(group[one]),
                    "lang": langs.take(pa.array(lang[start][one])),
                    "suffixes": pa.array([numbers[a:b].tobytes() for a, b in zip(begins.tolist(), ends.tolist())], pa.binary()),
                }
            )

    def subtrees(key: tuple, table: pa.Table) -> pa.Table:
        inner = groups.depth[key[0].as_py()]
        langs, phrases, counts = [], [], []
        for lang in table.column("lang").unique().to_pylist():
            mine = table.filter(pa.compute.equal(table.column("lang"), lang)).column("suffixes").to_pylist()
            rows = np.frombuffer(b"".join(mine), np.uint64 if shared.value is None else np.uint32).reshape(-1, DEPTH)
            rows = rows[np.lexsort(rows.T[::-1])]
            new = np.ones(len(rows), bool)
            new[1:] = rows[1:, 0] != rows[:-1, 0]
            for d in range(2, DEPTH + 1):
                new[1:] |= rows[1:, d - 1] != rows[:-1, d - 1]
                begins = np.flatnonzero(new)
                leaves = np.diff(np.append(begins, len(rows)))
                # Branches above those of this group go on in other groups, so their parts count, however small.
                keep = (rows[begins, d - 1] > 0) & ((leaves >= least) | (d < inner))
                found = rows[begins[keep], :d]
                raw = (found if shared.value is None else shared.value[found.astype(np.int64) - 1] | np.uint64(1)).astype(">u8").tobytes()
                langs += [lang] * len(found)
                phrases += [raw[i : i + 8 * d] for i in range(0, len(raw), 8 * d)]
                counts.append(leaves[keep])
        return pa.table({"lang": pa.array(langs, pa.string()), "phrase": pa.array(phrases, pa.binary()), "n": pa.array(np.concatenate(counts), pa.int64())})

    dealt = docs.mapInArrow(deal, "group bigint, lang string, suffixes binary")
    nodes = dealt.groupBy("group").applyInArrow(subtrees, "lang string, phrase binary, n bigint")
    return nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(docs: DataFrame, least: int = 100, most: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The `most` strongest phrases of each language.

    A phrase has 2 to 5 words of one sentence or clause and occurs `least` times or
    more. Its score is 1000 times how much more often it occurs than its parts would
    meet by chance, for the cut into two parts where that is lowest. Phrases that only
    occur within a longer one are left out.

    Columns: lang, rank (from 1; by score, count and phrase), phrase, a (its count), l
    and r (the counts of its parts), n (all words of the language) and score. A-Z count
    as lower case. A null language is `und`, a null text is empty, repeated rows count
    as often as they occur, and other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    # Keys are odd, so that none is 0.
    key = F.unhex(F.lpad(F.hex(F.col("key").bitwiseOR(F.lit(1))), 16, "0"))
    words = stage(count_words(docs).where(F.col("word").isNull() | (F.col("n") >= least)), new_run_dir(spark, "words"))
    single = words.where(F.col("word").isNotNull()).select("lang", key.alias("phrase"), "n", F.col("word").cast("string").alias("word"))
    counts = stage(single.select("lang", "phrase", "n").unionByName(count_phrases(docs, words, least)), new_run_dir(spark, "phrases"))

    size = F.length("phrase")
    part = lambda column, first, length: F.substring(F.col(column), first, length)
    longer = counts.where(size > 16).select("lang", "n", F.explode(F.array(part("phrase", F.lit(1), size - 8), part("phrase", F.lit(9), size))).alias("phrase"))
    whole = counts.where(size > 8).join(longer, ["lang", "phrase", "n"], "left_anti")
    cuts = whole.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), (size / 8).cast("int") - 1)).alias("k")).select(
        "*", part("phrase", F.lit(1), F.col("k") * 8).alias("left"), part("phrase", F.col("k") * 8 + 1, size).alias("right")
    )
    total = words.where(F.col("word").isNull()).select("lang", "n")
    scored = (
        cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .join(total, "lang")
        .withColumn("score", F.expr("(cast(1000 * a as decimal(19)) * cast(n as decimal(18))) div (cast(l as decimal(18)) * cast(r as decimal(18)))"))
    )
    lowest = F.min_by(F.struct("l", "r", "n", "score"), F.struct("score", "k")).alias("cut")
    scored = scored.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.*")

    order = [F.col("score").desc(), F.col("a").desc()]
    first = scored.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most).drop("rank")
    spelled = first.select("*", F.posexplode(F.sequence(F.lit(1), size, F.lit(8)))).withColumn("word_key", part("phrase", F.col("col"), F.lit(8)))
    spelled = spelled.join(single.select("lang", F.col("phrase").alias("word_key"), "word"), ["lang", "word_key"])
    text_of = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "word"))), lambda w: w["word"]), " ")
    named = spelled.groupBy("lang", F.col("phrase").alias("keys"), "a", "l", "r", "n", "score").agg(text_of.alias("phrase"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return named.withColumn("rank", rank).where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the documents under `root`."""
    return collocations(spark.read.parquet(table_path(root, "documents")))
