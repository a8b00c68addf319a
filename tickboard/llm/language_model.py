"""Language-model scores of documents from the corpus's own word counts.

A word that follows another is scored by how often it does so, out of all times that the
other word occurs. A pair not seen elsewhere backs off to its second word at a fixed
discount ("stupid backoff"). A document's own counts are taken out first: it is
scored by what all other documents say.

Texts are counted in parts of some megabytes. A part sends each of its distinct words and
word pairs once, to the task that adds up that range of hashes, and gets back only the
totals, in the order in which it sent them. So neither documents nor single words meet in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.llm.columns import ROW
from tickboard.llm.words import Words, chunks, shingles_of, utf8, words_of
from tickboard.operators.sizing import materialize
from tickboard.session import new_run_dir
from tickboard.sources.tables import stage, table_path

DISCOUNT = 0.4
#: Bytes of text that are counted together.
PART_BYTES = 8 << 20
#: Bytes of text whose words and pairs one task adds up, on average.
RANGE_BYTES = 16 << 20
PART = "__part__"


def in_parts(docs: DataFrame, text: str) -> DataFrame:
    """`docs` with the part that each row belongs to, known by the number of its first row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _ in chunks(batch, text, PART_BYTES):
                first = np.full(len(rows), rows.column(ROW)[0].as_py(), np.int64)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(first)], names=[*rows.schema.names, PART])

    return docs.mapInArrow(run, docs.withColumn(PART, F.lit(0).cast("bigint")).schema)


def as_bytes(numbers: np.ndarray) -> bytes:
    """64-bit numbers with all lowest bytes first, then all second ones and so on: small ones compress well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def from_bytes(data: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(data.as_buffer(), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def words_and_pairs(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words of some texts, and the hashes of all words followed by those of all pairs."""
    words = words_of(*utf8(texts))
    return words, np.concatenate([words.hashes, shingles_of(words, 2)[0]])


def part_counts(texts: DataFrame, ranges: int) -> DataFrame:
    """Distinct words and pairs of each part with their counts, in one row per range of hashes.

    A part that two tasks read gives two sets of rows, told apart by the first row of each.
    """
    bounds = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.column("part").to_numpy()
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
            for a, b in zip(starts, np.append(starts[1:], len(part))):
                keys, n = np.unique(words_and_pairs(batch.column("text").slice(a, b - a))[1], return_counts=True)
                at = np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])
                held = np.flatnonzero(np.diff(at))
                yield pa.RecordBatch.from_pydict(
                    {
                        "range": pa.array(held, pa.int32()),
                        "part": pa.array(np.full(len(held), part[a])),
                        "first": pa.array(np.full(len(held), batch.column("row")[int(a)].as_py(), np.int64)),
                        "steps": pa.array([as_bytes(np.diff(keys[at[i] : at[i + 1]], prepend=np.uint64(0))) for i in held], pa.binary()),
                        "counts": pa.array([as_bytes(n[at[i] : at[i + 1]]) for i in held], pa.binary()),
                    }
                )

    return texts.mapInArrow(run, "range int, part bigint, first bigint, steps binary, counts binary")


def totals(counts: DataFrame) -> DataFrame:
    """The rows of `part_counts` with the counts of all parts together in place of their own."""

    def add(rows: pa.Table) -> pa.Table:
        keys = [np.cumsum(from_bytes(x), dtype=np.uint64) for x in rows.column("steps")]
        n = np.concatenate([from_bytes(x) for x in rows.column("counts")])
        ends = np.cumsum([len(k) for k in keys])
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        new = np.append(True, ranked[1:] != ranked[:-1])
        total = np.empty_like(n)
        total[order] = np.add.reduceat(n[order], np.flatnonzero(new))[np.cumsum(new) - 1]
        back = pa.array([as_bytes(x) for x in np.split(total, ends[:-1])], pa.binary())
        return rows.select(["range", "part", "first"]).append_column("totals", back)

    return counts.groupBy("range").applyInArrow(add, "range int, part bigint, first bigint, totals binary")


def part_scores(texts: pa.Table, found: pa.Table) -> pa.Table:
    """Sums over the words of each text in one part: see `score_language`.

    `log_sum` leaves out the division by the number of all words, due `n_alone` times.
    """
    texts, found = texts.sort_by("row").combine_chunks(), found.sort_by([("first", "ascending"), ("range", "ascending")])
    rows, first = texts.column("row").to_numpy(), found.column("first").to_numpy()
    starts = np.unique(first)
    cuts = np.append(np.searchsorted(rows, starts), len(rows))
    scored = []
    for start, a, b in zip(starts, cuts, cuts[1:]):
        total = np.concatenate([from_bytes(found.column("totals")[int(i)]) for i in np.flatnonzero(first == start)]).astype(np.int64)
        words, keys = words_and_pairs(texts.column("text").slice(a, b - a).combine_chunks())
        distinct, which = np.unique(keys, return_inverse=True)
        owner = np.repeat(np.arange(b - a), words.counts())
        size = len(owner)
        second = np.ones(size, bool)
        second[words.first[:-1][words.counts() > 0]] = False
        at = np.flatnonzero(second)
        # How often the text itself has each of its words and pairs.
        _, same, own = np.unique(np.append(owner, owner[at]) * len(distinct) + which, return_inverse=True, return_counts=True)
        others = total[which] - own[same]
        alone, followed = others[:size], others[size:]
        log = np.log(np.maximum(alone, 1)) + np.where(second, np.log(DISCOUNT), 0)
        seen = at[followed > 0]
        log[seen] = np.log(followed[followed > 0] / alone[seen - 1])
        n_seen = np.bincount(owner[seen], minlength=b - a)
        scored.append(
            pa.table(
                {
                    "row": rows[a:b],
                    "n_words": words.counts().astype(np.int64),
                    "n_seen": n_seen.astype(np.int64),
                    "n_alone": (words.counts() - n_seen).astype(np.int64),
                    "log_sum": np.bincount(owner, log, b - a).astype(float),
                }
            )
        )
    return pa.concat_tables(scored) if scored else SCORES.empty_table()


SCORES = pa.schema([("row", pa.int64()), ("n_words", pa.int64()), ("n_seen", pa.int64()), ("n_alone", pa.int64()), ("log_sum", pa.float64())])


def score_language(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with n_words, n_seen (word pairs that other documents have too) and log_score.

    log_score is the mean natural logarithm per word, by all other documents; a word
    seen in none of them counts as seen once. It is null for texts without words.
    """
    spark = docs.sparkSession
    numbered = docs.drop("n_words", "n_seen", "log_score").withColumn(ROW, F.monotonically_increasing_id())
    numbered = stage(in_parts(numbered, text), new_run_dir(spark, "texts"))
    texts = numbered.select(F.col(PART).alias("part"), F.col(ROW).alias("row"), F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = totals(part_counts(texts, 1 + size // RANGE_BYTES))
    scores = texts.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(part_scores, "row bigint, n_words bigint, n_seen bigint, n_alone bigint, log_sum double")
    scores = materialize(scores)
    everything = scores.agg(F.sum("n_words")).first()[0] or 1
    log_score = (F.col("log_sum") - F.col("n_alone") * F.log(F.lit(float(everything)))) / F.col("n_words")
    scored = scores.where("n_words > 0").select(F.col("row").alias(ROW), "n_words", "n_seen", log_score.alias("log_score"))
    return numbered.drop(PART).join(scored, ROW, "left").drop(ROW).fillna(0, ["n_words", "n_seen"])


def document_language_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well the words of each document under `root` follow from those of all others."""
    return score_language(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")).drop("text")
