"""Document quality by a linear-chain conditional random field over lines.

Each line is good or bad. What a line looks like and what its neighbours look
like speak for a label, and so does the label of the line before. The marginal
chances of all lines, weighted by their lengths, make up the document's score.
The field is fitted to documents whose lines all carry the document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.llm.columns import with_text_columns
from tickboard.llm.words import LOWER, NOT_SPACE, chunks, span_hashes, translated, words_of
from tickboard.sources.tables import table_path

#: Labelled documents that the field is fitted to, at most.
SAMPLE_DOCUMENTS = 3000

_CLASSES = [bytes(map(kind, range(256))) for kind in (
    lambda c: 65 <= c <= 90,
    lambda c: 97 <= c <= 122,
    lambda c: c > 127,
    lambda c: 48 <= c <= 57,
    lambda c: c in b" \t\r\f\v",
    lambda c: c in b".,;:'\"-?()",
    lambda c: 32 < c < 127 and not chr(c).isalnum() and c not in b".,;:'\"-?()",
    lambda c: c < 32 and c not in b"\t\n\r\f\v" or c == 127,
)]


def own_features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What all lines look like by themselves, their lengths in bytes, and the first line of each text (n + 1); an empty text is one empty line."""
    breaks = np.flatnonzero(data == 10)
    text = np.searchsorted(at, breaks, side="right") - 1
    start = np.concatenate([at[:-1], breaks + 1])
    owner = np.concatenate([np.arange(len(at) - 1), text])
    order = np.lexsort((start, owner))
    start, owner = start[order], owner[order]
    first = np.searchsorted(owner, np.arange(len(at)))
    end = np.append(start[1:] - 1, len(data))
    last = first[1:] - 1
    end[last] = at[1:]
    size = end - start
    columns = [np.log1p(size)]
    for table in _CLASSES:
        total = np.append(0, np.cumsum(translated(data, table), dtype=np.int64))
        columns.append((total[end] - total[start]) / np.maximum(size, 1))
    words = words_of(data, at, NOT_SPACE)
    line = np.searchsorted(start, words.start, side="right") - 1
    n = np.bincount(line, minlength=len(start))
    some = np.maximum(n, 1)
    share = lambda flags: np.bincount(line, flags, len(start)) / some
    same = lambda gap: np.append(np.zeros(min(gap, len(line))), (words.hashes[gap:] == words.hashes[:-gap]) & (line[gap:] == line[:-gap]))
    ranked = np.lexsort((words.hashes, line))
    fresh = np.append(True, (words.hashes[ranked][1:] != words.hashes[ranked][:-1]) | (line[ranked][1:] != line[ranked][:-1]))[: len(line)]
    distinct = np.bincount(line[ranked], fresh, len(start)) / some
    tail = data[words.end - 1] if len(line) else np.zeros(0, np.uint8)
    odd_end = np.frombuffer(_CLASSES[6], np.uint8)[tail]
    columns += [np.log1p(n), share(words.end - words.start) / 10, share(same(1)), share(same(2)), distinct, share(odd_end), share(words.end - words.start == 1)]
    content = span_hashes(translated(data, LOWER), start, end)
    ranked = np.lexsort((np.arange(len(start)), content, owner))
    again = np.zeros(len(start))
    again[ranked[1:]] = (content[ranked][1:] == content[ranked][:-1]) & (owner[ranked][1:] == owner[ranked][:-1])
    return np.column_stack([*columns, again * (size > 0)]), size, first


def with_neighbours(own: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Features of all lines: their own and those of the lines before and after in the same text."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    before, after = np.zeros_like(own), np.zeros_like(own)
    inner = owner[1:] == owner[:-1]
    before[1:][inner], after[:-1][inner] = own[:-1][inner], own[1:][inner]
    return np.column_stack([own, before, after])


@dataclass
class LineField:
    """A two-label field: a line's features speak for "good"; moves[a, b] speaks for label b after label a."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def evidence(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights + self.bias

    def marginals(self, evidence: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of "good" of each line, and the expected moves of all texts; texts advance side by side."""
        n = np.diff(first)
        order = np.argsort(-n, kind="stable")
        begin, n = first[:-1][order], n[order]
        live = [int(np.searchsorted(-n, -t, side="left")) for t in range(int(n.max(initial=0)))]
        own = np.exp(np.column_stack([-np.maximum(evidence, 0), np.minimum(evidence, 0)]).clip(-50, 0))
        step = np.exp(self.moves)
        ahead, behind = np.zeros_like(own), np.ones_like(own)
        for t, k in enumerate(live):
            i = begin[:k] + t
            x = own[i] * (ahead[i - 1] @ step if t else 1)
            ahead[i] = x / x.sum(1, keepdims=True)
        for t in range(len(live) - 2, -1, -1):
            i = begin[: live[t + 1]] + t
            x = (own[i + 1] * behind[i + 1]) @ step.T
            behind[i] = x / x.sum(1, keepdims=True)
        chance = ahead * behind
        chance /= chance.sum(1, keepdims=True)
        inner = np.ones(len(own), bool)
        inner[first[:-1]] = False
        i = np.flatnonzero(inner)
        pair = ahead[i - 1][:, :, None] * step * (own[i] * behind[i])[:, None, :]
        return chance[:, 1], pair / pair.sum((1, 2), keepdims=True)

    def odds(self, evidence: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log odds of the length-weighted mean of each text's line marginals."""
        good, _ = self.marginals(evidence, first)
        weight = size + 1.0
        mean = np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])
        mean = np.clip(mean, 1e-6, 1 - 1e-6)
        return np.log(mean / (1 - mean))

    def scores(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        own, size, first = own_features(data, at)
        odds = self.odds(self.evidence(with_neighbours(own, first)), size, first)
        return 1 / (1 + np.exp(-(self.slope * odds + self.shift)))


def fit(own: np.ndarray, size: np.ndarray, first: np.ndarray, good: np.ndarray, steps: int = 150, rate: float = 0.05, penalty: float = 1e-3) -> LineField:
    """Fit a field to the lines of labelled texts by gradient ascent on the likelihood of their labels, then scale its odds."""
    x = with_neighbours(own, first)
    mean, scale = x.mean(0, np.float64), x.std(0, dtype=np.float64) + 1e-3
    field = LineField(mean, scale, np.zeros(x.shape[1]), 0.0, np.zeros((2, 2)))
    x -= mean.astype(x.dtype)
    x /= scale.astype(x.dtype)
    np.clip(x, -8, 8, out=x)
    n = np.diff(first)
    label = np.repeat(good.astype(float), n)
    # Every document counts the same, however many lines it has.
    weight = np.repeat(1 / n, n) / len(n)
    inner = np.ones(len(x), bool)
    inner[first[:-1]] = False
    target = np.zeros((int(inner.sum()), 2, 2))
    at_label = label[inner].astype(int)
    target[np.arange(len(target)), at_label, at_label] = 1
    theta = np.zeros(x.shape[1] + 5)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, steps + 1):
        field.weights, field.bias, field.moves = theta[:-5], float(theta[-5]), theta[-4:].reshape(2, 2)
        chance, pairs = field.marginals(x @ field.weights + field.bias, first)
        miss = (label - chance) * weight
        moves = ((target - pairs) * weight[inner][:, None, None]).sum(0)
        slope = np.concatenate([miss @ x, [miss.sum()], moves.ravel()]) - penalty * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    field.weights, field.bias, field.moves = theta[:-5], float(theta[-5]), theta[-4:].reshape(2, 2)
    odds = field.odds(x @ field.weights + field.bias, size, first)
    a, b = 1.0, 0.0
    for _ in range(30):  # Newton's method on the two scaling values
        p = 1 / (1 + np.exp(-(a * odds + b)))
        w = p * (1 - p)
        hessian = np.array([[w @ odds**2 + 1, w @ odds], [w @ odds, w.sum() + 1]])
        a, b = np.array([a, b]) + np.linalg.solve(hessian, [(good - p) @ odds - (a - 1), (good - p).sum() - b])
    field.slope, field.shift = max(float(a), 1e-3), float(b)
    return field


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> LineField:
    """Fit to at most `most` labelled documents, in order of a hash of their ids; without any, all scores are 0.5."""
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").join(docs.select("doc_id"), "doc_id", "left_semi")
    # The sample is drawn from ids alone, so only its own texts ever move.
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, at in chunks(batch, "text"):
                own, size, first = own_features(data, at)
                own = own.astype(np.float32)
                spans = list(zip(first.tolist(), first[1:].tolist()))
                lines = [own[a:b].tobytes() for a, b in spans], [size[a:b].tobytes() for a, b in spans]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], *(pa.array(x, pa.binary()) for x in lines)], names=["doc_id", "quality", "own", "size"])

    # Tasks turn texts into a few numbers per line, and only those come to the driver.
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "quality", "text")
    kinds = {f.name: f.dataType.simpleString() for f in chosen.schema}
    rows = chosen.mapInArrow(measure, f"doc_id {kinds['doc_id']}, quality {kinds['quality']}, own binary, size binary").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], r["own"], r["size"]))
    width = own_features(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0].shape[1]
    if not rows:
        return LineField(np.zeros(3 * width), np.ones(3 * width), np.zeros(3 * width), 0.0, np.zeros((2, 2)))
    size = np.frombuffer(b"".join(r["size"] for r in rows), np.int64)
    own = np.frombuffer(b"".join(r["own"] for r in rows), np.float32).reshape(-1, width)
    first = np.cumsum([0, *(len(r["size"]) // 8 for r in rows)])
    return fit(own, size, first, np.array([r["quality"] for r in rows]))


def score_quality(docs: DataFrame, field: LineField, text: str = "text") -> DataFrame:
    """`docs` with a column `score` from 0 to 1, higher for better texts; null and empty texts are one empty line."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    return with_text_columns(docs, text, "score double", lambda data, at: [pa.array(shared.value.scores(data, at))])


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of all documents, by id, whose labels are kept for tests."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document under `root`, learnt from the labels that are not held out."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(root, "labels")).where(~held_out())
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
