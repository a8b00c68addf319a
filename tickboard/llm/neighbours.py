"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree halves a sample of the vectors again and again, each time between two
vectors drawn at random. All vectors are then dealt to the leaves. A query walks all
trees at once: one priority queue holds the branches not taken, those behind the nearest
borders first. The vectors in the leaves it reaches are ranked by their exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickboard.sources.tables import table_path

#: Vectors that the trees are fitted to, at most; all vectors are indexed and searched.
SAMPLE_VECTORS = 50_000
#: Entries of the index that one task searches at a time.
GROUP_VECTORS = 50_000


@dataclass
class Tree:
    """Inner nodes by number: a vector goes to high[i] if normal[i] @ x > border[i], else to low[i]; leaves are negative."""

    normal: np.ndarray
    border: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def leaves(self, x: np.ndarray) -> np.ndarray:
        node = np.full(len(x), 0 if len(self.low) else -1)
        while (inner := np.flatnonzero(node >= 0)).size:
            at = node[inner]
            above = np.einsum("ij,ij->i", x[inner], self.normal[at]) > self.border[at]
            node[inner] = np.where(above, self.high[at], self.low[at])
        return node


def grow(sample: np.ndarray, leaf: int, seed: int) -> Tree:
    random = np.random.default_rng(seed)
    nodes, leaves = [], 0

    def split(rows: np.ndarray) -> int:
        nonlocal leaves
        if len(rows) > leaf:
            for _ in range(5):
                a, b = sample[random.choice(rows, 2, replace=False)]
                normal = (a - b) / max(np.linalg.norm(a - b), 1e-300)
                along = sample[rows] @ normal
                border = float(np.median(along))
                if 0 < (above := along > border).sum() < len(rows):
                    number = len(nodes)
                    nodes.append([normal, border, 0, 0])
                    nodes[number][2:] = split(rows[~above]), split(rows[above])
                    return number
        leaves += 1
        return -leaves

    split(np.arange(len(sample)))
    parts = list(zip(*nodes)) or [np.zeros((0, sample.shape[1])), [], [], []]
    return Tree(np.array(parts[0]), np.array(parts[1]), np.array(parts[2], int), np.array(parts[3], int))


def nearest_leaves(forest: list[Tree], x: np.ndarray, most: int) -> list[tuple[int, int]]:
    """The (tree, leaf) pairs that one vector reaches first, over all trees."""
    queue, found = [(0.0, t, 0 if len(tree.low) else -1) for t, tree in enumerate(forest)], []
    while queue and len(found) < most:
        off, t, node = heapq.heappop(queue)
        tree = forest[t]
        while node >= 0:
            margin = float(tree.normal[node] @ x - tree.border[node])
            near, far = (tree.high, tree.low) if margin > 0 else (tree.low, tree.high)
            heapq.heappush(queue, (off + margin**2, t, int(far[node])))
            node = int(near[node])
        found.append((t, node))
    return found


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def nearest_of(ids: np.ndarray, x: np.ndarray, q: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k rows of x nearest to each row of q: number in q, id and distance; ties go to the smaller id."""
    gap = np.sqrt(((q[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    best = np.lexsort((np.broadcast_to(ids, gap.shape), gap))[:, :k]
    who = np.repeat(np.arange(len(q)), best.shape[1])
    return who, ids[best.ravel()], gap[who, best.ravel()]


def search_leaves(asked: pa.Table, indexed: pa.Table, k: int, leaf: int) -> pa.Table:
    """Search each asked vector in its leaf. A leaf that outgrew the sample is first split by a tree of its own."""
    found = []
    home = indexed.column("leaf").to_numpy()
    order = np.argsort(home, kind="stable")
    home, ids = home[order], indexed.column("vec_id").to_numpy()[order]
    x = matrix(indexed.column("embedding").combine_chunks())[order] if len(home) else np.zeros((0, 1))
    goal = asked.column("leaf").to_numpy()
    turn = np.argsort(goal, kind="stable")
    goal, who = goal[turn], asked.column("query_id").to_numpy()[turn]
    q = matrix(asked.column("query").combine_chunks())[turn] if len(goal) else np.zeros((0, 1))
    for number in np.intersect1d(goal, home):
        (a, b), (c, d) = np.searchsorted(home, [number, number + 1]), np.searchsorted(goal, [number, number + 1])
        if b - a <= 4 * leaf:
            parts = [(np.arange(a, b), np.arange(c, d))]
        else:
            tree = grow(x[a:b], leaf, int(number) % 2**32)
            into, inside = {}, tree.leaves(x[a:b])
            for i in range(c, d):
                for _, node in nearest_leaves([tree], q[i], 4):
                    into.setdefault(node, []).append(i)
            parts = [(a + np.flatnonzero(inside == node), np.array(rows)) for node, rows in into.items()]
        for rows, queries in parts:
            for some in np.array_split(queries, 1 + len(queries) // 256):
                at, near, score = nearest_of(ids[rows], x[rows], q[some], k)
                found.append((who[some][at], near, score))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest(vectors: DataFrame, queries: F.Column, k: int = 10, trees: int = 12, leaf: int = 128, reach: int = 320) -> DataFrame:
    """The k nearest vectors of each query: query_id, rank, vec_id and score (Euclidean distance).

    `vectors` has vec_id and embedding, all of one length; `queries` says which rows
    are queries, and each searches all rows but its own. Null and zero vectors and
    those with null or non-finite parts take no part. Ties go to the smaller vec_id.
    Of rows that share a vec_id, the one with the smallest embedding counts. A query
    searches `reach` leaves. Where leaves hold far more than `leaf` vectors, since the
    trees know only a sample, it searches the four nearest parts of each, so that its
    work does not grow with the table.
    """
    spark = vectors.sparkSession
    parts = F.col("embedding")
    sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(parts, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", queries.alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))
    rows = rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("asks").alias("asks"))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("embedding").toArrow()["embedding"].combine_chunks()
    points = matrix(sample) if len(sample) else np.zeros((0, 1))
    forest = spark.sparkContext.broadcast([grow(points, leaf, seed) for seed in range(trees)])
    groups = 1 + rows.count() * trees // GROUP_VECTORS
    shape = dict(rows.dtypes)["embedding"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = matrix(batch.column("embedding"))
                for t, tree in enumerate(forest.value):
                    yield pa.RecordBatch.from_arrays([pa.array(t * 2**32 - tree.leaves(x)), *batch.columns], names=["leaf", "vec_id", "embedding"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = [nearest_leaves(forest.value, x, reach) for x in matrix(batch.column("query"))]
                who = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
                leaves = pa.array([t * 2**32 - node for x in found for t, node in x], pa.int64())
                yield pa.RecordBatch.from_arrays([leaves, *(c.take(who) for c in batch.columns)], names=["leaf", "query_id", "query"])

    # Of equal vectors, only the k + 1 smallest ids can be among a query's nearest.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = rows.select("vec_id", "embedding").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    indexed = distinct.mapInArrow(index, f"leaf bigint, vec_id bigint, embedding {shape}")
    # Equal queries are searched once, under the smallest of their ids.
    asking = rows.where("asks").select("vec_id", "embedding")
    first = asking.groupBy("embedding").agg(F.min("vec_id").alias("query_id"))
    asked = first.select("query_id", F.col("embedding").alias("query")).mapInArrow(ask, f"leaf bigint, query_id bigint, query {shape}")
    group = F.pmod(F.xxhash64("leaf"), F.lit(groups)).alias("group")
    found = asked.groupBy(group).cogroup(indexed.groupBy(group)).applyInArrow(
        lambda a, b: search_leaves(a, b, k + 1, leaf), "query_id bigint, vec_id bigint, score double"
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    best = found.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).drop("place")
    each = asking.join(first, "embedding").select("query_id", F.col("vec_id").alias("asker"))
    answers = each.join(best, "query_id").where("asker <> vec_id").select(F.col("asker").alias("query_id"), "vec_id", "score")
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one under `root`."""
    return nearest(spark.read.parquet(table_path(root, "embeddings")), F.col("vec_id") % 100 == 0)
