"""Groups of near-duplicate documents, by SetSketch registers.

A document is a set of word shingles. Each of its registers holds, on an
exponential scale, the smallest of the random values that the shingles draw for
it; similar sets agree in many registers, and the registers of a union are the
larger ones of both. Sets that agree in a whole band of registers are candidates.
How many registers are larger, smaller and equal gives the likelihood of any
similarity; candidates that may reach the threshold are confirmed on their full sets.

Equal sets are one class from the start. Within a band's bucket, members are not
compared with each other but with a hub, the one that shares most buckets with
others. That joins most of what belongs together. Two sets that are still apart can
only be similar if they share a shingle that their hub lacks, or if both hold most of
each other within the hub. Few pairs do, and only these are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickboard.llm.words import ALPHANUMERIC, NOT_SPACE, chunks, mixed, shingles_of, span_hashes, words_of
from tickboard.operators.sizing import sized_broadcast
from tickboard.session import new_run_dir
from tickboard.sources.tables import stage, table_path

#: Registers in a band, and bands. At a similarity of 0.8 all bands differ in one pair of 300,000.
BAND, BANDS = 5, 32
REGISTERS = BAND * BANDS
#: Documents whose registers are hashed at a time.
SKETCHES = 1000
#: Ratio of neighbouring register values.
BASE = 1.001
#: Hubs that the members of a bucket are compared with, one after the other.
HUB_ROUNDS = 2


def registers(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Registers of the sets hashes[first[i]:first[i + 1]]; those of an empty set are 0.

    A shingle's values are the points of a random process, each dealt to a random
    register. Points come in ascending order, so large sets need only the first few.
    """
    n = np.diff(first)
    low = np.full((len(n), REGISTERS), np.inf)
    element, owner = hashes, np.repeat(np.arange(len(n)), n)
    value = np.zeros(len(hashes))
    bound = (math.log(REGISTERS) + 14) / np.maximum(n, 1)
    flat = low.ravel()
    turn = 0
    while len(element):
        turn += 1
        draw = mixed(element + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        value = value - np.log(((draw >> np.uint64(11)).astype(float) + 1) / 2.0**53) / REGISTERS
        np.minimum.at(flat, owner * REGISTERS + (mixed(draw) % np.uint64(REGISTERS)).astype(np.int64), value)
        if turn % 8 == 0:
            # Once all registers are filled, points beyond the largest change nothing.
            bound = np.minimum(bound, low.max(1))
        live = value < bound[owner]
        element, owner, value = element[live], owner[live], value[live]
    # One set in a million has a register that no point up to the bound fell to.
    low = np.where(np.isinf(low), bound[:, None], low)
    found = np.floor(1 - np.log(low) / math.log(BASE)) + 32768 - 7000
    return np.where(n[:, None] > 0, np.clip(found, 1, 65535), 0).astype(np.uint16)


def log_likelihood(larger: np.ndarray, smaller: np.ndarray, n1: np.ndarray, n2: np.ndarray, similarity: np.ndarray) -> np.ndarray:
    """Of a similarity, given how many registers of the first set are larger and smaller than those of the second."""
    u, v = n1 / (n1 + n2), n2 / (n1 + n2)
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / math.log(BASE)
    more, less = chance(u - v * similarity), chance(v - u * similarity)
    return larger * np.log(more) + smaller * np.log(less) + (REGISTERS - larger - smaller) * np.log(np.maximum(1 - more - less, 1e-9))


def may_reach(a: np.ndarray, b: np.ndarray, n1: np.ndarray, n2: np.ndarray, threshold: float, doubt: float = 15.0) -> np.ndarray:
    """Whether the threshold, or more, is not exp(doubt) times less likely than the likeliest similarity."""
    larger, smaller = (a > b).sum(1), (a < b).sum(1)
    most = np.minimum(n1, n2) / np.maximum(n1, n2)
    grid = [log_likelihood(larger, smaller, n1, n2, most * s) for s in np.linspace(0, 1, 41)]
    at = log_likelihood(larger, smaller, n1, n2, np.minimum(threshold, most))
    above = [np.where(most * s >= threshold, x, -np.inf) for s, x in zip(np.linspace(0, 1, 41), grid)]
    return (most >= threshold - 1e-9) & (np.maximum(at, np.max(above, 0)) > np.max(grid, 0) - doubt)


def distinct_shingles(data: np.ndarray, at: np.ndarray, size: int, kind: bytes) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The set hashes[first[i]:first[i + 1]] of each text, in ascending order, and its digest (null if empty)."""
    hashes, owner = shingles_of(words_of(data, at, kind), size, short=True)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    first = np.searchsorted(owner, np.arange(len(at)))
    raw, spans = np.frombuffer(hashes.tobytes(), np.uint8), 8 * first
    one, two = span_hashes(raw, spans[:-1], spans[1:]), np.add.reduceat(np.append(mixed(hashes), np.uint64(0)), first[:-1])
    digests = [f"{a:016x}{b:016x}" if k else None for a, b, k in zip(one.tolist(), two.tolist(), np.diff(first).tolist())]
    return hashes, first, pa.array(digests, pa.string())


def sketched(texts: DataFrame, size: int, kind: bytes) -> DataFrame:
    """Each document's set in short: doc_id, n, class (a digest of the set) and registers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, at in chunks(batch, "text"):
                hashes, first, digests = distinct_shingles(data, at, size, kind)
                sketch = pa.array([x.tobytes() for x in registers(hashes, first)], pa.binary())
                columns = [part.column("doc_id"), pa.array(np.diff(first), pa.int64()), digests, sketch]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "class", "registers"])

    return texts.mapInArrow(run, "doc_id bigint, n bigint, class string, registers binary")


def full_sets(texts: DataFrame, size: int, kind: bytes) -> DataFrame:
    """Each document's whole set: class and shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, at in chunks(batch, "text"):
                hashes, first, digests = distinct_shingles(data, at, size, kind)
                shingles = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([digests, shingles], names=["class", "shingles"])

    return texts.select("text").mapInArrow(run, "class string, shingles array<bigint>")


def band_hashes(raw: np.ndarray) -> np.ndarray:
    """The key of every band of all registers in `raw`.

    Hashing takes some fifty times the memory of what it hashes, so it goes on in parts."""
    salt, step = mixed(np.arange(BANDS, dtype=np.uint64) + np.uint64(1)), 2 * REGISTERS * SKETCHES
    found = [np.zeros(0, np.uint64)]
    for part in (raw[i : i + step] for i in range(0, len(raw), step)):
        start = np.arange(0, len(part), 2 * BAND)
        found.append(span_hashes(part, start, start + 2 * BAND) + np.tile(salt, len(start) // BANDS))
    return np.concatenate(found)


def band_keys(classes: DataFrame) -> DataFrame:
    """A row per class and band: key and id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = band_hashes(np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint8))
            if len(keys):
                yield pa.RecordBatch.from_pydict({"key": pa.array(keys.view(np.int64)), "id": batch.column("id").take(pa.array(np.repeat(np.arange(len(batch)), BANDS)))})

    return classes.select("id", "registers").mapInArrow(run, "key bigint, id bigint")


def confirmed(pairs: DataFrame, classes: DataFrame, whole: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose full sets, those of `whole`, reach the threshold."""
    spark = pairs.sparkSession
    side = lambda x, *columns, of=classes: of.select(F.col("id").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in columns))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(len(batch), REGISTERS) for c in ("registers_a", "registers_b"))
                good = may_reach(one, two, batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy(), threshold)
                yield batch.select(["a", "b"]).filter(pa.array(good))

    near = pairs.join(side("a", "n", "registers"), "a").join(side("b", "n", "registers"), "b").mapInArrow(likely, "a bigint, b bigint")
    full = near.join(side("a", "n", "shingles", of=whole), "a").join(side("b", "n", "shingles", of=whole), "b")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    percent = round(100 * threshold)
    return stage(full.where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b"), new_run_dir(spark, "confirmed"))


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: (id, component).

    Each round links all neighbours of an id to the smallest of them, first the
    larger neighbours and then the smaller ones, until every group is a star.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).where("id <> to").distinct()
    edges = stage(edges, new_run_dir(spark, "links"))
    while True:
        both = edges.union(edges.select(F.col("to"), F.col("id")))
        low = both.groupBy("id").agg(F.least(F.min("to"), F.first("id")).alias("low"))
        large = both.where("to > id").join(low, "id").select(F.col("to").alias("id"), F.col("low").alias("to")).distinct()
        least = large.groupBy("id").agg(F.min("to").alias("low"))
        small = large.join(least, "id").select(F.when(F.col("to") == F.col("low"), F.col("id")).otherwise(F.col("to")).alias("id"), F.col("low").alias("to"))
        following = stage(small.where("id <> to").distinct(), new_run_dir(spark, "links"))
        state = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()
        if state(following) == state(edges):
            return edges.select("id", F.col("to").alias("component"))
        edges = following


def pairs_beside_hubs(under: DataFrame, whole: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of sets under one hub, in different components, that may reach the threshold.

    `under` has a row per hub and set: hub, id, component, and whether it is apart from
    the hub. What two sets share lies in the hub, at most as much as the lesser of them
    shares with it, or it doesn't, and then both list it among what they have beyond the hub.
    These lists go from rare to common shingles: the first one that two sets share must
    come early enough to leave room for all others that they need.
    """
    spark, percent = under.sparkSession, round(100 * threshold)
    sets = whole.select("id", "n", "shingles")
    beyond = F.array_except("shingles", "of_hub")
    rows = under.join(sets, "id").join(sets.select(F.col("id").alias("hub"), F.col("shingles").alias("of_hub")), "hub")
    rows = rows.select("hub", "id", "component", "apart", "n", beyond.alias("beyond")).withColumn("within", F.col("n") - F.size("beyond"))
    rows = stage(rows, new_run_dir(spark, "beside-hubs"))
    side = lambda x, of, *more: of.select("hub", *(F.col(c).alias(f"{c}_{x}") for c in ("id", "component", "n", "within")), *more)
    reaches = lambda most: (100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b"))
    inside = F.least("within_a", "within_b")
    differ = F.col("component_a") != F.col("component_b")

    listed = rows.drop("beyond").join(rows.select("hub", "id", F.explode("beyond").alias("shingle")), ["hub", "id"])
    common = listed.groupBy("hub", "shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    later = F.row_number().over(Window.partitionBy("hub", "id").orderBy(F.desc("holders"), F.desc("shingle")))
    listed = stage(listed.join(common, ["hub", "shingle"]).withColumn("later", later), new_run_dir(spark, "beyond-hubs"))
    one, other = (side(x, of, "shingle", F.col("later").alias(f"later_{x}")) for x, of in (("a", listed.where("apart")), ("b", listed)))
    sharing = one.join(other, ["hub", "shingle"]).where(differ & reaches(inside + F.least("later_a", "later_b")))
    held = side("a", rows.where("apart")).join(side("b", rows), "hub").where(differ & reaches(inside))
    ends = (F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"))
    return sharing.select(*ends).union(held.select(*ends)).distinct()


def near_duplicate_groups(
    docs: DataFrame, size: int = 5, threshold: float = 0.8, kind: bytes = ALPHANUMERIC, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The group of each document: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of `size`-word shingles have a Jaccard
    similarity of at least `threshold` (in whole hundredths). component_id is the
    smallest doc_id that a document reaches over links, and kept marks that one. A
    text of fewer words is one shingle; null texts and those without words are linked
    with nothing. Rows with one doc_id and equal sets all come back; a row without
    a doc_id is linked with nothing and kept.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    sets = stage(sketched(texts, size, kind), new_run_dir(spark, "sets"))
    # Equal sets have equal registers, so any row of a class stands for it.
    named = sets.where(F.col("class").isNotNull() & F.col("doc_id").isNotNull())
    classes = named.groupBy("class").agg(F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("registers").alias("registers"))
    classes = stage(classes, new_run_dir(spark, "classes"))

    keys = band_keys(classes)
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    buckets = keys.join(shared, "key")
    company = buckets.groupBy("id").agg(F.sum("members").alias("company"))
    buckets = stage(buckets.select("key", "id").join(company, "id"), new_run_dir(spark, "buckets"))
    # Whole sets are large: only those that have company in a bucket are made, from their texts.
    wanted = classes.join(buckets.select("id").distinct(), "id", "left_semi")
    some = texts.join(sized_broadcast(wanted.select(F.col("id").alias("doc_id")).distinct()), "doc_id", "left_semi")
    whole = full_sets(some, size, kind).join(wanted.select("class", "id", "n"), "class").dropDuplicates(["class"])
    whole = stage(whole.select("id", "n", "shingles"), new_run_dir(spark, "whole-sets"))

    hub_of = lambda rows: rows.groupBy("key").agg(F.max_by("id", F.struct("company", "id")).alias("hub"))
    placed = lambda rows, group, name="id": rows.join(group.withColumnRenamed("id", name), name, "left").withColumn("component", F.coalesce("component", name))
    still_apart, links = buckets, None
    for turn in range(HUB_ROUNDS):
        found_hubs = hub_of(still_apart)
        pairs = still_apart.join(found_hubs, "key").where("id <> hub")
        found = confirmed(pairs.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct(), classes, whole, threshold)
        links = found if links is None else links.union(found)
        group = components(links)
        of_hub = placed(found_hubs, group, "hub").withColumnRenamed("component", "hub_component")
        rest = placed(still_apart, group).join(of_hub, "key")
        if turn == 0:
            under = rest.where("id <> hub").select("hub", "id").distinct()
        still_apart = stage(rest.where("component <> hub_component").select("key", "id", "company"), new_run_dir(spark, "apart"))
    of_hub = placed(under.select("hub").distinct(), group, "hub").withColumnRenamed("component", "hub_component")
    under = placed(under, group).join(of_hub, "hub").withColumn("apart", F.col("component") != F.col("hub_component"))
    # A set that is alone with its hub, or whose company has all joined the hub, has been compared with all it can.
    open_hubs = under.groupBy("hub").agg(F.count("*").alias("sets"), F.max("apart").alias("some")).where("some and sets > 1")
    under = stage(under.join(open_hubs, "hub", "left_semi").select("hub", "id", "component", "apart"), new_run_dir(spark, "under-hubs"))
    found = confirmed(pairs_beside_hubs(under, whole, threshold), classes, whole, threshold)
    if not found.isEmpty():
        group = components(links.union(found))
    placed = classes.join(group, "id", "left").select("class", F.coalesce("component", "id").alias("component"))
    member = sets.select("doc_id", "n", "class").join(placed, "class", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return member.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents under `root`, by pairs of words between white space."""
    return near_duplicate_groups(spark.read.parquet(table_path(root, "documents")), size=2, kind=NOT_SPACE)
