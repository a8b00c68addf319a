"""Packing of tokenized documents by the histogram of their lengths.

Documents of equal length are alike to a packer, so it works on counts of lengths
and never on documents: longest first, each length goes to the shortest packs, many
at a time. What comes out is a short list of moves such as "the documents 700 to 950
among those of 312 tokens go to the packs 40 to 290, at offset 1800". Each document
has a rank among those of its length and finds its moves by that rank.

Documents may be cut. There are as many packs as the corpus fills to the last token;
what is left over makes packs whose sizes are powers of two, which need no padding
either. A document is cut only where even the shortest pack lacks room for it.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickboard.llm.encoding import encoder
from tickboard.llm.words import chunks
from tickboard.operators.sizing import sized_broadcast
from tickboard.session import new_run_dir
from tickboard.sources.tables import stage, table_path


@dataclass
class Moves:
    """Where pieces go: `count` pieces of a size, from rank `first` on, give `take` tokens after `skip` to packs from `pack` on."""

    size: np.ndarray
    skip: np.ndarray
    first: np.ndarray
    take: np.ndarray
    pack: np.ndarray
    offset: np.ndarray

    def __post_init__(self):
        order = np.lexsort((self.first, self.skip, self.size))
        for name in ("size", "skip", "first", "take", "pack", "offset"):
            setattr(self, name, getattr(self, name)[order])
        self.width = int(self.size.max(initial=0)) + 1
        self.kinds, begins = np.unique(self.size * self.width + self.skip, return_index=True)
        self.ends = np.append(begins[1:], len(self.size))
        self.keys = (np.repeat(np.arange(len(self.kinds)), self.ends - begins) << 40) + self.first

    def find(self, size: np.ndarray, skip: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The move that each piece makes with the tokens after `skip`."""
        kind = np.searchsorted(self.kinds, size * self.width + skip)
        return np.searchsorted(self.keys, (kind << 40) + rank, side="right") - 1


def shortest_pack_first(counts: dict[int, int], length: int) -> Moves:
    """Pack `counts[size]` pieces of each size, longest first, each into the shortest pack."""
    total = sum(size * n for size, n in counts.items())
    full, rest = divmod(total, length)
    packs: dict[int, list] = defaultdict(list)
    if full:
        packs[length].append((0, full, length))
    for bit in range(rest.bit_length()):
        if rest >> bit & 1:
            packs[1 << bit].append((full, 1, 1 << bit))
            full += 1
    pieces = {size: [(size, 0, n, 0)] for size, n in counts.items() if n}
    rooms, sizes = [-room for room in packs], [-size for size in pieces]
    heapq.heapify(rooms)
    heapq.heapify(sizes)
    moves = []
    while sizes:
        left = -sizes[0]
        if not pieces[left]:
            del pieces[left]
            heapq.heappop(sizes)
            continue
        size, first, n, skip = pieces[left].pop()
        while n:
            room = -rooms[0]
            if not packs[room]:
                del packs[room]
                heapq.heappop(rooms)
                continue
            pack, m, capacity = packs[room].pop()
            k, take = min(n, m), min(left, room)
            moves.append((size, skip, first, take, pack, capacity - room))
            if m > k:
                packs[room].append((pack + k, m - k, capacity))
            if room > take:
                if room - take not in packs:
                    heapq.heappush(rooms, take - room)
                packs[room - take].append((pack, k, capacity))
            if left > take:
                if left - take not in pieces:
                    heapq.heappush(sizes, take - left)
                pieces.setdefault(left - take, []).append((size, first, k, skip + take))
            first, n = first + k, n - k
    return Moves(*np.array(moves, np.int64).reshape(-1, 6).T)


def ranked_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int, id_column: str, text: str) -> DataFrame:
    """Documents as token ids, in pieces of at most `length`, each with its number among its task's pieces of that size."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(length + 1, np.int64)
        code = encoder(tokenizer)
        for batch in batches:
            for part, data, at in chunks(batch, "text"):
                ids, first = code.encode(data, at)
                ends = first[1:] + np.arange(1, len(first))
                raw = memoryview(np.insert(ids, first[1:], end_id).astype("<u4")).cast("B")
                begins = np.append(0, ends[:-1])
                number = -(-(ends - begins) // length)
                doc = np.repeat(np.arange(len(part)), number)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)) * length
                size = np.minimum(length, (ends - begins)[doc] - start)
                order = np.argsort(size, kind="stable")
                ranked = size[order]
                nth = np.empty(len(size), np.int64)
                nth[order] = np.arange(len(size)) - np.searchsorted(ranked, ranked) + seen[ranked]
                seen += np.bincount(size, minlength=length + 1)
                a = 4 * (begins[doc] + start)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column("id").take(pa.array(doc)),
                        "start": pa.array(start),
                        "doc_tokens": pa.array((ends - begins)[doc]),
                        "ids": pa.array([bytes(raw[i:j]) for i, j in zip(a.tolist(), (a + 4 * size).tolist())], pa.binary()),
                        "task": pa.array(np.full(len(size), task, np.int64)),
                        "size": pa.array(size),
                        "nth": pa.array(nth),
                    }
                )

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"doc_id {kind}, start bigint, doc_tokens bigint, ids binary, task bigint, size bigint, nth bigint"
    return docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).mapInArrow(cut, schema)


def pack_by_histogram(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into sequences of `length` tokens without padding.

    Each document is its token ids and the end id. Sequences are full, but for at
    most one of each power of two below `length`. One row per piece: doc_id, start
    (its document's ids before it), length, ids_crc32 (of its ids as little-endian
    uint32), doc_tokens, sequence_id, offset (its place in the sequence) and ids.
    A null or empty text is just the end id. Repeated rows are packed as often as
    they occur, documents of equal length in no particular order, and no documents
    give no rows. Columns other than the two named are ignored.
    """
    cut = stage(ranked_pieces(docs, tokenizer, end_id, length, id_column, text), new_run_dir(docs.sparkSession, "pieces"))
    by_task = cut.groupBy("task", "size").count()
    moves = shortest_pack_first({r["size"]: r["n"] for r in by_task.groupBy("size").agg(F.sum("count").alias("n")).collect()}, length)
    before = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_task.select("task", "size", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    ranked = cut.join(sized_broadcast(bases), ["task", "size"]).select("doc_id", "start", "doc_tokens", "ids", "size", (F.col("base") + F.col("nth")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size, rank = (batch.column(c).to_numpy() for c in ("start", "size", "rank"))
            row, skip = np.arange(len(batch)), np.zeros(len(batch), np.int64)
            while len(row):
                move = moves.find(size[row], skip, rank[row])
                take = moves.take[move]
                whole = batch.column("ids").take(pa.array(row)).to_pylist()
                ids = [x[4 * a : 4 * b] for x, a, b in zip(whole, skip.tolist(), (skip + take).tolist())]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").take(pa.array(row)),
                        "start": pa.array(start[row] + skip),
                        "length": pa.array(take),
                        "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                        "doc_tokens": batch.column("doc_tokens").take(pa.array(row)),
                        "sequence_id": pa.array(moves.pack[move] + rank[row] - moves.first[move]),
                        "offset": pa.array(moves.offset[move]),
                        "ids": pa.array(ids, pa.binary()),
                    }
                )
                skip = skip + take
                cut_again = skip < size[row]
                row, skip = row[cut_again], skip[cut_again]

    kind = cut.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(place, f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")


def documents_in_full_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 4096 tokens, none with padding, from the documents under `root`."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_by_histogram(spark.read.parquet(table_path(root, "documents")), tokenizer, end_id=2).drop("ids")
