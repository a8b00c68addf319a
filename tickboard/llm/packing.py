"""Packing of tokenized documents into sequences of a fixed length.

A document is its token ids and an end id. One longer than a sequence is cut
into pieces of full length and a rest; shorter ones stay whole. The pieces are
dealt at random into groups of a bounded size, and each group is packed by
best-fit decreasing: longest piece first, each into the open sequence that it
fills best. A group's sequences are as good as full when it holds many thousand
pieces, so packing groups apart costs next to nothing. Only the numbers and lengths
of pieces are grouped. Their places are then sent to the token ids, not the other way round,
unless there are too many for that.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.llm.columns import ROW
from tickboard.llm.encoding import encoder
from tickboard.llm.words import chunks
from tickboard.operators.sizing import MAX_BROADCAST_ROWS
from tickboard.session import new_run_dir
from tickboard.sources.tables import stage, table_path

#: Pieces that one task packs together.
GROUP_PIECES = 200_000


class OpenSequences:
    """Open sequences by the room left in them, under a segment tree over all possible rooms.

    A node tells whether any open sequence has a room within its range, so the
    tightest one that fits is found, added and taken in logarithmic time.
    """

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.waiting: dict[int, list[int]] = {}

    def add(self, room: int, sequence: int) -> None:
        self.waiting.setdefault(room, []).append(sequence)
        node = room + self.leaves
        while node and not self.any[node]:
            self.any[node] = 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Room and number of the fullest open sequence with at least `size` left, which is no longer open."""
        node = size + self.leaves
        while not self.any[node]:
            while node & 1:
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.any[2 * node])
        room = node - self.leaves
        sequence = self.waiting[room].pop()
        if not self.waiting[room]:
            self.any[node] = 0
            node >>= 1
            while node and not (self.any[2 * node] or self.any[2 * node + 1]):
                self.any[node] = 0
                node >>= 1
        return room, sequence


def best_fit_decreasing(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there; ties in size keep their order."""
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    open_ones, n = OpenSequences(length), 0
    order = np.argsort(-sizes, kind="stable")
    for i, size in zip(order.tolist(), sizes[order].tolist()):
        found = open_ones.take(size)
        if found is None:
            found, n = (length, n), n + 1
        room, at = found
        sequence[i], offset[i] = at, length - room
        if room > size:
            open_ones.add(room - size, at)
    return sequence, offset


def pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int, id_column: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Cut tokenized documents: (doc_id, piece, start, length, ids_crc32), and ids (little-endian uint32) if asked for."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, at in chunks(batch, "text"):
                ids, first = encoder(tokenizer).encode(data, at)
                ends = first[1:] + np.arange(1, len(first))
                ids = np.insert(ids, first[1:], end_id).astype("<u4")
                begins = np.append(0, ends[:-1])
                number = -(-(ends - begins) // length)
                doc = np.repeat(np.arange(len(part)), number)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)
                a = begins[doc] + piece * length
                b = np.minimum(a + length, ends[doc])
                raw = memoryview(ids).cast("B")
                spans = [raw[4 * i : 4 * j] for i, j in zip(a.tolist(), b.tolist())]
                columns = {
                    "doc_id": part.column("id").take(pa.array(doc)),
                    "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(piece * length, pa.int64()),
                    "length": pa.array(b - a, pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(x) for x in spans], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.array([bytes(x) for x in spans], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    return docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).mapInArrow(cut, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 1,
    length: int = 4096,
    id_column: str = "doc_id",
    text: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Pack all documents into few sequences of at most `length` tokens.

    One row per piece: doc_id, piece (from 0), start (its document's ids before
    it), length, ids_crc32, sequence_id and offset (its place in the sequence);
    with `with_ids` also its ids. A null or empty text is a piece of just the end
    id. Repeated rows are packed as often as they occur. Other columns are ignored.
    """
    spark = docs.sparkSession
    cut = pieces(docs, tokenizer, end_id, length, id_column, text, with_ids).withColumn(ROW, F.monotonically_increasing_id())
    # Half of the bytes of token ids are zero, which zstd leaves out.
    cut = stage(cut, new_run_dir(spark, "pieces"), "zstd")
    n = cut.count()
    groups = max(1, -(-n // GROUP_PIECES))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        # In a fixed order, so that a task that runs again gives the same places.
        group = group.sort_values(ROW)
        sequence, offset = best_fit_decreasing(group["length"].to_numpy(), length)
        return group[[ROW]].assign(sequence_id=(int(group["pack"].iloc[0]) << 40) + sequence, offset=offset)

    dealt = cut.select(ROW, "length", F.pmod(F.xxhash64(ROW), F.lit(groups)).alias("pack"))
    places = dealt.groupBy("pack").applyInPandas(pack, f"{ROW} bigint, sequence_id bigint, offset bigint")
    return cut.join(F.broadcast(places) if n <= MAX_BROADCAST_ROWS else places, ROW).drop(ROW)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 4096 tokens from the documents under `root`."""
    return pack_documents(spark.read.parquet(table_path(root, "documents")), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
