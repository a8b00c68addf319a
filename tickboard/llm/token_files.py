"""Token ids of a corpus in flat binary files, and their way back.

Each file holds the ids of its documents one after the other, as unsigned
integers of two bytes where the vocabulary allows it and of four otherwise.
Beside it lie the 64-bit offsets of its documents and their doc_ids. The
documents are in ascending doc_id order within and across files. A manifest
table lists the files; sums over it give each file's place in the whole.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickboard.llm.encoding import encoder
from tickboard.llm.shared import make_folder, mapped, opened
from tickboard.llm.words import chunks
from tickboard.session import new_run_dir
from tickboard.sources.tables import stage, table_path

#: Stands for a null doc_id in a file.
NO_ID = np.iinfo(np.int64).min


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all documents into files under `folder` and return the manifest.

    The manifest has a row per file, in order: part, path, id_bytes, documents
    and tokens. A task that runs again writes files of new names; only those in
    the manifest count. Null doc_ids come first, equal ones in order of their
    texts; a null or empty text is just the end id.
    """
    make_folder(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path = f"{folder}/{part:07d}-{uuid.uuid4().hex}"
        code = encoder(tokenizer)
        wide = 2 if max(code.tokenizer.get_vocab_size(with_added_tokens=True), end_id + 1) <= 1 << 16 else 4
        where, local = opened(path)
        total, offsets, names = 0, [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
        with where.open_output_stream(f"{local}.ids") as out:
            for batch in batches:
                for piece, data, at in chunks(batch, "text"):
                    ids, first = code.encode(data, at)
                    out.write(np.insert(ids, first[1:], end_id).astype(f"<u{wide}").tobytes())
                    ends = first[1:] + np.arange(1, len(first))
                    offsets.append(total + ends)
                    names.append(piece.column("id").fill_null(NO_ID).to_numpy())
                    total += int(ends[-1])
        for end, arrays in (("offsets", offsets), ("docs", names)):
            with where.open_output_stream(f"{local}.{end}") as out:
                out.write(np.concatenate(arrays).astype("<i8").tobytes())
        yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "id_bytes": wide, "documents": sum(map(len, names)), "tokens": total}])

    ordered = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).alias("text")).repartitionByRange("id").sortWithinPartitions("id", "text")
    files = ordered.mapInArrow(write, "part bigint, path string, id_bytes bigint, documents bigint, tokens bigint")
    return stage(files, f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document in the files: doc_id, start (ids of all documents before it), n_tokens and ids (little-endian uint32)."""
    bases = manifest.withColumn("base", F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for f in batch.to_pylist():
                ids = mapped(f"{f['path']}.ids", np.dtype(f"<u{f['id_bytes']}"))
                at, docs = mapped(f"{f['path']}.offsets", np.dtype("<i8")), mapped(f"{f['path']}.docs", np.dtype("<i8"))
                i = 0
                while i < len(docs):
                    j = max(i + 1, int(np.searchsorted(at, at[i] + (1 << 20), side="right")) - 1)
                    data = ids[at[i] : at[j]].astype("<u4").tobytes()
                    spans = (4 * (at[i : j + 1] - at[i])).tolist()
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": pa.array(docs[i:j], pa.int64(), mask=docs[i:j] == NO_ID),
                            "start": pa.array(f["base"] + at[i:j]),
                            "n_tokens": pa.array(np.diff(at[i : j + 1])),
                            "ids": pa.array([data[a:b] for a, b in zip(spans, spans[1:])], pa.binary()),
                        }
                    )
                    i = j

    files = max(1, manifest.count())
    return bases.repartition(files, "part").mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def documents_as_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents under `root` as token files and tell, from the files, where each lies and what its ids sum up to."""
    docs = spark.read.parquet(table_path(root, "documents"))
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    manifest = write_token_files(docs, new_run_dir(spark, "tokens"), tokenizer, end_id=2)
    return read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
