"""Web archive (WARC) files of pages, written and read by Spark tasks.

Each record is a gzip member of its own. Pages with equal payloads are stored
once: the one with the largest id as a response, the others as revisits to it.
The reader goes through a file from start to end: it inflates step by step, takes
each record's block by its content length and checks its payload digest.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.llm.shared import make_folder, opened
from tickboard.session import new_run_dir
from tickboard.sources.tables import stage, table_path

READ_BYTES = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A gzip member with one record; a revisit has the HTTP head only."""
    revisit = refers_to is not None
    block = HTTP_HEAD if revisit else HTTP_HEAD + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "X-Page-ID": "" if page_id is None else page_id,
        "X-Payload-Length": len(payload),
        **({"WARC-Profile": PROFILE, "X-Refers-To-Page-ID": refers_to} if revisit else {}),
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n") + pack.flush()


def inflated(file: BinaryIO) -> Iterator[bytes]:
    """The members of a gzip file one after the other, read in small steps."""
    data = file.read(READ_BYTES)
    while data:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(data))
            data = member.unused_data or file.read(READ_BYTES) if member.eof else file.read(READ_BYTES)
        yield b"".join(parts)


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record; fails on a wrong length or digest."""
    for record in inflated(file):
        head, _, rest = record.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size = int(fields["content-length"])
        if not version.startswith("WARC/") or rest[size:] != b"\r\n\r\n":
            raise ValueError(f"damaged record {fields.get('warc-record-id')}")
        block = rest[:size]
        if fields["warc-type"] == "response" and "sha1:" + payload_digest(block.partition(b"\r\n\r\n")[2]) != fields["warc-payload-digest"]:
            raise ValueError(f"wrong digest in record {fields.get('warc-record-id')}")
        yield fields, block


def write_archives(pages: DataFrame, folder: str, least: int = 0) -> DataFrame:
    """Write pages (page_id, url, html) as archives under `folder` and return their paths.

    Only payloads of at least `least` bytes are stored once. Null html is an empty
    payload. A page without an id is a response of its own. Of rows that repeat an id
    and payload, all are responses when that id is the largest.
    """
    make_folder(folder)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("digest", pa.array([payload_digest((x or "").encode()) for x in batch.column("html").to_pylist()], pa.string()))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        where, local = opened(path)
        with where.open_output_stream(local, compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    out.write(page_record(row["page_id"], row["url"], (row["html"] or "").encode(), row["digest"], row["refers_to"]))
        yield pa.RecordBatch.from_pydict({"path": [path]})

    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html")
    known = rows.mapInArrow(digest, "page_id bigint, url string, html string, digest string")
    large = F.coalesce(F.octet_length("html"), F.lit(0)) >= least
    newest = known.where(large).groupBy("digest").agg(F.max("page_id").alias("newest"), F.count("*").alias("copies")).where("copies > 1")
    refers = F.when(large & (F.col("page_id") < F.col("newest")), F.col("newest"))
    linked = known.join(newest, "digest", "left").select("page_id", "url", "html", "digest", refers.alias("refers_to"))
    return stage(linked.mapInArrow(write, "path string"), f"{folder}/manifest")


def read_archives(paths: DataFrame) -> DataFrame:
    """Every page record in the archives: page_id, url, payload_bytes, payload_digest, record_type, refers_to and payload."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda x: int(x) if x else None
        for batch in batches:
            for path in batch.column("path").to_pylist():
                where, local = opened(path)
                with where.open_input_stream(local, compression=None) as file:
                    for fields, block in read_records(file):
                        yield pa.RecordBatch.from_pylist(
                            [
                                {
                                    "page_id": number(fields["x-page-id"]),
                                    "url": fields["warc-target-uri"],
                                    "payload_bytes": int(fields["x-payload-length"]),
                                    "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
                                    "record_type": fields["warc-type"],
                                    "refers_to": number(fields.get("x-refers-to-page-id")),
                                    "payload": block.partition(b"\r\n\r\n")[2],
                                }
                            ],
                            schema=pa.schema(
                                [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
                                + [("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
                            ),
                        )

    schema = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"
    return paths.repartition(max(1, paths.count()), "path").mapInArrow(read, schema)


def pages_through_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write the pages under `root` as web archives and list the records read back."""
    paths = write_archives(spark.read.parquet(table_path(root, "pages")), new_run_dir(spark, "archives"))
    return read_archives(paths).drop("url", "payload")
