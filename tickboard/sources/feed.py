"""Landed feed responses: reading, classifying and flattening them.

A landed file is one poll's raw response.  It is handled as a row
``(file_name, landed_at, body)``, whether it comes from a Parquet table of
landed responses or straight from a landing folder of JSON files.  Parsing
is Spark's JSON reader (``from_json``) with declared schemas: no inference
and no Python.

The four feed fields are read as text.  The reader would re-print bare JSON
numbers (``1.10`` as ``1.1``, large ones in exponent form), so those numbers
are first wrapped in quotes, which keeps them exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.functions import expressions as X

# The members the feed carries per quote: code, buy (alis), sell (satis)
# and quote time (tarih); plus the snapshot's meta.time.
FEED_FIELDS = ("code", "alis", "satis", "tarih")
_NUMBER_AFTER_FIELD = (
    r'("(?:code|alis|satis|tarih|time)"\s*:\s*)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
    r"(?=\s*[,}\]])"
)
_OUTER = "body string, _corrupt_record string"
_DOCUMENT = "meta struct<time:string>, data map<string,string>"
_STRICT = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_MEMBER = "code string, alis string, satis string, tarih string"


def name_below(base: str) -> Column:
    """The path of a source file below ``base``, as it is spelled in the store."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substring_index(path, base.rstrip("/").split(":", 1)[-1] + "/", -1)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON files under ``path`` as ``(file_name, landed_at, body)``;
    ``file_name`` is the path below ``path`` and ``landed_at`` the file's
    modification time."""
    raw = spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(path)
    return raw.select(
        name_below(path).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def _parsed(snapshots: DataFrame) -> DataFrame:
    """Each body as one JSON document: null in ``doc`` unless it is an object,
    and ``whole`` tells whether the body is a single document and nothing else.

    The reader ignores what follows a document, so the body is read as the only
    element of a list and as the only member of an object."""
    quoted = F.regexp_replace("body", _NUMBER_AFTER_FIELD, '$1"$2"')
    listed = F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), "array<string>", _STRICT)
    held = F.from_json(F.concat(F.lit('{"body":'), quoted, F.lit("}")), _OUTER, _STRICT)
    read = snapshots.select("*", listed.alias("_listed"), held.alias("_held"))
    whole = F.coalesce((F.size("_listed") == 1) & F.col("_held._corrupt_record").isNull(), F.lit(False))
    is_object = F.regexp_replace("body", r"^[ \t\r\n]+", "").startswith("{")
    doc = F.when(whole & is_object, F.from_json(F.col("_held.body"), _DOCUMENT, _STRICT))
    return read.select(*snapshots.columns, whole.alias("whole"), doc.alias("doc"))


def snapshot_scan(snapshots: DataFrame) -> DataFrame:
    """Classify every landed file.

    status: 'corrupt' when the body is not one complete JSON document, else
    'no_meta' when it is not an object or has no non-null ``meta.time``, else 'no_data' when ``data``
    is missing or not an object, else 'ok'.  meta_time is ``meta.time`` as
    text; n_members counts the members of ``data`` of usable files.
    """
    p = _parsed(snapshots)
    meta_time, members = F.col("doc.meta.time"), F.col("doc.data")
    status = (
        F.when(~F.col("whole"), "corrupt")
        .when(meta_time.isNull(), "no_meta")
        .when(members.isNull(), "no_data")
        .otherwise("ok")
    )
    return p.select(
        "file_name",
        "landed_at",
        status.alias("status"),
        meta_time.alias("meta_time"),
        F.when(status == "ok", F.size(members)).alias("n_members"),
        F.when(status == "ok", members).alias("members"),
    )


def snapshot_entries(scan: DataFrame) -> DataFrame:
    """One row per member of ``data`` of usable files whose code is present
    and not null.  pos is the member's position among all members."""
    ok = scan.where(F.col("status") == "ok")
    exploded = ok.select(
        "file_name",
        "meta_time",
        F.posexplode("members").alias("pos", "member_key", "member"),
    )
    m = F.from_json("member", _MEMBER)
    return exploded.select(
        "file_name",
        F.col("pos").cast("int").alias("pos"),
        "member_key",
        "meta_time",
        *[m.getField(f).alias(f) for f in FEED_FIELDS],
    ).where(F.col("code").isNotNull())


def unpivot_sides(entries: DataFrame) -> DataFrame:
    """Two rows per entry: ('buy', alis) and ('sell', satis); nulls kept."""
    sides = F.array(
        F.struct(F.lit("buy").alias("type"), F.col("alis").alias("price_text")),
        F.struct(F.lit("sell").alias("type"), F.col("satis").alias("price_text")),
    )
    return entries.select("file_name", "pos", "code", "tarih", F.inline(sides)).select(
        "file_name", "pos", "code", "type", "tarih", "price_text"
    )


def classify_sides(sides: DataFrame) -> DataFrame:
    """Feed ticks with their parsed time and price and a reject reason:
    'bad_time' (tarih null or not ``dd-MM-yyyy HH:mm:ss``), else 'bad_price'
    (price text present but not a plain decimal fitting decimal(20,8))."""
    ts = X.parse_feed_time("tarih")
    price = X.plain_decimal("price_text")
    reason = F.when(ts.isNull(), "bad_time").when(
        F.col("price_text").isNotNull() & price.isNull(), "bad_price"
    )
    return sides.select(
        "*",
        ts.alias("last_update"),
        price.alias("price"),
        reason.alias("reason"),
    )


def snapshot_rejects(scan: DataFrame, classified: DataFrame) -> DataFrame:
    """Quarantine: unusable files, entries with a bad time (one row, type
    null) and sides with a bad price, each with its reason."""
    files = scan.where(F.col("status") != "ok").select(
        "file_name",
        F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("code"),
        F.lit(None).cast("string").alias("type"),
        F.col("status").alias("reason"),
    )
    bad_time = classified.where((F.col("reason") == "bad_time") & (F.col("type") == "buy")).select(
        "file_name", "pos", "code", F.lit(None).cast("string").alias("type"), "reason"
    )
    bad_price = classified.where(F.col("reason") == "bad_price").select(
        "file_name", "pos", "code", "type", "reason"
    )
    return files.unionByName(bad_time).unionByName(bad_price)


def offered_ticks(classified: DataFrame) -> DataFrame:
    """Feed ticks fit for insertion, with their arrival order
    ``(file_name, pos)``."""
    return classified.where(F.col("reason").isNull()).select(
        "file_name", "pos", "code", "type", "last_update", "price"
    )


class FeedBatch:
    """The stages of one batch of landed files, built once and shared.

    The parsed batch is checkpointed into the shared work folder, so the
    bodies are parsed once however many results are derived from them, and
    a lost executor does not send the batch back to the landed files."""

    def __init__(self, snapshots: DataFrame):
        from tickboard.operators.sizing import materialize

        self.snapshots = snapshots
        scan = materialize(snapshot_scan(snapshots))
        self.scan = scan.drop("members")
        self.entries = snapshot_entries(scan)
        self.sides = unpivot_sides(self.entries)
        self.classified = materialize(classify_sides(self.sides))
        self.rejects = snapshot_rejects(self.scan, self.classified)
        self.offered = offered_ticks(self.classified)
