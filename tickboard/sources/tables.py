"""Table schemas, readers and writers.

Every stored table has a declared schema, so reads never infer types and
Parquet scans only decode the columns a job selects.  The price history is
written partitioned by UTC day of ``last_update``: jobs that touch a few days
(an ingest batch, a date-bounded read) prune the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE = T.DecimalType(20, 8)

QUOTE_TICKS = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("last_update", T.TimestampType()),
        T.StructField("price", PRICE),
    ]
)

FEED_SNAPSHOTS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

MARKUP_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("item_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("code", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

EXCESS = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("value", PRICE),
    ]
)

PROMOTIONS = T.StructType(
    [
        T.StructField("textvalue", T.StringType()),
        T.StructField("last_update", T.TimestampType()),
        T.StructField("enabled", T.BooleanType()),
    ]
)

BANNER_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("textvalue", T.StringType()),
    ]
)

SCHEMAS = {
    "quote_ticks": QUOTE_TICKS,
    "feed_snapshots": FEED_SNAPSHOTS,
    "markup_updates": MARKUP_UPDATES,
    "excess": EXCESS,
    "promotions": PROMOTIONS,
    "banner_requests": BANNER_REQUESTS,
}

# The markups a fresh installation starts with: (code, type, value).
SEED_MARKUPS = [
    ("USDIRR", "buy", "200"),
    ("USDIRR", "sell", "200"),
    ("EURIRR", "buy", "200"),
    ("EURIRR", "sell", "150"),
    ("TRYIRR", "buy", "200"),
    ("TRYIRR", "sell", "150"),
    ("GBPIRR", "buy", "200"),
    ("GBPIRR", "sell", "150"),
    ("CHFIRR", "buy", "200"),
    ("CHFIRR", "sell", "150"),
    ("AUDIRR", "buy", "200"),
    ("AUDIRR", "sell", "150"),
    ("CADIRR", "buy", "200"),
    ("CADIRR", "sell", "150"),
    ("USDIRRt", "buy", "200"),
    ("USDIRRt", "sell", "150"),
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the stored tables under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def seed_excess(spark: SparkSession) -> DataFrame:
    """The initial markup table of a fresh installation."""
    return spark.createDataFrame(SEED_MARKUPS, "code string, type string, value string").select(
        "code", "type", F.col("value").cast(PRICE).alias("value")
    )


def empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def create_tables(spark: SparkSession, root: str) -> None:
    """Create the price, markup and banner tables under ``root`` if absent;
    a new markup table starts with the seed markups."""
    empty(spark, "quote_ticks").write.mode("ignore").parquet(table_path(root, "quote_ticks"))
    seed_excess(spark).write.mode("ignore").parquet(table_path(root, "excess"))
    empty(spark, "promotions").write.mode("ignore").parquet(table_path(root, "promotions"))


# ---------------------------------------------------------------- price table


#: Columns that ticks are dealt out by, and rows of a day that one task may hold.
DEALT_BY = ("day", "part")
MOST_ROWS = 2_000_000


def with_day(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn("day", F.to_date("last_update"))


def dealt_by_day(ticks: DataFrame, most: int = MOST_ROWS) -> DataFrame:
    """The ticks with their ``day``, shuffled so that a task holds whole days.

    If any day has more than ``most`` rows, days are split into parts (``part``) by
    time. Steps within the columns :data:`DEALT_BY` and the write need no other shuffle."""
    dated = with_day(ticks)
    largest = dated.groupBy("day").count().agg(F.max("count")).first()[0] or 0
    part = F.pmod(F.xxhash64("last_update"), F.lit(1 + largest // most))
    return dated.withColumn("part", part).repartition(*DEALT_BY)


def write_dealt(ticks: DataFrame, path: str) -> None:
    """Write ticks as :func:`dealt_by_day` dealt them out, one folder per UTC day."""
    ticks.drop("part").write.partitionBy("day").parquet(path)


def write_price_table(ticks: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a whole price history, one folder per UTC day, files sorted by
    code and time so that code filters skip row groups.

    The rebalance hint lets adaptive execution split a busy day over
    several tasks and merge quiet days, so no task holds a whole large day
    and no extra pass over the input is needed."""
    (
        with_day(ticks)
        .hint("rebalance", "day")
        .sortWithinPartitions("day", "code", "last_update")
        .write.mode(mode)
        .partitionBy("day")
        .parquet(path)
    )


def read_price_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a day-partitioned price history back as ``quote_ticks`` rows."""
    return (
        spark.read.schema(T.StructType(QUOTE_TICKS.fields + [T.StructField("day", T.DateType())]))
        .parquet(path)
        .select("code", "type", "last_update", "price")
    )


def stage(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to ``path`` and return a DataFrame reading that copy.

    This cuts lineage (the copy survives lost executors) and lets a job
    replace the very table its input was computed from."""
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
