"""JSON output of the boards.

The board document holds three lists, ``assets``, ``gold`` and ``parity``,
each sorted by code.  Entries are built with ``to_json`` on structs; null
prices are kept (``ignoreNullFields`` off) while gold and parity entries
simply have no ``slug`` field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SECTIONS = ("assets", "gold", "parity")


def board_document(board: DataFrame) -> DataFrame:
    """One row, ``document``: a board (rows of ``manual_board`` or
    ``dealer_board_nested``) as JSON.

    A board has one entry per code, a small dimension, so folding it into one
    document is bounded by the number of instruments."""
    prices = F.transform_values(
        "prices", lambda k, v: F.struct(k.alias("type"), v.alias("price"))
    )
    common = [
        F.col("code"),
        F.col("last_update").alias("lastUpdate"),
        F.col("change_direction"),
        F.col("change_percentage"),
        prices.alias("prices"),
    ]
    entry = F.struct(*common)
    asset_entry = F.struct(*common, F.col("slug"))
    by_code = lambda a, b: F.when(a["code"] < b["code"], -1).when(a["code"] > b["code"], 1).otherwise(0)
    lists = board.agg(
        F.array_sort(
            F.collect_list(F.when(F.col("section") == "assets", asset_entry)), by_code
        ).alias("assets"),
        F.array_sort(F.collect_list(F.when(F.col("section") == "gold", entry)), by_code).alias("gold"),
        F.array_sort(F.collect_list(F.when(F.col("section") == "parity", entry)), by_code).alias(
            "parity"
        ),
    )
    return lists.select(
        F.to_json(F.struct(*SECTIONS), {"ignoreNullFields": "false"}).alias("document")
    )


def write_document(doc: DataFrame, path: str) -> DataFrame:
    """Write the one-row document as a JSON text file and read it back."""
    doc.coalesce(1).write.mode("errorifexists").text(path)
    spark: SparkSession = doc.sparkSession
    return spark.read.text(path).select(F.col("value").alias("document"))
