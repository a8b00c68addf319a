"""Backward as-of join: for each row, the newest row of another table at or before its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickboard.operators.sizing import materialize, sized_broadcast


def as_of(left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str, found: str) -> DataFrame:
    """``left`` with the column ``found``: the newest row of ``right`` with equal
    ``keys`` and a ``right_time`` at or before ``left_time``, as a struct; null if none.

    Times of a key are unique in ``right``. A key has one search per UTC day with
    questions, over that day's rows alone, and what is older comes from a summary with
    one row per key and day. So no task holds a whole series. Only the days with
    questions leave the scan of ``right`` whole; where these are few, they are
    broadcast and nothing else of ``right`` is shuffled but its daily summary.
    """
    values = F.struct(*[c for c in right.columns if c not in keys])
    questions = materialize(left.select(*keys, F.col(left_time).alias("at")).distinct().withColumn("day", F.to_date("at")))
    days = questions.select(*keys, "day").distinct()
    asked = sized_broadcast(questions.select(*keys).distinct())
    rows = right.join(asked, keys, "left_semi").select(*keys, F.col(right_time).alias("at"), F.to_date(right_time).alias("day"), values.alias(found))

    last_of_day = rows.groupBy(*keys, "day").agg(F.max_by(found, "at").alias(found))
    before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.join(last_of_day, [*keys, "day"], "full").select(*keys, "day", F.last(found, True).over(before).alias("earlier"))

    on_days = rows.join(sized_broadcast(days), [*keys, "day"], "left_semi").withColumn("asked", F.lit(False))
    merged = on_days.unionByName(questions.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, "day").orderBy("at", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answers = merged.withColumn(found, F.last(found, True).over(so_far)).where("asked").join(earlier, [*keys, "day"], "left")
    answers = answers.select(*keys, F.col("at").alias(left_time), F.coalesce(found, "earlier").alias(found))
    return left.join(answers, [*keys, left_time], "left")
