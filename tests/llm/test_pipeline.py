"""The curation pipeline over a stored corpus."""

import pyarrow as pa
from conftest import data_root
from pyspark.sql import functions as F

import corpus_pipeline


def test_steps_keep_columns_and_pack_what_is_left(spark):
    root = data_root("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, root).cache()
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == before
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 4096


def test_one_row_of_repeated_ones_stays(spark):
    root = data_root("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")

    def cleaned(rows):
        for _, step in corpus_pipeline.STAGES[:3]:
            rows = step(spark, rows, root).cache()
        return rows

    # Texts that come through whole and are long enough to count as shared passages when they repeat.
    whole = cleaned(docs).join(docs.select("doc_id", "text"), ["doc_id", "text"]).where("length(text) > 400")
    again, unnamed, reused, copied = whole.orderBy("doc_id").limit(4).collect()
    own = lambda r: F.col("doc_id") == r.doc_id
    rows = docs.where(~own(unnamed)).union(docs.where(own(again)))
    for _ in range(2):
        rows = rows.union(docs.where(own(unnamed)).withColumn("doc_id", F.lit(None).cast("bigint")))
    # One doc_id with two texts, of which the second is a copy of another document.
    rows = rows.union(docs.where(own(copied)).withColumn("doc_id", F.lit(reused.doc_id)))
    left = [r.text for r in cleaned(rows).collect()]
    assert [left.count(r.text) for r in (again, unnamed, reused, copied)] == [1, 1, 1, 1]


def test_steps_send_texts_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": pa.array([batch.nbytes], pa.int64())})

    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    step = corpus_pipeline.in_small_batches(lambda spark, docs, root: docs.mapInArrow(sizes, "size bigint"))
    found = [r["size"] for r in step(spark, texts, "").collect()]
    assert sum(found) >= 40 << 20
    assert max(found) <= 10 << 20
