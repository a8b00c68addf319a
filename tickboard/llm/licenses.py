"""License mentions and license texts in documents, by diagonal voting.

Pairs of neighbouring words are joined to their places in known phrases and
notices. Pairs that stand as far apart in a document as in a template lie on one
diagonal (document place less template place) and vote for it. Diagonals next to
each other are merged, so a word more or less does not break a match. Merged votes
are then checked in order: each place of the template counts once at most, and only
where it follows the one before. A match counts if enough of the template's pairs are
there, and for a short phrase all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickboard.llm.columns import ROW
from tickboard.llm.words import chunks, shingles_of, utf8, words_of
from tickboard.session import new_run_dir
from tickboard.sources.tables import stage, table_path

#: Phrases that name a license, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Openings of license notices, with the label of a document that holds them.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit-notice",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd-notice",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at": "apache-notice",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by": "gpl-notice",
}
#: Diagonals this far apart are merged, and the share of a notice's pairs that must be there.
SLACK, COVER = 3, 0.7


def templates(spark: SparkSession) -> DataFrame:
    """Place of each word pair in each phrase and notice; a fixed table of about a hundred rows."""
    known = {**PHRASES, **NOTICES}
    words = words_of(*utf8(pa.array(list(known), pa.string())))
    pairs, owner = shingles_of(words, 2)
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    size, labels = np.bincount(owner), list(known.values())
    rows = [(int(h), t, labels[t], t < len(PHRASES), int(size[t]), int(p)) for h, t, p in zip(pairs.view(np.int64), owner.tolist(), place)]
    return spark.createDataFrame(rows, "pair bigint, template int, label string, phrase boolean, pairs int, place int")


def word_pairs(docs: DataFrame) -> DataFrame:
    """Words of each document, and hashes of all pairs of neighbours in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, at in chunks(batch, "text"):
                words = words_of(data, at)
                pairs, owner = shingles_of(words, 2)
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(part) + 1)), pa.int32()), pa.array(pairs.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(words.counts(), pa.int64()), lists], names=["row", "n_words", "pairs"])

    return docs.select("row", "text").mapInArrow(run, "row bigint, n_words bigint, pairs array<bigint>")


def in_order(votes: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """First word and number of pairs of each quotation of a template, given (document place, template place) of pairs.

    Both places rise from pair to pair of a quotation, and its diagonal moves by SLACK
    at most. Of quotations that overlap in the document, the one with the most pairs counts.
    """
    known: dict[int, list[tuple[int, int, tuple[int, int]]]] = {}
    ends: dict[tuple[int, int], tuple[int, int]] = {}
    for at, place in sorted(votes):
        diagonal, n, start = at - place, 0, (at, place)
        for near in range(diagonal - SLACK, diagonal + SLACK + 1):
            # Numbers rise along a diagonal, so its last pair before this one is the best to follow.
            for before, count, origin in reversed(known.get(near, ())):
                if before < at and before - near < place:
                    if count > n:
                        n, start = count, origin
                    break
        known.setdefault(diagonal, []).append((at, n + 1, start))
        ends[start] = max(ends.get(start, (0, 0)), (n + 1, at))
    found: list[tuple[int, int, int, int]] = []
    for (at, place), (n, end) in sorted(ends.items(), key=lambda x: (-x[1][0], x[0])):
        if all(end < a or b < at for a, b, _, _ in found):
            found.append((at, end, max(at - place, 0), n))
    return [(first, n) for _, _, first, n in found]


def quotations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Notices whose merged votes hold enough pairs in order."""
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            votes = [(at, at - line["diagonal"]) for line in r["lines"] for at in line["places"]]
            rows += [(r["row"], r["label"], False, first, n / r["pairs"]) for first, n in in_order(votes) if n >= COVER * r["pairs"]]
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.int64(), pa.string(), pa.bool_(), pa.int64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["row", "label", "phrase", "first_word", "cover"])


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with n_words and matches: an array of (label, phrase, first_word, cover), in order of place.

    A phrase matches where all its words stand in a row; a notice where most of its
    word pairs do, in order. Null and empty texts have no words and no matches. Repeated rows
    are each scanned.
    """
    spark = docs.sparkSession
    numbered = stage(docs.drop("n_words", "matches").withColumn(ROW, F.monotonically_increasing_id()), new_run_dir(spark, "texts"))
    paired = word_pairs(numbered.select(F.col(ROW).alias("row"), F.col(text).alias("text")))
    votes = paired.select("row", F.posexplode("pairs").alias("at", "pair")).join(F.broadcast(templates(spark)), "pair")
    votes = votes.withColumn("diagonal", F.col("at") - F.col("place"))
    keys = ["row", "template", "label", "phrase", "pairs"]
    diagonals = votes.groupBy(*keys, "diagonal").agg(F.count("*").alias("votes"), F.collect_list(F.when(~F.col("phrase"), F.col("at"))).alias("places"))
    whole = diagonals.where("phrase and votes = pairs").select("row", "label", "phrase", F.col("diagonal").alias("first_word"), F.lit(1.0).alias("cover"))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > SLACK, F.lit(True)).cast("int")
    merged = diagonals.where("not phrase").withColumn("apart", apart).withColumn("match", F.sum("apart").over(along))
    notices = merged.groupBy(*keys, "match").agg(F.sum("votes").alias("votes"), F.collect_list(F.struct("diagonal", "places")).alias("lines"))
    notices = notices.where(F.col("votes") >= COVER * F.col("pairs")).select("row", "label", "pairs", "lines")
    notices = notices.mapInArrow(quotations, "row bigint, label string, phrase boolean, first_word bigint, cover double")
    found = whole.union(notices).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first_word", "label", "phrase", "cover"))).alias("matches"))
    counted = paired.select("row", "n_words").join(found, "row", "left")
    none = F.array().cast(found.schema["matches"].dataType)
    return numbered.join(counted.withColumnRenamed("row", ROW), ROW).withColumn("matches", F.coalesce("matches", none)).drop(ROW)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that each document under `root` names or quotes."""
    found = scan_licenses(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"))
    base = F.filter("matches", lambda m: m["phrase"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    places = F.transform(base, lambda m: m["first_word"].cast("bigint"))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["cover"])), F.lit(0.0)).alias("score"),
    )
