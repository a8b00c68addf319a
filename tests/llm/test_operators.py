"""The corpus operators on small tables with odd rows, against brute-force versions. All texts are made up for these tests."""

import os
import pathlib
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickboard.llm import language_model
from tickboard.llm.decontamination import mark_benchmark
from tickboard.llm.language_model import score_language
from tickboard.llm.licenses import scan_licenses
from tickboard.llm.near_duplicates import REGISTERS, SKETCHES, band_keys, near_duplicate_groups
from tickboard.llm.neighbours import nearest
from tickboard.llm.packing import pack_documents
from tickboard.llm.quality import fit, own_features
from tickboard.llm.repeats import remove_repeats
from tickboard.llm.warc import read_archives, write_archives
from tickboard.llm.words import utf8
from tickboard.session import new_run_dir, work_root

DOCS = "doc_id bigint, text string, row string, n_words string, kept string"
R = random.Random(5)
VOCABULARY = ["".join(R.choices("abcdefghijklmnopqrstuvwxyzäß", k=R.randint(1, 9))) for _ in range(400)]


def words(n):
    return R.choices(VOCABULARY, k=n)


def frame(spark, texts):
    """Texts with ids from 0, and columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "r", "w", "k") for i, t in enumerate(texts)], DOCS)


SHARED = " ".join(words(60))
LONG = " ".join(words(30_000))
TEXTS = [None, "", " \n ", "one", SHARED, SHARED, f"{words(1)[0]} {SHARED} ends", " ".join(words(80)), "ab" * 300, LONG]


def edited(text, n):
    """Copies of a text, each with one or two letters changed, and some cut off."""
    for _ in range(n):
        copy = list(text)
        for _ in range(R.randint(1, 2)):
            copy[R.randrange(len(copy))] = R.choice("xyz")
        yield "".join(copy)[R.choice([0, 0, 33]) : R.choice([len(copy), 410])]


@pytest.mark.parametrize("texts", [[], TEXTS, list(edited(" ".join(words(110)), 60))])
def test_repeats_go_to_the_byte(spark, texts):
    found = {r.doc_id: r for r in remove_repeats(frame(spark, texts)).collect()}
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + 200] for b in raw for i in range(len(b) - 199))
    assert len(found) == len(texts)
    for i, b in enumerate(raw):
        gone = np.zeros(len(b), bool)
        for at in range(len(b) - 199):
            if seen[b[at : at + 200]] > 1:
                gone[at : at + 200] = True
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        want = (len(b), int(gone.sum()), spans, bytes(np.frombuffer(b, np.uint8)[~gone]), "r")
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, bytes(found[i].kept), found[i].row) == want


def test_benchmark_words_are_hit(spark):
    passage = words(14)
    texts = [None, "", " ".join(words(9) + passage[:12] + words(3)), " ".join(passage[:9]), f"x {passage[0]} TINY item; y", LONG]
    items = [(1, " ".join(passage)), (2, "tiny Item"), (3, None), (4, "!"), (None, " ".join(passage[1:12])), (1, " ".join(passage))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in mark_benchmark(frame(spark, texts), benchmark).collect()}
    assert rows == {0: (0, 0, []), 1: (0, 0, []), 2: (24, 12, [1]), 3: (9, 0, []), 4: (5, 2, [2]), 5: (30_000, 0, [])}
    assert mark_benchmark(frame(spark, texts), benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0
    assert mark_benchmark(frame(spark, []), benchmark).count() == 0


def test_benchmark_passes_run_one_after_the_other(spark, monkeypatch):
    items = [words(12) for _ in range(8)]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id bigint, text string")
    docs = frame(spark, [None, *(" ".join(["so", *x, "on"]) for x in items)])
    monkeypatch.setattr("tickboard.llm.decontamination.PASS_WINDOWS", 8)
    marked = mark_benchmark(docs, benchmark)
    assert marked._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    rows = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.row) for r in marked.collect()}
    assert rows == {0: (0, 0, [], "r")} | {i + 1: (14, 12, [i], "r") for i in range(8)}


def test_near_duplicates_are_those_of_all_pairs(spark):
    texts = [None, "", "two words", "Two WORDS", LONG, LONG + " more"]
    for _ in range(12):
        start = words(120)
        for _ in range(6):
            copy = list(start)
            for _ in range(R.randint(0, 6)):
                copy[R.randrange(len(copy))] = R.choice(VOCABULARY)
            texts.append(" ".join(copy))
    # One large group around the threshold, of which a third shares a passage.
    start, passage = words(100), words(12)
    for i in range(250):
        copy = list(start) + passage * (i % 3 == 0)
        for _ in range(R.randint(0, 5)):
            copy[R.randrange(len(copy))] = R.choice(VOCABULARY)
        texts.append(" ".join(copy[: R.randint(85, 112)]))
    sets = []
    for t in texts:
        w = re.findall(r"\w+", (t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(frame(spark, texts)).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert near_duplicate_groups(frame(spark, [])).count() == 0


def test_licenses(spark):
    notice = "permission is hereby granted free of charge to any person getting a copy of this software and associated documentation files"
    texts = [None, "", "The MIT License, or: Apache\nlicense. mit license", "mit and license", "GNU general public license", notice, LONG]
    rows = {r.doc_id: (r.n_words, [(m.label, m.first_word) for m in r.matches]) for r in scan_licenses(frame(spark, texts)).collect()}
    assert rows[0] == rows[1] == (0, [])
    assert rows[2] == (8, [("mit", 1), ("apache", 4), ("mit", 6)])
    assert rows[3][1] == [] and rows[4][1] == [("gpl", 0)] and rows[5][1] == [("mit-notice", 0)] and rows[6][0] == 30_000
    assert scan_licenses(frame(spark, [])).count() == 0


def test_license_notices_are_quoted_in_order(spark):
    notice = "you may not use this file except in compliance with the license you may obtain a copy of the license at"
    pairs = [" ".join(notice.split()[i : i + 2]) for i in range(20)]
    short = "the license\n" * 7
    texts = [short, "\n".join(reversed(pairs)), short + notice + "\n" + short, f"{notice} here {notice}", notice.replace("use this", "use or copy this")]
    rows = {r.doc_id: [(m.label, m.first_word, m.cover) for m in r.matches] for r in scan_licenses(frame(spark, texts)).collect()}
    assert rows[0] == rows[1] == []
    assert rows[2] == [("apache-notice", 14, 1.0)]
    assert rows[3] == [("apache-notice", 0, 1.0), ("apache-notice", 22, 1.0)]
    assert rows[4] == [("apache-notice", 0, 0.95)]


def test_language_scores_leave_the_document_out(spark):
    rows = {r.doc_id: r for r in score_language(frame(spark, [None, "", "a b a b", "a b c", "q"])).collect()}
    assert rows[0].log_score is None and rows[1].n_words == 0
    # Of eight words, "a" and "b" stand once outside of the first text, where "b" follows "a" each time.
    assert rows[2].n_words == 4 and rows[2].n_seen == 2
    assert rows[2].log_score == pytest.approx((np.log(1 / 8) + 2 * np.log(1) + np.log(0.4 / 8)) / 4)
    assert rows[4].log_score == pytest.approx(np.log(1 / 8))
    assert score_language(frame(spark, [])).count() == 0


def test_language_scores_add_up_over_parts_and_write_little(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PART_BYTES", 20_000)
    monkeypatch.setattr(language_model, "RANGE_BYTES", 50_000)
    # Random words made up for the test.
    picked = np.random.default_rng(5).zipf(1.3, (400, 300)) % 3000
    texts = [" ".join(f"w{i}" for i in row) for row in picked]
    folder = pathlib.Path(work_root(spark).removeprefix("file:"))
    before = set(folder.iterdir())
    rows = {r.doc_id: r for r in score_language(frame(spark, texts)).collect()}
    written = sum(f.stat().st_size for new in set(folder.iterdir()) - before for f in new.rglob("*.parquet"))
    assert written < 1.5 * sum(map(len, texts))
    words, pairs = Counter(picked.ravel().tolist()), Counter(p for row in picked.tolist() for p in zip(row, row[1:]))
    for doc in (0, 399):
        row = picked[doc].tolist()
        own, own_pairs = Counter(row), Counter(zip(row, row[1:]))
        alone = lambda w: max(words[w] - own[w], 1) / picked.size
        others = {p: pairs[p] - own_pairs[p] for p in own_pairs}
        logs = [np.log(alone(row[0]))]
        logs += [np.log(others[v, w] / (words[v] - own[v]) if others[v, w] else 0.4 * alone(w)) for v, w in zip(row, row[1:])]
        assert rows[doc].n_seen == sum(others[p] > 0 for p in zip(row, row[1:]))
        assert rows[doc].log_score == pytest.approx(np.mean(logs))


def test_archives_return_what_went_in(spark):
    pages = [(1, "u", "<p>ä</p>"), (2, None, "<p>ä</p>"), (3, "u\r\nv", None), (4, "u", ""), (5, "u", "x\r\n\r\ny" * 50_000), (None, "u", "z")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    rows = {r.page_id: r for r in read_archives(write_archives(table, new_run_dir(spark, "warc"))).collect()}
    assert {k: r.refers_to for k, r in rows.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, None: None}
    for page_id, _, html in pages:
        assert rows[page_id].payload_bytes == len((html or "").encode())
        assert rows[page_id].record_type == "revisit" or bytes(rows[page_id].payload).decode() == (html or "")
    assert read_archives(write_archives(table.limit(0), new_run_dir(spark, "warc"))).count() == 0


def test_neighbours(spark):
    x = np.random.default_rng(3).normal(size=(1500, 16))
    x[300:700] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2100, [0.0] * 16), (2200, [float("nan")] * 16), (2300, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {}
    for r in nearest(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 1500, 100))
    hits = 0
    for q, got in found.items():
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        far[q] = np.inf
        hits += len(set(got) & set(np.lexsort((np.arange(len(x)), far))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)
    repeated = table.union(table).union(spark.createDataFrame([(100, [1e6] * 16)], table.schema))
    assert nearest(repeated, F.col("vec_id") % 100 == 0).exceptAll(nearest(table, F.col("vec_id") % 100 == 0)).count() == 0
    assert nearest(table.limit(0), F.lit(True)).count() == 0


def test_leaves_that_outgrow_the_sample_are_split(spark, monkeypatch):
    monkeypatch.setattr("tickboard.llm.neighbours.SAMPLE_VECTORS", 60)
    x = np.random.default_rng(5).normal(size=(3000, 4))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    found = nearest(table, F.col("vec_id") % 100 == 0, trees=4, leaf=20, reach=6).collect()
    assert len(found) == 300
    hits = 0
    for r in found:
        far = np.sqrt(((x - x[r.query_id]) ** 2).sum(1))
        assert r.score == far[r.vec_id]
        hits += r.score <= np.sort(far)[10]
    assert hits >= 270


def test_packing_groups_pieces_without_their_ids(spark):
    texts = [(1, LONG), (1, LONG), (None, SHARED), (None, SHARED), (2, None), *((i, " ".join(words(i))) for i in range(3, 60))]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), length=256, with_ids=True)
    plan = packed._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert [line for line in plan if "FlatMapGroupsInPandas" in line and "ids#" not in line]
    assert "BroadcastHashJoin" in packed._jdf.queryExecution().sparkPlan().toString()
    taken, n_ends = {}, 0
    for r in packed.collect():
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        n_ends += r.ids[-4:] == (1).to_bytes(4, "little")
        taken.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert n_ends == len(texts)
    for spans in taken.values():
        spans.sort()
        assert [at for at, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        assert sum(n for _, n in spans) <= 256


def test_quality_of_texts_not_seen_before():
    good = lambda: "\n".join(" ".join(words(20)).capitalize() + "." for _ in range(R.randint(1, 6)))
    bad = lambda: "\n".join(" ".join(w + "%%" for w in words(20)) for _ in range(R.randint(1, 6)))
    texts = [good() for _ in range(60)] + [bad() for _ in range(30)]
    field = fit(*own_features(*utf8(pa.array(texts))), np.repeat([1, 0], [60, 30]))
    scores = field.scores(*utf8(pa.array([good() for _ in range(20)] + [bad() for _ in range(20)] + ["", None, LONG])))
    assert (scores[:20] > 0.5).all() and (scores[20:40] < 0.3).all() and ((scores >= 0) & (scores <= 1)).all()


def test_hashing_bands_takes_little_memory():
    class Classes:
        """Hands the task's function over, to be run here."""

        select = lambda self, *columns: self
        mapInArrow = lambda self, run, schema: run

    rows = 10 * SKETCHES
    raw = np.random.default_rng(2).integers(0, 256, (rows, 2 * REGISTERS)).astype(np.uint8)
    batch = pa.RecordBatch.from_pydict({"id": pa.array(range(rows)), "registers": pa.array([x.tobytes() for x in raw], pa.binary())})
    keys = lambda b: next(band_keys(Classes())(iter([b]))).column("key").to_pylist()
    some = keys(batch.slice(rows - 5))
    tracemalloc.start()
    try:
        found = keys(batch)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found[-len(some):] == some
    assert peak < 100e6
