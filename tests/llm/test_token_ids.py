"""Token ids, token files and full sequences against encoding each text whole. The texts are made up for these tests."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tickboard.llm.encoding import Encoder
from tickboard.llm.histogram_packing import pack_by_histogram, shortest_pack_first
from tickboard.llm.token_files import read_token_files, write_token_files
from tickboard.llm.words import utf8
from tickboard.session import new_run_dir

R = random.Random(11)
BITS = ["a", "B", " ", "  ", "\n", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endof", "text|>", "é", "é", "'s", "12", "!?", " ", "<", "|", ">", "你", "word"]
TEXTS = [None, "", "", " ", "some words " * 3000, *("".join(R.choices(BITS, k=R.randint(0, 300))) for _ in range(60))]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole(path, text):
    return Encoder(path).tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_those_of_whole_texts(name):
    code = Encoder(tokenizer(name))
    for _ in range(20):
        texts = ["".join(R.choices(BITS, k=R.randint(0, 12))) for _ in range(300)]
        ids, at = code.encode(*utf8(pa.array(texts)))
        want = code.tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [e.ids for e in want]


def test_token_files_give_back_what_went_in(spark):
    path = tokenizer("byte_bpe_50k.json")
    rows = [(None if i % 9 == 0 else i // 2, t, "p") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, Path string")
    found = read_token_files(write_token_files(docs, new_run_dir(spark, "tokens"), path, end_id=2)).orderBy("start").collect()
    order = lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())
    at = 0
    for (doc_id, text, _), r in zip(sorted(rows, key=order), found, strict=True):
        ids = whole(path, text) + [2]
        assert (r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (doc_id, at, len(ids), ids)
        at += len(ids)
    assert read_token_files(write_token_files(docs.limit(0), new_run_dir(spark, "tokens"), path, end_id=2)).count() == 0


def test_full_sequences_hold_every_document_once(spark):
    path = tokenizer("word_bpe_49k.json")
    docs = spark.createDataFrame([(i, t, "p") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, Size string").repartition(5)
    packed, sequences = defaultdict(dict), defaultdict(list)
    for r in pack_by_histogram(docs, path, end_id=2, length=256).collect():
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        packed[r.doc_id][r.start] = r
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids = np.array(whole(path, text) + [2], "<u4")
        assert b"".join(r.ids for _, r in sorted(packed[i].items())) == ids.tobytes()
        assert {r.doc_tokens for r in packed[i].values()} == {len(ids)}
    sizes = []
    for spans in sequences.values():
        spans.sort()
        assert [a for a, _ in spans] == [0, *(a + n for a, n in spans[:-1])]
        sizes.append(sum(n for _, n in spans))
    rest = Counter(n for n in sizes if n < 256)
    assert max(sizes) <= 256 and all(k == 1 and n & (n - 1) == 0 for n, k in rest.items())
    assert pack_by_histogram(docs.limit(0), path, end_id=2).count() == 0


def test_packs_are_filled_by_counts_alone():
    counts = {4096: 10**9, 3000: 7 * 10**8, 900: 10**9 + 1, 7: 12 * 10**9, 1: 5}
    moves = shortest_pack_first(counts, 4096)
    assert len(moves.size) < 10_000
    longest = moves.find(np.array([4096]), np.array([0]), np.array([10**9 - 1]))
    assert moves.take[longest] == 4096
