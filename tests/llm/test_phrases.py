"""Phrase counts and scores against a count of all phrases. The texts are made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tickboard.llm import phrases

R = random.Random(7)
LINE = "new york city is big"


def expected(rows, least, most):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", low):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            for size in range(1, 6):
                counts[lang].update(tuple(w[i : i + size]) for i in range(len(w) - size + 1))
    out = []
    for lang, c in counts.items():
        candidates = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        parts = lambda p: {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}
        covered = {q for p, a in candidates.items() for q in parts(p) if a >= c[q]}
        ranked = []
        for p in candidates.keys() - covered:
            a = c[p]
            score, k = min((1000 * a * total[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:most]):
            out.append((lang, i + 1, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def texts():
    vocabulary = ["a", "b", "C", "ä", "Ä", "É", "the", "THE", "x y", "1"]
    for _ in range(60):
        words = R.choices(vocabulary, k=R.randint(0, 50))
        yield R.choice(["en", "de", None]), "".join(w + R.choice([" ", " ", "  ", "\t", ", ", "\n", "!"]) for w in words)
    yield from [("en", None), ("en", ""), ("fr", " \t"), ("fr", "one")]
    yield from [("en", f"{LINE}. {LINE.upper()}")] * 40
    yield "de", "so so " * 20_000


@pytest.mark.parametrize("group, known", [(1 << 21, 5_000_000), (500, 5_000_000), (20, 0)])
def test_phrases_are_those_of_a_full_count(spark, monkeypatch, group, known):
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", group)
    monkeypatch.setattr(phrases, "KNOWN_WORDS", known)
    rows = list(texts())
    docs = spark.createDataFrame([(lang, text, "w", 1) for lang, text in rows], "lang string, text string, word string, N int")
    found = sorted(tuple(r) for r in phrases.collocations(docs, least=10, most=50).collect())
    assert found == expected(rows, 10, 50)


def test_no_phrases_without_frequent_words(spark):
    docs = spark.createDataFrame([("en", "all of these are rare")], "lang string, text string")
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(docs.limit(0)).count() == 0
