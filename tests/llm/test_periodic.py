"""Runs of words against a search over all periods. The texts are made up for these tests."""

import random

import pyarrow as pa

from tickboard.llm.periodic import collapse_runs, find_runs
from tickboard.llm.words import AS_IS, NOT_SPACE, utf8, words_of

R = random.Random(3)


def runs(words):
    """All runs of six words and four periods or more, by trying each period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            within = any(period % q == 0 and s <= start and start + length <= s + n for s, n, q in found)
            if length >= max(6, 4 * period) and not within:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def texts(n):
    for _ in range(n):
        words, letters = [], "abcd"[: R.randint(1, 4)]
        for _ in range(R.randint(0, 12)):
            words += R.choices(letters, k=R.randint(1, 5)) * R.randint(1, 7) + R.choices("abcdefgh", k=R.randint(0, 3))
        yield " ".join(words)


def test_runs_are_those_of_all_periods():
    for _ in range(200):
        batch = list(texts(6))
        found = find_runs(words_of(*utf8(pa.array(batch)), NOT_SPACE, AS_IS))
        assert [found.get(i, []) for i in range(len(batch))] == [runs(t.split()) for t in batch]


def test_texts_keep_one_period_of_each_run(spark):
    loop = " ".join(R.choices(["yes", "no", "Yes"], k=999))
    rows = [None, "", " \n", "one  two\n", "so " * 6, "so " * 5, "a b\nA b a b a b a b a b c", f"start {' '.join([loop] * 5)} end", "so " * 6]
    docs = spark.createDataFrame([(None if i == 3 else i, t, "x", "y") for i, t in enumerate(rows)], "doc_id int, text string, N_Words string, row string")
    found = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert [found[i].collapsed for i in (0, 1, 2, None, 4, 5, 6, 8)] == ["", "", "", "one two", "so", "so so so so so", "a b A b a c", "so"]
    assert found[7].runs[-1].period <= 999 and (1, 4995, 999) in [tuple(r) for r in found[7].runs]
    assert found[4].n_words == 6 and found[4].row == "y" and len(found) == len(rows)
    assert collapse_runs(docs.limit(0)).count() == 0
