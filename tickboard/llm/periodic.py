"""Stretches of a text that repeat themselves: loops of generated text, pasted menus, stuck keys.

A run is a stretch of consecutive words that repeats with a smallest period and
can't be extended. Each run holds copies of a Lyndon word, a word smaller than all
of its own endings, in one of two opposite orders of the vocabulary. So it is enough
to know, for both orders, the longest Lyndon word that starts at each place.

These come from the first phase of a suffix sorter that works by groups. At first, a
group holds the places of equal words. From the highest group down, each place lends
its Lyndon word to the nearest place before it that is in a lower group, whose own
word grows by it. In the end, a group holds the places of equal Lyndon words. Equal
ones side by side are the core of a run, and comparing words on both sides gives its ends.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickboard.llm.columns import with_text_columns
from tickboard.llm.words import AS_IS, NOT_SPACE, Words, mixed, words_of

_STEP = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def lyndon_groups(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The length of the longest Lyndon word at each place, and a group number that equal ones share.

    Zeros separate texts; the first and the last element are zeros.
    """
    n, most = len(text), int(text.max())
    group = text.tolist()
    members: list[list[int]] = [[] for _ in range(most + 1)]
    for i, g in enumerate(group):
        members[g].append(i)
    size = [1] * (most + 1)
    above, below = list(range(1, most + 2)), list(range(-1, most))
    # The place itself, or, once its group is done, one before it.
    open_place = list(range(n))
    top = most
    while top:
        done = [i for i in members[top] if group[i] == top]
        for i in done:
            open_place[i] = i - 1
        lent: dict[int, int] = defaultdict(int)
        for i in done:
            j = i - 1
            while open_place[j] != j:
                open_place[j] = j = open_place[open_place[j]]
            if group[j]:
                lent[j] += 1
        grown = defaultdict(list)
        for j, times in lent.items():
            grown[times, group[j]].append(j)
        # Right above the old group, and there higher the more words were added.
        for times, old in sorted(grown, reverse=True):
            new, places = len(size), grown[times, old]
            size.append(size[old] + times * size[top])
            members.append(places)
            above.append(above[old])
            below.append(old)
            if above[old] < new:
                below[above[old]] = new
            above[old] = new
            for j in places:
                group[j] = new
        top = below[top]
    return np.array(size)[group], np.array(group)


def _repetitive(words: Words, times: int, least: int) -> list[tuple[int, int]]:
    """Stretches of words that hold all runs; most texts have none.

    Within a run, any `k` words in a row recur no further off than its period.
    """
    k = min(max(least, times * q) - 2 * q + 1 for q in range(1, least + 1))
    first, n = words.first, len(words.hashes)
    if n < least:
        return []
    text = np.repeat(np.arange(len(first) - 1), words.counts())
    key = mixed(text.astype(np.uint64))[: n - k + 1].copy()
    for j in range(k):
        key = key * _STEP + words.hashes[j : n - k + 1 + j]
    at = np.flatnonzero(text[: n - k + 1] == text[k - 1 :])
    at = at[np.argsort(key[at], kind="stable")]
    gap = np.where(np.diff(key[at]) == 0, np.diff(at), n)
    near = np.full(n + 1, n)
    near[at] = np.minimum(np.append(gap, n), np.append(n, gap))
    place = np.flatnonzero(near < n)
    while len(place):
        new = np.append(True, (np.diff(place) > 1) | (np.diff(text[place]) > 0))
        begins = np.flatnonzero(new)
        long = np.diff(np.append(begins, len(place))) + k - 1
        keep = (np.maximum(near[place] * times, least)) <= np.repeat(long, np.diff(np.append(begins, len(place))))
        if keep.all():
            return list(zip(place[begins].tolist(), (place[begins] + long).tolist()))
        place = place[keep]
    return []


def find_runs(words: Words, times: int = 4, least: int = 6) -> dict[int, list[tuple[int, int, int]]]:
    """Runs of each text that has any: (start, length, period), in this order.

    Runs are at least `least` words and `times` periods long; `times` is 3 or more.
    """
    stretches = _repetitive(words, times, least)
    if not stretches:
        return {}
    parts = [np.zeros(1, np.int64)]
    _, rank = np.unique(np.concatenate([words.hashes[a:b] for a, b in stretches]), return_inverse=True)
    ends = np.cumsum([b - a for a, b in stretches])
    for r in np.split(rank + 1, ends[:-1]):
        parts += [r, np.zeros(1, np.int64)]
    low = np.concatenate(parts)
    place = np.concatenate([np.append(np.arange(a, b), -1) for a, b in stretches])
    place = np.append(-1, place)
    same, bounds = words.hashes.tolist(), words.first.tolist()
    found: dict[int, set] = defaultdict(set)
    for order in (low, np.where(low > 0, low.max() + 1 - low, 0)):
        size, group = lyndon_groups(order)
        i = np.arange(len(size))
        follows = group[np.minimum(i + size, len(i) - 1)] == group
        copied = group[np.maximum(i - size, 0)] == group
        for head in np.flatnonzero((group > 0) & follows & ~copied).tolist():
            q, g = int(size[head]), group[head]
            last = head + q
            while group[last + q] == g:
                last += q
            if last + q - head < (times - 1) * q:
                continue
            start, end = int(place[head]), int(place[head]) + last + q - head
            text = int(np.searchsorted(words.first, start, side="right")) - 1
            while start > bounds[text] and same[start - 1] == same[start - 1 + q]:
                start -= 1
            while end < bounds[text + 1] and same[end] == same[end - q]:
                end += 1
            if end - start >= max(least, times * q):
                found[text].add((start - bounds[text], end - start, q))
    return {text: sorted(runs, key=lambda r: (r[0], r[2])) for text, runs in found.items()}


def collapse_runs(docs: DataFrame, text: str = "text", times: int = 4, least: int = 6) -> DataFrame:
    """Documents with their runs, and their text with one period left of each.

    Adds n_words, runs (start, length and period in words, by start and period) and
    collapsed: all words but those that any run holds after its first period, with
    single spaces between them. Words are separated by ASCII white space, and case
    counts. A run has at least `least` words and `times` periods (3 or more). Null and
    empty texts have no words. Every row is judged by itself, so repeated rows and null
    ids don't matter. Columns of `docs` with the added names are replaced.
    """

    def compute(data: np.ndarray, at: np.ndarray) -> list[pa.Array]:
        words = words_of(data, at, NOT_SPACE, AS_IS)
        runs = find_runs(words, times, least)
        raw, collapsed = data.tobytes(), []
        for i, (a, b) in enumerate(zip(at.tolist(), at[1:].tolist())):
            kept = raw[a:b].split()
            if i in runs:
                drop = np.zeros(len(kept), bool)
                for start, length, period in runs[i]:
                    drop[start + period : start + length] = True
                kept = [kept[j] for j in np.flatnonzero(~drop).tolist()]
            collapsed.append(b" ".join(kept))
        names = ("start", "length", "period")
        found = [[dict(zip(names, r)) for r in runs.get(i, [])] for i in range(len(at) - 1)]
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in names]))
        return [pa.array(words.counts(), pa.int64()), pa.array(found, kind), pa.array(collapsed, pa.string())]

    return with_text_columns(docs, text, f"n_words bigint, runs {RUNS}, collapsed string", compute)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document, the number of its runs, the one with most periods, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text")).drop("text")

    def stronger(a, b):
        x, y = a["length"] * b["period"], b["length"] * a["period"]
        earlier = (a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["period"] < b["period"]))
        return F.when((x > y) | ((x == y) & earlier), -1).otherwise(1)

    best = F.try_element_at(F.array_sort("runs", stronger), F.lit(1))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
