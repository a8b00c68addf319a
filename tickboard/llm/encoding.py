"""Token ids of whole text columns, from a tokenizer file.

A tokenizer of this kind never joins characters across the start of white
space that follows other text, or across the end of a run of ASCII letters.
So a text's ids are those of its parts between such places, one after the
other. Strings that stand for special tokens are parts of their own, as the
tokenizer takes them out first. Most parts recur: each is encoded once per worker and looked up after
that, which gives the ids of encoding the text whole at a fraction of the cost.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np

from tickboard.llm.words import LOWER, span_hashes, translated

#: Parts that a worker remembers from one run of texts to the next; beyond it, it starts anew.
KNOWN_PARTS = 2_000_000

_SPACE, _LETTER, _MARK = 1, 2, 3
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_KIND[65:91] = _KIND[97:123] = _LETTER
_KIND[[c for c in range(33, 127) if not chr(c).isalnum() and c != 39]] = _MARK
_KINDS = _KIND.tobytes()


def part_starts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where the parts of the texts data[at[i]:at[i + 1]] start."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.int64)
    kind = translated(data, _KINDS)
    starts = np.zeros(n, bool)
    starts[1:] = (kind[1:] == _SPACE) & (kind[:-1] != _SPACE)
    # White space outside ASCII has two or three bytes and one of these first bytes.
    starts[2:] &= data[:-2] != 0xC2
    starts[3:] &= ~((data[:-3] >= 0xE1) & (data[:-3] <= 0xE3))
    starts[1:] |= (kind[1:] == _MARK) & (kind[:-1] == _LETTER)
    begin = at[:-1]
    starts[begin[begin < n]] = True
    return np.flatnonzero(starts)


class Encoder:
    """Encodes texts with a tokenizer file, without special tokens of its own."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.ignores_case = ids("A b") == ids("a b")
        self.ignores_space = ids("\n a  b") == ids("a b")
        special = sorted((t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile(b"|".join(map(re.escape, special))) if special else None
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.first = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _starts(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where parts start, with each special token of a text whole."""
        start = part_starts(data, at)
        if self.special is None:
            return start
        raw, found, i = data.tobytes(), [], 0
        while match := self.special.search(raw, i):
            a, b = match.span()
            # A match that begins in one text and ends in the next is none.
            inside = at[np.searchsorted(at, a, side="right")] >= b
            i = b if inside else a + 1
            if inside:
                found.append((a, b))
        if not found:
            return start
        begin, end = np.array(found).T
        last = np.searchsorted(begin, start, side="right") - 1
        whole = start[(last < 0) | (start >= end[last])]
        return np.unique(np.concatenate([whole, begin, end[end < len(data)]]))

    def _unknown(self, hashes: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.hashes, hashes)
        return (place == len(self.hashes)) | (np.append(self.hashes, np.uint64(0))[place] != hashes)

    def _learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        """Add parts, in order of their hashes, to those known."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        place = np.searchsorted(self.hashes, hashes)
        old = np.diff(self.first)
        self.ids = np.insert(self.ids, np.repeat(self.first[place], sizes), np.array([i for ids in found for i in ids], np.uint32))
        self.first = np.concatenate([[0], np.cumsum(np.insert(old, place, sizes))])
        self.hashes = np.insert(self.hashes, place, hashes)

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts data[at[i]:at[i + 1]] in one array, with n + 1 offsets."""
        start = self._starts(data, at)
        if len(start) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        end = np.append(start[1:], len(data))
        plain = data
        if self.ignores_case:
            # A letter before a byte outside ASCII may have an accent that comes as a character of its own.
            low = translated(data, LOWER)
            plain = np.where(np.append(data[1:], 0) < 128, low, data)
        begin = start
        if self.ignores_space:
            solid = np.flatnonzero(translated(data, _KINDS) != _SPACE)
            begin = np.minimum(np.append(solid, len(data))[np.searchsorted(solid, start)], end)
        hashes = span_hashes(plain, begin, end)
        order = np.argsort(hashes)
        ranked = hashes[order]
        new = np.append(True, ranked[1:] != ranked[:-1])
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(new) - 1
        distinct, sample = ranked[new], order[new]
        unknown = self._unknown(distinct)
        if len(self.hashes) + unknown.sum() > KNOWN_PARTS:
            self._forget()
            unknown = self._unknown(distinct)
        if unknown.any():
            raw, todo = data.tobytes(), sample[unknown]
            self._learn(distinct[unknown], [raw[a:b].decode("utf-8", "replace") for a, b in zip(begin[todo].tolist(), end[todo].tolist())])
        place = np.searchsorted(self.hashes, distinct)[which]
        first = self.first[place]
        sizes = self.first[place + 1] - first
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(first - total[:-1], sizes) + np.arange(total[-1])]
        return ids, total[np.searchsorted(start, at)]


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder per worker and file; a worker keeps what it has learnt for its next tasks."""
    return Encoder(path)
