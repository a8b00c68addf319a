"""Words and word shingles of whole text columns, as NumPy arrays.

Texts arrive in tasks as Arrow columns. All texts of a batch are read as one
run of UTF-8 bytes, so each step below is one NumPy call for the whole batch
instead of Python work per text or per word. A word is known by a 64-bit hash
of its bytes; two different words share one with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; a longer text is still handled whole.
CHUNK_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C13)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 2**64))
_SHINGLE_STEP = np.uint64(0xD1342543DE82EF95)

#: For bytes.translate: A-Z in lower case, all else as it is.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: For bytes.translate: all as it is.
AS_IS = bytes(range(256))
#: Digits, letters and everything outside ASCII are 1, the rest 0.
ALPHANUMERIC = bytes(c > 127 or chr(c).isalnum() for c in range(256))
#: Everything but ASCII white space.
NOT_SPACE = bytes(c not in (9, 10, 11, 12, 13, 32) for c in range(256))


@dataclass
class Words:
    """Words of several texts: the words of text i are those from first[i] up to first[i + 1]."""

    first: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, with n + 1 offsets; null texts are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def chunks(batch: pa.RecordBatch, text: str, most: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with about `most` bytes of text, each with its bytes and offsets."""
    data, at = utf8(batch.column(text))
    i = 0
    while i < len(batch):
        j = max(i + 1, int(np.searchsorted(at, at[i] + most, side="right")) - 1)
        yield batch.slice(i, j - i), data[at[i] : at[j]], at[i : j + 1] - at[i]
        i = j


_powers: dict[int, np.ndarray] = {}


def _power(step: np.uint64, n: int) -> np.ndarray:
    """The first n powers of a step, kept from call to call."""
    known = _powers.get(int(step))
    if known is None or len(known) < n:
        known = np.full(max(n, CHUNK_BYTES + 1), step, np.uint64)
        known[0] = 1
        known = _powers[int(step)] = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def translated(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each data[start[i]:end[i]], whatever lies around it."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    values = data.astype(np.uint64)
    values += np.uint64(1)
    values *= _power(_STEP, n)
    np.cumsum(values, out=sums[1:])
    found = sums[end]
    found -= sums[start]
    found *= _power(_STEP_BACK, n + 1)[start]
    found += (end - start).astype(np.uint64)
    return mixed(found)


def words_of(data: np.ndarray, at: np.ndarray, kind: bytes = ALPHANUMERIC, case: bytes = LOWER) -> Words:
    """Words of the texts data[at[i]:at[i + 1]], by default with A-Z in lower case: longest runs of bytes of a kind."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = translated(data, kind)
    change = inside.copy()
    change[1:] ^= inside[:-1]
    edges = np.flatnonzero(change)
    start, end = edges[::2], edges[1::2]
    # Two texts that touch within a word: the word ends with the first text.
    cut = at[1:-1]
    cut = np.unique(cut[(cut > 0) & inside[cut] & inside[cut - 1]])
    if len(cut):
        start = np.sort(np.concatenate([start, cut]))
        end = np.sort(np.concatenate([end, cut]))
    return Words(np.searchsorted(start, at), span_hashes(translated(data, case), start, end), start, end)


def shingles_of(words: Words, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words within a text, and the text of each, in order of place.

    With `short`, a text of fewer words, but not none, has one shingle of all its words.
    """
    n = words.counts()
    text = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(text)) - words.first[text]
    whole = place + size <= n[text]
    if short:
        whole |= (place == 0) & (n[text] < size)
    at = np.flatnonzero(whole)
    text = text[at]
    left = n[text] - place[at]
    total = words.hashes[at].copy()
    last = len(words.hashes) - 1
    for k in range(1, size):
        total *= _SHINGLE_STEP
        following = words.hashes[np.minimum(at + k, last)]
        total += np.where(left > k, following, np.uint64(0)) if short else following
    return mixed(total), text
