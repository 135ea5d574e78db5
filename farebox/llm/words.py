"""Vectorised words and word shingles of whole texts, one Arrow batch at a time.

A word is a run of characters other than space and the five control characters
tab to carriage return. All of them are single bytes in UTF-8, so words are
found on the raw bytes of an Arrow string column without decoding it. Work goes
in slices of about ``SLICE_BYTES``, so memory stays bounded however many texts a
batch holds; a single text is never cut.

Word hashes are 64-bit polynomial hashes over random byte values with a final
mix; equal words have equal hashes in every process, on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.RandomState(20250101).randint(1, 1 << 62, 256).astype(np.uint64)
_LOWER_BYTES = np.arange(256, dtype=np.uint8)
_LOWER_BYTES[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> _U64(30))
    h = h * _U64(0xBF58476D1CE4E5B9)
    h ^= h >> _U64(27)
    h *= _U64(0x94D049BB133111EB)
    h ^= h >> _U64(31)
    return h


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, SLICE_BYTES + (1 << 18))
        table = np.full(size, base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table


@dataclass
class Words:
    """Words of consecutive texts: word ``i`` is ``data[start[i]:end[i]]``.

    Words of text ``t`` are those from ``first[t]`` up to ``first[t + 1]``.
    """

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash per word, with A-Z folded to a-z if ``lower``."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        n = len(self.data)
        values = (_BYTE_VALUES[_LOWER_BYTES] if lower else _BYTE_VALUES)[self.data]
        values *= _power_table(_BASE, n)[:n]
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(values, out=total[1:])
        spread = (total[self.end] - total[self.start]) * _power_table(_BASE_INVERSE, n)[self.start]
        return mix(spread)


def text_column(column: pa.Array | pa.ChunkedArray) -> pa.LargeStringArray:
    """The column as one array of 64-bit offsets, with nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.cast(pa.large_string()).fill_null("")


def slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first text, end text, bytes, text offsets) for slices of bounded size."""
    texts = text_column(column)
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1
        to = min(max(to, at + 1), len(texts))
        yield at, to, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def split_words(data: np.ndarray, text_start: np.ndarray) -> Words:
    """Find the words of the texts that start at ``text_start`` (its last entry is the end)."""
    n = len(data)
    if not n:
        nothing = np.zeros(0, np.int64)
        return Words(data, text_start, nothing, nothing, np.zeros(len(text_start), np.int64))
    inside = ~_IS_SPACE[data]
    cut = np.zeros(n + 1, bool)  # a text begins here, so no word reaches across
    cut[text_start] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | cut[1:n]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | cut[1:n]
    start = np.flatnonzero(opens)
    return Words(data, text_start, start, np.flatnonzero(closes) + 1,
                 np.searchsorted(start, text_start))


def words_of(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, Words]]:
    """Yield (first text, end text, words) for slices of the column's texts."""
    for at, to, data, text_start in slices(column):
        yield at, to, split_words(data, text_start)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive entries (runs may cross texts; see callers)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += hashes[k:k + n] * _U64(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64))
    return mix(total)


def shingle_sets(words: Words, size: int, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each text: (sorted hashes, first entry per text).

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    hashes, first, counts = words.hashes(lower), words.first, words.counts
    runs = window_hashes(hashes, size)
    n_grams = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(n_grams)])
    owner = np.repeat(np.arange(len(counts)), n_grams)
    at = first[:-1][owner] + np.arange(len(owner)) - begin[:-1][owner]
    grams = runs[np.minimum(at, len(runs) - 1)] if len(runs) else np.zeros(len(at), np.uint64)
    for t in np.flatnonzero((counts > 0) & (counts < size)):
        whole = window_hashes(hashes[first[t]:first[t + 1]], int(counts[t]))
        grams[begin[t]] = mix(whole + _U64(counts[t]))[0]
    for t in range(len(counts)):
        grams[begin[t]:begin[t + 1]].sort()
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[fresh], np.concatenate([[0], np.cumsum(fresh)])[begin]
