"""Hash the words of whole Arrow batches of text with numpy.

A batch of texts is one buffer of UTF-8 bytes, so words, their hashes and their shingles
come from a handful of array operations instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Bits of a shingle's hash. Two different shingles of one pair of documents share a hash
#: with a probability of about words^2 / 2^50.
SHINGLE_BITS = 50
_ROWS_AT_ONCE = 1 << (64 - SHINGLE_BITS - 1)


class Words(NamedTuple):
    """Words of some texts in reading order: row of the text, first and last byte, hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the bounds of its rows; NULL counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return held[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most_bytes`` of text (at least one row)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    at = 0
    while at < batch.num_rows:
        base = ends[at - 1] if at else 0
        to = int(np.searchsorted(ends, base + most_bytes, "right"))
        to = min(max(to, at + 1), at + _ROWS_AT_ONCE, batch.num_rows)
        yield batch.slice(at, to - at)
        at = to


class WordHasher:
    """Splits texts at given bytes and hashes each word.

    ``breaks`` are the bytes between words; ``fold`` lower-cases A-Z. The hash is a
    polynomial over the word's bytes, taken from running sums, so its cost does not depend
    on the number of words.
    """

    _BASE = 0x9E3779B97F4A7C15

    def __init__(self, breaks: bytes = WHITE_SPACE, fold: bool = True):
        self.is_break = np.zeros(256, bool)
        self.is_break[list(breaks)] = True
        self.values = np.random.default_rng(7).integers(1, 1 << 63, 256, np.int64).astype(np.uint64)
        if fold:
            self.values[65:91] = self.values[97:123]
        self.powers = self.inverse = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            size = max(size, 1 << 20)
            for name, base in (("powers", self._BASE), ("inverse", pow(self._BASE, -1, 1 << 64))):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors))

    def words(self, data: np.ndarray, bounds: np.ndarray) -> Words:
        if not len(data):
            none = np.empty(0, np.int64)
            return Words(none, none, none, none.astype(np.uint64))
        self._grow(len(data))
        inside = ~self.is_break[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = bounds[:-1][bounds[:-1] < len(data)]
        first[edges] = inside[edges]  # a text's end also ends its last word
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:]
        start, end = np.flatnonzero(first), np.flatnonzero(last)
        self.sums = np.cumsum(self.values[data] * self.powers[:len(data)])
        return Words(np.searchsorted(bounds, start, "right") - 1, start, end, self._hashes(start, end))

    def _hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        before = np.where(start > 0, self.sums[np.maximum(start, 1) - 1], np.uint64(0))
        return mixed((self.sums[end] - before) * self.inverse[start])

    def beginnings(self, words: Words, length: int) -> np.ndarray:
        """Hashes of the first ``length`` bytes of the words that :meth:`words` found last."""
        return self._hashes(words.start, np.minimum(words.start + length - 1, words.end)) ^ np.uint64(length)


def shingles(words: Words, rows: int, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row as (row, hash), sorted by both.

    A shingle is ``width`` consecutive words; a row with fewer words has its whole sequence
    as its only shingle, a row without words has none.
    """
    places = mixed(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    counts = np.bincount(words.row, minlength=rows)
    found_rows, found = [], []
    if len(words.row) >= width:
        many = len(words.row) - width + 1
        whole = words.row[:many] == words.row[width - 1:]
        total = np.zeros(many, np.uint64)
        for i in range(width):
            total += words.hash[i:i + many] * places[i]
        found_rows.append(words.row[:many][whole])
        found.append(total[whole])
    short = counts[words.row] < width
    if short.any():
        row, hashes = words.row[short], words.hash[short]
        starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        place = np.arange(len(row)) - np.repeat(starts, np.diff(np.r_[starts, len(row)]))
        found_rows.append(row[starts])
        found.append(np.add.reduceat(hashes * places[place], starts) + counts[row[starts]].astype(np.uint64))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    kept = np.uint64(SHINGLE_BITS)
    keys = (np.concatenate(found_rows).astype(np.uint64) << kept) | (mixed(np.concatenate(found)) >> np.uint64(64 - SHINGLE_BITS))
    keys.sort()
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]]
    return (keys >> kept).astype(np.int64), keys & np.uint64((1 << SHINGLE_BITS) - 1)
