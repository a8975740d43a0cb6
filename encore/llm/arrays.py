"""Texts of Arrow batches as numpy arrays: bytes, words, hashes and windows.

Operators that look at every word or byte of a corpus run inside
``mapInArrow``.  A batch is cut into pieces of bounded size, and the texts of a
piece are handled together as one byte array with the offsets of its
documents, so that no Python loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Every byte, with A-Z in lower case.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

PIECE_BYTES = 1 << 17

_random = np.random.default_rng(20011)
_SYMBOLS = _random.integers(1, 2**64, 256, dtype=np.uint64)
#: Odd numbers, so that they have inverses modulo 2**64.
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that all bits depend on all bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**-i`` modulo 2**64 for i < n."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, 1 << 16)
        both = []
        for b in (base, pow(base, -1, 2**64)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _powers[base] = (both[0], both[1])
    return _powers[base]


class Sums:
    """Hashes of any ranges of a sequence of symbols, from one running sum."""

    def __init__(self, symbols: np.ndarray, which: int = 0):
        n = len(symbols)
        up, self.down = powers(_BASES[which], n + 1)
        self.total = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * up[:n], dtype=np.uint64, out=self.total[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.down[start])

    def windows(self, length: int) -> np.ndarray:
        """Hash of every run of ``length`` symbols."""
        n = len(self.total) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.total[length:] - self.total[:n]) * self.down[:n])


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose texts take about ``limit`` bytes; a longer text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offsets of each; null counts as empty."""
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """Words of the texts of a piece: runs of bytes outside ``breaks``, never across texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACES):
        self.data = data
        inside = ~breaks[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        bounds = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        first[bounds] = inside[bounds]
        last[bounds - 1] = inside[bounds - 1]
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        #: Number of words before each text, and in all.
        self.bounds = np.searchsorted(self.start, offsets)

    def hashes(self) -> np.ndarray:
        return byte_sums(self.data).ranges(self.start, self.end)


def byte_sums(data: np.ndarray, which: int = 2) -> Sums:
    return Sums(_SYMBOLS[data], which)


def marked(n: int, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in any of the ranges."""
    steps = np.zeros(n + 1, np.int32)
    np.add.at(steps, start, 1)
    np.add.at(steps, np.minimum(start + size, n), -1)
    return np.cumsum(steps[:n]) > 0


def listed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column in a row, and for each the row that it belongs to; a null list is empty."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), lengths)


def signed(x: np.ndarray) -> pa.Array:
    """64-bit hashes as Spark's bigint."""
    return pa.array(x.view(np.int64))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``size`` words of each text, as sorted hashes, and the offsets of the texts.

    A text with fewer words has one shingle, the whole of them; one without
    words has none.
    """
    sums, bounds = Sums(words.hashes()), words.bounds
    hashes = sums.windows(size)
    count = np.diff(bounds)
    each = np.maximum(count - size + 1, 0)
    text = np.repeat(np.arange(len(count)), each)
    place = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    hashes = hashes[bounds[text] + place] if len(text) else np.zeros(0, np.uint64)
    short = np.flatnonzero((count > 0) & (count < size))
    text = np.concatenate([text, short])
    hashes = np.concatenate([hashes, sums.ranges(bounds[short], bounds[short + 1])])
    text, hashes = distinct(text, hashes)
    return hashes, np.searchsorted(text, np.arange(len(count) + 1))


def distinct(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each hash of a text once, sorted by text and hash."""
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


class Counts:
    """Running totals by 64-bit key, as sorted arrays."""

    def __init__(self, width: int = 1):
        self.keys, self.totals, self.held, self.size = np.zeros(0, np.uint64), np.zeros((0, width), np.int64), [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.held.append((keys, counts.reshape(len(keys), -1)))
        self.size += len(keys)
        if self.size > max(1_000_000, len(self.keys)):
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray]:
        if self.held:
            keys = np.concatenate([self.keys, *(k for k, _ in self.held)])
            totals = np.concatenate([self.totals, *(c for _, c in self.held)])
            order = np.argsort(keys, kind="stable")
            keys, totals = keys[order], totals[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
            self.keys, self.totals = keys[first], np.add.reduceat(totals, first) if len(first) else totals
            self.held, self.size = [], 0
        return self.keys, self.totals


def lookup(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def folded(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z and the accented capitals of Latin-1 in lower case."""
    out = LOWER[data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = accented[(data[accented] >= 0x80) & (data[accented] <= 0x9E) & (data[accented] != 0x97)]
    out[capital] += 0x20
    return out


#: Bytes that are neither ASCII letters or digits nor part of a longer character.
NOT_LETTERS = np.array([not (x >= 128 or chr(x).isalnum()) for x in range(256)])
