"""Vectorised words of whole Arrow text columns: spans, 64-bit hashes, documents.

A text column arrives as one contiguous UTF-8 buffer.  Words are runs of bytes
outside a separator class, found with byte masks; their hashes come from one
running polynomial sum over the buffer, so no Python loop touches a word.
Two different words share a 64-bit hash with probability about 2**-58.  A-Z
count as a-z, the only letters that any of the jobs folds, unless it asks for
words as written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa

#: Words are what lies between ASCII white space.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Words are runs of ASCII letters, ASCII digits and non-ASCII characters.
PUNCTUATION = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Texts are worked on in slices of about this many bytes (one text is never cut).
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 5
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, SLICE_BYTES) + 1, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes."""
    n = len(hashes)
    up, down = _power_tables(n)
    running = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * up[:n], out=running[1:])
    return mix((running[length:] - running[:-length]) * down[:n - length + 1])


def byte_runs(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` bytes, as written."""
    return runs(_VALUES[data], length)


@dataclass
class Words:
    """The words of consecutive texts: text i has words bounds[i] to bounds[i + 1]."""

    data: np.ndarray  # bytes of all texts
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text(self, k: int) -> bytes:
        """The bytes of word k as written."""
        return self.data[self.starts[k]:self.ends[k]].tobytes()

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``length`` words within one text."""
        n = len(self.hashes) - length + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        inside = np.flatnonzero(np.arange(length, n + length) <= np.repeat(self.bounds[1:], self.counts)[:n])
        return inside, runs(self.hashes, length)[inside]


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a text column; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of texts of about ``size`` bytes: first row, bytes, offsets."""
    data, offsets = buffers(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


#: Letters, digits and punctuation: words may be cut where two of these kinds meet.
KINDS = np.zeros(256, np.int8)
KINDS[0x21:0x7F] = 3
KINDS[[*b"'|"]] = 0
KINDS[0x30:0x3A] = 2
KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1


def find(data: np.ndarray, offsets: np.ndarray, separators: bytes = SPACES, kinds: bool = False,
         fold: bool = True) -> Words:
    """Find and hash the words of the texts that ``offsets`` cuts out of ``data``.

    With ``kinds``, words are also cut where ASCII letters, digits and
    punctuation meet, but not beside an apostrophe, a bar or other characters.
    Without ``fold``, words that differ in capitals have different hashes.
    """
    n = len(data)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    word = np.zeros(n + 2, bool)  # with a separator before and after
    word[1:-1] = inside[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    if kinds and n:
        kind = KINDS[data]
        cut[1:-1] |= (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
    starts = np.flatnonzero(word[1:] & (cut | ~word[:-1]))
    ends = np.flatnonzero(word[:-1] & (cut | ~word[1:]))
    up, down = _power_tables(n)
    running = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _VALUES)[data] * up[:n], out=running[1:])
    hashes = mix((running[ends] - running[starts]) * down[starts])
    return Words(data, np.searchsorted(starts, offsets), starts, ends, hashes)


class Table:
    """Rows by 64-bit key, found through the key's leading bits."""

    def __init__(self, keys: np.ndarray, *columns: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.columns = keys[order], [c[order] for c in columns]
        self.shift = np.uint64(64 - max(1, len(keys)).bit_length())
        cells = np.arange((1 << (64 - int(self.shift))) + 1)
        self.first = np.searchsorted((self.keys >> self.shift).astype(np.int64), cells).astype(np.int32)

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or -1."""
        out = np.full(len(keys), -1, np.int32)
        cells = (keys >> self.shift).view(np.int64)
        at, end = self.first[cells], self.first[cells + 1]
        open_ = np.flatnonzero(at < end)
        while len(open_):
            here = at[open_]
            same = self.keys[here] == keys[open_]
            out[open_[same]] = here[same]
            at[open_] += 1
            open_ = open_[~same]
            open_ = open_[at[open_] < end[open_]]
        return out


class Memo:
    """Token ids of words, computed once for each distinct word a worker meets.

    ``compute`` turns a list of distinct words (bytes, A-Z as written) into one
    list of ids for each.  The memory starts afresh above ``limit`` words.
    """

    def __init__(self, compute: Callable[[list[bytes]], list[list[int]]], limit: int = 500_000):
        self.compute, self.limit = compute, limit
        self._clear()

    def _clear(self) -> None:
        self.row: dict[int, int] = {}
        self.flat, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        # A direct-mapped table of the same rows, which most lookups end in.
        self.keys, self.rows = np.zeros(1 << 20, np.uint64), np.full(1 << 20, -1, np.int32)

    def _find(self, words: Words) -> np.ndarray:
        """The row of each word, new words being added."""
        slots = (words.hashes >> np.uint64(44)).view(np.int64)
        rows = self.rows[slots]
        other = np.flatnonzero((rows < 0) | (self.keys[slots] != words.hashes))
        hashes, first, inverse = np.unique(words.hashes[other], return_index=True, return_inverse=True)
        keys = hashes.tolist()
        new = [k for k, key in enumerate(keys) if key not in self.row]
        if new:
            ids = self.compute([words.text(at) for at in other[first[new]]])
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            known = len(self.row)
            self.row.update(zip((keys[k] for k in new), range(known, known + len(new)), strict=True))
            self.flat = np.append(self.flat, np.fromiter(chain.from_iterable(ids), np.uint32, lengths.sum()))
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(lengths))
            added, places = hashes[new], (hashes[new] >> np.uint64(44)).view(np.int64)
            free = self.rows[places] < 0
            self.keys[places[free]] = added[free]
            self.rows[places[free]] = np.arange(known, known + len(new))[free]
        rows[other] = np.fromiter(map(self.row.__getitem__, keys), np.int32, len(keys))[inverse]
        return rows

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in order, and the number of ids of each word."""
        if len(self.row) > self.limit:
            self._clear()
        rows = self._find(words)
        starts = self.starts[rows]
        lengths = self.starts[rows + 1] - starts
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.flat[np.repeat(starts - ends + lengths, lengths) + np.arange(total)], lengths
