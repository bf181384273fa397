"""Suffix arrays by induced sorting, and the common prefixes of neighbouring suffixes, in numpy.

A suffix is *smaller* if it sorts before the one that starts a place later, else
*larger*.  The leftmost smaller suffix of each run divides the text into
substrings.  Once these are sorted, one pass over the buckets of first symbols
from the left puts every larger suffix in place, and one from the right every
smaller one.  Each bucket is moved as a whole, so the work grows with the text
and Python's part only with the alphabet and the longest run of one symbol.
"""

from __future__ import annotations

import numpy as np

#: Above this many different substrings, the shorter text of their names is sorted by doubling prefixes.
ALPHABET = 4096


def _place(array: np.ndarray, edges: np.ndarray, symbols: np.ndarray, positions: np.ndarray, step: int) -> None:
    """Write positions to their symbols' buckets in order, from ``edges`` on in direction ``step``."""
    if not len(positions):
        return
    order = np.argsort(symbols, kind="stable")
    found = symbols[order]
    first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
    counts = np.diff(np.append(first, len(found)))
    array[edges[found] + step * (np.arange(len(found)) - np.repeat(first, counts))] = positions[order]
    edges[found[first]] += step * counts


def _induce(text: np.ndarray, smaller: np.ndarray, marks: np.ndarray, symbols: int) -> np.ndarray:
    """All suffixes in the order that follows from that of ``marks``, the leftmost smaller ones."""
    starts = np.append(0, np.cumsum(np.bincount(text, minlength=symbols)))
    array = np.zeros(len(text), np.int32)
    marks = marks[np.argsort(text[marks], kind="stable")]
    marked = np.searchsorted(text[marks], np.arange(symbols + 1))
    heads, tails = starts[:-1].copy(), starts[1:] - 1

    def before(found, smaller_ones):
        found = found[found > 0] - 1
        return found[smaller[found] == smaller_ones]

    _place(array, heads, text[-1:], np.array([len(text) - 1]), 1)
    used = np.flatnonzero(np.diff(starts))
    for c in used:
        done = starts[c]
        while done < heads[c]:  # larger suffixes can lead to others in the same bucket
            now, done = array[done:heads[c]].copy(), heads[c]
            found = before(now, False)
            _place(array, heads, text[found], found, 1)
        found = before(marks[marked[c]:marked[c + 1]], False)
        _place(array, heads, text[found], found, 1)
    for c in used[::-1]:
        done = starts[c + 1] - 1
        while done > tails[c]:
            now, done = array[tails[c] + 1:done + 1][::-1].copy(), tails[c]
            found = before(now, True)
            _place(array, tails, text[found], found, -1)
        found = before(array[starts[c]:heads[c]][::-1], True)
        _place(array, tails, text[found], found, -1)
    return array


def _names(text: np.ndarray, marks: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """A number for each substring between marks, in text order: equal for equal ones, rising with their order."""
    rank = np.zeros(len(text), np.int32)
    rank[marks] = np.arange(len(marks))
    lengths = np.append(np.diff(marks), len(text))[rank[ordered]]  # the last one ends with the text, as no other does
    a, b = ordered[:-1], ordered[1:]
    differ = lengths[1:] != lengths[:-1]
    left, k = np.flatnonzero(~differ), 0
    while len(left):
        same = text[a[left] + k] == text[b[left] + k]
        differ[left[~same]] = True
        left = left[same & (k < lengths[left])]
        k += 1
    names = np.empty(len(marks), np.int64)
    names[rank[ordered]] = np.append(0, np.cumsum(differ))
    return names


def _doubled(names: np.ndarray) -> np.ndarray:
    """Suffix array of a text with many different symbols, by prefixes of 1, 2, 4 ... symbols."""
    reach, n = 1, len(names)
    while True:
        following = np.zeros(n, np.int64)
        following[:-reach] = names[reach:] + 1
        keys = names * (n + 1) + following
        order = np.argsort(keys, kind="stable")
        names = np.empty(n, np.int64)
        names[order] = np.append(0, np.cumsum(np.diff(keys[order]) > 0))
        if names[order[-1]] == n - 1:
            return order
        reach *= 2


def suffix_array(text: np.ndarray, symbols: int = 256) -> np.ndarray:
    """Start of every suffix of ``text``, in order; its symbols are below ``symbols``."""
    text, n = np.asarray(text), len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    step = np.append(np.sign(np.diff(text.astype(np.int32))), -1)
    turn = np.where(step != 0, np.arange(n), n)
    smaller = step[np.minimum.accumulate(turn[::-1])[::-1]] > 0
    leftmost = np.append(False, smaller[1:] & ~smaller[:-1])
    marks = np.flatnonzero(leftmost)
    if len(marks) > 1:
        array = _induce(text, smaller, marks, symbols)
        ordered = array[leftmost[array]]
        names = _names(text, marks, ordered)
        different = int(names.max()) + 1
        if different == len(marks):
            marks = ordered
        else:
            marks = marks[suffix_array(names, different) if different <= ALPHABET else _doubled(names)]
    return _induce(text, smaller, marks, symbols)


def common_prefixes(text: np.ndarray, array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """In text order, each suffix's predecessor in the array (-1: none) and the length of their common prefix.

    Where the symbols before two neighbours agree, the length is one less than
    that of the suffix before; only at other places are bytes compared.
    """
    n = len(text)
    previous = np.full(n, -1, np.int64)
    previous[array[1:]] = array[:-1]
    here = np.arange(n)
    compared = (previous <= 0) | (here == 0)
    compared |= text[here - 1] != text[np.maximum(previous, 1) - 1]
    left = np.flatnonzero(compared & (previous >= 0))
    lengths = np.zeros(n, np.int64)
    while len(left):
        a, b = left + lengths[left], previous[left] + lengths[left]
        left = left[(np.maximum(a, b) < n)]
        a, b = left + lengths[left], previous[left] + lengths[left]
        left = left[text[a] == text[b]]
        lengths[left] += 1
    source = np.maximum.accumulate(np.where(compared, here, 0))
    return previous, lengths[source] + source - here
