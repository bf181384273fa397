"""Range asymmetric numeral systems (rANS) for token ids, in numpy.

One static frequency table serves all blocks of a segment.  Each block is
coded by itself, by ``LANES`` interleaved coders, so blocks can be decoded
alone, in any order and in parallel.  A block's checkpoint is the coders' state
and the place of its words; its checksum covers both.  All blocks of a segment
move in step through numpy, so no Python loop touches a single id.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LANES = 64
BLOCK = 1 << 16
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


@dataclass
class Segment:
    """Coded ids: what it takes to decode them, each part a numpy array."""

    count: int
    symbols: np.ndarray  # distinct ids, uint32
    frequencies: np.ndarray  # of each symbol, uint32
    states: np.ndarray  # blocks x LANES checkpoints, uint64
    offsets: np.ndarray  # first word of each block and the end, int64
    checksums: np.ndarray  # CRC-32 of each block's checkpoint and words, uint32
    words: np.ndarray  # coded stream, uint32


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to sum to a power of two at least eight times their number, none below one."""
    if not len(counts):
        return np.zeros(0, np.uint64)
    size = 1 << max(12, len(counts).bit_length() + 3)
    scaled = 1 + counts.astype(np.float64) * (size - len(counts)) // int(counts.sum())
    scaled[np.argmax(counts)] += size - scaled.sum()
    return scaled.astype(np.uint64)


def _precision(table: np.ndarray) -> int:
    return int(table.sum()).bit_length() - 1


def _checksums(states: np.ndarray, offsets: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.array([zlib.crc32(words[a:b].tobytes(), zlib.crc32(x.tobytes()))
                     for x, a, b in zip(states, offsets[:-1], offsets[1:], strict=True)], np.uint32)


def encode(ids: np.ndarray) -> Segment:
    """Code token ids (any unsigned 32-bit numbers)."""
    if len(ids) and ids.max() < 1 << 22:  # counting beats sorting
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        at, counts = (np.cumsum(counts > 0) - 1)[ids], counts[symbols]
    else:
        symbols, at, counts = np.unique(ids, return_inverse=True, return_counts=True)
    table = frequencies(counts)
    below = np.cumsum(table) - table
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return Segment(0, symbols, counts.astype(np.uint32), np.zeros((0, LANES), np.uint64),
                       np.zeros(1, np.int64), np.zeros(0, np.uint32), np.zeros(0, np.uint32))
    steps = -(-len(ids) // (blocks * LANES))
    padding = blocks * LANES * steps - len(ids)
    at = np.append(at, np.full(padding, np.argmax(counts)))  # the most frequent id costs least
    at = at.reshape(blocks, steps, LANES).transpose(1, 0, 2).reshape(steps, blocks * LANES)
    freq, low, bits = table[at], below[at], _precision(table)
    state = np.full(blocks * LANES, _LOW, np.uint64)
    out, full = np.zeros(at.shape, np.uint32), np.zeros(at.shape, bool)
    for step in range(steps - 1, -1, -1):
        f = freq[step]
        full[step] = spill = state >= f << np.uint64(63 - bits)
        out[step] = state  # its low 32 bits
        state >>= spill * _WORD
        # (state // f) * 2**bits + state % f + low
        state += (state // f) * ((1 << bits) - f) + low[step]
    state = state.reshape(blocks, LANES)
    out, full = (x.reshape(steps, blocks, LANES).transpose(1, 0, 2) for x in (out, full))
    offsets = np.append(0, np.cumsum(full.sum((1, 2)))).astype(np.int64)
    words = out[full]
    return Segment(len(ids), symbols.astype(np.uint32), table.astype(np.uint32), state, offsets,
                   _checksums(state, offsets, words), words)


def decode(segment: Segment) -> np.ndarray:
    """The ids of a segment; a block that fails its checksum raises."""
    if not segment.count:
        return np.zeros(0, np.uint32)
    if not np.array_equal(_checksums(segment.states, segment.offsets, segment.words), segment.checksums):
        raise ValueError("a block of token ids fails its checksum")
    blocks = len(segment.states)
    steps = -(-segment.count // (blocks * LANES))
    table = segment.frequencies.astype(np.uint64)
    below = np.cumsum(table) - table
    slots, bits = np.repeat(np.arange(len(table), dtype=np.int32), segment.frequencies), _precision(table)
    state, place = segment.states.copy(), segment.offsets[:-1, None] - 1
    out = np.empty((steps, blocks, LANES), np.int32)
    for step in range(steps):
        slot = state & np.uint64((1 << bits) - 1)
        out[step] = now = slots[slot.view(np.int64)]
        state = table[now] * (state >> np.uint64(bits)) + slot - below[now]
        read = state < _LOW
        ahead = place + np.cumsum(read, 1)
        state[read] = (state[read] << _WORD) | segment.words[ahead[read]]
        place = ahead[:, -1:]
    out = out.transpose(1, 0, 2)
    return segment.symbols[out.reshape(-1)[:segment.count]]
