"""Signature trees: find pairs of sets that may be similar without comparing all pairs.

A leaf has a set's size and a bitmap of its hashed elements. A node has the bitmaps of its
children combined by OR, and the range of their sizes. Two trees, or one with itself, are
traversed together. A pair of nodes is dropped if even the largest overlap that its
bitmaps and sizes allow is too small. Trees of many groups are built and traversed at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SIGNATURE_WORDS = 32
"""A bitmap has this many times 64 bits."""
FANOUT = 8
FRONTIER = 20_000
"""Node pairs that are expanded at a time."""


def signature(elements: np.ndarray) -> np.ndarray:
    """The bitmap of a set of 64-bit hashes."""
    bits = np.zeros(SIGNATURE_WORDS * 64, np.uint8)
    bits[elements % np.uint64(len(bits))] = 1
    return np.packbits(bits).view(np.uint64)


@dataclass
class Level:
    """Nodes at one height: OR-combined bitmaps, size range, and ``spare``, the most elements
    that share a bit with another one in a set below. ``low`` and ``high`` bound the labels."""

    bits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    spare: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first: np.ndarray
    count: np.ndarray

    def above(self, first: np.ndarray, count: np.ndarray) -> Level:
        combine = lambda f, x: f.reduceat(x, first, axis=0)
        return Level(combine(np.bitwise_or, self.bits), combine(np.minimum, self.least), combine(np.maximum, self.most),
                     combine(np.maximum, self.spare), combine(np.minimum, self.low), combine(np.maximum, self.high), first, count)


def possible_pairs(groups: np.ndarray, sizes: np.ndarray, bits: np.ndarray, labels: np.ndarray,
                   percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group whose Jaccard similarity may reach ``percent``.

    Rows must be sorted by group, and should be by size. Rows with equal ``labels`` are known
    to belong together and are not paired."""
    if not len(groups):
        return np.zeros(0, int), np.zeros(0, int)
    rows = np.arange(len(groups))
    spare = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    levels = [Level(bits, sizes, sizes, spare, labels, labels, rows, np.ones(len(rows), int))]
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    lengths = np.diff(np.append(starts, len(groups)))
    while lengths.max() > 1:
        parts = -(-lengths // FANOUT)
        ends = np.cumsum(parts)
        place = np.arange(ends[-1]) - np.repeat(ends - parts, parts)
        first = np.repeat(starts, parts) + place * FANOUT
        levels.append(levels[-1].above(first, np.minimum(FANOUT, np.repeat(starts + lengths, parts) - first)))
        starts, lengths = ends - parts, parts
    steps, found = np.arange(FANOUT), ([np.zeros(0, int)], [np.zeros(0, int)])
    tops = np.arange(len(levels[-1].least))
    waiting = [(len(levels) - 1, tops, tops)]
    while waiting:
        height, a, b = waiting.pop()
        if len(a) > FRONTIER:
            waiting.append((height, a[FRONTIER:], b[FRONTIER:]))
            a, b = a[:FRONTIER], b[:FRONTIER]
        level = levels[height]
        open_ = (100 * level.most[a] >= percent * level.least[b]) & (100 * level.most[b] >= percent * level.least[a])
        open_ &= (level.low[a] != level.high[b]) | (level.high[a] != level.low[b])
        a, b = a[open_], b[open_]
        overlap = np.bitwise_count(level.bits[a] & level.bits[b]).sum(axis=1, dtype=np.int64)
        overlap = np.minimum(overlap + np.minimum(level.spare[a], level.spare[b]), np.minimum(level.most[a], level.most[b]))
        open_ = (100 + percent) * overlap >= percent * (level.least[a] + level.least[b])
        a, b = a[open_], b[open_]
        if not height:
            found[0].append(a[a != b])
            found[1].append(b[a != b])
        elif len(a):
            left = np.repeat(level.first[a][:, None] + steps, FANOUT, axis=1)
            right = np.tile(level.first[b][:, None] + steps, FANOUT)
            real = np.repeat(steps < level.count[a][:, None], FANOUT, axis=1) & np.tile(steps < level.count[b][:, None], FANOUT)
            real &= (a != b)[:, None] | (left <= right)
            waiting.append((height - 1, left[real], right[real]))
    return np.concatenate(found[0]), np.concatenate(found[1])
