"""Suffix arrays by induced sorting, with one NumPy step for many suffixes at a time."""

from __future__ import annotations

import numpy as np

FACTOR = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(data: np.ndarray, longest: int = 64, keep: tuple[int, ...] | None = None) -> dict[int, np.ndarray]:
    """Hashes of all runs of 1, 2, 4, ... ``longest`` elements, by length; only the lengths in
    ``keep``, if given."""
    mixed = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    hashes, size = {1: mixed ^ (mixed >> np.uint64(29))}, 1
    while size < longest:
        half = hashes[size]
        pair = half[:max(len(half) - size, 0)] * FACTOR + half[size:]
        hashes[2 * size] = (pair ^ (pair >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        if keep is not None and size not in keep:
            del hashes[size]
        size *= 2
    return hashes


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the one after them. The text ends with its only 0."""
    ends = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    rising = np.append(text[ends[:-1]] < text[ends[:-1] + 1], True)
    return np.repeat(rising, np.diff(ends, prepend=-1))


def induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Sort all suffixes, given those of the ``leftmost`` smaller positions in order.

    A scan from the left puts the larger suffixes behind the start of their character's
    bucket, a scan from the right the smaller ones before its end. Suffixes that are found
    together are placed together; within a bucket this repeats while it still grows."""
    symbols = int(text.max()) + 1
    ends = np.cumsum(np.bincount(text, minlength=symbols))
    starts = np.append(0, ends[:-1])
    order = np.full(len(text), -1)
    free = starts.copy()

    def place(found: np.ndarray, want_smaller: bool) -> None:
        before = found[found > 0] - 1
        before = before[smaller[before] == want_smaller]
        if not len(before):
            return
        symbol = text[before]
        by_symbol = np.argsort(symbol, kind="stable")
        before, symbol = before[by_symbol], symbol[by_symbol]
        first = np.flatnonzero(np.append(True, symbol[1:] != symbol[:-1]))
        count = np.diff(np.append(first, len(symbol)))
        place_in_run = np.arange(len(symbol)) - np.repeat(first, count)
        if want_smaller:
            order[free[symbol] - 1 - place_in_run] = before
            free[symbol[first]] -= count
        else:
            order[free[symbol] + place_in_run] = before
            free[symbol[first]] += count

    by_symbol = leftmost[np.argsort(text[leftmost], kind="stable")]
    seeds = np.searchsorted(text[by_symbol], np.arange(symbols + 1))
    present = np.flatnonzero(ends > starts)
    for symbol in present:
        done = starts[symbol]
        while done < free[symbol]:
            part, done = order[done:free[symbol]], free[symbol]
            place(part, False)
        place(by_symbol[seeds[symbol]:seeds[symbol + 1]], False)
    larger_ends, free = free, ends.copy()
    order[0] = len(text) - 1
    for symbol in present[::-1]:
        done = ends[symbol]
        while done > free[symbol]:
            part, done = order[free[symbol]:done][::-1], free[symbol]
            place(part, True)
        place(order[starts[symbol]:larger_ends[symbol]][::-1], True)
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of at least their first ``depth`` characters. The text consists of
    small positive numbers and ends with its only 0."""
    if len(text) == 1:
        return np.zeros(1, int)
    smaller = smaller_than_next(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    order = induce(text, smaller, leftmost)
    # Name the substrings between leftmost smaller positions by their order.
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    ordered = order[is_leftmost[order]]
    lengths = np.diff(np.append(leftmost, len(text)))
    place = np.arange(len(text) - leftmost[0]) - np.repeat(leftmost - leftmost[0], lengths)
    powers = np.cumprod(np.append(np.uint64(1), np.full(lengths.max(), FACTOR)))
    values = gram_hashes(text, 1)[1]
    hashed = np.add.reduceat(values[leftmost[0]:] * powers[place], leftmost - leftmost[0])
    after = np.append(values[leftmost[1:]], np.uint64(0)) * powers[lengths]
    number = np.empty(len(text), int)
    number[leftmost] = np.arange(len(leftmost))
    ordered = number[ordered]
    content = (hashed + after)[ordered]
    name = np.empty(len(leftmost), int)
    name[ordered] = np.cumsum(np.append(True, (content[1:] != content[:-1]) | (np.diff(lengths[ordered]) != 0)))
    # Sort the string of names: name pairs, then pairs of pairs. A substring has two
    # characters at least, so this ends when ``depth`` is covered.
    step = 1
    while 2 * step <= depth + 2 and name.max() < len(name):
        following = np.zeros_like(name)
        following[:-step] = name[step:]
        name = np.unique(name * (len(name) + 1) + following, return_inverse=True)[1] + 1
        step *= 2
    return induce(text, smaller, leftmost[np.argsort(name, kind="stable")])


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each position in ``order``, by position: how many characters its suffix shares with
    the one before it in the order, up to at least ``depth``; found by halving steps over hashes."""
    longest = 1 << (depth.bit_length() - 1)
    hashes = gram_hashes(text, longest)
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    at = np.flatnonzero(before >= 0)
    other, common = before[at], np.zeros(len(at), int)
    for size in sorted(hashes, reverse=True):
        h = hashes[size]
        a, b = at + common, other + common
        fits = np.maximum(a, b) < len(h)
        fits[fits] = h[a[fits]] == h[b[fits]]
        common += size * fits
    out = np.zeros(len(text), int)
    out[at] = common
    return out
