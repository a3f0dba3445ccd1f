"""Suffix arrays by induced sorting, a bucket of equal first bytes at a time.

Suffixes are of type S if they are smaller than the next one and L otherwise. Sorting the
leftmost S suffixes of each run (LMS) induces the order of all L suffixes, and that the order
of all S suffixes. Each step places the predecessors of a whole group of suffixes at once, so
it takes a few array operations for each byte value and not one step for each suffix.
"""

from __future__ import annotations

import numpy as np

from blotter.llm.hashing import mix, prefix_sums, run_hashes


def _place(out: np.ndarray, symbols: np.ndarray, suffixes: np.ndarray, edge: np.ndarray, step: int) -> None:
    """Put suffixes, in order, at the open edge of the bucket of their first symbol."""
    first = symbols[suffixes]
    order = np.argsort(first, kind="stable")
    first, suffixes = first[order], suffixes[order]
    count = np.bincount(first, minlength=len(edge))
    within = np.arange(len(first)) - np.repeat(np.cumsum(count) - count, count)
    out[edge[first] + step * within] = suffixes
    edge += step * count


def _induce(symbols: np.ndarray, small: np.ndarray, lms: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Order all suffixes, given the LMS suffixes in order. ``small`` marks type S."""
    out = np.full(len(symbols), -1)
    out[0] = len(symbols) - 1  # the end has no suffix after it to place it
    heads, ends = np.cumsum(sizes) - sizes, np.cumsum(sizes)
    starts = np.searchsorted(symbols[lms], np.arange(len(sizes) + 1))

    def before(suffixes: np.ndarray, kind: bool) -> np.ndarray:
        suffixes = suffixes[suffixes > 0] - 1
        return suffixes[small[suffixes] == kind]

    edge = heads.copy()
    for c in np.flatnonzero(sizes):  # L suffixes from the front
        done = heads[c]
        while done < edge[c]:
            group, done = out[done : edge[c]], edge[c]
            _place(out, symbols, before(group, False), edge, 1)
        _place(out, symbols, before(lms[starts[c] : starts[c + 1]], False), edge, 1)
    large, edge = edge, ends - 1
    for c in np.flatnonzero(sizes)[::-1]:  # S suffixes from the back
        done = ends[c] - 1
        while done > edge[c]:
            group, done = out[edge[c] + 1 : done + 1][::-1], edge[c]
            _place(out, symbols, before(group, True), edge, -1)
        _place(out, symbols, before(out[heads[c] : large[c]][::-1], True), edge, -1)
    return out


def _rank(names: np.ndarray) -> np.ndarray:
    """Order the suffixes of a string of names, by names twice as long in each round."""
    rank, reach = names, 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-reach] = rank[reach:] + 1
        pair = rank * (len(rank) + 2) + after
        order = np.argsort(pair)
        new = np.concatenate([[0], np.cumsum(pair[order][1:] != pair[order][:-1])])
        rank = np.empty(len(rank), np.int64)
        rank[order] = new
        if new[-1] == len(rank) - 1 or reach >= len(rank) - 1:
            return order
        reach *= 2


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of a byte string, in order."""
    if len(data) < 2:
        return np.arange(len(data))
    symbols = np.append(data.astype(np.int64) + 1, 0)  # an end below all bytes
    n = len(symbols)
    differ = np.flatnonzero(symbols[:-1] != symbols[1:])
    # A suffix has the type of the next place where neighbours differ.
    place = differ[np.searchsorted(differ, np.arange(n - 1))]
    small = np.append(symbols[place] < symbols[place + 1], True)
    lms = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    sizes = np.bincount(symbols)
    rough = _induce(symbols, small, lms[np.argsort(symbols[lms], kind="stable")], sizes)
    if len(lms) > 1:
        is_lms = np.zeros(n, bool)
        is_lms[lms] = True
        order = rough[is_lms[rough]]  # by LMS substrings
        ends = np.append(lms[1:], n - 1) + 1
        hashes = mix(run_hashes(prefix_sums(symbols.astype(np.uint64)), lms, ends) + (ends - lms).astype(np.uint64))
        at = np.searchsorted(lms, order)
        names = np.empty(len(lms), np.int64)
        names[at] = np.concatenate([[0], np.cumsum(hashes[at][1:] != hashes[at][:-1])])
        lms = lms[_rank(names)]
    return _induce(symbols, small, lms, sizes)[1:]


def common_prefixes(data: np.ndarray, suffixes: np.ndarray, most: int) -> np.ndarray:
    """In text order, how many bytes each suffix shares with the one before it in the array.

    Lengths are found by bisection on run hashes and counted up to ``most``.
    """
    sums = prefix_sums(data.astype(np.uint64) + np.uint64(1))
    a, b = suffixes[:-1], suffixes[1:]
    room = np.minimum(most, len(data) - np.maximum(a, b))
    shared = np.where(run_hashes(sums, a, a + room) == run_hashes(sums, b, b + room), room, -1)
    open_ = np.flatnonzero(shared < 0)  # most repeats are longer than ``most`` and done by now
    a, after, low, high = a[open_], b[open_], np.zeros(len(open_), np.int64), room[open_] - 1
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = run_hashes(sums, a, a + middle) == run_hashes(sums, after, after + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    shared[open_] = low
    out = np.zeros(len(data), np.int64)
    out[b] = shared
    return out
