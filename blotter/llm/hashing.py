"""Vectorised hashing of words and of fixed-length runs inside Arrow text columns.

A run's hash is a polynomial over the hashes of its parts, taken from weighted prefix sums
modulo 2^64, so every run of every length costs a few array operations and no Python loop.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd and 3 modulo 8, so that swapped neighbours keep almost all bits of their difference.
BASE = 0x9E3779B97F4A7C13
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
# Bytes between words: space and the control characters from tab to carriage return.
GAPS = np.zeros(256, bool)
GAPS[[0x20, *range(0x09, 0x0E)]] = True

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64; the longest table asked for so far is kept."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Weighted prefix sums of 64-bit values, the input of ``run_hashes``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(BASE, len(values)), out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Hashes of the runs [start, end); equal runs have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _power(INVERSE, len(sums))[starts])


def fixed_runs(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of the run of ``length`` values from each position that has one."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    return run_hashes(prefix_sums(values), slice(0, n), slice(length, length + n))


def sliding(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """Smallest (or other pick) of each ``width`` neighbouring values, by doubling."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = pick(values[:-step], values[step:])
        reach += step
    return values


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the offsets of its rows in them; nulls are empty."""
    column = column.cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int):
    """Row ranges whose texts hold ``most`` bytes together, or one longer text alone."""
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, end
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each row."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~GAPS[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]  # a word never crosses two rows
    starts[cuts] = inside[cuts + 1]
    ends[cuts - 1] = inside[cuts]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, slice_bytes: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a text column, and the number of words before each row."""
    hashes, before = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for row, end in slices(offsets, slice_bytes):
        part = data[offsets[row] : offsets[end]]
        starts, ends, first = word_spans(part, offsets[row : end + 1] - offsets[row])
        hashes.append(run_hashes(prefix_sums(BYTE_VALUES[part]), starts, ends))
        before.append(first[1:] + before[-1][-1])
    return np.concatenate(hashes), np.concatenate(before)


def members(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which values occur in ``wanted``, a sorted array."""
    if len(wanted) == 0:
        return np.zeros(len(values), bool)
    at = np.searchsorted(wanted, values)
    return wanted[np.minimum(at, len(wanted) - 1)] == values
