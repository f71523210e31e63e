"""Vectorised text helpers that run inside Spark tasks on Arrow string columns.

They work on blocks of whole texts of half a megabyte, so that a task's memory follows the
block size (or one long text), not the size of an Arrow batch.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_WHITE = ~WHITE_SPACE
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (an invertible finaliser, so distinct keys stay distinct)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offsets of its rows in them; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(ends):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def give_back_memory() -> None:
    """Return free memory to the system: a Python worker lives on after its task, beside those of other tasks.

    Arrow and the C library (where it is glibc) both keep what was freed.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        getattr(ctypes.CDLL(None), "malloc_trim", int)(0)


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Cut a string column into runs of rows with about ``limit`` bytes, one row at least."""
    _, ends = utf8(column)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
        yield column.slice(start, stop - start)
        start = stop
    give_back_memory()


def _power(base: np.uint64, n: int) -> np.ndarray:
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if n <= 4 * BLOCK_BYTES:
            _powers[int(base)] = known
    return known[:n]


def spans(data: np.ndarray, ends: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of every run of bytes that are ``inside``; no run crosses rows."""
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def span_hashes(data: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes; equal bytes have equal hashes in every task."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power(_MULTIPLIER, len(data)), out=sums[1:])
    return mix((sums[stop] - sums[first]) * _power(_INVERSE, len(data))[first])


def word_hashes(column: pa.Array, inside: np.ndarray = NOT_WHITE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of every word, in order, and the offsets of the rows' words in them.

    Words are runs of bytes that are ``inside``, by default all but ASCII white space; A-Z counts
    as a-z.  No Python object is made per word.
    """
    data, ends = utf8(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    first, stop = spans(data, ends, inside[data])
    return span_hashes(LOWER[data], first, stop), np.searchsorted(first, ends)


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of an ordered pair of hashes."""
    return mix(left * np.uint64(3) + (right ^ np.uint64(0x5851F42D4C957F2D)))
