"""Words of whole texts as arrays: positions and 64-bit hashes, without a Python object per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.  Texts are read straight from Arrow's buffers; null texts count as empty.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
SLICE_BYTES = 256 << 10


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a fixed bijection)."""
    x = x.astype(U, copy=True)
    x ^= x >> U(30)
    x *= U(0xBF58476D1CE4E5B9)
    x ^= x >> U(27)
    x *= U(0x94D049BB133111EB)
    x ^= x >> U(31)
    return x


SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE = mix(np.arange(1, 257, dtype=U) * U(_BASE))
_FOLDED = _BYTE.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]

_powers = [np.ones(1, U), np.ones(1, U)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n + 1`` of each."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(2 * n + 1, base, U)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=U)
    return _powers[0], _powers[1]


@dataclass(slots=True)
class Pieces:
    """Pieces of consecutive texts: byte ranges, hashes, and where each text's pieces begin."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # text r has the pieces first[r] up to first[r + 1]

    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def cut(self, low: int, high: int) -> Pieces:
        """The pieces from number ``low`` up to ``high``."""
        return Pieces(self.start[low:high], self.end[low:high], self.hash[low:high], np.clip(self.first, low, high) - low)


_libc = ctypes.CDLL(None)


def give_back() -> None:
    """Return memory that is held but no longer used to the system."""
    _powers[:] = [np.ones(1, U), np.ones(1, U)]
    pa.default_memory_pool().release_unused()
    if hasattr(_libc, "malloc_trim"):  # glibc keeps freed memory until told otherwise
        _libc.malloc_trim(0)


def tidied(steps: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on what ``steps`` makes; give unused memory back at the end.

    Spark uses its Python workers again, for later stages as well.  Each would otherwise go on
    holding the most that any of its tasks ever needed.
    """
    yield from steps
    give_back()


def text_slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``size`` bytes: first row, the bytes, each text's bounds in them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + size, "right")) - 1)
        yield lo, data[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo]
        lo = hi


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = False) -> np.ndarray:
    """64-bit hash of each byte range, given in ascending order; ``fold`` takes A-Z as a-z."""
    out, at, table = np.empty(len(start), U), 0, _FOLDED if fold else _BYTE
    while at < len(start):  # a long text is worked through in parts
        low = int(start[at])
        to = max(at + 1, int(np.searchsorted(start, low + SLICE_BYTES)))
        first, last = start[at:to] - low, end[at:to] - low
        n = int(last[-1])
        up, down = powers(n)
        total = np.zeros(n + 1, U)
        np.cumsum(table[data[low : low + n]] * up[:n], out=total[1:])
        out[at:to] = mix((total[last] - total[first]) * down[first] + (last - first).astype(U) * U(0xD6E8FEB86659FD93))
        at = to
    return out


def words_of(data: np.ndarray, bounds: np.ndarray, fold: bool = False) -> Pieces:
    """The words of each text; none spans two texts."""
    n = len(data)
    solid = np.zeros(n + 2, bool)
    solid[1:-1] = ~SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    start = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
    end = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
    return Pieces(start, end, hash_ranges(data, start, end, fold), np.searchsorted(start, bounds))


def sequence_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive values; empty with fewer values."""
    if len(values) < length:
        return np.zeros(0, U)
    out = np.zeros(len(values) - length + 1, U)
    for k in range(length):
        out *= U(_BASE)
        out += mix(values[k : k + len(out)])
    return mix(out)
