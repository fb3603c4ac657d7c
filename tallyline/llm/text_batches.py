"""Vectorised work on the texts of Arrow batches: slicing, words, word hashes and shingles.

Spark hands a task its rows as Arrow batches whose texts lie in one UTF-8 buffer.  The helpers here
work on that buffer with numpy, a few megabytes at a time, so neither a text nor a word becomes a
Python object unless an operator asks for it.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
SPACES = b"\t\n\x0b\x0c\r "

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(30))
    x = x * _MIX
    x = x ^ (x >> np.uint64(27))
    return x * np.uint64(0x94D049BB133111EB) ^ (x >> np.uint64(31))


def return_freed_memory() -> None:
    """Give freed memory back to the system: workers live on between stages, beside the executor's own heap."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


@dataclass
class Slice:
    """Consecutive rows of a batch: row ``lo + i`` holds ``data[offsets[i]:offsets[i + 1]]``."""

    lo: int
    hi: int
    data: np.ndarray
    offsets: np.ndarray


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into runs of whole rows of about ``size`` bytes; NULL reads as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, n + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield Slice(lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi
    return_freed_memory()


def byte_class(members: bytes | range) -> np.ndarray:
    """A lookup table that is True for the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Words are runs of anything but ASCII white space.
NOT_SPACE = ~byte_class(SPACES)
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
WORD_CHARACTERS = byte_class([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(20).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base modulo 2**64, and their inverses."""
    inverse = np.uint64(pow(int(_ODD), -1, 2**64))
    ones = np.ones(n, np.uint64)
    up, down = ones * _ODD, ones * inverse
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@dataclass
class Words:
    """The words of a slice in order: byte range, row within the slice, and 64-bit hash of each.

    ``first[i]:first[i + 1]`` are the words of row ``i``.
    """

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def words(part: Slice, inside: np.ndarray = NOT_SPACE) -> Words:
    """Find and hash the words of a slice, A-Z read as a-z; ``inside`` marks the bytes of words."""
    rows, n = len(part.offsets) - 1, len(part.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(rows + 1, np.int64), none.astype(np.uint64))
    data = LOWER[part.data]
    flags = inside[data]
    begins = flags.copy()
    begins[1:] &= ~flags[:-1]
    ends = flags.copy()
    ends[:-1] &= ~flags[1:]
    cuts = part.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    begins[cuts] = flags[cuts]
    ends[cuts - 1] = flags[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, part.offsets)
    row = np.repeat(np.arange(rows), np.diff(first))
    up, down = _powers(1 << max(20, int(n).bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte_values()[data] * up[:n], out=sums[1:])
    return Words(start, end, row, first, mixed((sums[end] - sums[start]) * down[start]))


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and each row's range among them.

    A row with fewer words, but at least one, has its whole word sequence as its only shingle.
    """
    counts = np.diff(found.first)
    per_row = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(per_row)])
    row = np.repeat(np.arange(len(counts)), per_row)
    at = found.first[row] + np.arange(first[-1]) - first[row]
    total = np.zeros(len(at), np.uint64)
    short = counts[row] < width
    padded = np.concatenate([found.hash, np.zeros(width, np.uint64)])
    factor = np.uint64(1)
    for k in range(width):
        factor = np.uint64(int(factor) * int(_ODD) % 2**64)
        term = padded[at + k] * factor
        if k:
            term[short & (k >= counts[row])] = 0
        total += term
    return mixed(total), first
