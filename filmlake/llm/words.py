"""Hashes of words and word shingles, computed for whole Arrow columns at once.

A word is a longest run of bytes other than space and tab to carriage return.
Each gets a 64-bit hash from a prefix sum over its bytes, so no Python object is
made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACES = b" \t\n\x0b\x0c\r"
#: Byte tables: A-Z to a-z; and the same with ASCII punctuation read as a space.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
PLAIN = np.where([b < 128 and not chr(b).isalnum() for b in range(256)], 32, LOWER).astype(np.uint8)

_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_BLOCK, _LONG = 1 << 16, 1 << 12
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, _BLOCK + _LONG + 1)
_INVERSES = _powers(pow(_BASE, -1, 1 << 64), _BLOCK + _LONG + 1)
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) * _U(2) + _U(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class Words(NamedTuple):
    """Hashes of all words of some rows; row r has those from first[r] to first[r + 1]."""

    hashes: np.ndarray
    first: np.ndarray


def slices(column: pa.Array, limit: int = 2 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into runs of rows of about ``limit`` bytes, each with its first row's number."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield start, column.slice(start, stop - start)
        start = stop


def word_hashes(column: pa.Array, table: np.ndarray | None = None) -> Words:
    """Hash every word of a string column; null has none.  ``table`` maps bytes first."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return Words(np.empty(0, np.uint64), np.zeros(len(column) + 1, np.int64))
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if table is not None:
        data = table[data]
    solid = ~_IS_SPACE[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    starts = solid.copy()
    starts[1:] &= ~solid[:-1] | breaks[1:-1]
    ends = solid
    ends[:-1] &= ~solid[1:] | breaks[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = np.empty(len(starts), np.uint64)
    bounds = np.searchsorted(starts, np.arange(0, len(data) + _BLOCK, _BLOCK))
    for a, b in zip(bounds[:-1], bounds[1:]):
        if a == b:
            continue
        at = starts[a]
        s, e = starts[a:b] - at, np.minimum(ends[a:b], starts[a:b] + _LONG) - at
        sums = np.zeros(e[-1] + 1, np.uint64)
        np.cumsum(_CODES[data[at : at + e[-1]]] * _POWERS[: e[-1]], out=sums[1:])
        hashes[a:b] = (sums[e] - sums[s]) * _INVERSES[s]
    for i in np.flatnonzero(ends - starts > _LONG):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]].tobytes())
    return Words(mix(hashes), np.searchsorted(starts, offsets))


_STEP = _U(0xD6E8FEB86659FD93)


def runs(hashes: np.ndarray, width: int, step: np.uint64 = _STEP) -> np.ndarray:
    """Hash each run of ``width`` consecutive words, whatever rows they are in."""
    n = max(0, len(hashes) - width + 1)
    total = np.zeros(n, np.uint64)
    for j in range(width):
        total *= step
        total += hashes[j : j + n]
    return mix(total)


def shingles(words: Words, width: int) -> Words:
    """All shingles of ``width`` words by row, with repeats, in order.

    A row with fewer words has one shingle, its whole sequence; a row without words has none.
    """
    counts = np.diff(words.first)
    inside = np.repeat(words.first[1:], counts) - np.arange(len(words.hashes)) >= width
    short = np.flatnonzero((counts > 0) & (counts < width))
    inside[words.first[short]] = True
    hashes = np.zeros(len(words.hashes), np.uint64)
    full = runs(words.hashes, width)
    hashes[: len(full)] = full
    for r in short:
        own = words.hashes[words.first[r] : words.first[r + 1]]
        hashes[words.first[r]] = mix(runs(own, len(own)) + _U(len(own)))[0]
    sizes = np.where(counts >= width, counts - width + 1, counts > 0)
    return Words(hashes[inside], np.concatenate([[0], np.cumsum(sizes)]))


def distinct(values: Words) -> Words:
    """Sort each row's values and drop repeats."""
    hashes, first = values.hashes.copy(), values.first
    for a, b in zip(first[:-1], first[1:]):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    starts = first[:-1][np.diff(first) > 0]
    new[starts] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return Words(hashes[new], kept[first])
