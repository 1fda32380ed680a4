"""Vectorised reading of UTF-8 text columns: slices, words, hashes, sliding minima.

Tasks get Arrow batches and work on the raw bytes of many documents at once.
A batch is cut into slices of bounded size, so memory follows the slice and
not the batch; only a single longer document makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
BLANK = bytes([0x20, *range(0x09, 0x0E)])
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Slice:
    """Consecutive rows of a batch: their bytes back to back, and where each row starts."""

    rows: slice
    data: np.ndarray
    starts: np.ndarray  # one more entry than rows

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.starts)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string or binary column into slices of about ``limit`` bytes; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(starts, starts[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Slice(slice(first, last), data[starts[first]:starts[last]],
                    starts[first:last + 1] - starts[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


@lru_cache(maxsize=4)
def _powers(count: int, base: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, dtype=np.uint64)


def powers(count: int, base: np.uint64 = _BASE) -> np.ndarray:
    """base**0 .. base**(count-1), modulo 2**64; kept between slices of similar size."""
    return _powers(1 << max(count - 1, 1).bit_length(), int(base))[:count]


def prefix_hashes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of ``codes[i] * base**i`` with a leading 0, and the powers used."""
    scale = powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * scale[:-1], out=sums[1:])
    return sums, scale


def span_hashes(prefix: tuple[np.ndarray, np.ndarray], starts: np.ndarray,
                ends: np.ndarray) -> np.ndarray:
    """Hash of every span [start, end); equal content gives equal hashes anywhere in the slice."""
    sums, scale = prefix
    # Multiplying by the missing power brings all spans to one common exponent,
    # the same for every slice: base**-start, from the inverse of the odd base.
    inverse = powers(len(sums), _INVERSE)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit code for each byte."""
    return _BYTE_CODES[data]


@dataclass
class Words:
    """The words of a slice: spans, 64-bit hashes, and the first word of each row."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray  # one more entry than rows

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts)


def words(part: Slice, separators: bytes = BLANK, lower: bool = False) -> Words:
    """Find and hash the words between ``separators``; ``lower`` folds A-Z only."""
    inside_byte = np.ones(256, bool)
    inside_byte[np.frombuffer(separators, np.uint8)] = False
    codes = _BYTE_CODES.copy()
    if lower:
        codes[65:91] = codes[97:123]
    inside = inside_byte[part.data]
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    edges = part.starts[:-1][part.sizes > 0]
    before[edges] = False  # a row never continues the word of the row before it
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    after[edges[1:] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    hashes = span_hashes(prefix_hashes(codes[part.data]), starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, part.starts))


def grams(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and where each row's runs start.

    Run number j of a row starts at its word j.  A row with fewer words, but
    not none, has one run: all its words.
    """
    counts = found.counts
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    firsts = np.concatenate([[0], np.cumsum(runs)])
    starts = np.arange(firsts[-1]) + np.repeat(found.firsts[:-1] - firsts[:-1], runs)
    ends = starts + np.repeat(np.minimum(counts, size), runs)
    return span_hashes(prefix_hashes(found.hashes), starts, ends), firsts


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values, by doubling."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    if reach < width:
        values = np.minimum(values[:-(width - reach)], values[width - reach:])
    return values
