"""Hashes of bytes, words and runs of words over whole Arrow columns of text.

Stretches of bytes and runs of words have polynomials modulo 2**64 as hashes, which
come from the difference of two running sums. Words are hashed eight bytes at a time
instead, since long words of two letters can be built whose polynomials are equal.
Texts are worked through in blocks of bounded size, which bounds the memory that a
task needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with every bit spread over all 64 (the finalizer of the MurmurHash3 family)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    out = np.full(n, base % 2**64, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Polynomial:
    """Hashes of stretches of an array of numbers; ``base`` must be odd."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self._up = self._down = powers(1, 0)

    def _tables(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._up) < n:
            size = max(n, 2 * len(self._up))
            self._up, self._down = powers(self.base, size), powers(self.inverse, size)
        return self._up, self._down

    def of(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The sum of ``values[start + i] * base**i`` over each stretch."""
        up, down = self._tables(len(values) + 1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:len(values)], out=sums[1:])
        return (sums[end] - sums[start]) * down[start]


_random = np.random.default_rng(20240229)
BYTE_VALUES = _random.integers(1, 2**64, (2, 256), np.uint64)
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[ord("A"):ord("Z") + 1] += ord("a") - ord("A")
# The first n bytes of eight.
LEADING = np.array([2**(8 * n) - 1 for n in range(9)], np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)
BYTES = (Polynomial(0x9E3779B97F4A7C15), Polynomial(0xD6E8FEB86659FD93))
RUNS = Polynomial(0xA0761D6478BD642F)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its texts in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


@dataclass
class Words:
    """The words of the texts ``rows`` of a column.

    Word ``i`` has the bytes ``start[i]`` to ``end[i]`` of ``data``; those of text ``t`` are
    ``first[t]`` to ``first[t + 1]``.
    """

    rows: slice
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, lower_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``lower_case`` makes A-Z equal to a-z."""
        if len(self.start) == 0:
            return np.zeros(0, np.uint64)
        data = np.concatenate([LOWER_CASE[self.data] if lower_case else self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray(len(self.data) + 1, "<u8", data, strides=(1,))
        size = self.end - self.start
        parts = (size + 7) // 8
        first = np.cumsum(parts) - parts
        number = np.arange(parts.sum()) - np.repeat(first, parts)
        at = np.repeat(self.start, parts) + 8 * number
        values = eights[at] & LEADING[np.minimum(np.repeat(self.end, parts) - at, 8)]
        return mixed(np.add.reduceat(mixed(values + number.astype(np.uint64) * STEP), first) + size.astype(np.uint64))


def word_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words ``[^\\x20\\x09-\\x0D]+`` of every text, some whole texts at a time."""
    data, offsets = utf8(column)
    at = 0
    while at < len(offsets) - 1:
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        own = offsets[at:stop + 1] - offsets[at]
        part = data[offsets[at]:offsets[stop]]
        solid = np.zeros(len(part) + 2, bool)
        solid[1:-1] = ~IS_SPACE[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[own] = True
        start = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
        end = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
        yield Words(slice(at, stop), part, start, end, np.searchsorted(start, own))
        at = stop


def runs(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of ``length`` items within one text starts, and its text's index."""
    n = np.maximum(np.diff(first) - length + 1, 0)
    text = np.repeat(np.arange(len(n)), n)
    return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[text], text


def run_hashes(hashes: np.ndarray, start: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """A 64-bit hash of the items from each ``start`` on."""
    return mixed(RUNS.of(hashes, start, start + length) + np.asarray(length).astype(np.uint64))


def signed(x: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as Spark's LONG."""
    return pa.array(x.view(np.int64))
