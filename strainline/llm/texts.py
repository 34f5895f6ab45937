"""Whole texts as byte arrays: words, lines and their hashes without a loop per word.

An Arrow string column already holds its texts end to end as UTF-8.  ``blocks``
hands them out in pieces of about a megabyte (a longer text is a piece of its
own, never cut), and everything else here works on one piece with numpy, so a
task's memory depends on its longest text and not on its number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
STRIDE = 1 << 11

#: Bytes that separate words: space and the control characters tab to carriage return.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words made of ASCII digits, lower-case letters and everything beyond ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


class Block:
    """Consecutive texts: ``data`` are their bytes, text i is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds, self.count = data, bounds, len(bounds) - 1
        self._prefix: np.ndarray | None = None

    def lower(self) -> Block:
        return Block(LOWER[self.data], self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that holds each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of bytes with ``inside``, never across texts."""
        before = np.zeros(len(inside) + 1, bool)
        before[1:] = inside
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.bounds] = True
        now = np.append(inside, False)
        starts = np.flatnonzero(now & (~before | edge))
        ends = np.flatnonzero(before & (~now | edge))
        return starts, ends

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the lines that newlines cut each text into."""
        breaks = np.flatnonzero(self.data == 0x0A)
        starts = np.sort(np.concatenate([self.bounds[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.bounds[1:], breaks]), kind="stable")
        return starts, ends

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; equal spans have equal hashes anywhere."""
        rows = len(self.data) // STRIDE + 1
        if self._prefix is None:
            few, many = powers(BASE, rows)
            terms = np.multiply.outer(many[:rows], few).ravel()[: len(self.data)]
            terms *= self.data + np.uint64(1)
            self._prefix = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(terms, out=self._prefix[1:])
        few, many = powers(INVERSE, rows)
        return mixed((self._prefix[ends] - self._prefix[starts]) * many[starts // STRIDE] * few[starts % STRIDE])


def powers(base: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Two small tables whose products are powers of ``base`` modulo 2**64.

    The first holds the powers 0 to STRIDE - 1, the second at least ``rows``
    multiples of STRIDE, so a long text needs no table of its own length.
    """
    return power_table(base, STRIDE), power_table(pow(base, STRIDE, 1 << 64), 1 << rows.bit_length())


@cache
def power_table(base: int, size: int) -> np.ndarray:
    row = np.full(size, base, np.uint64)
    row[0] = 1
    return np.cumprod(row, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that each output bit depends on all input bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def windows(hashes: np.ndarray, texts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start numbers and hashes of ``size`` consecutive words of one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = mixed(total + hashes[k : k + n])
    at = np.flatnonzero(texts[:n] == texts[size - 1 :])
    return at, total[at]


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs at least twice."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:]] |= same
    found[order[:-1]] |= same
    return found


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def blocks(column: pa.Array) -> Iterator[Block]:
    """The texts of an Arrow string column in order; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, "right")) - 1)
        last = min(last, n)
        yield Block(raw[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last
