"""Vectorized text primitives over UTF-8 bytes, shared by the corpus operators.

Tasks receive texts as Arrow columns. The functions here cut a column into pieces of a few
megabytes (always whole texts, however long) and find words, lines and hashes of byte ranges with
NumPy passes, so no Python code runs per word. A null text counts as an empty one.

Hashes are 64-bit polynomial hashes of the bytes: the same bytes give the same hash in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; a longer text makes a larger piece of its own. Arrays over so few
# bytes stay in the processor's cache.
PIECE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C13)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

# Words are separated by the ASCII blanks: space, tab, line feed, vertical tab, form feed, return.
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True


def _byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all output bits depend on all input bits (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


CODES = _byte_codes()
LOWER_CODES = CODES.copy()
LOWER_CODES[65:91] = CODES[97:123]  # A-Z hash like a-z


class _Powers:
    """Powers of the base and of its inverse, grown to the longest piece seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, PIECE_BYTES + 1)
            up, down = np.full(size, _BASE), np.full(size, _INVERSE)
            up[0] = down[0] = 1
            cls.up, cls.down = np.cumprod(up), np.cumprod(down)
        return cls.up, cls.down


class Piece(NamedTuple):
    """Consecutive texts of a column: their bytes, and offsets with one more entry than texts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a string or binary column into runs of whole texts of about ``limit`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    binary = column.cast(pa.large_binary()).fill_null(b"")
    if not len(binary):
        return
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[binary.offset:binary.offset + len(binary) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(binary):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(binary))
        own = offsets[first:last + 1]
        yield Piece(first, data[own[0]:own[-1]], own - own[0])
        first = last


class Words(NamedTuple):
    """Words of a piece: byte ranges, and for each text where its words begin (one entry more)."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def spans(inside: np.ndarray, offsets: np.ndarray) -> Words:
    """Maximal runs of true bytes that do not cross texts."""
    n = len(inside)
    outside_before, outside_after = np.empty(n, bool), np.empty(n, bool)
    outside_before[1:], outside_after[:-1] = ~inside[:-1], ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    outside_before[offsets[:-1][filled]] = True
    outside_after[offsets[1:][filled] - 1] = True
    starts = np.flatnonzero(inside & outside_before)
    ends = np.flatnonzero(inside & outside_after) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def words(piece: Piece) -> Words:
    """Runs of bytes that are not ASCII blanks."""
    return spans(~BLANK[piece.data], piece.offsets)


class RangeHasher:
    """Hashes of any byte ranges of a piece after one pass over its bytes."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = CODES):
        up, self._down = _Powers.get(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * up[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Scrambled hashes of ``data[start:end]`` for each pair."""
        length = (ends - starts).astype(np.uint64)
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + length)

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all windows of ``width`` bytes, by start."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[width:] - self._sums[:n]) * self._down[:n])


def owners(offsets: np.ndarray) -> np.ndarray:
    """For items grouped by ``offsets``, the index of each item's group."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups, zero for empty ones."""
    totals = np.zeros(len(values) + 1, np.result_type(values.dtype, np.int64) if values.dtype.kind in "bi" else values.dtype)
    np.cumsum(values, out=totals[1:])
    return totals[offsets[1:]] - totals[offsets[:-1]]


def word_windows(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words inside each text, with each window's text.

    A text with fewer words, but at least one, gives its whole word sequence as one window.
    """
    counts = np.diff(offsets)
    mixed = np.zeros(len(hashes), np.uint64)
    texts = owners(offsets)
    position = np.arange(len(hashes)) - offsets[:-1][texts]
    for k in range(width):
        following = np.zeros(len(hashes), np.uint64)
        following[:max(len(hashes) - k, 0)] = hashes[k:]
        if k:
            following[position + k >= counts[texts]] = 0  # only whole short texts end early
        mixed = mix(mixed + following + np.uint64(k + 1))
    whole = (position + width <= counts[texts]) | ((position == 0) & (counts[texts] < width))
    return mixed[whole], texts[whole]
