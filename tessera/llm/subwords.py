"""Cutting texts into the pieces that byte-level tokenizers encode on their own.

The pieces are those of the widely used pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

found with array passes over the UTF-8 bytes. Texts repeat most of their pieces, so ``PieceMemo``
has each distinct piece encoded once per worker and looks the others up.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import regex

from tessera.llm.bytetext import Piece, RangeHasher
from tessera.llm.hashtable import HashTable

_OTHER, _LETTER, _NUMBER, _SPACE = 0, 1, 2, 3

# Code points with the Unicode property White_Space.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@cache
def _classes() -> np.ndarray:
    """Class of each code point."""
    classes = np.zeros(0x110000, np.uint8)
    points = [*range(0xD800), *range(0xE000, 0x110000)]  # all but surrogates
    text = "".join(map(chr, points))
    for pattern, kind in ((r"\p{L}+", _LETTER), (r"\p{N}+", _NUMBER)):
        for run in regex.finditer(pattern, text):
            classes[points[run.start()]:points[run.end() - 1] + 1] = kind
    classes[_WHITE_SPACE] = _SPACE
    return classes


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of the character that each byte belongs to."""
    table = _classes()
    classes = table[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        first = data[lead].astype(np.int32)
        width = 2 + (first >= 0xE0) + (first >= 0xF0)
        point = first & (0x7F >> width)
        for k in (1, 2, 3):
            more = width > k
            point[more] = point[more] << 6 | data[lead[more] + k] & 0x3F
        kind = table[point]
        classes[lead] = kind
        for k in (1, 2, 3):
            more = width > k
            classes[lead[more] + k] = kind[more]
    return classes


def split_pieces(texts: Piece) -> np.ndarray:
    """Byte positions where pieces start; each ends where the next starts or its text ends."""
    data, offsets = texts.data, texts.offsets
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    classes = _byte_classes(data)
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    cut = np.ones(n + 1, bool)
    cut[1:n] = classes[1:] != classes[:-1]
    cut |= first

    # White space before a word: its last character stands alone, or joins the word if it is a space.
    after = np.flatnonzero(cut[1:n] & ~first[1:n] & (classes[:-1] == _SPACE)) + 1
    last = after - 1
    while len(inner := np.flatnonzero((data[last] & 0xC0) == 0x80)):
        last[inner] -= 1
    cut[last] = True
    cut[after[data[last] == 0x20]] = False

    # Contractions: an apostrophe that starts a piece takes the letters of its ending with it.
    quote = np.flatnonzero((data == 0x27) & cut[:n])
    if len(quote):
        ahead = np.concatenate([data, np.zeros(2, np.uint8)])
        one, two = ahead[quote + 1], ahead[quote + 2]
        end = offsets[np.searchsorted(offsets, quote, "right")]
        short = np.isin(one, list(b"stmd")) & (quote + 2 <= end)
        long = ((two == ord("e")) & np.isin(one, list(b"rv")) | (one == ord("l")) & (two == ord("l"))) & (quote + 3 <= end)
        for found, width in ((quote[short], 2), (quote[long & ~short], 3)):
            cut[found + 1] = False
            cut[found + width] = True
    return np.flatnonzero(cut[:n])


def adjoining_pieces(texts: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Where the pieces start and end."""
    starts = split_pieces(texts)
    return starts, np.append(starts[1:], len(texts.data))[:len(starts)]


def split_runs(texts: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of units that tokenizers which drop white space encode on their own.

    These tokenizers normalize characters (NFC, lower case), then match runs of letters, single
    numbers, runs of other characters and the contractions of ``split_pieces``. Units are cut between
    such runs, but not beside an apostrophe, nor where normalization may join two characters.
    """
    data, n = texts.data, len(texts.data)
    classes = _byte_classes(data)
    cut = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    after, before, own = classes[cut], classes[cut - 1], data[cut]
    blank = (after == _SPACE) | (before == _SPACE)
    # Accents may join the letter before them, and with it the next ones. Some letters leave an accent
    # behind: of those with two bytes only U+0130 does.
    last, lead = data[cut - 1], data[np.maximum(cut - 2, 0)]
    plain = (last < 0x80) | (before != _OTHER) & (lead >= 0xC0) & ~((lead == 0xC4) & (last == 0xB0))
    bare = (after != _OTHER) & (before != _OTHER)
    apart = (own != 0x27) & (last != 0x27) & (bare | plain & ((after != _OTHER) | (own < 0x80)))
    inner = np.zeros(n + 1, bool)
    inner[cut[blank | apart]] = True
    inner[texts.offsets] = True
    bounds = np.flatnonzero(inner)
    solid = classes[bounds[:-1]] != _SPACE
    return bounds[:-1][solid], bounds[1:][solid]


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices ``start, start + 1, ...`` of each range, one range after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


class PieceMemo:
    """Values (such as token ids) of each distinct piece, computed once while there is room.

    ``encode`` gets a list of pieces as bytes and returns all their values in one array, and how
    many belong to each. ``split`` finds where pieces start and end; bytes between them are ignored.
    Beyond ``room`` pieces the memo starts anew, which bounds its memory.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], room: int = 1_500_000,
                 split: Callable[[Piece], tuple[np.ndarray, np.ndarray]] = adjoining_pieces):
        self._encode, self._room, self._split = encode, room, split
        self._clear()

    def _clear(self) -> None:
        self._numbers = HashTable(1 << 16)
        self._values = np.zeros(1 << 18, np.int32)
        self._ends = np.zeros(1 << 16, np.int64)  # where the values of pieces 0, 1, ... end
        self._used = 0

    def __call__(self, texts: Piece) -> tuple[np.ndarray, np.ndarray]:
        """All values of the texts in order, and where each text's values begin (one entry more)."""
        starts, ends = self._split(texts)
        distinct, example, which = np.unique(RangeHasher(texts.data)(starts, ends),
                                             return_index=True, return_inverse=True)
        if len(self._numbers) + len(distinct) > self._room:
            self._clear()
        numbers = self._numbers.get(distinct)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            numbers[new] = self._remember(distinct[new], texts.data, starts[example[new]], ends[example[new]])
        begins = np.where(numbers > 0, self._ends[numbers - 1], 0)
        counts = (self._ends[numbers] - begins)[which]
        values = self._values[ragged(begins[which], counts)]
        before = np.concatenate([[0], np.cumsum(counts)])
        return values, before[np.searchsorted(starts, texts.offsets)]

    def _remember(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        blob = data.tobytes()
        values, counts = self._encode([blob[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
        known = len(self._numbers)
        numbers = np.arange(known, known + len(keys), dtype=np.int32)
        self._numbers.add(keys, numbers)
        if known + len(keys) > len(self._ends):
            self._ends = np.concatenate([self._ends, np.zeros(known + len(keys), np.int64)])
        if self._used + len(values) > len(self._values):
            self._values = np.concatenate([self._values, np.zeros(self._used + len(values), np.int32)])
        self._values[self._used:self._used + len(values)] = values
        self._ends[numbers] = self._used + np.cumsum(counts)
        self._used += len(values)
        return numbers
