"""Counts that describe a text's shape: words, symbols, repeated lines and repeated phrases."""

from __future__ import annotations

import numpy as np

from tessera.llm.bytetext import (
    BLANK,
    Piece,
    RangeHasher,
    group_sums,
    mix,
    owners,
    spans,
    word_windows,
    words,
)


def _table(characters: bytes) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(characters)] = True
    return flags


_SYMBOLS = _table(b"#*$%&|<>")
_UPPER, _LOWER, _DIGIT = (_table(bytes(range(*ends))) for ends in ((65, 91), (97, 123), (48, 58)))
_MARKS = _table(b"!?")
_STOPS = _table(b".!?")

MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
            "n_repeat_words bigint, n_lines bigint, n_upper bigint, n_lower bigint, "
            "n_digits bigint, n_marks bigint, n_stops bigint, n_distinct_words bigint")


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of all but one of each group of equal keys, and of all keys that occur more than once."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = np.zeros(len(keys), bool)
    same[1:] = ordered[1:] == ordered[:-1]
    shared = same.copy()
    shared[:-1] |= same[1:]
    surplus, repeated = np.empty(len(keys), bool), np.empty(len(keys), bool)
    surplus[order], repeated[order] = same, shared
    return surplus, repeated


def measure(piece: Piece) -> list[np.ndarray]:
    """One array for each column of ``MEASURES``."""
    data, offsets, n = piece.data, piece.offsets, len(piece)
    hasher = RangeHasher(data)
    found = words(piece)
    n_words = np.diff(found.offsets)
    solid = ~BLANK[data]
    letters = solid & ((data & 0xC0) != 0x80)  # first bytes of code points inside words

    # Lines that hold a word and equal an earlier line of the same text.
    lines = spans(data != 10, offsets)
    filled = np.concatenate([[0], np.cumsum(solid)])
    line_text = owners(lines.offsets)
    worded = filled[lines.ends] > filled[lines.starts]
    line_text = line_text[worded]
    keys = hasher(lines.starts[worded], lines.ends[worded]) + mix(line_text.astype(np.uint64))
    surplus, _ = _repeats(keys)

    # Words covered by a three-word window that occurs more than once in its text.
    word_hashes = hasher(found.starts, found.ends)
    word_text = owners(found.offsets)
    windows, window_text = word_windows(word_hashes, found.offsets, 3)
    full = n_words[window_text] >= 3
    windows, window_text = windows[full], window_text[full]
    _, repeated = _repeats(windows + mix(window_text.astype(np.uint64)))
    position = np.arange(len(word_hashes)) - found.offsets[:-1][word_text]
    starts = np.flatnonzero((position + 3 <= n_words[word_text]))[repeated]
    covered = np.zeros(len(word_hashes), bool)
    for k in range(3):
        covered[starts + k] = True
    surplus_words, _ = _repeats(word_hashes + mix(word_text.astype(np.uint64)))

    def total(flags: np.ndarray) -> np.ndarray:
        return group_sums(flags, offsets)

    return [
        n_words, total(letters), total(_SYMBOLS[data]),
        np.bincount(line_text[surplus], minlength=n), group_sums(covered, found.offsets),
        np.bincount(line_text, minlength=n), total(_UPPER[data]), total(_LOWER[data]),
        total(_DIGIT[data]), total(_MARKS[data]), total(_STOPS[data]),
        group_sums(~surplus_words, found.offsets),
    ]
