"""Sorting suffixes by their first bytes: multikey quicksort first, blind tries for long ties.

All suffixes advance together. The shallow phase splits groups of equal suffixes by their next
eight bytes, as multikey quicksort does, to a small depth. Suffixes that still agree there usually
agree for long. Each such group is then compared with one of its members only: where a suffix
first differs from it, and in which byte, are the skip value and branch of a blind trie, and put
the suffix before or after that member. Branches that hold several suffixes go on from there.
"""

from __future__ import annotations

import numpy as np

SHALLOW_BYTES = 32


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one big-endian number; zeros beyond the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    n, words = len(data), np.zeros(len(data), np.uint64)
    for k in range(8):
        words = words << np.uint64(8) | padded[k:k + n]
    return words


def _regroup(group: np.ndarray, keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Order by group and keys (first key counts most), and flags of where a new combination starts."""
    first_sort = len(keys) == 1 and len(group) and group[0] == group[-1]  # groups ascend
    order = np.argsort(keys[0]) if first_sort else np.lexsort([*keys[::-1], group])
    new = np.ones(len(order), bool)
    new[1:] = False
    for values in (group, *keys):
        ordered = values[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    return order, new


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by their first ``length`` bytes (a multiple of 8, all inside ``data``).

    Returns the order and, for each suffix in it, the place where its run of equal ones begins.
    """
    words = _words(data)
    n = len(starts)
    order, place = np.arange(n), np.zeros(n, np.int64)  # place: first position of a suffix's group
    active = np.arange(n)  # positions whose group has several suffixes

    def settle(within: np.ndarray, new: np.ndarray) -> np.ndarray:
        """Write one reordering back; returns which active positions remain tied."""
        nonlocal order
        order[active] = order[active][within]
        first = np.flatnonzero(new)
        place[active] = np.repeat(active[first], np.diff(np.append(first, len(active))))
        tied = ~new
        tied[:-1] |= ~new[1:]
        return tied

    for depth in range(0, SHALLOW_BYTES, 8):
        if not len(active):
            return order, place
        tied = settle(*_regroup(place[active], [words[starts[order[active]] + depth]]))
        active = active[tied]

    depth = np.full(len(active), SHALLOW_BYTES)
    while len(active):
        own, pivot = starts[order[active]], starts[order[place[active]]]
        skip, side, byte = np.full(len(active), length), np.zeros(len(active), np.int8), np.zeros(len(active), np.uint8)
        open_, at = np.flatnonzero(own != pivot), depth[own != pivot] & ~7
        while len(open_):
            a, b = words[own[open_] + at], words[pivot[open_] + at]
            differ = a != b
            if differ.any():
                where, x, y = open_[differ], a[differ], b[differ]
                same = np.zeros(len(x), np.int64)
                for k in range(1, 8):  # whole bytes that agree inside the word
                    same += (x ^ y) >> np.uint64(64 - 8 * k) == 0
                skip[where] = at[differ] + same
                side[where] = np.where(x < y, -1, 1)
                byte[where] = x >> (56 - 8 * same).astype(np.uint64) & np.uint64(255)
            at = at + 8
            on = ~differ & (at < length)
            open_, at = open_[on], at[on]
        # Before the pivot, early differences come first; after it, late ones do.
        within, new = _regroup(place[active], [side, np.where(side > 0, -skip, skip), byte])
        tied = settle(within, new)
        skip = skip[within]
        tied &= skip < length  # equal in all bytes: nothing left to compare
        active, depth = active[tied], skip[tied]
    return order, place


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``starts`` begin ``length`` bytes that also begin at another of them."""
    order, place = sort_suffixes(data, starts, length)
    runs = np.bincount(place, minlength=len(starts)) > 1
    flags = np.zeros(len(starts), bool)
    flags[order] = runs[place]
    return flags
