"""Counting greedy word pieces in linear time, without building the pieces.

Each word is matched from left to right against a vocabulary, always taking the longest entry. The
automaton is a trie of the vocabulary whose nodes know where matching goes on when no longer entry
fits (the failure link) and how many entries that settles (the popped count). A word thus costs
one step for each byte, plus at most one failure for each byte read before.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from tessera.llm.byte_bpe import parse_ranks
from tessera.llm.bytetext import Piece, group_sums
from tessera.llm.columns import with_text_columns
from tessera.llm.hashtable import HashTable
from tessera.llm.subwords import PieceMemo


class LongestMatchCounter:
    """Counts the entries that greedy longest-match splitting needs for a piece.

    ``vocabulary`` must hold all 256 single bytes, so every piece can be split.
    """

    def __init__(self, vocabulary: Iterable[bytes]):
        children, entry, parent, letter = {}, [False], [0], [0]
        for token in vocabulary:
            node = 0
            for byte in token:
                key = node << 8 | byte
                node = children.get(key, 0)
                if not node:
                    node = children[key] = len(entry)
                    entry.append(False)
                    parent.append(key >> 8)
                    letter.append(byte)
            entry[node] = True
        if not all(entry[children.get(byte, 0)] for byte in range(256)):
            raise ValueError("the vocabulary lacks a single byte")
        # Parents are created before their children, so one pass in that order by depth suffices.
        depth = [0] * len(entry)
        for node in range(1, len(entry)):
            depth[node] = depth[parent[node]] + 1
        fail, popped, closing = ([0] * len(entry) for _ in range(3))
        for node in sorted(range(1, len(entry)), key=depth.__getitem__):
            if entry[node]:
                fail[node], popped[node] = 0, 1
            else:
                at, count = fail[parent[node]], popped[parent[node]]
                while (target := children.get(at << 8 | letter[node])) is None:
                    count += popped[at]
                    at = fail[at]
                fail[node], popped[node] = target, count
            closing[node] = popped[node] + closing[fail[node]]
        self._edges = HashTable(2 * len(children))
        self._edges.add(np.fromiter(children, np.uint64, len(children)),
                        np.fromiter(children.values(), np.int32, len(children)))
        self._fail, self._popped, self._closing = (np.array(x, np.int32) for x in (fail, popped, closing))

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """Entries needed for each piece; all pieces advance together, one byte at a time."""
        lengths = np.array([len(piece) for piece in pieces], np.int64)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        longer = np.sort(lengths)
        state, total = np.zeros(len(pieces), np.int32), np.zeros(len(pieces), np.int32)
        for k in range(int(lengths.max(initial=0))):
            active = np.arange(len(pieces) - np.searchsorted(longer, k, "right"))
            byte = data[starts[active] + k].astype(np.uint64)
            while len(active):
                target = self._edges.get(state[active].astype(np.uint64) << np.uint64(8) | byte)
                stuck = target < 0
                state[active[~stuck]] = target[~stuck]
                active, byte = active[stuck], byte[stuck]
                total[active] += self._popped[state[active]]
                state[active] = self._fail[state[active]]
        counts = np.empty(len(pieces), np.int32)
        counts[order] = total + self._closing[state]
        return counts


@lru_cache(maxsize=1)
def _counts(content: bytes) -> PieceMemo:
    counter = LongestMatchCounter(parse_ranks(content))
    return PieceMemo(lambda pieces: (counter.count(pieces), np.ones(len(pieces), np.int64)))


def token_counts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_pieces, n_tokens`` of every text.

    ``n_pieces`` counts the pieces that tokenizers encode separately and ``n_tokens`` the entries of
    the vocabulary that greedy longest-match splitting needs. A null or empty text has none.
    """
    with open(vocabulary_path, "rb") as file:
        content = file.read()

    def make():
        memo = _counts(content)

        def run(texts: Piece):
            counts, offsets = memo(texts)
            return [np.diff(texts.offsets), np.diff(offsets), group_sums(counts, offsets)]
        return run

    return with_text_columns(docs, "text", ["doc_id"], "n_bytes bigint, n_pieces bigint, n_tokens bigint", make)
