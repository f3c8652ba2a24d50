"""Byte-level byte-pair encoding and decoding with NumPy matrices.

Pieces of similar length form one padded matrix of token ids. In each round every row merges its
leftmost pair of lowest rank, found through a hash table of all pairs that form a token, and the
matrix is compacted by one column. Rows leave when no pair of theirs forms a token.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from tessera.llm.bytetext import Piece
from tessera.llm.columns import with_text_columns
from tessera.llm.hashtable import HashTable
from tessera.llm.subwords import PieceMemo, ragged

# Longer pieces (a run of thousands of letters) merge one by one with a heap instead of in rounds
# over the whole row, which would take time with the square of their length.
LONGEST_ROW = 512

_NO_PAIR = np.int32(2**31 - 1)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from lines of ``base64-token rank``."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


class ByteBpe:
    """Encodes bytes by the ranks of a vocabulary that holds all single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                left, right = ranks.get(token[:k]), ranks.get(token[k:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        keys = np.fromiter(pairs, np.uint64, len(pairs))
        self._pairs = HashTable(2 * len(pairs))
        self._pairs.add(keys, np.fromiter(pairs.values(), np.int32, len(pairs)))
        self._lookup = pairs
        self._single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        by_id = {rank: token for token, rank in ranks.items()}
        size = max(by_id) + 1
        lengths = np.array([len(by_id.get(i, b"")) for i in range(size)])
        self._token_ends = np.cumsum(lengths)
        self._token_lengths = lengths
        self._token_bytes = np.frombuffer(b"".join(by_id.get(i, b"") for i in range(size)), np.uint8)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in order, and how many each piece has."""
        lengths = np.array([len(piece) for piece in pieces])
        flat = self._single[np.frombuffer(b"".join(pieces), np.uint8)]
        begins = np.cumsum(lengths) - lengths
        counts = np.zeros(len(pieces), np.int64)
        encoded = np.empty(len(flat), np.int32)  # ids of a piece, left-aligned where its bytes were
        order = np.argsort(lengths, kind="stable")
        edges = [0, *(np.searchsorted(lengths[order], 2 ** np.arange(2, 10) + 1)), len(order)]
        for low, high in zip(edges[:-2], edges[1:-1], strict=True):
            for start in range(low, high, 1 << 15):
                rows = order[start:min(start + (1 << 15), high)]
                self._merge_rows(rows, flat, begins, lengths, encoded, counts)
        for row in order[edges[-2]:]:
            ids = self._merge_long(flat[begins[row]:begins[row] + lengths[row]].tolist())
            encoded[begins[row]:begins[row] + len(ids)], counts[row] = ids, len(ids)
        return encoded[ragged(begins, counts)], counts

    def _merge_rows(self, rows, flat, begins, lengths, encoded, counts) -> None:
        width = int(lengths[rows].max(initial=0))
        column = np.arange(width)
        inside = column < lengths[rows][:, None]
        matrix = np.full((len(rows), width), -1, np.int32)
        matrix[inside] = flat[ragged(begins[rows], lengths[rows])]
        size = lengths[rows].copy()
        while len(rows):
            ranks = np.full((len(rows), max(matrix.shape[1] - 1, 1)), _NO_PAIR, np.int32)
            if matrix.shape[1] > 1:
                real = matrix[:, 1:] >= 0
                found = self._pairs.get(matrix[:, :-1][real].astype(np.uint64) << np.uint64(32)
                                        | matrix[:, 1:][real].astype(np.uint64))
                ranks[real] = np.where(found < 0, _NO_PAIR, found)
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            done = best == _NO_PAIR
            if done.any():
                final, n = rows[done], size[done]
                kept = np.arange(matrix.shape[1]) < n[:, None]
                encoded[ragged(begins[final], n)] = matrix[done][kept]
                counts[final] = n
                rows, matrix, size, at, best = (x[~done] for x in (rows, matrix, size, at, best))
                if not len(rows):
                    break
            line = np.arange(len(rows))
            matrix[line, at] = best
            stays = np.ones(matrix.shape, bool)
            stays[line, at + 1] = False
            matrix = matrix[stays].reshape(len(rows), -1)
            size -= 1
            matrix = matrix[:, :int(size.max())]

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges for one long piece: leftmost pair of lowest rank first."""
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pair = self._lookup.get
        heap = [(rank, i, ids[i], ids[i + 1]) for i in range(n - 1)
                if (rank := pair(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue  # one of the two was merged meanwhile
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (new := pair(ids[a] << 32 | ids[b])) is not None:
                    heapq.heappush(heap, (new, a, ids[a], ids[b]))
        return [token for token in ids if token >= 0]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in order, and where each id's bytes begin (one entry more)."""
        lengths = self._token_lengths[ids]
        text = self._token_bytes[ragged(self._token_ends[ids] - lengths, lengths)]
        return text, np.concatenate([[0], np.cumsum(lengths)])


@lru_cache(maxsize=1)
def _coder(content: bytes) -> tuple[ByteBpe, PieceMemo]:
    """One coder and memo per Python worker; later tasks go on with what earlier ones learned."""
    coder = ByteBpe(parse_ranks(content))
    return coder, PieceMemo(coder.encode)


def encoded_documents(docs: DataFrame, ranks_path: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``n_tokens, ids (binary), decoded (binary)`` of every text.

    ``ids`` holds little-endian unsigned 32-bit integers; decoding gives back the text's bytes.
    A null text counts as an empty one.
    """
    return with_text_columns(docs, "text", keep, "n_tokens bigint, ids binary, decoded binary",
                             _encoder(ranks_path, lambda blob: blob))


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, n_tokens`` and SHA-256 digests of the ids and of the bytes they decode to."""
    return with_text_columns(docs, "text", ["doc_id"], "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
                             _encoder(ranks_path, lambda blob: hashlib.sha256(blob).hexdigest()))


def _encoder(ranks_path: str, finish):
    with open(ranks_path, "rb") as file:
        content = file.read()

    def make():
        coder, memo = _coder(content)

        def run(texts: Piece):
            ids, offsets = memo(texts)
            decoded, at = coder.decode(ids)
            id_bytes, text_bytes = memoryview(ids.astype("<u4").tobytes()), memoryview(decoded.tobytes())
            ends, text_ends = offsets.tolist(), at[offsets].tolist()
            return [np.diff(offsets),
                    [finish(bytes(id_bytes[4 * a:4 * b])) for a, b in zip(ends[:-1], ends[1:], strict=True)],
                    [finish(bytes(text_bytes[a:b])) for a, b in zip(text_ends[:-1], text_ends[1:], strict=True)]]
        return run
    return make
