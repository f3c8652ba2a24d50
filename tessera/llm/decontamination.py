"""Finding benchmark items in documents, also when some of their words were changed.

An item is found wherever a passage differs from it by an edit distance of at most a fifth of its
words (case and punctuation aside). Each edit touches at most one of several disjoint parts of an
item, so an item that allows ``k`` edits is cut into ``k + 1`` runs of words: every passage within
the distance holds one of them unchanged. All runs are looked up at every word of every document,
so no passage is missed, and exact edit distances decide the candidates.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bytetext import LOWER_CODES, Piece, RangeHasher, Words, group_sums, mix, pieces, spans
from tessera.llm.hashtable import HashTable
from tessera.llm.subwords import ragged

WORDS_PER_EDIT = 5
BLOCK_BYTES = 32 << 20  # benchmark text that one pass over the documents looks for
CANDIDATES = 1 << 16  # places compared with an item at once

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _word_hashes(texts: Piece) -> tuple[Words, np.ndarray]:
    found = spans(_WORD[texts.data], texts.offsets)
    return found, RangeHasher(texts.data, LOWER_CODES)(found.starts, found.ends)


def run_keys(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Keys of the ``width`` words from each start; runs of different widths have different keys."""
    keys = np.full(len(starts), width, np.uint64)
    for k in range(width):
        keys = mix(keys + hashes[starts + k])
    return keys


class Items(NamedTuple):
    """Word hashes of all items, and for each distinct run key the items and positions that have it."""

    ids: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray
    widths: list[int]
    keys: np.ndarray
    first: np.ndarray
    many: np.ndarray
    owner: np.ndarray
    position: np.ndarray
    words: HashTable
    numbers: np.ndarray

    @classmethod
    def of(cls, ids: list[int], texts: list[str]) -> Items:
        parts = [_word_hashes(piece) for piece in pieces(pa.array(texts, pa.string()))]
        hashes = np.concatenate([h for _, h in parts])
        offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(w.offsets) for w, _ in parts]))])
        sizes = np.diff(offsets)
        runs = np.where(sizes > 0, sizes // WORDS_PER_EDIT + 1, 0)
        owner = np.repeat(np.arange(len(sizes)), runs)
        number = ragged(np.zeros(len(sizes), np.int64), runs)
        position = number * sizes[owner] // runs[owner]
        width = (number + 1) * sizes[owner] // runs[owner] - position
        keys, widths = np.zeros(len(owner), np.uint64), np.unique(width).tolist()
        for w in widths:
            own = np.flatnonzero(width == w)
            keys[own] = run_keys(hashes, offsets[owner[own]] + position[own], w)
        order = np.argsort(keys, kind="stable")
        distinct, first, many = np.unique(keys[order], return_index=True, return_counts=True)
        known, numbers = np.unique(hashes, return_inverse=True)
        table = HashTable(2 * len(known))
        table.add(known, np.arange(len(known), dtype=np.int32))
        return cls(np.array(ids, np.int64), hashes, offsets, widths, distinct, first, many, owner[order], position[order],
                   table, numbers.astype(np.int64))


def edit_distance(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to any part of ``passage``, and where that part ends."""
    columns = np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    for k, word in enumerate(item, 1):
        change = np.minimum(row[:-1] + (passage != word), row[1:] + 1)
        row = np.minimum.accumulate(np.concatenate([[k], change]) - columns) + columns
    return int(row.min()), int(row.argmin())


def _words_present(places: np.ndarray, items: Items, item: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each candidate, how many words of its item occur between two word positions."""
    counts = np.diff(items.offsets)[item]
    word = items.numbers[ragged(items.offsets[item], counts)] << 32
    after = places[np.searchsorted(places, word | np.repeat(low, counts))]
    return group_sums(after < (word | np.repeat(high, counts)), np.concatenate([[0], np.cumsum(counts)]))


def _shared_runs(hashes: np.ndarray, known: np.ndarray, items: Items, table: HashTable) -> tuple[np.ndarray, np.ndarray]:
    """Word positions at which a run of some item begins, and the number of the run's key."""
    starts, entries = [], []
    for width in items.widths:
        inside = np.concatenate([[0], np.cumsum(known >= 0)])
        start = np.flatnonzero(inside[width:] - inside[:-width] == width)  # only words that items have
        entry = table.get(run_keys(hashes, start, width))
        starts.append(start[entry >= 0])
        entries.append(entry[entry >= 0])
    return np.concatenate(starts), np.concatenate(entries)


def _matches(texts: Piece, items: Items, table: HashTable) -> list[tuple[int, int, int, int, int]]:
    """``text, item, distance, first word, end word`` of the best match of each item in each text."""
    found, hashes = _word_hashes(texts)
    if not len(hashes) or not len(items.keys):
        return []
    known = items.words.get(hashes)
    at = np.flatnonzero(known >= 0)
    places = np.append(np.sort(known[at].astype(np.int64) << 32 | at), np.iinfo(np.int64).max)
    starts, entries = _shared_runs(hashes, known, items, table)
    block = np.cumsum(items.many[entries]) // CANDIDATES
    likely = [np.zeros((5, 0), np.int64)]
    for part in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(block)) + 1):
        many = items.many[entries[part]]
        each = ragged(items.first[entries[part]], many)
        start, item = np.repeat(starts[part], many), items.owner[each]
        text = np.searchsorted(found.offsets, start, "right") - 1
        begin, sizes = start - items.position[each], np.diff(items.offsets)[item]
        allowed = sizes // WORDS_PER_EDIT
        low = np.maximum(begin - allowed, found.offsets[text])
        high = np.minimum(begin + sizes + allowed, found.offsets[text + 1])
        # An edit touches one word of the item at most, so nearly all of its words must be there.
        good = _words_present(places, items, item, low, high) >= sizes - allowed
        likely.append(np.stack([text, item, low, high, allowed])[:, good])
    best = {}
    for t, i, a, b, most in np.unique(np.concatenate(likely, axis=1), axis=1).T.tolist():
        known = best.get((t, i), (most + 1,))[0]
        if not known:
            continue
        own, first = items.hashes[items.offsets[i]:items.offsets[i + 1]], int(found.offsets[t])
        distance, end = edit_distance(own, hashes[a:b])
        if distance < known:
            best[t, i] = (distance, max(a, a + end - len(own)) - first, a + end - first)
    return [(t, i, *match) for (t, i), match in best.items()]


def _one_pass(docs: DataFrame, items: Items) -> DataFrame:
    schema = "doc_id bigint, item_id bigint, distance int, first_word int, end_word int"

    def run(batches):
        table = HashTable(2 * len(items.keys))
        table.add(items.keys, np.arange(len(items.keys), dtype=np.int32))
        for batch in batches:
            for texts in pieces(batch.column(1)):
                rows = _matches(texts, items, table)
                if rows:
                    text, item, distance, first, end = (np.array(column) for column in zip(*rows, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(text + texts.first)), pa.array(items.ids[item]),
                         *(pa.array(column.astype(np.int32)) for column in (distance, first, end))],
                        names=["doc_id", "item_id", "distance", "first_word", "end_word"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.lower("text")).mapInArrow(run, schema)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, distance, first_word, end_word``: one row per item found in a document.

    Word numbers count runs of letters and digits from 0. Documents without any item have no row. The items are the query set: they are looked for in
    blocks of bounded size, each in one pass over the documents. Items without words, and rows
    without an ``item_id``, match nothing.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", F.lower("text").alias("text")).distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + 64), F.lit(0))).first()[0]
    n_blocks = -(-size // BLOCK_BYTES)
    found = None
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).orderBy("item_id", "text").collect()
        if rows:
            matches = _one_pass(docs, Items.of([r.item_id for r in rows], [r.text for r in rows]))
            found = matches if found is None else found.unionByName(matches)
    if found is None:
        return docs.limit(0).select(F.col("doc_id").cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("item_id"),
                                    *[F.lit(0).alias(name) for name in ("distance", "first_word", "end_word")])
    return found
