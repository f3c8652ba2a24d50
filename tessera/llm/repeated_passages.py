"""Removing passages that occur more than once anywhere in the corpus.

A byte goes if a string of a given length covering it also starts at another place, in the same
text or any other. Matches never cross texts and are judged on the input, so every copy goes. Strings
are measured in bytes (``BYTES``) or in words (``WORDS``), where every word stands for four bytes.

Sorting all suffixes of a corpus in one place is impossible, but equal strings also have equal
anchors: the smallest hash among the short windows inside a string. Each text is cut into stretches
of starts that share an anchor, about one per 170 bytes. Only anchors seen at least twice matter.
Equal stretches are counted together before any text moves. Where stretches of one anchor differ,
one copy of each is read, and a deep-shallow suffix sort finds the strings they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.bytetext import LOWER_CODES, Piece, RangeHasher, group_sums, pieces, words
from tessera.llm.columns import map_groups, with_text_columns
from tessera.llm.subwords import ragged
from tessera.llm.suffix_order import repeated_starts
from tessera.session import materialize

CODE_BYTES = 4


def word_codes(texts: Piece) -> Piece:
    """Each word, A-Z in lower case, as a hash of ``CODE_BYTES`` bytes."""
    found = words(texts)
    hashes = RangeHasher(texts.data, LOWER_CODES)(found.starts, found.ends)
    return Piece(texts.first, (hashes >> np.uint64(32)).astype("<u4").view(np.uint8), CODE_BYTES * found.offsets)


class Matching(NamedTuple):
    """What counts as a repeated passage: so many bytes of what ``units`` makes of the texts."""

    length: int  # a multiple of 8
    anchor: int  # bytes of the windows whose smallest hash is the anchor
    units: Callable[[Piece], Piece]


BYTES = Matching(400, 64, lambda texts: texts)
WORDS = Matching(50 * CODE_BYTES, 8 * CODE_BYTES, word_codes)  # fifty words

_LONGEST = 4096  # starts in a stretch
CROWDED = 4096  # different stretches of one anchor from which they are split by their whole strings


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by repeated doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def stretches(texts: Piece, crowded: np.ndarray, matching: Matching = BYTES) -> tuple[np.ndarray, ...]:
    """Text number, first and last start, anchor, content hash and an inner flag of every stretch.

    The flag tells that the anchor occurs more than once in the stretch, as in a text that repeats
    itself at short distance: only then can one stretch hold the same string twice. Stretches of ``crowded`` anchors are cut into single starts whose anchor is the hash of the
    whole string.
    """
    data, offsets = texts.data, texts.offsets
    length, window = matching.length, matching.anchor
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    hasher = RangeHasher(data)
    hashes = hasher.windows(window)
    anchor = _smallest(hashes, length - window + 1)[:n]
    last = np.maximum(offsets[1:] - length, offsets[:-1] - 1)  # last start of each text
    valid = np.zeros(len(data) + 1, np.int8)
    long = last >= offsets[:-1]
    valid[offsets[:-1][long]] = 1
    np.add.at(valid, last[long] + 1, -1)
    valid = np.cumsum(valid[:n]).astype(bool)
    cut = np.ones(n, bool)
    cut[1:] = anchor[1:] != anchor[:-1]
    cut[offsets[offsets < n]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], n)
    text = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(ends, last[text] + 1)
    some = valid[starts] & (ends > starts)
    starts, ends, text = starts[some], ends[some], text[some]
    covered = ends - starts + length - window
    equal = hashes[ragged(starts, covered)] == np.repeat(anchor[starts], covered)
    inner = group_sums(equal, np.concatenate([[0], np.cumsum(covered)])) > 1
    single = np.isin(anchor[starts], crowded)
    width = np.where(single, 1, _LONGEST)
    parts = -(-(ends - starts) // width)
    which = np.repeat(np.arange(len(starts)), parts)
    begin = starts[which] + ragged(np.zeros(len(parts), np.int64), parts) * width[which]
    end = np.minimum(begin + width[which], ends[which])
    content = hasher(begin, end - 1 + length)
    key = np.where(single[which], content, anchor[begin])
    return text[which], begin - offsets[text[which]], end - 1 - offsets[text[which]], key.view(np.int64), content.view(np.int64), (inner & ~single)[which]


def _cut(docs: DataFrame, matching: Matching, crowded: np.ndarray | None = None) -> DataFrame:
    """Stretches of each text as a list; only those of ``crowded`` anchors if given."""
    none = np.zeros(0, np.uint64)

    def make():
        def run(texts: Piece):
            found = stretches(matching.units(texts), none if crowded is None else crowded, matching)
            if crowded is not None:
                own = found[3] == found[4]
                found = tuple(column[own] for column in found)
            ends = np.searchsorted(found[0], np.arange(len(texts) + 1)).astype(np.int32)
            struct = pa.StructArray.from_arrays(
                [pa.array(found[1].astype(np.int32)), pa.array(found[2].astype(np.int32)), pa.array(found[3]), pa.array(found[4]),
                 pa.array(found[5].astype(bool))], names=["from_start", "to_start", "anchor", "content", "inner"])
            return [pa.ListArray.from_arrays(pa.array(ends), struct)]
        return run

    return with_text_columns(docs, "text", ["doc_id", "text_hash"],
                             "stretches array<struct<from_start: int, to_start: int, anchor: bigint, content: bigint, inner: boolean>>",
                             make).select("doc_id", "text_hash", F.inline("stretches"))


def _kinds(found: DataFrame) -> DataFrame:
    """Different stretches of anchors seen at least twice: copies, one sample, and kinds per anchor."""
    kinds = found.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.max("inner").alias("inner"),
        F.min(F.struct("text_hash", "doc_id", "from_start", "to_start")).alias("sample"))
    same = Window.partitionBy("anchor")
    return (kinds.withColumn("kinds", F.count(F.lit(1)).over(same))
            .withColumn("seen", F.sum("copies").over(same)).where("seen > 1 or inner").drop("seen"))


def _sorted_repeats(docs: DataFrame, kinds: DataFrame, matching: Matching) -> DataFrame:
    """``anchor, content, first, last``: repeated starts inside stretches, by suffix sorting."""
    length = matching.length
    wanted = kinds.groupBy("sample.text_hash", "sample.doc_id").agg(F.collect_list(F.struct(
        F.col("sample.from_start").alias("a"), F.col("sample.to_start").alias("b"), "anchor", "content", "copies")).alias("wanted"))
    other = wanted.select("text_hash", F.col("doc_id").alias("doc"), "wanted")
    # Repeated rows of one document would give the same stretches again: the sorter takes each once.
    read = docs.join(other, "text_hash").where(F.col("doc_id").eqNullSafe(F.col("doc"))).select("text", "wanted")

    def cut(batches):
        names = ["anchor", "content", "copies", "bytes"]
        for batch in batches:
            lists = batch.column(1)
            for texts in pieces(batch.column(0)):
                texts = matching.units(texts)
                data = memoryview(texts.data.tobytes())
                own = lists.slice(texts.first, len(texts))
                rows, counts = own.flatten(), np.diff(own.offsets.to_numpy())
                base = np.repeat(texts.offsets[:-1], counts)
                begins, ends = (rows.field(k).to_numpy() + base for k in (0, 1))
                for start in range(0, len(base), 2048):
                    part = slice(start, start + 2048)
                    blobs = [bytes(data[a:b + length]) for a, b in zip(begins[part].tolist(), ends[part].tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [*(rows.field(k).slice(start, len(blobs)) for k in (2, 3, 4)), pa.array(blobs, pa.binary())], names=names)

    cuts = read.mapInArrow(cut, "anchor bigint, content bigint, copies bigint, bytes binary")

    def make():
        def sort(content, copies, blobs, anchor):
            fresh = np.flatnonzero(np.concatenate([[True], (content[1:] != content[:-1]) | (anchor[1:] != anchor[:-1])]))
            blobs = [blobs[i] for i in fresh]
            sizes = np.array([len(blob) for blob in blobs])
            begins, counts = np.cumsum(sizes) - sizes, sizes - length + 1
            data = np.frombuffer(b"".join(blobs), np.uint8)
            owner = np.repeat(np.arange(len(blobs)), counts)
            flags = repeated_starts(data, ragged(begins, counts), length) | (copies[fresh] > 1)[owner]
            offset = ragged(np.zeros(len(counts), np.int64), counts)
            opens, closes = flags.copy(), flags.copy()
            opens[1:] &= ~flags[:-1] | (offset[1:] == 0)
            closes[:-1] &= ~flags[1:] | (offset[1:] == 0)
            first, last = np.flatnonzero(opens), np.flatnonzero(closes)
            at = fresh[owner[first]]
            return anchor[at], content[at], offset[first].astype(np.int32), offset[last].astype(np.int32)
        return sort

    cuts = cuts.withColumn("same", F.col("anchor"))
    return map_groups(cuts.select("same", "content", "copies", "bytes", "anchor"), ["same"], ["content"],
                      "anchor bigint, content bigint, first int, last int", make, together=True)


def repeated_spans(docs: DataFrame, matching: Matching) -> DataFrame:
    """``doc_id, text_hash, starts``: for texts with repeated strings, runs of their starts.

    ``docs`` has ``doc_id, text, text_hash``. ``starts`` lists ``first, last`` start positions among
    the units of ``matching``.
    """
    found = materialize(_cut(docs, matching), "stretches")
    kinds = materialize(_kinds(found), "stretch-kinds")
    # Anchors with very many different stretches (the edges of a passage that a large share of all
    # texts contain) would meet in one task. Their strings are told apart by their own hashes first.
    busy = (kinds.where(F.col("kinds") >= CROWDED).select("anchor", "kinds").distinct()
            .orderBy(F.desc("kinds")).limit(1 << 17).toPandas()["anchor"].to_numpy(np.int64))
    if len(busy):
        single = materialize(_cut(docs, matching, busy.view(np.uint64)), "single-strings")
        crowded = docs.sparkSession.createDataFrame([(int(a),) for a in busy], "anchor bigint")
        found = found.join(F.broadcast(crowded), "anchor", "left_anti").select(*single.columns).unionByName(single)
        kinds = materialize(kinds.join(F.broadcast(crowded), "anchor", "left_anti").unionByName(_kinds(single)), "all-kinds")
    whole = kinds.where("kinds = 1 and copies > 1").select(
        "anchor", "content", F.lit(0).alias("first"), (F.col("sample.to_start") - F.col("sample.from_start")).alias("last"))
    repeats = whole.unionByName(_sorted_repeats(docs, kinds.where("kinds > 1 or copies = 1"), matching))
    return (found.join(repeats, ["anchor", "content"])
            .groupBy("doc_id", "text_hash")
            .agg(F.collect_list(F.struct((F.col("from_start") + F.col("first")).alias("first"),
                                         (F.col("from_start") + F.col("last")).alias("last"))).alias("starts")))


def with_spans(docs: DataFrame, keep: list[str], matching: Matching) -> DataFrame:
    """``docs`` columns ``keep``, ``text`` and the runs of repeated starts (null if none)."""
    hashed = docs.select("*", F.xxhash64("text").alias("text_hash")) if "text_hash" not in docs.columns else docs
    spans = repeated_spans(hashed.select("doc_id", "text", "text_hash"), matching)
    spans = spans.select(F.col("doc_id").alias("span_doc"), F.col("text_hash").alias("span_hash"), "starts")
    same = F.col("doc_id").eqNullSafe(F.col("span_doc")) & (F.col("text_hash") == F.col("span_hash"))
    return hashed.join(spans, same, "left").select(*keep, "text", "starts")


def kept_bytes(texts: Piece, starts: pa.Array, matching: Matching) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the bytes that stay, and the number of maximal removed runs of each text.

    A removed word takes the blanks behind it along.
    """
    if matching.units is word_codes:
        stays, runs = kept_bytes(word_codes(texts), starts, matching._replace(units=BYTES.units))
        begins = words(texts).starts
        gone = np.zeros(len(texts.data) + 1, np.int8)
        bounds = np.unique(np.concatenate([begins, texts.offsets]))  # a word ends where the next one or its text does
        removed = begins[~stays[::CODE_BYTES]]
        np.add.at(gone, removed, 1)
        np.add.at(gone, bounds[np.searchsorted(bounds, removed, "right")], -1)
        return np.cumsum(gone[:-1]) == 0, runs
    lists = starts.slice(texts.first, len(texts))
    counts = np.where(lists.is_null(), 0, lists.value_lengths().fill_null(0)).astype(np.int64)
    rows = lists.flatten()
    base = np.repeat(texts.offsets[:-1], counts)
    change = np.zeros(len(texts.data) + 1, np.int64)
    np.add.at(change, rows.field(0).to_numpy() + base, 1)
    np.add.at(change, rows.field(1).to_numpy() + base + matching.length, -1)
    gone = np.cumsum(change[:-1]) > 0
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    inner = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    opens[inner] = gone[inner]  # runs never cross texts
    return ~gone, np.add.reduceat(np.append(opens, False), texts.offsets[:-1]) * (np.diff(texts.offsets) > 0)


def _per_text(joined: DataFrame, keep: list[str], matching: Matching, schema: str, finish) -> DataFrame:
    """Apply ``finish`` to the kept bytes of every text of ``with_spans`` rows."""
    added = joined.select(*keep).schema
    full = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in added.fields), schema])
    n = len(keep)

    def run(batches):
        for batch in batches:
            for texts in pieces(batch.column(n)):
                stays, runs = kept_bytes(texts, batch.column(n + 1), matching)
                left = np.concatenate([[0], np.cumsum(stays)])[texts.offsets]
                blob = memoryview(texts.data[stays].tobytes())
                kept = [bytes(blob[a:b]) for a, b in zip(left[:-1].tolist(), left[1:].tolist(), strict=True)]
                columns = finish(texts, np.diff(left), runs, kept)
                own = [batch.column(k).slice(texts.first, len(texts)) for k in range(n)]
                yield pa.RecordBatch.from_arrays([*own, *columns], names=[*keep, *names])

    names = [part.split()[0] for part in schema.split(", ")]
    return joined.mapInArrow(run, full)


def removal_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of every text.

    A null text counts as an empty one. Rows that repeat a ``doc_id`` are texts of their own.
    """
    def finish(texts, left, runs, kept):
        sizes = np.diff(texts.offsets)
        return [pa.array(sizes), pa.array(sizes - left), pa.array(runs.astype(np.int64)),
                pa.array([hashlib.sha256(blob).hexdigest() for blob in kept])]

    return _per_text(with_spans(docs.select("doc_id", "text"), ["doc_id"], BYTES), ["doc_id"], BYTES,
                     "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string", finish)


def without_repeats(docs: DataFrame, keep: list[str], text: str, matching: Matching = BYTES) -> DataFrame:
    """Columns ``keep`` and, named ``text``, each text without its repeated passages.

    Characters that a removed run splits are dropped whole. A null text stays null only if it was.
    """
    def finish(texts, left, runs, kept):
        return [pa.array([blob.decode(errors="ignore") for blob in kept], pa.string())]

    return _per_text(with_spans(docs, keep, matching), keep, matching, f"{text} string", finish)
