"""Packing tokenized documents into training sequences of several context sizes.

A sequence of 2048 tokens wastes nothing if it is full, and neither does a shorter one whose size is
a power of two, as such sequences batch evenly. Every task packs its own documents:

1. Documents are routed to the smallest context size that holds them; what exceeds the largest is cut
   off in full sequences first.
2. Each size is packed, longest documents first. The gap behind a document is filled with whole
   documents from the shorter sizes, largest first, and closed with part of one more.
3. What a task has left at its end fills ever smaller powers of two, so nothing is padded.

``balanced_steps`` then groups sequences of equal size and similar attention cost into steps of equal
token counts, so that workers which share a step finish together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.bytetext import Piece, pieces
from tessera.llm.subwords import PieceMemo, split_runs
from tessera.operators.relational import dense_index
from tessera.session import materialize

CONTEXT = 2048  # tokens of the longest sequences
SHORTEST = 256  # tokens of the shortest ones, but for a task's last few
END_ID = 1
POOL_TOKENS = 1 << 20  # tokens that a task gathers before it packs them
STEP_TOKENS = 1 << 17


@lru_cache(maxsize=1)
def _encoder(content: str) -> PieceMemo:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True  # a special token's name inside a text is ordinary text

    def encode(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        own = [e.ids for start in range(0, len(found), 4096) for e in tokenizer.encode_batch_fast(
            [piece.decode() for piece in found[start:start + 4096]], add_special_tokens=False)]
        return np.array(list(chain.from_iterable(own)), np.int32), np.array([len(ids) for ids in own], np.int64)

    return PieceMemo(encode, split=split_runs)


class Part(NamedTuple):
    """Consecutive tokens of one document."""

    doc_id: Any
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, at: int) -> tuple[Part, Part]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class Pool:
    """Parts of at most ``CONTEXT`` tokens, found by length."""

    def __init__(self):
        self.tokens = 0
        self._lengths = 0  # bit n is set while there are parts of n tokens
        self._parts: list[list[Part]] = [[] for _ in range(CONTEXT + 1)]

    def add(self, part: Part) -> None:
        n = len(part.ids)
        if n:
            self._parts[n].append(part)
            self._lengths |= 1 << n
            self.tokens += n

    def take(self, most: int) -> Part | None:
        """A longest part of at most ``most`` tokens."""
        n = (self._lengths & ((2 << most) - 1)).bit_length() - 1
        if n < 1:
            return None
        part = self._parts[n].pop()
        if not self._parts[n]:
            self._lengths ^= 1 << n
        self.tokens -= n
        return part

    def fill(self, size: int) -> list[Part]:
        """Parts of ``size`` tokens together; the pool must hold as many. At most the last is cut."""
        found, left = [], size
        while left:
            part = self.take(left)
            if part is None:  # all others are longer: close the gap with part of one
                part, rest = self.take(CONTEXT).cut(left)
                self.add(rest)
            found.append(part)
            left -= len(part.ids)
        return found


def _tier(part: Part) -> int:
    return max(SHORTEST, 1 << (len(part.ids) - 1).bit_length())


def pack(pool: Pool, last: bool) -> list[list[Part]]:
    """Full sequences from the pool. Without ``last``, what cannot fill one more stays there."""
    packed = []
    while pool.tokens:
        longest = pool.take(CONTEXT)
        size = _tier(longest)
        pool.add(longest)
        if size > pool.tokens:
            if not last:
                break
            size = 1 << pool.tokens.bit_length() - 1
        packed.append(pool.fill(size))
    return packed


def packed_sequences(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """``sequence bigint, size int, attention bigint, parts, ids binary``: one row per sequence.

    ``ids`` holds the sequence's token ids as little-endian unsigned 32-bit integers. ``parts`` lists
    the documents in it: ``doc_id``, ``start`` (tokens of the document before this part), ``length``,
    ``doc_tokens`` and ``offset`` in the sequence. ``attention`` is the sum of squared part lengths,
    the work of attention that does not cross documents.

    Every document ends with ``end_id``; a null or empty text is that token alone. Each token lies in
    exactly one part. Rows that repeat a ``doc_id`` are documents of their own. The tokenizer must
    split at white space and drop it.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary file
    key = docs.schema["doc_id"].dataType
    part_type = T.StructType([T.StructField("doc_id", key), *T.StructType.fromDDL(
        "start bigint, length int, doc_tokens bigint, offset int").fields])
    schema = T.StructType([*T.StructType.fromDDL("size int, attention bigint").fields,
                           T.StructField("parts", T.ArrayType(part_type)), T.StructField("ids", T.BinaryType())])

    def batch_of(sequences: list[list[Part]], id_type: pa.DataType) -> pa.RecordBatch:
        flat = [part for parts in sequences for part in parts]
        lengths = np.array([len(part.ids) for part in flat], np.int64)
        bounds = np.cumsum([0, *map(len, sequences)])
        before = np.concatenate([[0], np.cumsum(lengths)])
        sizes = np.diff(before[bounds])
        structs = pa.StructArray.from_arrays(
            [pa.array([part.doc_id for part in flat], id_type), pa.array([part.start for part in flat], pa.int64()),
             pa.array(lengths.astype(np.int32)), pa.array([part.doc_tokens for part in flat], pa.int64()),
             pa.array((before[:-1] - np.repeat(before[bounds[:-1]], np.diff(bounds))).astype(np.int32))], names=part_type.names)
        blobs = [np.concatenate([part.ids for part in parts]).astype("<u4").tobytes() for parts in sequences]
        return pa.RecordBatch.from_arrays(
            [pa.array(sizes.astype(np.int32)), pa.array(np.add.reduceat(lengths**2, bounds[:-1])),
             pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), structs), pa.array(blobs, pa.binary())], names=schema.names)

    def batches_of(sequences: list[list[Part]], id_type: pa.DataType):
        return (batch_of(sequences[start:start + 1024], id_type) for start in range(0, len(sequences), 1024))

    def run(batches):
        encode, pool, id_type = _encoder(shared.value), Pool(), None
        for batch in batches:
            id_type = batch.column(0).type
            for texts in pieces(batch.column(1)):
                packed = [[part] for part in _routed(batch.column(0), texts, encode, end_id, pool)]
                if pool.tokens >= POOL_TOKENS:
                    packed += pack(pool, False)
                yield from batches_of(packed, id_type)
        yield from batches_of(pack(pool, True), id_type)

    return (docs.select("doc_id", "text").mapInArrow(run, schema)
            .select(F.monotonically_increasing_id().alias("sequence"), "*"))


def _routed(doc_ids: pa.Array, texts: Piece, encode: PieceMemo, end_id: int, pool: Pool) -> Iterator[Part]:
    """Put the texts' tokens into the pool, but for full sequences of long texts, which it yields."""
    ids, bounds = encode(texts)
    for k, doc_id in enumerate(doc_ids.slice(texts.first, len(texts)).to_pylist()):
        own = np.append(ids[bounds[k]:bounds[k + 1]], np.int32(end_id))
        part = Part(doc_id, 0, len(own), own)
        while len(part.ids) > CONTEXT:
            full, part = part.cut(CONTEXT)
            yield full
        pool.add(part)


def balanced_steps(sequences: DataFrame, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Number the sequences and add the training step each belongs to: ``sequence_id, step``.

    Sequences are ordered by size and attention cost, and cut into steps of ``step_tokens`` tokens, so
    a step holds sequences of one size that cost nearly the same. Only the last step of a size may
    hold fewer. Steps are numbered from the longest and costliest on; shuffle their order to train.
    ``sequences`` has ``sequence, size, attention`` and any other columns, which stay.
    """
    numbered = dense_index(sequences, [F.desc("size"), F.desc("attention"), F.asc("sequence")], "sequence_id")
    sizes = numbered.groupBy("size").agg(F.min("sequence_id").alias("first"), F.count(F.lit(1)).alias("n"))
    steps = F.expr(f"ceil(n * size / {step_tokens})")
    before = F.expr("sum(steps) over (order by size desc rows between unbounded preceding and 1 preceding)")
    sizes = sizes.withColumn("steps", steps).select("size", "first", F.coalesce(before, F.lit(0)).alias("before"))
    step = F.expr(f"before + (sequence_id - first) * size div {step_tokens}")
    # There are a dozen sizes at most.
    return numbered.join(F.broadcast(sizes), "size").withColumn("step", step).drop("first", "before")


def packed_parts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Every part of every document: where it lies and a checksum of its token ids.

    ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, size, step``.
    """
    packed = packed_sequences(docs, tokenizer_path)
    digests = F.expr("transform(parts, p -> named_struct('doc_id', p.doc_id, 'start', p.start, 'length', bigint(p.length), "
                     "'ids_crc32', crc32(substring(ids, 4 * p.offset + 1, 4 * p.length)), "
                     "'doc_tokens', p.doc_tokens, 'offset', bigint(p.offset)))")
    # Written first, as sorting by cost reads its input twice.
    digested = materialize(packed.select("sequence", "size", "attention", digests.alias("parts")), "packed-parts")
    steps = balanced_steps(digested)
    return steps.select("sequence_id", "size", "step", F.inline("parts")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "size", "step")
