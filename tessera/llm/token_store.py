"""Token ids of documents in binary shards, with constant-time access by document key.

A store is a Parquet table with one row per shard: the raw ids of consecutive documents as
little-endian integers, and a minimal perfect hash index over the documents' keys. The index has
exactly one slot per document, holding a fingerprint of its key and where its ids lie. Documents
are in ascending ``doc_id`` order across shards (null first); Spark's writer commits the files, so
a lost executor leaves no partial shard.

Rows that repeat a ``doc_id`` are kept as copies 0, 1, ... of it, in the order of their texts.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.bytetext import mix, pieces
from tessera.llm.subwords import PieceMemo

# Ids in a shard before the next one begins; a longer document has a shard of its own.
SHARD_TOKENS = 1 << 21

_SHARDS = ("part int, position bigint, n_tokens bigint, n_docs bigint, first_id bigint, last_id bigint, "
           "id_bytes int, keys binary, seeds binary, slots binary, payload binary")

_SLOT = np.dtype([("fingerprint", "<u4"), ("start", "<u4"), ("length", "<u4")])


def _key_hashes(ids: np.ndarray, nulls: np.ndarray, copies: np.ndarray) -> np.ndarray:
    return mix(mix(ids.astype(np.uint64)) + np.uint64(2) * copies.astype(np.uint64) + nulls.astype(np.uint64))


def _place(hashes: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    """Slots of keys under their group's seed; a negative seed names the slot itself."""
    moved = (mix(hashes + seeds.astype(np.int64).astype(np.uint64)) % np.uint64(n)).astype(np.int64)
    return np.where(seeds < 0, -seeds.astype(np.int64) - 1, moved)


def build_index(hashes: np.ndarray) -> np.ndarray:
    """Seeds of a minimal perfect hash function over distinct key hashes.

    Keys fall into small groups. Largest first, each group gets the first seed that sends all its
    keys to free slots; groups of one key take the slots left over.
    """
    n = len(hashes)
    if len(np.unique(hashes)) < n:
        raise ValueError("two keys of a shard have the same hash")
    groups = (hashes % np.uint64(n // 4 + 1)).astype(np.int64)
    order = np.argsort(groups, kind="stable")
    sizes = np.bincount(groups, minlength=n // 4 + 1)
    ends = np.cumsum(sizes)
    seeds, taken = np.zeros(len(sizes), np.int32), np.zeros(n, bool)
    for group in np.argsort(-sizes, kind="stable"):
        size = sizes[group]
        if size < 2:
            break
        keys = hashes[order[ends[group] - size:ends[group]]]
        first = 0
        while True:
            tries = np.arange(first, first + 32)
            slots = (mix(keys + tries[:, None].astype(np.uint64)) % np.uint64(n)).astype(np.int64)
            ordered = np.sort(slots, axis=1)
            fits = ~taken[slots].any(1) & (ordered[:, 1:] != ordered[:, :-1]).all(1)
            if fits.any():
                at = int(fits.argmax())
                seeds[group] = tries[at]
                taken[slots[at]] = True
                break
            first += 32
    single = np.flatnonzero(sizes == 1)
    seeds[single] = -np.flatnonzero(~taken)[:len(single)] - 1
    return seeds


def find_slots(hashes: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    """The slot of each key; for a key that is not in the index, any slot."""
    return _place(hashes, seeds[(hashes % np.uint64(n // 4 + 1)).astype(np.int64)], n)


@lru_cache(maxsize=1)
def _tokenizer(content: str) -> PieceMemo:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True  # a special token's name inside a text is ordinary text

    def encode(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], np.empty(len(found), np.int64)
        for start in range(0, len(found), 4096):
            for k, encoding in enumerate(tokenizer.encode_batch_fast(
                    [piece.decode() for piece in found[start:start + 4096]], add_special_tokens=False), start):
                own = encoding.ids
                ids += own
                counts[k] = len(own)
        return np.array(ids, np.int32), counts

    return PieceMemo(encode)


def _shard(keys: list[tuple[int, bool, int]], parts: list[np.ndarray], width: int) -> dict:
    ids, nulls, copies = (np.array(column) for column in zip(*keys, strict=True))
    hashes = _key_hashes(ids.astype(np.int64), nulls, copies)
    seeds = build_index(hashes)
    lengths = np.array([len(part) for part in parts])
    slots = np.zeros(len(keys), _SLOT)
    at = find_slots(hashes, seeds, len(keys))
    slots["fingerprint"][at] = hashes >> np.uint64(32)
    slots["start"][at], slots["length"][at] = np.cumsum(lengths) - lengths, lengths
    table = np.stack([ids.astype("<i8"), nulls.astype("<i8"), copies.astype("<i8")])
    known = ids[~nulls.astype(bool)]
    return {"n_tokens": int(lengths.sum()), "n_docs": len(keys),
            "first_id": int(known[0]) if len(known) else None, "last_id": int(known[-1]) if len(known) else None,
            "id_bytes": width, "keys": table.tobytes(), "seeds": seeds.astype("<i4").tobytes(),
            "slots": slots.tobytes(), "payload": np.concatenate(parts).astype(f"<u{width}").tobytes()}


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0,
                      id_bytes: int = 2) -> None:
    """Encode every text, append ``end_id`` and write the ids as shards in ``doc_id`` order.

    ``id_bytes`` is the width of a stored id: 2 holds vocabularies of up to 65,536 entries.
    A null text counts as an empty one.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = file.read()

    def run(batches):
        from pyspark import TaskContext

        memo, part = _tokenizer(content), TaskContext.get().partitionId()
        keys, parts, size, position, previous = [], [], 0, 0, None

        def close():
            row = {"part": part, "position": position, **_shard(keys, parts, id_bytes)}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            own = batch.column(0)
            nulls, ids = own.is_null().to_pylist(), own.fill_null(0).to_pylist()
            for texts in pieces(batch.column(1)):
                values, offsets = memo(texts)
                if len(values) and values.max() >= 1 << 8 * id_bytes:
                    raise ValueError("a token id does not fit the width of stored ids")
                for k in range(len(texts)):
                    key = ids[texts.first + k], nulls[texts.first + k]
                    copy = previous[2] + 1 if previous and previous[:2] == key else 0
                    previous = (*key, copy)
                    if keys and size + offsets[k + 1] - offsets[k] >= SHARD_TOKENS:
                        yield close()
                        position += size
                        keys, parts, size = [], [], 0
                    keys.append(previous)
                    parts.append(np.append(values[offsets[k]:offsets[k + 1]], np.int32(end_id)).astype(f"<u{id_bytes}"))
                    size += len(parts[-1])
        if keys:
            yield close()

    arrow = pa.schema([("part", pa.int32()), *[(name, pa.int64()) for name in
                       ("position", "n_tokens", "n_docs", "first_id", "last_id")], ("id_bytes", pa.int32()),
                       *[(name, pa.binary()) for name in ("keys", "seeds", "slots", "payload")]])
    ordered = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(run, _SHARDS).write.parquet(path)


def _shard_arrays(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    return (np.frombuffer(row["keys"], "<i8").reshape(3, -1), np.frombuffer(row["seeds"], "<i4"),
            np.frombuffer(row["slots"], _SLOT), np.frombuffer(row["payload"], f"<u{row['id_bytes']}"))


def _located(seeds: np.ndarray, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Index entries of keys, with length 0 where a key is not in the shard."""
    hashes = _key_hashes(*keys)
    found = slots[find_slots(hashes, seeds, len(slots))].copy()
    found["length"][found["fingerprint"] != hashes >> np.uint64(32)] = 0
    return found


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every stored document, read from the shards.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the checksum of its ids
    as little-endian unsigned 32-bit integers. Only one total per written partition is gathered.
    """
    shards = spark.read.parquet(path)
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = (shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
               .select("part", F.coalesce(before, F.lit(0)).alias("part_start")))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"

    def run(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                keys, seeds, slots, payload = _shard_arrays(row)
                found = _located(seeds, slots, keys)
                starts, lengths = found["start"].astype(np.int64), found["length"].astype(np.int64)
                sums = [zlib.crc32(payload[a:a + n].astype("<u4").tobytes())
                        for a, n in zip(starts.tolist(), lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[0], mask=keys[1].astype(bool)),
                     pa.array(starts + row["part_start"] + row["position"]), pa.array(lengths),
                     pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.join(F.broadcast(offsets), "part").mapInArrow(run, schema)


def lookup_documents(spark: SparkSession, path: str, doc_ids: Sequence[int]) -> DataFrame:
    """``doc_id, ids`` of the named documents (first copy of each) that the store holds.

    Shards outside the ids' range are skipped by their Parquet statistics; within a shard each id
    costs one probe of the index.
    """
    wanted = np.unique(np.array(list(doc_ids), np.int64))
    shards = spark.read.parquet(path)
    if not len(wanted):
        return shards.select(F.col("first_id").alias("doc_id"), F.array().cast("array<bigint>").alias("ids")).limit(0)
    shards = shards.where((F.col("last_id") >= int(wanted[0])) & (F.col("first_id") <= int(wanted[-1])))

    def run(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                _, seeds, slots, payload = _shard_arrays(row)
                found = _located(seeds, slots, np.stack([wanted, 0 * wanted, 0 * wanted]))
                hit = found["length"] > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(wanted[hit]),
                     pa.array([payload[e["start"]:e["start"] + e["length"]].astype(np.int64) for e in found[hit]],
                              pa.list_(pa.int64()))], names=["doc_id", "ids"])

    return shards.mapInArrow(run, "doc_id bigint, ids array<bigint>")
