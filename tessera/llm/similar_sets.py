"""Exact similarity join of documents by their sets of word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches 0.8. Every such link
is found, in four steps that never list all pairs of a group:

1. Documents with equal sets are one node. Each node keeps a fifth of its shingles, the first in an
   order that puts shingles shared by many documents last: linked sets share one of these.
2. Nodes that share such a shingle and have sizes in the same band meet in a tile. There, hashed
   bitmap signatures bound each pair's overlap from above by counting differing bits. Nodes that
   some pair above the bound connects form a cluster, a superset of a group of linked documents.
3. The texts of clustered nodes are read again and their sorted shingle arrays meet once per
   cluster. Large clusters are cut into blocks by size, and only blocks of similar size meet. Bit
   counts discard most pairs; exact sorted-array intersections decide the others.
4. Components of the links are labelled with their smallest ``doc_id``.

Documents without words have an empty set, and link with nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.bytetext import LOWER_CODES, Piece, RangeHasher, group_sums, mix, owners, pieces, word_windows, words
from tessera.llm.columns import map_groups, with_text_columns
from tessera.llm.subwords import ragged
from tessera.operators.graph import connected_components
from tessera.session import materialize

SHINGLE_WORDS = 5
COMMON_SHINGLES = 1 << 17  # most frequent shingles that are ordered last
TILE_NODES = 256
BLOCK_SHINGLES = 1 << 19


def shingle_sets(texts: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct shingle hashes of each text, and where each text's begin (one entry more)."""
    found = words(texts)
    hashes = RangeHasher(texts.data, LOWER_CODES)(found.starts, found.ends)
    shingles, owner = word_windows(hashes, found.offsets, SHINGLE_WORDS)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    shingles, owner = shingles[new], owner[new]
    return shingles, np.searchsorted(owner, np.arange(len(texts) + 1))


def common_shingles(docs: DataFrame, least: int = 4) -> np.ndarray:
    """Shingles of very many documents, counted over all texts.

    A batch reports only shingles that at least ``least`` of its texts share, which keeps the
    shuffle small. The result merely orders shingles; no link depends on it.
    """
    def run(batches):
        for batch in batches:
            found = [shingle_sets(texts)[0] for texts in pieces(batch.column(0))]
            if found:
                values, counts = np.unique(np.concatenate(found), return_counts=True)
                often = counts >= least
                yield pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])],
                                                 names=["shingle", "n"])

    totals = docs.select("text").mapInArrow(run, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = totals.where("n >= 32").orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toPandas()
    return np.sort(top["shingle"].to_numpy(np.int64).view(np.uint64))


def signature_bits(sizes: np.ndarray) -> np.ndarray:
    """Bits of a set's signature: a power of two, at least twice the set's size."""
    return 1 << np.ceil(np.log2(np.maximum(2 * sizes, 64))).astype(np.int64)


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """For each set, a bitmap with one hashed bit per shingle."""
    sizes = np.diff(offsets)
    widths = signature_bits(sizes)
    begins = np.concatenate([[0], np.cumsum(widths)])
    bits = np.zeros(begins[-1], np.uint8)
    own = owners(offsets)
    bits[begins[own] + (mix(shingles + np.uint64(9)) & (widths[own] - 1).astype(np.uint64)).astype(np.int64)] = 1
    packed = np.packbits(bits, bitorder="little").view(np.uint64)
    return [packed[a:b] for a, b in zip(begins[:-1] // 64, begins[1:] // 64, strict=True)]


def possible_pairs(sizes: np.ndarray, bitmaps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs whose sizes and bit counts allow a similarity of 0.8.

    Each differing bit needs an element that only one of the sets has, so the overlap is at most
    half of what the sizes' sum exceeds the number of differing bits by. Sets of neighbouring
    signature widths are compared after folding the wider bitmap in half.
    """
    firsts, seconds = [], []
    widths = np.array([len(b) for b in bitmaps])
    for width in np.unique(widths):
        same, wider = np.flatnonzero(widths == width), np.flatnonzero(widths == 2 * width)
        members = np.concatenate([same, wider])
        rows = np.stack([bitmaps[i] for i in same] + [bitmaps[i][:width] | bitmaps[i][width:] for i in wider])
        size = sizes[members]
        step = max(1, (1 << 20) // rows.size)
        for start in range(0, len(same), step):
            stop = min(start + step, len(same))
            differ = np.bitwise_count(rows[start:stop, None] ^ rows[None, start:]).sum(2, dtype=np.int64)
            total = size[start:stop, None] + size[None, start:]
            smaller = np.minimum(size[start:stop, None], size[None, start:])
            near = (9 * ((total - differ) // 2) >= 4 * total) & (9 * smaller >= 4 * total)
            a, b = np.nonzero(near)
            after = b > a
            firsts.append(members[a[after] + start])
            seconds.append(members[b[after] + start])
    return np.concatenate(firsts), np.concatenate(seconds)


def overlaps(sets: np.ndarray, offsets: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Exact numbers of common elements of pairs of sorted sets."""
    sizes = np.diff(offsets)
    _, ranks = np.unique(sets, return_inverse=True)
    keyed = owners(offsets) << 32 | ranks
    shared = np.zeros(len(first), np.int64)
    step = max(1, (1 << 21) // max(int(sizes.max(initial=1)), 1))
    for start in range(0, len(first), step):
        a, b = first[start:start + step], second[start:start + step]
        wanted = np.repeat(b << 32, sizes[a]) | ranks[ragged(offsets[a], sizes[a])]
        found = keyed[np.minimum(np.searchsorted(keyed, wanted), len(keyed) - 1)] == wanted
        shared[start:start + step] = group_sums(found, np.concatenate([[0], np.cumsum(sizes[a])]))
    return shared


def _roots(n: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Smallest index that each of ``n`` items is connected to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[first], root[second])
        after = root.copy()
        np.minimum.at(after, first, low)
        np.minimum.at(after, second, low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def _candidate_clusters(nodes: DataFrame) -> DataFrame:
    """``node, cluster`` of nodes that may link with another one."""
    by_shingle = Window.partitionBy("shingle").orderBy("size", "node")
    entries = nodes.select("node", "size", F.explode("prefix").alias("shingle"))
    entries = entries.select(
        "node", "size", "shingle", F.row_number().over(by_shingle).alias("number"),
        F.lag("size").over(by_shingle).alias("smaller"), F.lead("size").over(by_shingle).alias("larger"))
    met = entries.where("5 * smaller >= 4 * size or 5 * size >= 4 * larger")
    tiles = materialize(
        met.groupBy("shingle", F.floor(F.col("number") / TILE_NODES).alias("tile"))
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"), F.min("size").alias("least"), F.max("size").alias("most")),
        "shingle-tiles")
    # A frequent shingle fills several tiles in order of size; those with sizes in reach meet too.
    full = tiles.where(F.size("nodes") >= TILE_NODES // 2).select("shingle").distinct()
    several = tiles.join(full, "shingle", "left_semi")
    other = several.select("shingle", F.col("tile").alias("tile2"), F.col("nodes").alias("nodes2"), F.col("least").alias("least2"))
    across = (several.join(other, "shingle").where("tile < tile2 and 4 * least2 <= 5 * most")
              .select(F.array_union("nodes", "nodes2").alias("nodes")))
    groups = tiles.where(F.size("nodes") > 1).select("nodes").unionByName(across).distinct()
    groups = materialize(groups.withColumn("group", F.monotonically_increasing_id()), "node-groups")
    members = groups.select("group", F.explode("nodes").alias("node")).join(nodes.select("node", "size", "signature"), "node")

    def make():
        def connect(node, size, signature):
            first, second = possible_pairs(size, [np.frombuffer(s, np.uint64) for s in signature])
            if not len(first):
                return None
            root = _roots(len(node), first, second)
            moved = np.flatnonzero(root != np.arange(len(node)))
            return node[moved], node[root[moved]]
        return connect

    edges = map_groups(members.select("group", "node", "size", "signature"), ["group"], ["node"], "src bigint, dst bigint", make)
    edges = materialize(edges.distinct(), "candidate-links")
    ends = edges.select(F.col("src").alias("id")).union(edges.select("dst"))
    return connected_components(ends, edges).select(F.col("id").alias("node"), F.col("component").alias("cluster"))


def _exact_links(docs: DataFrame, nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    """``node, root, links``: per block pair, the smallest linked node and the number of linked documents."""
    wanted = clusters.join(nodes.select("node", "size", "copies", "sample"), "node")
    by_size = Window.partitionBy("cluster").orderBy("size", "node")
    wanted = wanted.withColumn("block", F.floor((F.sum("size").over(by_size) - F.col("size")) / BLOCK_SHINGLES))
    wanted = materialize(wanted, "clustered-nodes")
    blocks = wanted.groupBy("cluster", "block").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    other = blocks.select("cluster", F.col("block").alias("block2"), F.col("least").alias("least2"), F.col("most").alias("most2"))
    met = (blocks.join(other, "cluster").where("5 * most >= 4 * least2 and 5 * most2 >= 4 * least")
           .groupBy("cluster", "block").agg(F.collect_list("block2").alias("partners")))
    placed = wanted.join(met, ["cluster", "block"]).select(
        "cluster", "block", "partners", "node", "copies",
        F.col("sample.doc_id").alias("doc"), F.col("sample.text_hash").alias("text_hash"))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    read = texts.join(placed, ["text_hash"]).where(F.col("doc_id").eqNullSafe(F.col("doc")))

    def sets():
        def run(texts: Piece):
            shingles, offsets = shingle_sets(texts)
            blob = memoryview(shingles.tobytes())
            return [[bytes(blob[8 * a:8 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]]
        return run

    arrays = with_text_columns(read, "text", ["cluster", "block", "partners", "node", "copies"], "shingles binary", sets)
    tiles = arrays.withColumn("partner", F.explode("partners")).select(
        "cluster", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"),
        "block", "node", "copies", "shingles")

    def make():
        def link(block, node, copies, shingles):
            fresh = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))  # a repeated row counts once
            node, copies, block = node[fresh], copies[fresh], block[fresh]
            parts = [np.frombuffer(shingles[i], np.uint64) for i in fresh]
            offsets = np.concatenate([[0], np.cumsum([len(part) for part in parts])])
            flat = np.concatenate(parts)
            size = np.diff(offsets)
            first, second = possible_pairs(size, signatures(flat, offsets))
            if (block != block[0]).any():
                across = block[first] != block[second]  # pairs inside a block meet in its own tile
                first, second = first[across], second[across]
            common = overlaps(flat, offsets, first, second)
            linked = 180 * common >= 80 * (size[first] + size[second])
            first, second = first[linked], second[linked]
            if not len(first):
                return None
            links = np.bincount(first, copies[second], len(node)) + np.bincount(second, copies[first], len(node))
            some = np.flatnonzero(links)
            return node[some], node[_roots(len(node), first, second)[some]], links[some].astype(np.int64)
        return link

    return map_groups(tiles, ["cluster", "low", "high"], ["node"], "node bigint, root bigint, links bigint", make)


def linked_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable by links, ``n_links`` the number of other
    documents it links with directly. Rows that repeat a ``doc_id`` are documents of their own; a
    null ``doc_id`` never labels a component that has another.
    """
    common = common_shingles(docs)

    def make():
        def run(texts: Piece):
            shingles, offsets = shingle_sets(texts)
            sizes = np.diff(offsets)
            own = owners(offsets)
            digests = mix(group_sums(mix(shingles), offsets) + sizes.astype(np.uint64))
            last = np.isin(shingles, common)
            order = np.lexsort((shingles, last, own))
            prefixes = np.where(sizes > 0, sizes // 5 + 1, 0)
            prefix = shingles[order][ragged(offsets[:-1], prefixes)].view(np.int64)
            ends = np.concatenate([[0], np.cumsum(prefixes)]).astype(np.int32)
            return [sizes, digests.view(np.int64), pa.ListArray.from_arrays(pa.array(ends), pa.array(prefix)),
                    [s.tobytes() for s in signatures(shingles, offsets)]]
        return run

    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    members = materialize(with_text_columns(
        hashed, "text", ["doc_id", "text_hash"], "size bigint, digest bigint, prefix array<bigint>, signature binary", make),
        "shingle-sets")
    nodes = members.where("size > 0").groupBy("size", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_doc"),
        F.min(F.struct("doc_id", "text_hash")).alias("sample"),
        F.first("prefix").alias("prefix"), F.first("signature").alias("signature"))
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()), "set-nodes")
    links = materialize(_exact_links(docs, nodes, _candidate_clusters(nodes)), "exact-links")
    edges = links.where("node != root").select(F.col("node").alias("src"), F.col("root").alias("dst"))
    components = connected_components(links.select(F.col("node").alias("id")), edges)
    components = components.withColumnRenamed("id", "node").join(nodes.select("node", "first_doc"), "node")
    smallest = components.groupBy("component").agg(F.min("first_doc").alias("component_doc"))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = (nodes.select("node", "size", "digest", "copies", "first_doc")
                .join(components.select("node", "component").join(smallest, "component"), "node", "left")
                .join(counted, "node", "left")
                .select("size", "digest", F.coalesce("component_doc", "first_doc").alias("component_doc"),
                        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return members.select("doc_id", "size", "digest").join(labelled, ["size", "digest"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_doc", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
