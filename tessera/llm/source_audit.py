"""How the sources of a corpus differ in their wording, language by language.

Every text is cut into terms: runs of ASCII letters and of characters beyond ASCII, with A-Z in
lower case. Each language keeps the terms that at least ``MIN_DOCS`` of its documents contain.
Smoothed shares of these terms are compared between sources, and between a source and its language:
the audit lists how far each pair of sources lies apart, and the terms a source is fondest of.

Tasks count terms without building them: word starts are pointers into the Arrow buffer of texts,
sorted by multikey quicksort eight bytes at a time. Runs of equal terms then give document and source
counts at once, and only one row per distinct term and source leaves a slice of texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.bytetext import Piece, owners, pieces, spans
from tessera.llm.subwords import ragged
from tessera.operators.relational import top_n_per_group
from tessera.session import materialize

MIN_DOCS = 10  # documents of its language that must contain a term
TOP_TERMS = 10
SHARE_UNIT = 1_000_000_000  # shares are whole numbers of this unit
SLICE_BYTES = 8 << 20  # text whose pointers are sorted together
BLOCK_COUNTS = 1 << 16  # term counts that one task compares between sources
TILE_SOURCES = 256  # sources that one task compares with all others

_TERM = np.ones(256, bool)
_TERM[[*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _eight_bytes(data: np.ndarray, starts: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The next (at most eight) bytes of each term as one big-endian number, zeros after its end."""
    words = np.zeros(len(starts), np.uint64)
    for k in range(8):
        at = np.minimum(starts + k, len(data) - 1)
        words = words << np.uint64(8) | np.where(left > k, data[at], 0).astype(np.uint64)
    return words


def sort_terms(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the terms ``data[start:end]`` by their bytes, and the number of each one's run.

    Multikey quicksort over all groups at once: terms that agree so far are ordered by their next
    eight bytes, until they differ or end. No term may hold a zero byte.
    """
    n = len(starts)
    order, place = np.arange(n), np.zeros(n, np.int64)  # place: first position of a term's group
    active, depth = np.arange(n), 0
    while len(active):
        own = order[active]
        words = _eight_bytes(data, starts[own] + depth, ends[own] - starts[own] - depth)
        group = place[active]
        within = np.argsort(words) if depth == 0 else np.lexsort([words, group])
        order[active] = own[within]
        words, group = words[within], group[within]
        new = np.ones(len(active), bool)
        new[1:] = (words[1:] != words[:-1]) | (group[1:] != group[:-1])
        first = np.flatnonzero(new)
        place[active] = np.repeat(active[first], np.diff(np.append(first, len(active))))
        depth += 8
        tied = ~new
        tied[:-1] |= ~new[1:]
        longer = (words & np.uint64(255)) != 0  # the term may go on
        active = active[tied & longer]
    runs = np.cumsum(np.concatenate([[False], place[1:] != place[:-1]])) if n else place
    return order, runs


def slice_counts(texts: Piece, groups: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of some texts with the group, occurrences and documents of each (term, group)."""
    data = _LOWER[texts.data]
    found = spans(_TERM[data], texts.offsets)
    order, runs = sort_terms(data, found.starts, found.ends)
    text = owners(found.offsets)[order]
    in_text, times = np.unique(runs * len(texts) + text, return_counts=True)
    run, text = in_text // max(len(texts), 1), in_text % max(len(texts), 1)
    n_groups = int(groups.max()) + 1 if len(groups) else 1
    keys, which = np.unique(run * n_groups + groups[text], return_inverse=True)
    n = np.bincount(which, times, len(keys)).astype(np.int64)
    docs = np.bincount(which, minlength=len(keys)).astype(np.int64)
    example = order[np.flatnonzero(np.diff(runs, prepend=-1))][keys // n_groups] if len(keys) else keys
    starts, sizes = found.starts[example], (found.ends - found.starts)[example]
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    terms = pa.StringArray.from_buffers(len(keys), pa.py_buffer(ends), pa.py_buffer(data[ragged(starts, sizes)]))
    return terms, keys % n_groups, n, docs


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, n_docs`` of every slice of texts; slices are not yet added up."""
    def run(batches):
        for batch in batches:
            lang, source = (column.dictionary_encode().indices.to_numpy().astype(np.int64) for column in batch.columns[:2])
            _, example, codes = np.unique(lang * batch.num_rows + source, return_index=True, return_inverse=True)
            for texts in pieces(batch.column(2), SLICE_BYTES):
                terms, group, n, n_docs = slice_counts(texts, codes[texts.first:texts.first + len(texts)])
                own = pa.array(example[group])
                for start in range(0, len(terms), 1 << 16):
                    part = [c.slice(start, 1 << 16) for c in (own, terms, pa.array(n), pa.array(n_docs))]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(part[0]), batch.column(1).take(part[0]), *part[1:]],
                        names=["lang", "source", "term", "n", "n_docs"])

    return docs.select("lang", "source", "text").mapInArrow(
        run, "lang string, source string, term string, n bigint, n_docs bigint")


def _share(count: str, total: str, kept: str) -> Column:
    """Smoothed share ``1 + floor(unit * (count + 2) / (total + 2 * kept))``, exact beyond 64 bits."""
    return F.expr(f"1 + {SHARE_UNIT} * cast({count} + 2 as decimal(20, 0)) div ({total} + 2 * {kept})")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _block_sums(left, right):
    """Summed distances between sources over the terms of one block.

    ``left`` has ``term_id, code, p`` for the sources that use a term, ``right`` every source's
    ``code`` and ``p0``, its share for terms it never uses. Sources of the block's tile are compared
    with all others.
    """
    codes, base = right["code"].to_numpy(), right["p0"].to_numpy()
    order = np.argsort(codes)
    codes, base = codes[order], base[order]
    tile = int(right["tile"].iloc[0])
    own = np.flatnonzero(codes // TILE_SOURCES == tile)
    terms, row = np.unique(left["term_id"].to_numpy(), return_inverse=True)
    column, shares = np.searchsorted(codes, left["code"].to_numpy()), left["p"].to_numpy()
    by_row = np.argsort(row, kind="stable")
    row, column, shares = row[by_row], column[by_row], shares[by_row]
    sums = np.zeros((len(own), len(codes)), np.int64)
    step = max(1, (1 << 20) // len(codes))
    for start in range(0, len(terms), step):
        a, b = np.searchsorted(row, [start, start + step])
        p = np.tile(base, (min(step, len(terms) - start), 1))
        p[row[a:b] - start, column[a:b]] = shares[a:b]
        for k, source in enumerate(own):
            q = p[:, source:source + 1]
            sums[k] += ((p - q) ** 2 // (p + q)).sum(0)
    at, other = np.divmod(np.arange(sums.size), len(codes))
    return codes[own][at], codes[other], sums.ravel()


def _pair_distances(spark, shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, code, other, value``: distances between sources, summed over a language's kept terms."""
    import pandas as pd

    size = shares.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / BLOCK_COUNTS).cast("int").alias("blocks"))
    tiles = groups.groupBy("lang").agg((F.max("code") / TILE_SOURCES).cast("int").alias("last_tile"))
    plan = size.join(tiles, "lang")
    left = (shares.join(plan, "lang")
            .select("lang", F.expr("pmod(xxhash64(term_id), blocks)").alias("block"),
                    F.explode(F.sequence(F.lit(0), "last_tile")).alias("tile"), "term_id", "code", "p"))
    right = (groups.join(plan, "lang")
             .select("lang", F.explode(F.expr("sequence(0L, blocks - 1L)")).alias("block"), "last_tile", "code", "p0")
             .select("lang", "block", F.explode(F.sequence(F.lit(0), "last_tile")).alias("tile"), "code", "p0"))

    def compare(key, left, right):
        code, other, value = _block_sums(left, right)
        return pd.DataFrame({"lang": key[0], "code": code, "other": other, "value": value})

    keys = ["lang", "block", "tile"]
    sums = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        compare, "lang string, code bigint, other bigint, value bigint")
    return sums.groupBy("lang", "code", "other").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: distances between sources, and each one's own terms.

    Null ``text``, ``lang`` and ``source`` count as empty strings; rows that repeat are documents of
    their own. With ``p`` and ``q`` the smoothed shares of a term, its distance is
    ``floor((p - q)**2 / (p + q))``.

    * Part ``pair``: for every two sources of a language, the distance summed over all kept terms
      (0 where the language keeps none), farthest first.
    * Part ``term``: the ``top_terms`` terms with the largest distance among those that the source
      uses more than its language does.

    Every source that occurs is compared, also one without any term. The result has a row for each
    pair of sources of a language, so it grows with the square of their number, not with the texts.
    """
    read = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = read.select("lang", "source").distinct()
    # Rows of one term meet in one task. Counting per source there needs no second exchange.
    counted = (term_counts(read).repartition("lang", "term").groupBy("lang", "term", "source")
               .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
               .groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("n_docs").alias("n_docs"),
                                            F.collect_list(F.struct("source", "n")).alias("sources"))
               .where(F.col("n_docs") >= min_docs))
    kept = materialize(counted.select("lang", "term", "n_lang", "sources")
                       .withColumn("term_id", F.monotonically_increasing_id()), "kept-terms")
    langs = kept.groupBy("lang").agg(F.sum("n_lang").alias("total_lang"), F.count(F.lit(1)).alias("kept"))
    uses = kept.select("lang", "term", "term_id", "n_lang", F.inline("sources"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    numbered = F.expr("row_number() over (partition by lang order by source) - 1").cast("bigint")
    groups = materialize(
        found.join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), "total_lang", "kept", numbered.alias("code"))
        .withColumn("p0", F.when(F.col("kept") > 0, F.expr(f"1 + {2 * SHARE_UNIT} div (total + 2 * kept)"))), "source-groups")
    shares = materialize(
        uses.join(groups.select("lang", "source", "total", "total_lang", "kept", "code"), ["lang", "source"])
        .select("lang", "source", "term", "term_id", "code", _share("n", "total", "kept").alias("p"),
                _share("n_lang", "total_lang", "kept").alias("q")), "term-shares")

    terms = top_n_per_group(
        shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                     _distance("p", "q").alias("value")),
        ["lang", "source"], [F.desc("value"), F.asc("item")], top_terms)
    distances = _pair_distances(docs.sparkSession, shares.select("lang", "term_id", "code", "p"),
                                groups.where("kept > 0").select("lang", "code", "p0"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("code").alias("other"))
    pairs = (groups.select("lang", "source", "code").join(others, "lang").where("code != other")
             .join(distances, ["lang", "code", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
             .withColumn("rank", F.expr("row_number() over (partition by lang, source order by value desc, item)")))
    return pairs.unionByName(terms)
