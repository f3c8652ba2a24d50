"""Phrases whose words keep company more often than their parts would suggest, per language.

Texts are cut at punctuation and line ends; a phrase is two to four consecutive words of one piece.
Phrases are counted as stripes: a prefix (all words but the last) keys a counter of its next words.
Tasks send stripes, not single phrases, so a prefix travels once, and the next words of a stripe
travel as one string, as most of them occur there just once. Merging stripes elementwise gives
all extensions of a prefix; the stripe of the empty prefix holds the words and their total, and the
largest entry of a stripe tells whether an extension subsumes the prefix.

A phrase can only be frequent if both shorter phrases inside it are, so counting goes by length.
Tasks test this in a bitmap of fixed size; a false hit costs a row, never a phrase. Stripes of the
commonest prefixes are split by their next word, as they have as many next words as the corpus has.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bytetext import Piece, RangeHasher, mix, owners, pieces, spans
from tessera.llm.subwords import ragged
from tessera.operators.relational import top_n_per_group
from tessera.session import materialize

MIN_COUNT = 30
MAX_WORDS = 4
TOP_PHRASES = 2000
NO_LANGUAGE = "und"
SLICE_BYTES = 4 << 20  # text whose phrases are counted together
FILTER_BITS = 1 << 26  # bits of the bitmap of frequent phrases
SPLIT_PREFIXES = 256  # commonest prefixes, whose stripes are split; any other has less than 0.4% of all phrases
STRIPE_PARTS = 64  # parts of such a stripe
WORD_PARTS = 4096  # parts of the stripe that holds single words

_BITS_PER_ROW = 1 << 15  # what one row of Spark's bitmap functions holds

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_BREAK
_WORD[[0x20, 0x09]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _words(texts: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case text with one blank between words; starts, ends and texts of the words in it.

    The last array tells for each word whether the next one follows in the same piece of text.
    """
    found = spans(_WORD[texts.data], texts.offsets)
    breaks = np.concatenate([[0], np.cumsum(_BREAK[texts.data])])
    text = owners(found.offsets)
    follows = np.zeros(len(text), bool)
    follows[:-1] = (text[1:] == text[:-1]) & (breaks[found.starts[1:]] == breaks[found.ends[:-1]])
    sizes = found.ends - found.starts + 1  # with a blank behind each word
    ends = np.cumsum(sizes)
    data = np.full(ends[-1] if len(ends) else 0, 0x20, np.uint8)
    inside = np.ones(len(data), bool)
    inside[ends - 1] = False
    data[inside] = _LOWER[texts.data[ragged(found.starts, sizes - 1)]]
    return data, ends - sizes, ends - 1, text, follows


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[ragged(starts, ends - starts)]))


def _salts(langs: list[str]) -> np.ndarray:
    """A hash for each language, which keeps equal phrases of different languages apart."""
    # Inverted, as a language's name can be a word too: "de" in "fr" must not meet "fr" in "de".
    return mix(~np.array([RangeHasher(np.frombuffer(name.encode() + b" ", np.uint8))(np.zeros(1, int), np.array([len(name.encode())]))[0]
                          for name in langs], np.uint64))


class Shorter(NamedTuple):
    """What tasks know of the frequent phrases that are one word shorter."""

    bitmap: np.ndarray  # FILTER_BITS bits, set at their slots
    common: np.ndarray  # slots of the commonest


def slice_stripes(texts: Piece, langs: np.ndarray, salts: np.ndarray, length: int,
                  n_slots: int, shorter: Shorter | None) -> tuple[np.ndarray, pa.Array, np.ndarray, pa.Array, pa.Array]:
    """Language, prefix, part, next words (one a line) and their counts of each stripe of phrases of ``length`` words.

    ``langs`` numbers each text's language and ``salts`` holds a hash per language. Phrases with a
    shorter phrase inside that is not frequent are left out. ``n_slots`` is the size of the bitmap.
    """
    data, starts, ends, text, follows = _words(texts)
    hasher = RangeHasher(data)
    salt = salts[langs[text]]

    def keys(first: np.ndarray, n: int) -> np.ndarray:
        return mix(hasher(starts[first], ends[first + n - 1]) + salt[first])

    def slots(key: np.ndarray) -> np.ndarray:
        return (key % np.uint64(n_slots)).astype(np.int32)

    first = np.arange(len(starts))
    for k in range(length - 1):
        first = first[first + k < len(follows)]
        first = first[follows[first + k]]
    if shorter and len(first):
        known = np.zeros(len(starts), bool)
        inner = np.unique(np.concatenate([first, first + 1]))
        slot = slots(keys(inner, length - 1))
        known[inner] = shorter.bitmap[slot >> 3] >> (slot & 7).astype(np.uint8) & 1
        first = first[known[first] & known[first + 1]]

    key, example, n = np.unique(keys(first, length), return_index=True, return_counts=True)
    at = first[example]
    last = at + length - 1
    cut = np.maximum(starts[last] - 1, starts[at])  # where the prefix ends
    split = np.isin(slots(keys(at, length - 1)), shorter.common) if shorter else True
    parts = np.uint64(STRIPE_PARTS if shorter else WORD_PARTS)
    part = np.where(split, hasher(starts[last], ends[last]) % parts, 0).astype(np.int64)
    prefix = mix(hasher(starts[at], cut) + salt[at]) + part.astype(np.uint64)
    order = np.argsort(prefix)
    at, last, cut, part, n, prefix = (x[order] for x in (at, last, cut, part, n, prefix))
    new = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]])) if len(at) else np.zeros(0, np.int64)
    bounds = np.append(new, len(at))
    sizes = ends[last] - starts[last] + 1  # with a line end behind each word
    word_ends = np.cumsum(sizes)
    lines = data[ragged(starts[last], sizes)]
    lines[word_ends - 1] = 0x0A
    word_ends = np.concatenate([[0], word_ends])
    words = _strings(lines, word_ends[bounds[:-1]], word_ends[bounds[1:]] - 1)
    counts = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(n.astype(np.int32)))
    return langs[text[at[new]]], _strings(data, starts[at[new]], cut[new]), part[new], words, counts


def stripes(docs: DataFrame, length: int, min_count: int, shorter: Shorter | None = None) -> DataFrame:
    """``lang, prefix, part, total, extensions``: merged stripes of phrases of ``length`` words.

    ``extensions`` lists ``next, n`` of the next words that follow at least ``min_count`` times,
    ``total`` counts all next words of the part. Stripes without extensions are left out, but for the
    empty prefix.
    """
    n_slots = FILTER_BITS

    def run(batches):
        for batch in batches:
            lang = batch.column(0).dictionary_encode()
            salts = _salts(lang.dictionary.to_pylist())
            codes = lang.indices.to_numpy()
            for texts in pieces(batch.column(1), SLICE_BYTES):
                own, prefix, part, words, counts = slice_stripes(
                    texts, codes[texts.first:texts.first + len(texts)], salts, length, n_slots, shorter)
                for start in range(0, len(own), 1 << 14):
                    rows = slice(start, start + (1 << 14))
                    yield pa.RecordBatch.from_arrays(
                        [lang.dictionary.take(pa.array(own[rows])), prefix[rows], pa.array(part[rows].astype(np.int32)), words[rows], counts[rows]],
                        names=["lang", "prefix", "part", "words", "counts"])

    sent = docs.select("lang", "text").mapInArrow(
        run, "lang string, prefix string, part int, words string, counts array<int>")
    stripe = ["lang", "prefix", "part"]
    merged = (sent.repartition(*stripe)  # what follows needs no further exchange
              .select(*stripe, F.inline(F.arrays_zip(F.split("words", "\n"), "counts"))).toDF(*stripe, "next", "n")
              .groupBy(*stripe, "next").agg(F.sum("n").alias("n")))
    often = F.when(F.col("n") >= min_count, F.struct("next", "n"))
    return (merged.groupBy(*stripe).agg(F.sum("n").alias("total"), F.collect_list(often).alias("extensions"))
            .where((F.size("extensions") > 0) | (F.col("prefix") == "")))


def _extended(merged: DataFrame) -> DataFrame:
    """``lang, phrase, n`` of all extensions of merged stripes."""
    return (merged.select("lang", "prefix", F.inline("extensions"))
            .select("lang", F.ltrim(F.concat_ws(" ", "prefix", "next")).alias("phrase"), "n"))


def known_phrases(phrases: DataFrame) -> Shorter:
    """What tasks need to know of the phrases ``lang, phrase, n``; of bounded size."""
    n_slots = FILTER_BITS

    def run(batches):
        for batch in batches:
            lang = batch.column(0).dictionary_encode()
            salts = _salts(lang.dictionary.to_pylist())[lang.indices.to_numpy()]
            keys = [mix(RangeHasher(texts.data)(texts.offsets[:-1], texts.offsets[1:]) + salts[texts.first:texts.first + len(texts)])
                    for texts in pieces(batch.column(1))]
            slot = np.concatenate([np.zeros(0, np.uint64), *keys]) % np.uint64(n_slots)
            yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32)), batch.column(2)], names=["slot", "n"])

    phrases = phrases.mapInArrow(run, "slot int, n bigint")
    rows = (phrases.groupBy(F.expr(f"slot div {_BITS_PER_ROW}").alias("row"))
            .agg(F.expr(f"bitmap_construct_agg(slot % {_BITS_PER_ROW})").alias("bits")).collect())
    common = phrases.orderBy(F.desc("n"), "slot").limit(SPLIT_PREFIXES).select("slot").collect()
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows:
        start = row["row"] * (_BITS_PER_ROW // 8)
        bitmap[start:start + _BITS_PER_ROW // 8] = np.frombuffer(row["bits"], np.uint8)
    return Shorter(bitmap, np.array([row["slot"] for row in common], np.int32))


def _scored(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, n_words, a, l, r, score`` of the worst cut of every phrase of several words."""
    whole = phrases.select("lang", "phrase", F.col("n").alias("count"))
    cuts = (phrases.where("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"), "inside",
                                                F.explode(F.expr("sequence(1, n_words - 1)")).alias("cut"))
            .select("*", F.expr("substring_index(phrase, ' ', cut)").alias("left"),
                    F.expr("substring_index(phrase, ' ', cut - n_words)").alias("right")))
    for side, name in (("left", "l"), ("right", "r")):
        own = whole.select(F.col("lang").alias("own"), F.col("phrase").alias("part"), F.col("count").alias(name))
        cuts = cuts.join(own, (F.col("lang") == F.col("own")) & (F.col(side) == F.col("part"))).drop("own", "part")
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (l + r)")
    worst = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst")
    return (cuts.groupBy("lang", "phrase", "n_words", "a", "inside").agg(worst)
            .select("lang", "phrase", "n_words", "a", "inside", "worst.l", "worst.r", "worst.score"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's strongest phrases.

    A phrase that occurs ``a >= min_count`` times is cut in two wherever its parts, which occur ``l``
    and ``r`` times, explain it best; its score is ``floor(2000000 * a / (l + r))``. A phrase goes if
    it lies inside a longer one that has at least four fifths of its occurrences. ``n`` counts all
    words of the language. Null texts count as empty, a null ``lang`` as ``und``; repeated rows count
    each time. Every count covers all texts.
    """
    read = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    shorter, levels = None, []
    for length in range(1, MAX_WORDS + 1):
        found = materialize(stripes(read, length, min_count, shorter), f"stripes-{length}")
        levels.append(found)
        if length < MAX_WORDS:
            shorter = known_phrases(_extended(found))
    words = levels[0].groupBy("lang").agg(F.sum("total").alias("n"))
    phrases = None
    for length, level in enumerate(levels, 1):
        own = _extended(level).select("lang", "phrase", F.lit(length).alias("n_words"), "n")
        phrases = own if phrases is None else phrases.unionByName(own)

    # The largest extension on either side. A phrase two words longer contains one that is one word
    # longer and at least as frequent, so single steps decide.
    ahead = [level.select("lang", F.col("prefix").alias("phrase"), F.expr("array_max(extensions.n)").alias("longer")) for level in levels[2:]]
    behind = phrases.where("n_words > 2").select(
        "lang", F.expr("substring_index(phrase, ' ', 1 - n_words)").alias("phrase"), F.col("n").alias("longer"))
    for other in ahead:
        behind = behind.unionByName(other)
    inside = behind.groupBy("lang", "phrase").agg(F.max("longer").alias("inside"))
    phrases = materialize(phrases.join(inside, ["lang", "phrase"], "left"), "phrases")

    scored = _scored(phrases).where("inside is null or 5 * cast(inside as decimal(20, 0)) < 4 * cast(a as decimal(20, 0))")
    # Slices of a language are ranked first, so that one task gets few phrases even of a large one.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    slices = scored.withColumn("slice", F.expr("pmod(hash(phrase), 64)"))
    best = top_n_per_group(top_n_per_group(slices, ["lang", "slice"], order, top), ["lang"], order, top)
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
