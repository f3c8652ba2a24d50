"""Scoring texts with a log-bilinear language model of words in the context of words.

The model predicts the class of a token from the two tokens before it. The most frequent words are
classes of their own; all other words share classes by their ending. Every context and every class
has a learned vector, and the product of two vectors plus a bias scores a pair. The vocabulary of
contexts is wider than that of classes and grows with the corpus: each word that the training texts
hold ``LEARNED`` times or more has vectors of its own, one for either position; only rarer words are
represented by their ending.

Training is noise-contrastive estimation on the pair counts of all training texts, with the
expectation over the noise taken exactly. It first learns the vectors of the classes, a joint problem of
fixed size, from what follows each class and each of many small groups of words. It then fits each context's vector to its own counts in Spark tasks, starting from and held
near the vector of its class. Batched matrix products normalise every context over all classes, and the
two positions' probabilities are mixed. Within a class, a word has its smoothed share of the class's
tokens, so probabilities over all words sum to one.

Counts cover every training text. Only the head of the vocabulary, whose size is a parameter, its
vectors and the class pairs are gathered on the driver; counts of rarer words are joined to the
documents by a shuffle, where no key is frequent.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bytetext import LOWER_CODES, Piece, RangeHasher, group_sums, owners, pieces, words
from tessera.llm.columns import map_groups, with_text_columns
from tessera.llm.hashtable import HashTable
from tessera.session import materialize

FREQUENT = 512  # words that are classes of their own
ENDINGS = 128  # classes of all other words
HEAD = 1 << 17  # words whose counts every task holds
LEARNED = 16  # occurrences that give a word of the head vectors of its own as a context
BUCKETS = 1024  # groups of contexts from which the classes' vectors are learned, beside the classes
NOISE = 10  # noise pairs for each observed pair
NEAREST = 0.8  # weight of the word right before a token; the rest goes to the one before that

_END = 0  # class of the token that ends a text, and context of the first word
_END_KEY = np.uint64(0x5EED)
_CLASSES = 1 + FREQUENT + ENDINGS


def _tokens(texts: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and ending classes of all tokens, and where each text's tokens begin."""
    found = words(texts)
    keys = RangeHasher(texts.data, LOWER_CODES)(found.starts, found.ends)
    last = LOWER_CODES[texts.data[found.ends - 1]]
    before = LOWER_CODES[texts.data[np.maximum(found.ends - 2, 0)]]
    ending = (last * np.uint64(3) + np.where(found.ends - found.starts > 1, before, 0)) >> np.uint64(40)
    kinds = 1 + FREQUENT + (ending % np.uint64(ENDINGS)).astype(np.int64)
    offsets = found.offsets + np.arange(len(found.offsets))
    at = np.arange(len(keys)) + owners(found.offsets)
    all_keys, all_kinds = np.full(offsets[-1], _END_KEY), np.full(offsets[-1], _END)
    all_keys[at], all_kinds[at] = keys, kinds
    return all_keys, all_kinds, offsets


def _add_up(keys: np.ndarray, counts: np.ndarray, *more: np.ndarray) -> tuple[np.ndarray, ...]:
    distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
    return (distinct, np.bincount(which, counts, len(distinct)).astype(np.int64), *[m[first] for m in more])


def token_totals(training: DataFrame) -> DataFrame:
    """``key, kind, n`` of every distinct token of the texts, combined in each task first."""
    def run(batches):
        for batch in batches:
            parts = []
            for texts in pieces(batch.column(0)):
                keys, kinds, _ = _tokens(texts)
                parts.append(_add_up(keys, np.ones(len(keys)), kinds))
            if parts:
                keys, counts, kinds = (np.concatenate(column) for column in zip(*parts, strict=True))
                keys, counts, kinds = _add_up(keys, counts, kinds)
                for start in range(0, len(keys), 1 << 16):
                    part = slice(start, start + (1 << 16))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[part].view(np.int64)), pa.array(kinds[part].astype(np.int32)), pa.array(counts[part])],
                        names=["key", "kind", "n"])

    partial = training.select("text").mapInArrow(run, "key bigint, kind int, n bigint")
    return partial.groupBy("key").agg(F.min("kind").alias("kind"), F.sum("n").alias("n"))


class Head(NamedTuple):
    """Frequent tokens' keys, counts and classes, and totals of all training tokens by class."""

    keys: np.ndarray
    counts: np.ndarray
    kinds: np.ndarray
    n_tokens: int
    n_distinct: int
    class_tokens: np.ndarray
    class_distinct: np.ndarray
    contexts: np.ndarray  # of each token: its class, or a number of its own after all classes
    parents: np.ndarray  # class of each context

    def table(self) -> HashTable:
        table = HashTable(2 * len(self.keys))
        table.add(self.keys, np.arange(len(self.keys), dtype=np.int32))
        return table


def vocabulary_head(totals: DataFrame) -> Head:
    """Gather the ``HEAD`` most frequent tokens and the totals of each class."""
    # Written first: collecting a sorted limit directly would send every partition's head to the driver.
    top = materialize(totals.orderBy(F.desc("n"), "key").limit(HEAD), "frequent-tokens").toPandas()
    top = top.sort_values(["n", "key"], ascending=[False, True])
    kinds = top["kind"].to_numpy(np.int64, copy=True)
    own = np.flatnonzero(kinds != _END)[:FREQUENT]
    by_ending = totals.groupBy("kind").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).toPandas()
    tokens, distinct = np.zeros(_CLASSES, np.int64), np.zeros(_CLASSES, np.int64)
    tokens[by_ending["kind"]], distinct[by_ending["kind"]] = by_ending["n"], by_ending["v"]
    counts = top["n"].to_numpy(np.int64)
    n_tokens, n_distinct = int(tokens.sum()), int(distinct.sum())
    np.subtract.at(tokens, kinds[own], counts[own])
    np.subtract.at(distinct, kinds[own], 1)
    kinds[own] = 1 + np.arange(len(own))
    tokens[kinds[own]], distinct[kinds[own]] = counts[own], 1
    contexts = kinds.copy()
    learned = np.flatnonzero((kinds > FREQUENT) & (counts >= LEARNED))
    contexts[learned] = _CLASSES + np.arange(len(learned))
    return Head(top["key"].to_numpy(np.int64).view(np.uint64), counts, kinds, n_tokens, n_distinct, tokens, distinct,
                contexts, np.concatenate([np.arange(_CLASSES), kinds[learned]]))


def _classified(texts: Piece, head: Head, table: HashTable):
    """Keys, places in the head, classes and both contexts of all tokens, and where texts begin."""
    keys, kinds, offsets = _tokens(texts)
    at = table.get(keys)
    contexts = kinds
    if len(head.keys):
        kinds, contexts = (np.where(at >= 0, known[at], kinds) for known in (head.kinds, head.contexts))
    nearest = np.concatenate([[_END], contexts[:-1]])  # every text follows the end of another
    second = np.concatenate([[_END], nearest[:-1]])
    second[offsets[:-1]] = _END
    return keys, at, kinds, (nearest, second), offsets


def pair_counts(training: DataFrame, head: Head) -> DataFrame:
    """``context, kind, n``: how often each class follows each context, over all training texts.

    Contexts two tokens back are numbered after those right before the token.
    """
    n_contexts = len(head.parents)

    def run(batches):
        table = head.table()
        for batch in batches:
            parts = []
            for texts in pieces(batch.column(0)):
                _, _, kinds, contexts, _ = _classified(texts, head, table)
                pairs = np.concatenate([(context + k * n_contexts) * _CLASSES + kinds for k, context in enumerate(contexts)])
                parts.append(np.unique(pairs, return_counts=True))
            if parts:
                pairs, counts = _add_up(*(np.concatenate(column) for column in zip(*parts, strict=True)))
                for start in range(0, len(pairs), 1 << 16):
                    part = slice(start, start + (1 << 16))
                    yield pa.RecordBatch.from_arrays([pa.array(pairs[part]), pa.array(counts[part])], names=["pair", "n"])

    counted = training.select("text").mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    return counted.select(F.expr(f"cast(pair div {_CLASSES} as int)").alias("context"),
                          F.expr(f"cast(pair % {_CLASSES} as int)").alias("kind"), "n")


class ClassVectors(NamedTuple):
    """Vectors of the classes as contexts and as followers, the followers' biases and noise shares."""

    left: np.ndarray
    right: np.ndarray
    bias: np.ndarray
    share: np.ndarray


def log_normalisers(left: np.ndarray, vectors: ClassVectors) -> np.ndarray:
    """Natural logarithm of the sum over all classes of each context's exponentiated scores."""
    scores = left @ vectors.right.T + vectors.bias
    top = scores.max(1)
    return top + np.log(np.exp(scores - top[:, None]).sum(1))


def train_log_bilinear(counts: np.ndarray, size: int = 32, noise: int = NOISE, steps: int = 250,
                       rate: float = 0.05) -> ClassVectors:
    """Learn vectors from how often each class (column) follows each context (row).

    Noise-contrastive estimation: the model learns to tell observed pairs from ``noise`` times as
    many pairs whose second class is drawn by frequency alone. As the counts are at hand, each step
    uses the exact expectation instead of samples.
    """
    rng = np.random.default_rng(7)
    m, n = counts.shape
    share = (counts.sum(0) + 0.5) / (counts.sum() + 0.5 * n)
    context = counts.sum(1, keepdims=True)
    total = max(counts.sum(), 1.0)
    positive = (counts / total).astype(np.float32)
    negative = (noise * context * share / total).astype(np.float32)
    offset = np.log(noise * share).astype(np.float32)
    weights = [rng.normal(0, 0.1, (m, size)).astype(np.float32), rng.normal(0, 0.1, (n, size)).astype(np.float32),
               np.log(share).astype(np.float32)]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    # Rare contexts weigh little in the objective; scaling by their square root evens out the steps.
    scale = (1 / np.sqrt(context / total + 1e-6)).astype(np.float32)
    for step in range(1, steps + 1):
        left, right, bias = weights
        real = 1 / (1 + np.exp(np.clip(offset - (left @ right.T + bias), -30, 30)))  # chance that a pair is observed
        slope = (real * negative - (1 - real) * positive) * scale
        for k, gradient in enumerate((slope @ right, slope.T @ left, slope.sum(0))):
            first[k] += 0.1 * (gradient - first[k])
            second[k] += 0.01 * (gradient * gradient - second[k])
            speed = rate * min(1.0, 2 - 2 * step / steps)
            weights[k] = weights[k] - speed * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return ClassVectors(*weights, share.astype(np.float32))


def fit_contexts(counts: np.ndarray, start: np.ndarray, vectors: ClassVectors, noise: int = NOISE, steps: int = 5,
                 hold: float = 2.0) -> np.ndarray:
    """Fit one vector for each row of follower ``counts``, with the followers' vectors fixed.

    Each row is a small problem of its own: Newton steps on the noise-contrastive objective, in which
    ``hold`` draws the vector towards ``start``, so that few counts change it little.
    """
    size = start.shape[1]
    squares = (vectors.right[:, :, None] * vectors.right[:, None, :]).reshape(len(vectors.right), -1)
    offset = vectors.bias - np.log(noise * vectors.share)
    drawn = noise * counts.sum(1, keepdims=True) * vectors.share
    both, left = counts + drawn, start.copy()
    for _ in range(steps):
        real = 1 / (1 + np.exp(-np.clip(left @ vectors.right.T + offset, -30, 30)))
        slope = (counts - both * real) @ vectors.right - hold * (left - start)
        bend = ((both * real * (1 - real)) @ squares).reshape(-1, size, size) + hold * np.eye(size, dtype=np.float32)
        step = np.linalg.solve(bend, slope[:, :, None])[:, :, 0]
        length = np.linalg.norm(step, axis=1, keepdims=True)
        left += step * np.minimum(1, 2 / np.maximum(length, 1e-9))  # a far start must not overshoot
    return left


def context_vectors(pairs: DataFrame, head: Head, vectors: ClassVectors) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and normalisers of all contexts, for either position."""
    n_contexts, size = len(head.parents), vectors.left.shape[1]

    def make():
        def fit(contexts, kinds, n):
            found, rows = np.unique(contexts, return_inverse=True)
            counts = np.zeros((len(found), _CLASSES), np.float32)
            counts[rows, kinds] = n
            left = fit_contexts(counts, vectors.left[head.parents[found % n_contexts]], vectors)
            lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * size, left.astype(np.float32).ravel())
            return [found, lists, log_normalisers(left, vectors).astype(np.float32)]
        return fit

    rows = map_groups(pairs.withColumn("own", F.col("context")).select("context", "own", "kind", "n"), ["context"], ["kind"],
                      "own int, vector array<float>, normaliser float", make, together=True).toArrow().combine_chunks()
    left = np.tile(vectors.left[head.parents], (2, 1))
    normalisers = np.tile(log_normalisers(vectors.left, vectors)[head.parents], 2)
    if rows.num_rows:
        own = rows["own"].to_numpy()
        left[own] = rows["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        normalisers[own] = rows["normaliser"].to_numpy()
    return left.reshape(2, n_contexts, size), normalisers.reshape(2, n_contexts)


def grouped_pairs(pairs: DataFrame, head: Head) -> np.ndarray:
    """How often each class follows each class and, in further rows, each group of contexts.

    Words of one ending fall into different groups, which tells apart classes that follow the same endings.
    """
    parents = pairs.sparkSession.createDataFrame(pa.table({
        "context": pa.array(np.arange(len(head.parents)), pa.int32()), "row": pa.array(head.parents, pa.int32())}))
    by_class = pairs.join(F.broadcast(parents), "context").select("row", "kind", "n")
    by_group = pairs.select((F.lit(_CLASSES) + F.col("context") % BUCKETS).cast("int").alias("row"), "kind", "n")
    rows = by_class.unionByName(by_group).groupBy("row", "kind").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((_CLASSES + BUCKETS, _CLASSES))
    counts[rows["row"].to_numpy(), rows["kind"].to_numpy()] = rows["n"].to_numpy()
    return counts


def scored_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of every text by a unigram baseline and by the log-bilinear model.

    Texts whose ``crc32(doc_id) mod 5`` is 1 are held out: nothing is learned from them. Returns
    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Every text, a null or
    empty one too, ends with one end token.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    training = docs.where(~held_out)
    totals = materialize(token_totals(training), "token-totals")
    head = vocabulary_head(totals)
    pairs = materialize(pair_counts(training, head), "context-pairs")
    vectors = train_log_bilinear(grouped_pairs(pairs, head))
    vectors = vectors._replace(left=vectors.left[:_CLASSES])
    left, normalisers = context_vectors(pairs, head, vectors)
    within = np.log10(head.class_tokens + 0.5 * (head.class_distinct + 1))
    every = np.log10(head.n_tokens + 0.5 * (head.n_distinct + 1))

    def make():
        table, logs = head.table(), np.append(np.log10(head.counts + 0.5), 0.0)  # -1: a rarer word, added later

        def run(texts: Piece):
            keys, at, kinds, contexts, offsets = _classified(texts, head, table)
            right, bias = vectors.right[kinds], vectors.bias[kinds]
            near, far = (np.exp(np.einsum("ij,ij->i", left[k][context], right) + bias - normalisers[k][context])
                         for k, context in enumerate(contexts))
            shared = (kinds > FREQUENT)  # words whose class holds other words too
            score = np.log10(NEAREST * near.astype(np.float64) + (1 - NEAREST) * far) + np.where(shared, logs[at] - within[kinds], 0.0)
            rare = at < 0
            ends = np.concatenate([[0], np.cumsum(rare)])[offsets]
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(keys[rare].view(np.int64)))
            return [np.diff(offsets), group_sums(~rare, offsets), group_sums(logs[at], offsets),
                    group_sums(score, offsets), lists]
        return run

    marked = docs.select("doc_id", "text", held_out.alias("held_out"))
    partial = materialize(
        with_text_columns(marked, "text", ["doc_id", "held_out"],
                          "n_tokens bigint, n_frequent bigint, base double, model double, rare array<bigint>", make)
        .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    # Rare words' counts. A word that no training text has counts as 0.
    rare = partial.select("row", F.explode("rare").alias("key")).join(totals.select("key", "n"), "key", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("n_seen"),
                                   F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"))
    logs, seen = F.coalesce("logs", F.lit(0.0)), F.coalesce("n_seen", F.lit(0))
    return partial.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + seen).alias("n_known"),
        F.lit(head.n_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * float(every)).alias("base_score"),
        (F.col("model") + logs).alias("score"))
