"""Text features: tokens, lemmas, term and document frequencies, TF-IDF and hashed counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import BROADCAST_ROW_LIMIT, bounded_broadcast, top_n_per_group

# Lexicons and stop lists are small, fixed tables; beyond this they are shuffle-joined instead.
LEXICON_ROW_LIMIT = 5_000_000


def stopword_set(stopwords: DataFrame, col: str = "word") -> DataFrame:
    """Stop words trimmed of spaces, lower-cased and de-duplicated: ``word``."""
    return stopwords.select(F.lower(F.trim(F.col(col))).alias("word")).distinct()


def lemma_terms(docs: DataFrame, id_col: str, text_col: str, lexicon: DataFrame, stopwords: DataFrame,
                min_len: int = 3) -> DataFrame:
    """Tokenize, lemmatize and filter: ``<id_col>, pos, term``.

    Tokens are maximal runs of Unicode letters, numbered from 0. Each is lower-cased, replaced
    by its lemma when the lexicon lists it as a form, and kept when the result has at least
    ``min_len`` characters, is all letters and is not a stop word. The lexicon lookup is a join
    (broadcast while the lexicon is small), not per-row setup code.
    """
    tokens = docs.select(id_col, F.posexplode(F.regexp_extract_all(F.col(text_col), F.lit(r"\p{L}+"), 0))
                         .alias("pos", "token"))
    tokens = tokens.select(id_col, F.col("pos").cast("int").alias("pos"), F.lower("token").alias("form"))
    lex = bounded_broadcast(lexicon.select("form", "lemma"), LEXICON_ROW_LIMIT)
    stop = bounded_broadcast(stopword_set(stopwords), LEXICON_ROW_LIMIT)
    lemmas = (tokens.join(lex, "form", "left")
              .select(id_col, "pos", F.coalesce("lemma", "form").alias("term")))
    kept = lemmas.where((F.length("term") >= min_len) & F.col("term").rlike(r"^\p{L}+$"))
    return kept.join(stop, kept.term == stop.word, "left_anti")


def term_frequencies(terms: DataFrame, id_col: str) -> DataFrame:
    """Raw count of each term in each document: ``<id_col>, term, n``."""
    return terms.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("n"))


def document_frequencies(tf: DataFrame, id_col: str) -> DataFrame:
    """Documents containing each term: ``term, df`` (one ``tf`` row per document and term)."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def vocabulary(dfs: DataFrame, size: int = 50_000) -> DataFrame:
    """The ``size`` terms in most documents (ties by term), numbered 0.. : ``term_id, term, df``.

    The cap bounds everything downstream that is kept per term (the factor matrix V).
    ``orderBy().limit()`` keeps only the best ``size`` rows per partition before merging, and
    the window numbers at most ``size`` rows.
    """
    order = [F.col("df").desc(), F.col("term").asc()]
    best = dfs.orderBy(*order).limit(size)
    return best.select((F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("term_id"),
                       "term", "df")


def inverse_document_frequency(vocab: DataFrame, n_docs: Column | int) -> DataFrame:
    """Unsmoothed ``idf = ln(N / df)``: ``term_id, term, df, idf``."""
    n = n_docs if isinstance(n_docs, Column) else F.lit(n_docs)
    return vocab.select("term_id", "term", "df", F.ln(n.cast("double") / F.col("df")).alias("idf"))


def tfidf(tf: DataFrame, idf: DataFrame, id_col: str, vocab_size_limit: int = 50_000) -> DataFrame:
    """``idf · n / total`` per document and vocabulary term: ``<id_col>, term_id, term, weight``.

    ``total`` sums every term of the document, also those outside the vocabulary, so it is
    computed before the vocabulary join. The vocabulary holds at most ``vocab_size_limit`` rows
    by construction (see :func:`vocabulary`), so it is broadcast when that bound is small.
    """
    totals = tf.withColumn("total", F.sum("n").over(Window.partitionBy(id_col)))
    vocab = idf.select("term", "term_id", "idf")
    if vocab_size_limit <= BROADCAST_ROW_LIMIT:
        vocab = F.broadcast(vocab)
    return (totals.join(vocab, "term")
            .select(id_col, "term_id", "term", (F.col("idf") * F.col("n") / F.col("total")).alias("weight")))


def document_vectors(weights: DataFrame, docs: DataFrame, id_col: str, size: Column | int) -> DataFrame:
    """One sparse row per document: ``<id_col>, size, term_ids, weights`` (term ids ascending).

    Documents of ``docs`` without vocabulary terms get empty arrays. The join is a merge join, as a
    broadcast would collect the whole matrix on the driver.
    """
    rows = (weights.groupBy(id_col)
            .agg(F.array_sort(F.collect_list(F.struct("term_id", "weight"))).alias("entries")))
    size_col = size if isinstance(size, Column) else F.lit(size)
    return (docs.select(id_col).join(rows.hint("merge"), id_col, "left")
            .select(id_col, size_col.cast("int").alias("size"),
                    F.coalesce(F.col("entries.term_id"), F.array().cast("array<int>")).alias("term_ids"),
                    F.coalesce(F.col("entries.weight"), F.array().cast("array<double>")).alias("weights")))


def top_terms(weights: DataFrame, id_col: str, n: int = 5, digits: int = 9) -> DataFrame:
    """The ``n`` heaviest terms of each document (weights compared at ``digits`` decimals)."""
    ranked = top_n_per_group(weights, [id_col],
                             [F.round("weight", digits).desc(), F.col("term").asc()], n)
    return ranked.select(id_col, "rank", "term", "weight")


def space_tokens(text: Column) -> Column:
    """Split at each single space, keeping case and punctuation; trailing empty tokens drop."""
    trimmed = F.regexp_replace(text, r" +\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))


def word_tokens(text: Column, min_len: int = 2) -> Column:
    """Lower-case maximal runs of at least ``min_len`` Unicode word characters."""
    return F.regexp_extract_all(F.lower(text), F.lit(rf"(?U)\w{{{min_len},}}"), 0)


def hash_bucket(token: Column, n_buckets: int) -> Column:
    """A fixed string hash (xxHash64) reduced to ``0 .. n_buckets - 1``."""
    return F.pmod(F.xxhash64(token), F.lit(n_buckets)).cast("int")


def hashed_counts(docs: DataFrame, id_col: str, tokens: Column, n_buckets: int) -> DataFrame:
    """Token counts per hash bucket: ``<id_col>, bucket, n``."""
    exploded = docs.select(id_col, F.explode(tokens).alias("token"))
    return (exploded.groupBy(id_col, hash_bucket(F.col("token"), n_buckets).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n")))


def unit_scale(counts: DataFrame, id_col: str, value_col: str = "n", out_col: str = "value") -> DataFrame:
    """Scale each document's values to unit Euclidean length (long format)."""
    norm = F.sqrt(F.sum(F.col(value_col) * F.col(value_col)).over(Window.partitionBy(id_col)))
    return counts.withColumn(out_col, F.col(value_col) / norm).drop(value_col)


def term_count_map(tf: DataFrame, id_col: str) -> DataFrame:
    """Each document's term counts as a map, with its keys and total: ``<id_col>, counts, terms, total``.

    Look a term up with ``coalesce(try_element_at(counts, term), 0)``. The long table from
    :func:`term_frequencies` is the scalable form; the map is built per document on request.
    """
    grouped = tf.groupBy(id_col).agg(F.map_from_entries(F.collect_list(F.struct("term", "n"))).alias("counts"))
    return grouped.select(id_col, "counts", F.map_keys("counts").alias("terms"),
                          F.aggregate(F.map_values("counts"), F.lit(0).cast("bigint"), lambda a, v: a + v).alias("total"))
