"""Mail jobs: the labelled corpus, line search, subject threads, hashed counts and spam filters."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import classify as C
from tessera.operators import text as T
from tessera.operators.relational import concat_by_key, few_partitions
from tessera.session import materialize
from tessera.sources import records
from tessera.sources.files import file_name, read_whole_files
from tessera.sources.tables import load_table

NEEDLES = ("a", "b")
SUBJECT_PREFIX = "Subject: "
HASH_BUCKETS = 10_000
SEED = 11


def mail_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Ham (label 0) and spam (label 1) files, each class read from its own folder."""
    return records.mail_corpus(load_table(spark, folder, "mail_files"))


def mail_folders(spark: SparkSession, folders: Mapping[str, float]) -> DataFrame:
    """Whole mail files of some folders, each with its folder's label: ``file, text, n_bytes, label``.

    ``file`` is the file's name without its folder. Texts stay exactly as they are; files of zero
    bytes and files with equal content have a row each.
    """
    parts = [read_whole_files(spark, folder).select(
        file_name("path").alias("file"), "text", F.octet_length("text").cast("bigint").alias("n_bytes"), F.lit(float(label)).alias("label"))
        for folder, label in folders.items()]
    return reduce(DataFrame.unionByName, parts)


def text_lines(content: F.Column) -> F.Column:
    """Lines split at CRLF, LF or CR; a final terminator starts no line; empty text has none."""
    body = F.regexp_replace(content, r"(\r\n|\n|\r)\z", "")
    return F.when(content == "", F.array().cast("array<string>")).otherwise(F.split(body, r"\r\n|\n|\r", -1))


def line_search_counts(spark: SparkSession, folder: str, needles=NEEDLES) -> DataFrame:
    """Lines of all mail files containing each needle (case-sensitive, a line counts once).

    Lines are counted inside each file's array, so no row per line is ever materialized.
    """
    files = load_table(spark, folder, "mail_files").select(text_lines(F.col("content")).alias("lines"))

    def matching(needle: str) -> F.Column:
        return F.size(F.filter("lines", lambda line: line.contains(needle)))
    counts = files.agg(*[F.coalesce(F.sum(matching(nd)), F.lit(0)).cast("bigint").alias(f"n{i}") for i, nd in enumerate(needles)])
    pairs = F.array(*[F.struct(F.lit(nd).alias("needle"), F.col(f"n{i}").alias("n_lines"))
                      for i, nd in enumerate(needles)])
    return counts.select(F.inline(pairs))


def mail_threads_by_subject(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies of files sharing a subject line, per class, joined by LF in path order."""
    corpus = mail_corpus(spark, folder)
    first = F.substring_index("text", "\r\n", 1)
    cut = F.instr("text", "\r\n")
    body = F.when(cut == 0, F.lit("")).otherwise(F.expr("substring(text, instr(text, '\r\n') + 2)"))
    mails = (corpus.where(first.startswith(SUBJECT_PREFIX))
             .select("label", "path", F.substring(first, len(SUBJECT_PREFIX) + 1, 1 << 30).alias("subject"),
                     body.alias("body")))
    threads = concat_by_key(mails, ["label", "subject"], "body", "path", "\n", "text")
    return threads.select("label", "subject", F.col("n").alias("n_files"), "text")


def hashed_term_counts(spark: SparkSession, folder: str, n_buckets: int = HASH_BUCKETS) -> DataFrame:
    """Space-separated tokens of each mail file counted into hashed buckets."""
    corpus = mail_corpus(spark, folder)
    return T.hashed_counts(corpus, "path", T.space_tokens(F.col("text")), n_buckets)


SPAM_FILTERS = {"logistic": C.fit_logistic, "naive_bayes": C.fit_naive_bayes, "tree": C.fit_decision_tree}


def mail_vectors(files: DataFrame, n_buckets: int = HASH_BUCKETS) -> DataFrame:
    """Add ``vec``, the unit-length hashed word counts of each file's ``text`` (null: empty)."""
    tokens = files.withColumn("tokens", T.space_tokens(F.coalesce("text", F.lit(""))))
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=n_buckets).transform(tokens)
    return Normalizer(inputCol="tf", outputCol="vec", p=2.0).transform(tf)


def spam_examples(spark: SparkSession, folder: str, n_buckets: int = HASH_BUCKETS) -> DataFrame:
    """Unit-length hashed word counts with a seeded 80/20 split by path."""
    vec = mail_vectors(mail_corpus(spark, folder), n_buckets)
    split = C.hash_split("path", SEED, (0.8, 0.2), ("train", "test"))
    return vec.select("path", "label", "vec", split.alias("split"))


def spam_filter_models(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy and squared error of logistic, naive Bayes and tree spam filters."""
    data = few_partitions(spam_examples(spark, folder)).persist()
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    names = list(SPAM_FILTERS)
    models = C.run_parallel([lambda fit=fit: fit(train) for fit in SPAM_FILTERS.values()], 3)
    parts = []
    for name, model in zip(names, models):
        scored = model.transform(test)
        parts.append(scored.agg(F.lit(name).alias("model"), F.count(F.lit(1)).alias("n_test"),
                                F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
                                F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("mse")))
    out = materialize(reduce(DataFrame.unionByName, parts), "spam-filters")
    data.unpersist()
    return out


def unsorted_mail_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the mail files outside the ham and spam folders: ``path, model, prediction``.

    The filter with the best held-out accuracy (ties: the first listed) is fitted again on all
    sorted files. Only a file's content decides, so equal contents get equal predictions.
    """
    accuracy = {r["model"]: r["accuracy"] or 0.0 for r in spam_filter_models(spark, folder).collect()}
    best = max(SPAM_FILTERS, key=accuracy.get)
    training = few_partitions(mail_vectors(mail_corpus(spark, folder))).persist()
    model = SPAM_FILTERS[best](training)
    training.unpersist()
    is_sorted = F.col("path").startswith("mail/ham/") | F.col("path").startswith("mail/spam/")
    unsorted = load_table(spark, folder, "mail_files").where(~F.coalesce(is_sorted, F.lit(False)))
    scored = model.transform(mail_vectors(unsorted.select("path", F.col("content").alias("text"))))
    return scored.select("path", F.lit(best).alias("model"), "prediction")


# The same results stated in SQL for DuckDB over the raw tables (views named after the tables); the tests compare them.
MAIL_CORPUS_SQL = """
SELECT path, content AS text, 0.0 AS label FROM mail_files WHERE starts_with(path, 'mail/ham/')
UNION ALL
SELECT path, content AS text, 1.0 AS label FROM mail_files WHERE starts_with(path, 'mail/spam/')
"""

LINE_SEARCH_COUNTS_SQL = r"""
WITH l AS (SELECT unnest(string_split_regex(regexp_replace(content, '(\r\n|\n|\r)$', ''), '\r\n|\n|\r')) AS line
           FROM mail_files WHERE content <> '')
SELECT 'a' AS needle, count(*) FILTER (WHERE contains(line, 'a')) AS n_lines FROM l
UNION ALL
SELECT 'b' AS needle, count(*) FILTER (WHERE contains(line, 'b')) AS n_lines FROM l
"""

MAIL_THREADS_BY_SUBJECT_SQL = f"""
WITH m AS (SELECT label, path, text, split_part(text, chr(13) || chr(10), 1) AS first,
                  strpos(text, chr(13) || chr(10)) AS cut
           FROM ({MAIL_CORPUS_SQL}))
SELECT label, substr(first, 10) AS subject, count(*) AS n_files,
       string_agg(CASE WHEN cut = 0 THEN '' ELSE substr(text, cut + 2) END, chr(10) ORDER BY path) AS text
FROM m WHERE starts_with(first, 'Subject: ')
GROUP BY label, substr(first, 10)
"""
