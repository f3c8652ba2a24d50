"""News-story jobs: SGML ingest, lemmas, TF-IDF, hashed features and the held-out split.

The corpus is a set of SGML files; stories are numbered in reading order (path, then position
in the file). Every job starts from the raw files and the two word lists, so its work grows
with the corpus.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import text as T
from tessera.operators.classify import online_hinge_model
from tessera.operators.relational import dense_index
from tessera.session import materialize
from tessera.sources.records import news_stories as parse_news
from tessera.sources.tables import load_table

LOG = logging.getLogger(__name__)

ACQ_TOPIC = "acq"
HOLDOUT_SIZE = 1000
BATCH_SIZE = 100
HASH_BUCKETS = 2**18
STORY_PATTERN = r"(?s)<REUTERS\b[^>]*>.*?</REUTERS>"


class NewsCorpus:
    """Lazily built tables of one news corpus, shared by the jobs below."""

    def __init__(self, spark: SparkSession, folder: str, vocab_size: int = 50_000):
        self.spark = spark
        self.folder = folder
        self.vocab_size = vocab_size
        self._tf: DataFrame | None = None

    def files(self) -> DataFrame:
        return load_table(self.spark, self.folder, "news_sgml")

    def stories(self) -> DataFrame:
        return parse_news(self.files())

    def n_stories(self):
        """Number of stories (a lazy scalar): story elements counted in the files, not parsed."""
        files = self.files().where(F.col("path").endswith(".sgm"))
        per_file = F.size(F.regexp_extract_all("content", F.lit(STORY_PATTERN), 0))
        return files.select(F.coalesce(F.sum(per_file), F.lit(0)).cast("bigint")).scalar()

    def terms(self) -> DataFrame:
        return T.lemma_terms(self.stories(), "newid", "body",
                             load_table(self.spark, self.folder, "lemma_lexicon", spread_rows=False),
                             load_table(self.spark, self.folder, "stopwords", spread_rows=False))

    def tf(self) -> DataFrame:
        """Term frequencies, written once to the checkpoint folder.

        Both the per-story totals and the vocabulary derive from this table, so the corpus is
        parsed and lemmatized once instead of once per branch.
        """
        if self._tf is None:
            self._tf = materialize(T.term_frequencies(self.terms(), "newid"), "news-tf")
        return self._tf

    def dfs(self) -> DataFrame:
        return T.document_frequencies(self.tf(), "newid")

    def vocab(self) -> DataFrame:
        return T.vocabulary(self.dfs(), self.vocab_size)

    def idf(self, n_docs=None) -> DataFrame:
        return T.inverse_document_frequency(self.vocab(), self.n_stories() if n_docs is None else n_docs)

    def tfidf(self) -> DataFrame:
        return T.tfidf(self.tf(), self.idf(), "newid", self.vocab_size)

    def vectors(self) -> DataFrame:
        size = self.vocab().select(F.count(F.lit(1))).scalar()
        return T.document_vectors(self.tfidf(), self.stories(), "newid", size)

    def ordered(self) -> DataFrame:
        """Stories with their reading-order index ``idx`` (path by code point, then position)."""
        return dense_index(self.stories(), ["path", "pos"], "idx")

    def labelled(self, holdout: int = HOLDOUT_SIZE, batch_size: int = BATCH_SIZE) -> DataFrame:
        """Topical stories with ``text``, ``label``, ``split`` and (for training) ``batch_id``.

        The split and batches are counted in reading order before stories without topics drop.
        """
        ordered = self.ordered()
        split = F.when(F.col("idx") < holdout, F.lit("test")).otherwise(F.lit("train"))
        batch = F.when(F.col("idx") >= holdout, F.floor((F.col("idx") - holdout) / batch_size)).cast("int")
        return (ordered.where(F.size("topics") > 0)
                .select("newid", "idx", story_text().alias("text"), story_label().alias("label"),
                        split.alias("split"), batch.alias("batch_id")))


def story_text() -> F.Column:
    """Title, a blank line, then the body (as collapsed, not trimmed)."""
    return F.concat(F.col("title"), F.lit("\n\n"), F.col("body"))


def story_label(topic: str = ACQ_TOPIC) -> F.Column:
    return F.array_contains("topics", topic).cast("int")


def news_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Stories of the ``.sgm`` files: path, NEWID, title, collapsed body and topic list."""
    return NewsCorpus(spark, folder).stories().select("path", "newid", "title", "body", "topics")


def story_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case lemmas of story bodies: letter-only, longer than two, not stop words."""
    return NewsCorpus(spark, folder).terms().select("newid", "pos", "term")


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return NewsCorpus(spark, folder).tf()


def document_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return NewsCorpus(spark, folder).dfs()


def term_vocabulary(spark: SparkSession, folder: str, size: int = 50_000) -> DataFrame:
    return NewsCorpus(spark, folder, size).vocab()


def inverse_document_frequency(spark: SparkSession, folder: str, n_docs: int | None = None) -> DataFrame:
    return NewsCorpus(spark, folder).idf(n_docs)


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    return NewsCorpus(spark, folder).tfidf()


def document_term_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One sparse row of TF-IDF weights per story. Logs the matrix's shape."""
    vectors = materialize(NewsCorpus(spark, folder).vectors(), "document-vectors")
    LOG.info("%d stories by %d terms", *matrix_shape(vectors))
    return vectors


def matrix_shape(vectors: DataFrame) -> tuple[int, int]:
    """(stories, vocabulary size) of a document-term matrix."""
    row = vectors.agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("size")).first()
    return int(row["n"]), int(row["size"] or 0)


def top_terms_per_story(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` terms that best characterize each story by TF-IDF weight."""
    return T.top_terms(NewsCorpus(spark, folder).tfidf(), "newid", n)


def news_story_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Topical stories with composed text and label 1 when ``acq`` is among their topics."""
    stories = NewsCorpus(spark, folder).stories().where(F.size("topics") > 0)
    return stories.select("newid", story_text().alias("text"), story_label().alias("label"))


def news_holdout_split(spark: SparkSession, folder: str, n: int = HOLDOUT_SIZE) -> DataFrame:
    """Size and positives of the held-out first ``n`` stories and of the rest."""
    lab = NewsCorpus(spark, folder).labelled(holdout=n)
    return lab.groupBy("split").agg(F.count(F.lit(1)).alias("n_stories"),
                                    F.sum("label").cast("bigint").alias("n_positive"))


def news_minibatches(spark: SparkSession, folder: str, size: int = BATCH_SIZE) -> DataFrame:
    """Size and positives of each consecutive training batch of ``size`` stories."""
    lab = NewsCorpus(spark, folder).labelled(batch_size=size).where(F.col("split") == "train")
    return lab.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_stories"),
                                       F.sum("label").cast("bigint").alias("n_positive"))


def hashed_text_features(spark: SparkSession, folder: str, n_buckets: int = HASH_BUCKETS) -> DataFrame:
    """Unit-length hashed counts of each topical story's lower-case words (long format)."""
    labelled = news_story_labels(spark, folder)
    counts = T.hashed_counts(labelled, "newid", T.word_tokens(F.col("text")), n_buckets)
    return T.unit_scale(counts, "newid").select("newid", "bucket", "value")


def train_topic_classifier(spark: SparkSession, folder: str, holdout: int = HOLDOUT_SIZE, batch_size: int = BATCH_SIZE,
                           n_buckets: int = HASH_BUCKETS) -> tuple[list[dict], list[tuple[int, float]]]:
    """History and final weights of an acq classifier trained batch by batch.

    Stories are hashed into ``n_buckets`` unit-length word counts; one linear hinge-loss model
    is updated with each non-empty batch in reading order and scored on the first ``holdout``
    stories after every update.
    """
    examples = NewsCorpus(spark, folder).labelled(holdout, batch_size).persist()
    counts = T.hashed_counts(examples, "newid", T.word_tokens(F.col("text")), n_buckets)
    feats = T.unit_scale(counts, "newid").persist()
    test_ids = examples.where(F.col("split") == "test").select("newid")
    trained = online_hinge_model(spark, feats, examples.select("newid", "idx", "label", "batch_id"), test_ids,
                                 n_buckets=n_buckets)
    feats.unpersist()
    examples.unpersist()
    return trained


def news_topic_classifier(spark: SparkSession, folder: str, holdout: int = HOLDOUT_SIZE,
                          batch_size: int = BATCH_SIZE, n_buckets: int = HASH_BUCKETS) -> DataFrame:
    """Held-out accuracy of an acq classifier after each training batch of ``batch_size`` stories."""
    history, _ = train_topic_classifier(spark, folder, holdout, batch_size, n_buckets)
    schema = ("batch_id int, n_train bigint, n_train_positive bigint, n_test bigint, "
              "n_test_positive bigint, accuracy double")
    cols = ["batch_id", "n_train", "n_train_positive", "n_test", "n_test_positive", "accuracy"]
    return spark.createDataFrame([tuple(h[c] for c in cols) for h in history], schema)


def news_classifier_weights(spark: SparkSession, folder: str) -> DataFrame:
    """The trained classifier: ``bucket, weight``, with the intercept as bucket -1.

    Score stories with ``predict_hinge`` on features hashed as in :func:`hashed_text_features`.
    """
    return spark.createDataFrame(train_topic_classifier(spark, folder)[1], "bucket int, weight double")


def news_accuracy_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy and stories learned per second against the training time so far."""
    rows = [(h["batch_id"], h["n_train"], h["accuracy"], h["seconds"], h["n_train"] / h["seconds"])
            for h in train_topic_classifier(spark, folder)[0]]
    return spark.createDataFrame(rows, "batch_id int, n_train bigint, accuracy double, seconds double, "
                                       "stories_per_second double")


# The same results stated in SQL for DuckDB over the raw tables (views named after the tables); the tests compare them.
_ENTITY = r"&#([0-9]+|[xX][0-9a-fA-F]+);"
_WS = (r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+")


def _sql_decode(x: str) -> str:
    numeric = (f"array_to_string(list_transform(list_zip(regexp_split_to_array({x}, '{_ENTITY}'), "
               f"list_append(list_transform(regexp_extract_all({x}, '{_ENTITY}', 1), lambda g: "
               f"chr(CASE WHEN lower(left(g, 1)) = 'x' THEN CAST('0x' || substr(g, 2) AS INTEGER) "
               f"ELSE CAST(g AS INTEGER) END)), '')), lambda z: z[1] || z[2]), '')")
    out = numeric
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "''"), ("&amp;", "&")):
        out = f"replace({out}, '{ent}', '{ch}')"
    return out


NEWS_STORIES_SQL = rf"""
SELECT path, newid, {_sql_decode('t')} AS title,
       regexp_replace({_sql_decode('b')}, '{_WS}', ' ', 'g') AS body,
       list_transform(d, lambda x: {_sql_decode('x')}) AS topics
FROM (SELECT path, pos, TRY_CAST(regexp_extract(story, '<REUTERS\b[^>]*\bNEWID="([0-9]+)"', 1) AS BIGINT) AS newid,
             regexp_extract(story, '(?s)<TITLE>(.*?)</TITLE>', 1) AS t,
             regexp_extract(story, '(?s)<BODY>(.*?)</BODY>', 1) AS b,
             regexp_extract_all(regexp_extract(story, '(?s)<TOPICS>(.*?)</TOPICS>', 1), '(?s)<D>(.*?)</D>', 1) AS d
      FROM (SELECT path, unnest(l) AS story, unnest(range(len(l))) AS pos
            FROM (SELECT path, regexp_extract_all(content, '(?s)<REUTERS\b[^>]*>.*?</REUTERS>') AS l
                  FROM news_sgml WHERE suffix(path, '.sgm'))))
"""

_STORY_ORDER_SQL = rf"""
SELECT path, pos, newid, title, body, topics, row_number() OVER (ORDER BY path, pos) - 1 AS idx
FROM ({NEWS_STORIES_SQL.replace("SELECT path, newid,", "SELECT path, pos, newid,", 1)})
"""

STORY_TERMS_SQL = rf"""
WITH tok AS (SELECT newid, unnest(l) AS token, unnest(range(len(l))) AS pos
             FROM (SELECT newid, regexp_extract_all(body, '\p{{L}}+') AS l FROM ({NEWS_STORIES_SQL}))),
     lem AS (SELECT t.newid, CAST(t.pos AS INTEGER) AS pos, coalesce(x.lemma, lower(t.token)) AS term
             FROM tok t LEFT JOIN lemma_lexicon x ON x.form = lower(t.token))
SELECT newid, pos, term FROM lem
WHERE length(term) >= 3 AND regexp_full_match(term, '\p{{L}}+')
  AND term NOT IN (SELECT DISTINCT lower(trim(word)) FROM stopwords)
"""

TERM_FREQUENCIES_SQL = f"""
SELECT newid, term, count(*) AS n FROM ({STORY_TERMS_SQL}) GROUP BY newid, term
"""

DOCUMENT_FREQUENCIES_SQL = f"""
SELECT term, count(*) AS df FROM ({TERM_FREQUENCIES_SQL}) GROUP BY term
"""

TERM_VOCABULARY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY df DESC, term) - 1 AS INTEGER) AS term_id, term, df
FROM ({DOCUMENT_FREQUENCIES_SQL}) ORDER BY df DESC, term LIMIT 50000
"""

INVERSE_DOCUMENT_FREQUENCY_SQL = f"""
SELECT term_id, term, df, ln((SELECT count(*) FROM ({NEWS_STORIES_SQL})) / df) AS idf
FROM ({TERM_VOCABULARY_SQL})
"""

TFIDF_WEIGHTS_SQL = f"""
WITH tf AS ({TERM_FREQUENCIES_SQL}),
     tot AS (SELECT newid, sum(n) AS total FROM tf GROUP BY newid)
SELECT tf.newid, v.term_id, tf.term, v.idf * tf.n / tot.total AS weight
FROM tf JOIN tot USING (newid) JOIN ({INVERSE_DOCUMENT_FREQUENCY_SQL}) v ON v.term = tf.term
"""

TOP_TERMS_PER_STORY_SQL = f"""
SELECT newid, CAST(rank AS INTEGER) AS rank, term, weight
FROM (SELECT newid, term, weight,
             row_number() OVER (PARTITION BY newid ORDER BY round(weight, 9) DESC, term) AS rank
      FROM ({TFIDF_WEIGHTS_SQL}))
WHERE rank <= 5
"""

NEWS_STORY_LABELS_SQL = f"""
SELECT newid, title || chr(10) || chr(10) || body AS text, CAST(list_contains(topics, 'acq') AS INTEGER) AS label
FROM ({NEWS_STORIES_SQL}) WHERE len(topics) > 0
"""

NEWS_HOLDOUT_SPLIT_SQL = f"""
SELECT CASE WHEN idx < 1000 THEN 'test' ELSE 'train' END AS split, count(*) AS n_stories,
       CAST(sum(CAST(list_contains(topics, 'acq') AS INTEGER)) AS BIGINT) AS n_positive
FROM ({_STORY_ORDER_SQL}) WHERE len(topics) > 0 GROUP BY 1
"""

NEWS_MINIBATCHES_SQL = f"""
SELECT CAST(floor((idx - 1000) / 100) AS INTEGER) AS batch_id, count(*) AS n_stories,
       CAST(sum(CAST(list_contains(topics, 'acq') AS INTEGER)) AS BIGINT) AS n_positive
FROM ({_STORY_ORDER_SQL}) WHERE len(topics) > 0 AND idx >= 1000 GROUP BY 1
"""

DOCUMENT_TERM_VECTORS_SQL = f"""
WITH w AS ({TFIDF_WEIGHTS_SQL}),
     g AS (SELECT newid, list(term_id ORDER BY term_id) AS term_ids, list(weight ORDER BY term_id) AS weights
           FROM w GROUP BY newid)
SELECT s.newid, CAST((SELECT count(*) FROM ({TERM_VOCABULARY_SQL})) AS INTEGER) AS size,
       coalesce(g.term_ids, CAST([] AS INTEGER[])) AS term_ids, coalesce(g.weights, CAST([] AS DOUBLE[])) AS weights
FROM ({NEWS_STORIES_SQL}) s LEFT JOIN g USING (newid)
"""
