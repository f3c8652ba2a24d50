"""Hand-worked cases with known answers, including odd rows that must drop out."""

import math

from pyspark.sql import functions as F

from tessera.functions.columns import int32_or_null, l2_normalize
from tessera.operators import evaluate as E
from tessera.operators import graph as G
from tessera.operators import text as T
from tessera.operators.relational import dense_index
from tessera.plans.citations import topic_pairs
from tessera.sources import records
from tessera.streaming import ops


def test_rating_lines_drop_malformed(spark):
    lines = spark.createDataFrame(
        [(1, "u,b,4"), (2, "u,b"), (3, "u,c,5,"), (4, "u,b,x"), (5, "User-ID,ISBN,Book-Rating"),
         (6, "u,d, 7"), (7, "u,e,7/10"), (8, ""), (9, "u,f,7.5")], "line_no long, line string")
    got = sorted(tuple(r) for r in records.rating_triples(lines).collect())
    assert got == [(1, "u", "b", 4.0), (3, "u", "c", 5.0), (6, "u", "d", 7.0), (9, "u", "f", 7.5)]


def test_link_lines(spark):
    lines = spark.createDataFrame(
        [(0, "# source\ttarget"), (1, "A\tB"), (2, "A\tB\t"), (3, "A"), (4, "A\tB\tC"), (5, ""), (6, " A \tA_B")],
        "line_no long, line string")
    got = sorted(tuple(r) for r in records.link_pairs(lines).collect())
    assert got == [(1, "A", "B"), (2, "A", "B"), (6, " A ", "A_B")]


def test_whole_line_integers(spark):
    df = spark.createDataFrame([("7",), ("-2",), (" 7 ",), ("7.5",), ("2147483648",), ("",), ("+3",), ("１",)], "s string")
    got = [r[0] for r in df.select(int32_or_null(F.col("s"))).collect()]
    assert got == [7, -2, None, None, None, None, 3, None]


def test_l2_normalize_keeps_zero_vector(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],)], "v array<double>")
    assert [r[0] for r in df.select(l2_normalize("v")).collect()] == [[0.6, 0.8], [0.0, 0.0]]


def test_tfidf_small_corpus(spark):
    tf = spark.createDataFrame([(1, "cat", 2), (1, "dog", 1), (2, "dog", 1), (2, "fox", 1)], "id long, term string, n long")
    vocab = T.vocabulary(T.document_frequencies(tf, "id"))
    idf = T.inverse_document_frequency(vocab, 2)
    got = {(r["id"], r["term"]): r["weight"] for r in T.tfidf(tf, idf, "id").collect()}
    assert math.isclose(got[(1, "cat")], 0.462098, abs_tol=1e-6)
    assert math.isclose(got[(2, "fox")], 0.346574, abs_tol=1e-6)
    assert got[(1, "dog")] == 0.0 and got[(2, "dog")] == 0.0


def test_random_guess_pairs_by_label(spark):
    train = spark.createDataFrame([(0.0,), (0.0,), (0.0,), (1.0,)], "label double")
    val = spark.createDataFrame([(0.0,), (1.0,), (1.0,), (1.0,)], "label double")
    acc = E.random_guess_accuracy(E.class_priors(train), E.class_priors(val)).first()[0]
    assert math.isclose(acc, 0.375)


def test_pagerank_small_graph(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 1), ("b", "d", 1), ("c", "d", 1)], "src string, dst string, n long")
    ranks = {r["id"]: r["rank"] for r in G.pagerank(edges, tol=1e-9).collect()}
    expected = {"a": 0.15, "b": 0.2775, "c": 0.2679375, "d": 0.495684375}
    for k, v in expected.items():
        assert math.isclose(ranks[k], v, abs_tol=1e-6)
    degrees = {r["id"]: r["in_degree"] for r in G.in_degrees(edges).collect()}
    assert degrees == {"b": 1, "c": 1, "d": 2}


def test_cooccurrence_and_components(spark):
    recs = spark.createDataFrame([(["a", "b", "c"],), (["b", "a", "a"],), (["z"],)], "topics array<string>")
    pairs = topic_pairs(recs).groupBy("topic_a", "topic_b").count()
    got = sorted(tuple(r) for r in pairs.collect())
    assert got == [("a", "b", 2), ("a", "c", 1), ("b", "c", 1)]
    vertices = spark.createDataFrame([("a",), ("b",), ("c",), ("z",)], "id string")
    edges = pairs.select(F.col("topic_a").alias("src"), F.col("topic_b").alias("dst"))
    comps = {r["id"]: r["component"] for r in G.connected_components(vertices, edges).collect()}
    assert comps == {"a": "a", "b": "a", "c": "a", "z": "z"}


def test_components_on_a_long_chain(spark):
    n = 200
    edges = spark.range(n - 1).select(F.format_string("v%04d", "id").alias("src"),
                                      F.format_string("v%04d", F.col("id") + 1).alias("dst"))
    vertices = spark.range(n).select(F.format_string("v%04d", "id").alias("id"))
    comps = G.connected_components(vertices, edges)
    assert comps.select("component").distinct().collect()[0][0] == "v0000"
    assert comps.count() == n


def test_window_fold_order_dependent(spark):
    rows = [(i, f"2026-03-02 00:00:0{i}", 7777, str(v)) for i, v in enumerate([2, 3, 4, 6])]
    lines = spark.createDataFrame(rows, "seq long, ts string, port int, line string").withColumn("ts", F.col("ts").cast("timestamp"))
    folded = ops.window_fold(ops.valid_ints(lines)).orderBy("window_start")
    assert [r["result"] for r in folded.collect()] == [2, 3, 7, 13, 10, 6]


def test_dense_index_is_contiguous(spark):
    df = spark.range(1000).select(F.format_string("k%05d", (F.col("id") * 7919) % 1000).alias("k"))
    idx = dense_index(df, ["k"], "idx", partitions=7)
    rows = sorted((r["k"], r["idx"]) for r in idx.collect())
    assert [i for _, i in rows] == list(range(1000))


def test_news_parser_topics_and_entities(spark):
    # Made-up SGML stories for the test.
    content = ('<!DOCTYPE x>\n<REUTERS NEWID="5"><TOPICS><D>acq</D><D>earn</D></TOPICS><PLACES><D>usa</D></PLACES>'
               '<TEXT><TITLE>A &amp; B</TITLE><DATELINE>X</DATELINE><BODY>one\n  two &#3;&lt;</BODY></TEXT></REUTERS>\n'
               '<REUTERS NEWID="6"><TOPICS></TOPICS><TEXT>no tags</TEXT></REUTERS>')
    files = spark.createDataFrame([("news/a.sgm", content), ("news/b.SGM", content)], "path string, content string")
    got = sorted((r["newid"], r["title"], r["body"], tuple(r["topics"])) for r in records.news_stories(files).collect())
    assert got == [(5, "A & B", "one two \x03<", ("acq", "earn")), (6, "", "", ())]


def test_term_count_map(spark):
    tf = spark.createDataFrame([(1, "cat", 2), (1, "dog", 1)], "id long, term string, n long")
    row = T.term_count_map(tf, "id").first()
    assert row["counts"] == {"cat": 2, "dog": 1} and row["total"] == 3


def test_property_graph_default_vertex(spark):
    # A made-up four-person graph; vertex 4 appears only as an edge endpoint.
    people = spark.createDataFrame([(1, "ann", "student"), (2, "bo", "prof"), (3, "cy", "prof"), (3, "cy", "prof")],
                                   "id long, name string, job string")
    edges = spark.createDataFrame([(1, 2, "advisor"), (2, 3, "colleague"), (3, 4, "pi")], "src long, dst long, rel string")
    got = sorted(tuple(r) for r in G.property_graph(people, edges, {"name": "unknown", "job": "none"}).collect())
    assert got == [(1, "ann", "student"), (2, "bo", "prof"), (3, "cy", "prof"), (4, "unknown", "none")]


def test_semi_join_top_and_concat(spark):
    from tessera.operators.relational import concat_by_key, sample_by_key, semi_join_top

    ranks = spark.createDataFrame([(i, float(i)) for i in range(20)], "id long, rank double")
    rows = spark.createDataFrame([(i, i * 10) for i in range(20)], "id long, v long")
    kept = sorted(r["id"] for r in semi_join_top(rows, ranks, "id", F.col("rank"), 3).collect())
    assert kept == [17, 18, 19]
    texts = spark.createDataFrame([("k", "b", "2"), ("k", "a", "1"), ("j", "c", "3")], "key string, path string, body string")
    got = sorted(tuple(r) for r in concat_by_key(texts, ["key"], "body", "path").collect())
    assert got == [("j", 1, "3"), ("k", 2, "1\n2")]
    small = set(r["id"] for r in sample_by_key(rows, "id", 0.3).collect())
    large = set(r["id"] for r in sample_by_key(rows.repartition(3), "id", 0.6).collect())
    assert small <= large


def test_online_hinge_matches_a_local_replay(spark):
    import numpy as np

    from tessera.operators.classify import BIAS_FEATURE, train_online_hinge

    # Made-up sparse examples: ids 0-5 train in three batches, ids 6-9 are held out.
    rng = np.random.default_rng(3)
    n_buckets, reg = 16, 1e-4
    rows, labels = [], []
    for i in range(10):
        buckets = rng.choice(n_buckets, size=3, replace=False)
        vals = rng.random(3)
        vals /= np.linalg.norm(vals)
        rows += [(i, int(b), float(v)) for b, v in zip(buckets, vals)]
        labels.append((i, i, int(buckets.min() < 8), i // 2 if i < 6 else None))
    feats = spark.createDataFrame(rows, "newid long, bucket int, value double")
    examples = spark.createDataFrame(labels, "newid long, idx long, label int, batch_id int")
    test_ids = spark.createDataFrame([(i,) for i in range(6, 10)], "newid long")
    history = train_online_hinge(spark, feats, examples, test_ids, reg=reg, n_buckets=n_buckets)

    x = np.zeros((10, n_buckets))
    for i, b, v in rows:
        x[i, b] = v
    y = np.array([1.0 if lab else -1.0 for _, _, lab, _ in labels])
    w, bias, t, expected = np.zeros(n_buckets), 0.0, 0, []
    for batch in range(3):
        for i in (2 * batch, 2 * batch + 1):
            t += 1
            eta = 1.0 / (1.0 + reg * t)
            margin = y[i] * (w @ x[i] + bias * BIAS_FEATURE)
            w *= 1 - eta * reg
            bias *= 1 - eta * reg
            if margin < 1:
                w += eta * y[i] * x[i]
                bias += eta * y[i] * BIAS_FEATURE
        scores = x[6:] @ w + bias * BIAS_FEATURE
        expected.append(float(np.mean((scores > 0) == (y[6:] > 0))))
    assert [h["accuracy"] for h in history] == expected
    assert [h["n_train"] for h in history] == [2, 4, 6]


def test_online_hinge_keeps_weights_off_the_driver(spark, monkeypatch):
    """Sixty batches change the same 40 weights: the driver gets them once, not once for every batch."""
    from tessera.operators.classify import online_hinge_model

    n = 130  # made-up examples: the first ten are held out, the others train in pairs
    feats = spark.createDataFrame([(i, (7 * i + j) % 40, 0.5) for i in range(n) for j in range(4)], "newid long, bucket int, value double")
    examples = spark.createDataFrame([(i, i, i % 2, (i - 10) // 2 if i >= 10 else None) for i in range(n)],
                                     "newid long, idx long, label int, batch_id int")
    taken = []
    for name in ("collect", "toPandas"):
        def spy(self, whole=getattr(type(feats), name)):
            rows = whole(self)
            taken.append(len(rows))
            return rows
        monkeypatch.setattr(type(feats), name, spy)
    history, weights = online_hinge_model(spark, feats, examples, spark.createDataFrame([(i,) for i in range(10)], "newid long"), n_buckets=64)
    assert len(history) == 60 and 20 < len(weights) <= 41
    assert sum(taken) < 300


def test_parse_numbers_strict_and_lenient(spark):
    import pytest

    from tessera.functions.columns import parse_numbers

    df = spark.createDataFrame([(" 7 ",), ("x",)], "s string")
    assert [r[0] for r in df.select(parse_numbers("s", "int")).collect()] == [7, None]
    with pytest.raises(Exception):
        df.select(parse_numbers("s", "int", strict=True)).collect()


def test_minibatch_hinge_matches_a_local_replay(spark):
    import numpy as np

    from tessera.operators.classify import BIAS_FEATURE, train_minibatch_hinge

    # Made-up sparse examples: ids 0-5 train in three batches, ids 6-9 are held out.
    rng = np.random.default_rng(5)
    n_buckets, reg = 16, 1e-4
    rows, labels = [], []
    for i in range(10):
        buckets = rng.choice(n_buckets, size=3, replace=False)
        vals = rng.random(3)
        vals /= np.linalg.norm(vals)
        rows += [(i, int(b), float(v)) for b, v in zip(buckets, vals)]
        labels.append((i, int(buckets.min() < 8), i // 2 if i < 6 else None))
    feats = spark.createDataFrame(rows, "newid long, bucket int, value double")
    examples = spark.createDataFrame(labels, "newid long, label int, batch_id int")
    test_ids = spark.createDataFrame([(i,) for i in range(6, 10)], "newid long")
    history = train_minibatch_hinge(spark, feats, examples, test_ids, reg=reg, n_buckets=n_buckets)

    x = np.zeros((10, n_buckets))
    for i, b, v in rows:
        x[i, b] = v
    y = np.array([1.0 if lab else -1.0 for _, lab, _ in labels])
    w, bias, expected = np.zeros(n_buckets), 0.0, []
    for t, batch in enumerate(range(3), start=1):
        members = [2 * batch, 2 * batch + 1]
        violators = [i for i in members if y[i] * (w @ x[i] + bias * BIAS_FEATURE) < 1]
        eta = 1.0 / (reg * t)
        w = w * (1 - eta * reg) + eta * sum((y[i] * x[i] for i in violators), np.zeros(n_buckets)) / 2
        bias = bias * (1 - eta * reg) + eta * sum(y[i] for i in violators) * BIAS_FEATURE / 2
        scores = x[6:] @ w + bias * BIAS_FEATURE
        expected.append(float(np.mean((scores > 0) == (y[6:] > 0))))
    assert [h["accuracy"] for h in history] == expected
