"""Jobs that keep a model for later use, follow redirects or strip nested wiki markup."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import classify as C
from tessera.operators import graph as G
from tessera.operators import text as T
from tessera.operators.classify import predict_hinge
from tessera.plans import citations, mail, news
from tessera.session import materialize
from tessera.sources.records import citation_topics, link_pairs

from .compare import assert_same_rows


def test_topic_associations_match_sql(spark, sf001):
    assert_same_rows(citations.topic_associations(spark, sf001), sf001, citations.TOPIC_ASSOCIATIONS_SQL)


def test_weights_reproduce_the_last_accuracy(spark, sf001):
    last = max(news.news_accuracy_over_time(spark, sf001).collect(), key=lambda r: r.batch_id)
    weights = news.news_classifier_weights(spark, sf001)
    test = news.NewsCorpus(spark, sf001).labelled().where("split = 'test'").select("newid", "label")
    scored = predict_hinge(test, news.hashed_text_features(spark, sf001), weights)
    share = scored.agg(F.avg(((F.col("m") > 0).cast("int") == F.col("label")).cast("int"))).first()[0]
    assert last.seconds > 0 and math.isclose(share, last.accuracy, abs_tol=1e-9)


def test_triage_covers_exactly_the_unsorted_files(spark, sf001):
    rows = mail.unsorted_mail_triage(spark, sf001).collect()
    files = {r.path for r in spark.read.parquet(f"{sf001}/mail_files.parquet").select("path").collect()}
    assert sorted(r.path for r in rows) == sorted(p for p in files if not p.startswith(("mail/ham/", "mail/spam/")))
    assert len({r.model for r in rows}) == 1 and {r.prediction for r in rows} <= {0.0, 1.0}


def test_malformed_citations_drop(spark):
    # Made-up records; the second is cut off and the third has no PMID on purpose.
    topic = '<DescriptorName UI="1" MajorTopicYN="Y">A &amp; B</DescriptorName><!-- <DescriptorName MajorTopicYN="Y">C</DescriptorName> -->'
    rows = [(0, f'<R S="x">\n<PMID V="1">7</PMID><L><D>{topic}</D></L></R>\n'), (1, f"<R><PMID>8</PMID>{topic}<L"),
            (2, f"<R>{topic}</R>"), (3, None), (4, '<R><DescriptorName MajorTopicYN="N">D</DescriptorName></R>')]
    got = citation_topics(spark.createDataFrame(rows, "byte_pos bigint, xml string")).collect()
    assert sorted(((r.byte_pos, r.pmid, r.topics) for r in got)) == [(0, 7, ["A & B"]), (2, None, ["A & B"])]


def test_page_ranks_are_not_broadcast(spark, monkeypatch):
    plans = []

    def cut(df, name="ranks"):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, name)
    monkeypatch.setattr(G, "_cut", cut)
    edges = spark.createDataFrame([("a", "b", 1), ("b", "a", 2), ("c", "a", 1)], "src string, dst string, n bigint")
    assert G.pagerank(edges, tol=0.05).count() == 3
    assert len(plans) > 1 and not any("LeftOuter, BuildRight" in plan for plan in plans)


def test_features_are_not_broadcast(spark):
    examples = spark.createDataFrame([(1,), (2,)], "newid long")
    feats = spark.createDataFrame([(1, 5, 0.5), (3, 6, 1.0)], "newid long, bucket int, value double")
    inner, left = C.features_of(examples, feats, "newid"), C.features_of(examples, feats, "newid", "left")
    assert [tuple(r) for r in inner.collect()] == [(1, 5, 0.5)]
    assert sorted(tuple(r) for r in left.collect()) == [(1, 5, 0.5), (2, None, None)]
    assert not any("Broadcast" in joined._jdf.queryExecution().executedPlan().toString() for joined in (inner, left))


def test_document_vectors_are_not_broadcast(spark):
    docs = spark.createDataFrame([(1,), (2,)], "newid long")
    weights = spark.createDataFrame([(1, 4, 0.5), (1, 2, 1.0)], "newid long, term_id int, weight double")
    vectors = T.document_vectors(weights, docs, "newid", 9)
    assert sorted(tuple(r) for r in vectors.collect()) == [(1, 9, [2, 4], [1.0, 0.5]), (2, 9, [], [])]
    assert "Broadcast" not in vectors._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [mail.spam_filter_models, mail.unsorted_mail_triage])
def test_mail_filters_train_on_few_partitions(spark, tmp_path, monkeypatch, job):
    seen = []

    def fit(train):
        seen.append(train.rdd.getNumPartitions())
        return C.fit_naive_bayes(train)
    monkeypatch.setattr(mail, "SPAM_FILTERS", {"naive_bayes": fit})
    # Made-up mails, one in a file of its own each.
    files = [(f"mail/{kind}/{i}.txt", f"Subject: {kind}\r\nword{i}") for kind in ("ham", "spam", "new") for i in range(20)]
    spark.createDataFrame(files, "path string, content string").repartition(60).write.parquet(str(tmp_path / "mail_files.parquet"))
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, "1000")
        assert job(spark, str(tmp_path)).count() > 0
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert seen and max(seen) <= 2 * spark.sparkContext.defaultParallelism
