"""Stated invariants of the jobs whose results depend on a fitted model or a hash."""

import json
import math
import os

import pytest

from tessera.plans import citations, lsa, news

from .compare import duckdb_rows


@pytest.fixture(scope="module")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def test_learning_curve_totals(spark, sf001):
    curve = news.news_topic_classifier(spark, sf001).orderBy("batch_id").collect()
    batches = {r["batch_id"]: r for r in news.news_minibatches(spark, sf001).collect()}
    holdout = {r["split"]: r for r in news.news_holdout_split(spark, sf001).collect()}
    assert [r["batch_id"] for r in curve] == sorted(batches)
    assert curve[-1]["n_train"] == holdout["train"]["n_stories"]
    assert curve[-1]["n_train_positive"] == holdout["train"]["n_positive"]
    assert all(r["n_test"] == holdout["test"]["n_stories"] for r in curve)


def test_topic_ids_and_sizes(spark, sf001):
    n_topics = len(duckdb_rows(sf001, f"SELECT DISTINCT unnest(topics) FROM ({citations.MAJOR_TOPICS_SQL})")[1])
    check = citations.topic_id_collision_check(spark, sf001).first()
    assert check["n_values"] == n_topics and check["n_ids"] <= n_topics and check["ok"] == (check["n_ids"] == n_topics)
    sizes = citations.topic_component_sizes(spark, sf001).collect()
    assert sum(r["n"] for r in sizes) == n_topics
    assert sorted(r["pos"] for r in sizes) == list(range(1, len(sizes) + 1))


def test_citation_row_ids_unique(spark, sf001):
    ids = citations.citation_row_ids(spark, sf001).collect()
    n = len(duckdb_rows(sf001, "SELECT byte_pos FROM citations_xml")[1])
    assert len(ids) == n and len({r["row_id"] for r in ids}) == n


def _json_type(values):
    if any(isinstance(v, dict) for v in values):
        fields = sorted({k for v in values if isinstance(v, dict) for k in v})
        inner = ",".join(f"{k}:{_json_type([v.get(k) for v in values if isinstance(v, dict)])}" for k in fields)
        return f"struct<{inner}>"
    present = [v for v in values if v is not None]
    if present and all(isinstance(v, int) and not isinstance(v, bool) for v in present):
        return "bigint"
    return "string"


def test_related_items_score_themselves_one(spark, sf001):
    terms = lsa.lsa_related_terms(spark, sf001).collect()
    assert math.isclose(terms[0]["score"], 1.0, abs_tol=1e-9) and all(-1 - 1e-9 <= r["score"] <= 1 + 1e-9 for r in terms)
    stories = lsa.lsa_related_stories(spark, sf001).collect()
    assert math.isclose(stories[0]["score"], 1.0, abs_tol=1e-9)
