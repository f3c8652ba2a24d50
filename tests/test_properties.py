"""Laws of the estimating and model-based jobs, checked against exact values computed with DuckDB."""

import math

import pytest

from tessera.plans import citations, news

from .compare import duckdb_rows


def test_distinct_topic_estimate_within_five_percent(spark, sf001):
    exact = duckdb_rows(sf001, f"SELECT count(DISTINCT t) FROM (SELECT unnest(topics) AS t FROM ({citations.MAJOR_TOPICS_SQL}))")[1][0][0]
    est = citations.approx_distinct_topics(spark, sf001).first()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_hashed_features_unit_length(spark, sf001):
    sums = {}
    for r in news.hashed_text_features(spark, sf001).collect():
        sums[r["newid"]] = sums.get(r["newid"], 0.0) + r["value"] ** 2
    assert all(math.isclose(v, 1.0, rel_tol=1e-9) for v in sums.values())


def test_hashed_term_counts_sum_to_token_counts(spark, sf001):
    from tessera.plans import mail

    got = {}
    for r in mail.hashed_term_counts(spark, sf001).collect():
        assert 0 <= r["bucket"] < 10_000
        got[r["path"]] = got.get(r["path"], 0) + r["n"]
    exact = dict(duckdb_rows(sf001, f"""
        SELECT path, len(string_split(t, ' ')) FROM (
          SELECT path, regexp_replace(text, ' +$', '') AS t FROM ({mail.MAIL_CORPUS_SQL})) WHERE t <> ''""")[1])
    assert got == exact


def _union_find_components(nodes, pairs):
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in nodes:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def test_topic_components_match_union_find(spark, sf001):
    pairs = duckdb_rows(sf001, f"SELECT topic_a, topic_b FROM ({citations.TOPIC_COOCCURRENCE_COUNTS_SQL}) WHERE n >= 2")[1]
    topics = {t for (t,) in duckdb_rows(sf001, f"SELECT DISTINCT unnest(topics) FROM ({citations.MAJOR_TOPICS_SQL})")[1]}
    expected = _union_find_components(topics, pairs)
    got = {r["topic"]: r["component"] for r in citations.topic_components(spark, sf001, min_count=2).collect()}
    assert got == expected


@pytest.fixture(scope="module")
def dense_svd(sf001):
    import numpy as np

    _, rows = duckdb_rows(sf001, news.DOCUMENT_TERM_VECTORS_SQL)
    size = rows[0][1]
    dense = np.zeros((len(rows), size))
    for i, (_, _, ids, ws) in enumerate(rows):
        dense[i, ids] = ws
    u, s, vt = np.linalg.svd(dense, full_matrices=False)
    return [r[0] for r in rows], dense, u, s, vt


def test_lsa_matches_numpy_svd(spark, sf001, dense_svd):
    import numpy as np

    from tessera.plans import lsa

    _, _, _, s, vt = dense_svd
    model = lsa.news_lsa(spark, sf001)
    k = model.k
    assert np.allclose(model.s, s[:k], rtol=1e-6, atol=1e-9)
    terms = dict(duckdb_rows(sf001, news.TERM_VOCABULARY_SQL.replace("term_id, term, df", "term_id, term"))[1])
    top = {(r["concept"], r["rank"]): (r["term"], r["weight"]) for r in lsa.lsa_concept_top_terms(spark, sf001).collect()}
    for c in range(3):
        v = vt[c]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        tied = [terms[i] for i in np.flatnonzero(v >= v.max() - 1e-12)]
        assert top[(c, 1)][0] == min(tied)
        assert abs(top[(c, 1)][1] - v.max()) < 1e-6


def test_lsa_story_rankings_match_numpy(spark, sf001, dense_svd):
    import numpy as np

    from tessera.plans import lsa

    newids, _, u, s, vt = dense_svd
    k = lsa.news_lsa(spark, sf001).k
    us, v = u[:, :k] * s[:k], vt[:k].T

    def best(scores, n=10):
        return sorted(range(len(newids)), key=lambda i: (-round(scores[i], 12), newids[i]))[:n]

    for_term = lsa.lsa_stories_for_term(spark, sf001).orderBy("rank").collect()
    expected = best(us @ v[0])
    assert [r["newid"] for r in for_term] == [newids[i] for i in expected]
    assert np.allclose([r["score"] for r in for_term], (us @ v[0])[expected], atol=1e-9)

    idf = dict(duckdb_rows(sf001, f"SELECT term_id, idf FROM ({news.INVERSE_DOCUMENT_FREQUENCY_SQL})")[1])
    q = np.zeros(v.shape[0])
    for t in (0, 1, 2):
        q[t] = idf[t]
    scores = us @ (v.T @ q)
    for_query = lsa.lsa_stories_for_query(spark, sf001).orderBy("rank").collect()
    assert [r["newid"] for r in for_query] == [newids[i] for i in best(scores)]

    tops = {(r["concept"], r["rank"]): r["newid"] for r in lsa.lsa_concept_top_stories(spark, sf001).collect()}
    for c in range(3):
        sign = 1.0 if vt[c][np.argmax(np.abs(vt[c]))] > 0 else -1.0
        col = u[:, c] * sign
        assert [tops[(c, r)] for r in range(1, 31)] == [newids[i] for i in best(col, 30)]
