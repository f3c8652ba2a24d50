"""Each query with a SQL statement of its result must match DuckDB over the same tables."""

import pytest

from tessera.plans import  news, streams

from .compare import assert_same_rows


NEWS_CASES = [
    (news.news_stories, news.NEWS_STORIES_SQL),
    (news.story_terms, news.STORY_TERMS_SQL),
    (news.term_frequencies, news.TERM_FREQUENCIES_SQL),
    (news.document_frequencies, news.DOCUMENT_FREQUENCIES_SQL),
    (news.term_vocabulary, news.TERM_VOCABULARY_SQL),
    (news.inverse_document_frequency, news.INVERSE_DOCUMENT_FREQUENCY_SQL),
    (news.tfidf_weights, news.TFIDF_WEIGHTS_SQL),
    (news.top_terms_per_story, news.TOP_TERMS_PER_STORY_SQL),
    (news.news_story_labels, news.NEWS_STORY_LABELS_SQL),
    (news.news_holdout_split, news.NEWS_HOLDOUT_SPLIT_SQL),
    (news.news_minibatches, news.NEWS_MINIBATCHES_SQL),
]


@pytest.mark.parametrize("query,sql", NEWS_CASES, ids=[q.__name__ for q, _ in NEWS_CASES])
def test_news_matches_duckdb(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


def test_sink_folder_equals_valid_ints(spark, sf001):
    assert_same_rows(streams.stream_sink_folder(spark, sf001), sf001, streams.STREAM_VALID_INTS_SQL)
