"""Latent-semantic jobs on the news stories (and on wiki articles).

The factorization is the costly step (an iterative distributed SVD), so the fitted model is
cached per session and input folder and shared by the concept and related-item jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import text as T
from tessera.operators.lsa import LsaModel
from tessera.plans.news import NewsCorpus
from tessera.plans.wiki import wiki_articles
from tessera.sources.tables import load_table

RANK = 30
_MODELS: dict[tuple, LsaModel] = {}


def news_lsa(spark: SparkSession, folder: str, k: int = RANK) -> LsaModel:
    key = (id(spark), folder, "news", k)
    if key not in _MODELS:
        corpus = NewsCorpus(spark, folder)
        vectors = corpus.vectors().persist()
        _MODELS[key] = LsaModel(spark, vectors, corpus.vocab(), corpus.idf(), "newid", k)
    return _MODELS[key]


def lsa_concept_top_terms(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Each concept's ``n`` highest-weighted terms with the concept's singular value."""
    return news_lsa(spark, folder).concept_top_terms(n)


def lsa_concept_top_stories(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    """Each concept's ``n`` highest-weighted stories (real story ids)."""
    return news_lsa(spark, folder).concept_top_documents(n)


def lsa_related_terms(spark: SparkSession, folder: str, term: str | None = None, n: int = 10) -> DataFrame:
    """Terms closest to ``term`` (default: term id 0) by cosine of their rows of V·S."""
    return news_lsa(spark, folder).related_terms(term, n)


def lsa_related_stories(spark: SparkSession, folder: str, newid: int | None = None, n: int = 10) -> DataFrame:
    """Stories closest to ``newid`` (default: smallest with a non-zero vector) by cosine in U·S."""
    return news_lsa(spark, folder).related_documents(newid, n)


def lsa_stories_for_term(spark: SparkSession, folder: str, term: str | None = None, n: int = 10) -> DataFrame:
    """Stories ranked by their entry for ``term`` in the rank-k approximation."""
    return news_lsa(spark, folder).documents_for_term(term, n)


def lsa_stories_for_query(spark: SparkSession, folder: str, terms=None, n: int = 10) -> DataFrame:
    """Stories ranked by ``U·S·Vᵀq`` for an IDF-weighted query of several terms."""
    return news_lsa(spark, folder).documents_for_query(terms, n)


def wiki_lsa(spark: SparkSession, folder: str, fraction: float = 1.0, k: int = RANK,
             vocab_size: int = 50_000) -> LsaModel:
    """LSA of wiki articles: plain text, lemmas, TF-IDF and a rank-k factorization.

    ``fraction`` samples the dump by a seeded hash of the record position before parsing.
    """
    key = (id(spark), folder, "wiki", fraction, k)
    if key not in _MODELS:
        arts = wiki_articles(spark, folder, fraction).select("page_id", "title", "text").persist()
        terms = T.lemma_terms(arts, "page_id", "text",
                              load_table(spark, folder, "lemma_lexicon", spread_rows=False),
                              load_table(spark, folder, "stopwords", spread_rows=False))
        tf = T.term_frequencies(terms, "page_id")
        vocab = T.vocabulary(T.document_frequencies(tf, "page_id"), vocab_size)
        idf = T.inverse_document_frequency(vocab, arts.select(F.count(F.lit(1))).scalar())
        weights = T.tfidf(tf, idf, "page_id", vocab_size)
        size = vocab.select(F.count(F.lit(1))).scalar()
        vectors = T.document_vectors(weights, arts, "page_id", size).persist()
        _MODELS[key] = LsaModel(spark, vectors, vocab, idf, "page_id", k)
    return _MODELS[key]


def wiki_lsa_concepts(spark: SparkSession, folder: str, fraction: float = 1.0, n: int = 10) -> DataFrame:
    """Top terms of each latent concept of the wiki articles (whole dump unless sampled)."""
    return wiki_lsa(spark, folder, fraction).concept_top_terms(n)


def wiki_lsa_top_articles(spark: SparkSession, folder: str, fraction: float = 1.0, n: int = 10) -> DataFrame:
    """Top articles (with titles) of each latent concept of the wiki articles."""
    model = wiki_lsa(spark, folder, fraction)
    titles = wiki_articles(spark, folder, fraction).select("page_id", "title")
    return model.concept_top_documents(n).join(titles, "page_id").select("concept", "rank", "page_id", "title", "weight")
