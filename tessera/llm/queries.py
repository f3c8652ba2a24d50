"""The corpus jobs over whole tables, each a function of the session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.byte_bpe import encoding_digests
from tessera.llm.collocations import collocations
from tessera.llm.decontamination import benchmark_matches
from tessera.llm.language_model import scored_texts
from tessera.llm.packing import packed_parts
from tessera.llm.quality_rules import judged_documents
from tessera.llm.repeated_passages import removal_digests
from tessera.llm.rule_ensemble import scored_documents
from tessera.llm.similar_sets import linked_documents
from tessera.llm.source_audit import source_divergence
from tessera.llm.token_counts import token_counts
from tessera.llm.token_store import stored_documents, write_token_store
from tessera.llm.url_reputation import judged_pages
from tessera.session import scratch_path
from tessera.sources.tables import load_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the verdict of the quality rules for every document."""
    return judged_documents(load_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page's address is allowed, by rule or by its host's reputation."""
    return judged_pages(load_table(spark, folder, "pages"))


def token_store_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to a new binary store and list what the store holds."""
    path = scratch_path(spark, "token-store")
    write_token_store(load_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return stored_documents(spark, path)


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token counts and digests of every document's ids and decoded text."""
    return encoding_digests(load_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many vocabulary entries greedy longest-match splitting needs for every document."""
    return token_counts(load_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a language model of the corpus."""
    return scored_texts(load_table(spark, folder, "documents").select("doc_id", "text"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality score of every document."""
    return scored_documents(load_table(spark, folder, "documents"), load_table(spark, folder, "labels"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by four fifths or more."""
    return linked_documents(load_table(spark, folder, "documents"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What removing every passage of 400 repeated bytes leaves of each document."""
    return removal_digests(load_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, word for word or slightly changed."""
    return benchmark_matches(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark", False))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each part of every document lies among training sequences of up to 2048 tokens."""
    return packed_parts(load_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two to four words in each language."""
    return collocations(load_table(spark, folder, "documents"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the wording of each two sources of a language differs, and each source's own terms."""
    return source_divergence(load_table(spark, folder, "documents"))
