"""The corpus pipeline: raw documents in, clean, unique and tokenized documents out.

Each stage is a function of the session, the documents the stage before kept, and the folder of
tables. Its result is written as Parquet and read again for the next stage, which cuts the lineage
and lets a run that lost executors go on from complete tables. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_bpe import encoded_documents
from tessera.llm.columns import fresh_name
from tessera.llm.decontamination import benchmark_matches
from tessera.llm.quality_rules import passes, rule_ledger
from tessera.llm.queries import tokenizer_file
from tessera.llm.repeated_passages import WORDS, without_repeats
from tessera.llm.similar_sets import linked_documents
from tessera.session import materialize
from tessera.sources.tables import load_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    plain = [f"column_{k}" for k in range(len(docs.columns))]  # cannot clash with the measures' names
    ledger = rule_ledger(docs.toDF(*plain), plain, plain[docs.columns.index("text")])
    return ledger.where(passes("prose-1")).select(*plain).toDF(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies.

    Rows that repeat both id and text are one document; different texts with one id are judged
    apart. Documents without an id stay.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    rows = docs.select(F.when(F.col("doc_id").isNotNull(), key).alias("doc_id"), "text")
    groups = materialize(linked_documents(rows).select(F.col("doc_id").alias("member"), "component_id"), "document-groups")
    copies = groups.where("member != component_id").select("member").distinct()
    first = docs.join(copies, key == F.col("member"), "left_anti")
    repeated = groups.where("member = component_id").groupBy("member").count().where("count > 1").select("member")
    once = first.join(repeated, key == F.col("member"), "left_anti").select(*docs.columns)
    again = first.join(repeated, key == F.col("member"), "left_semi").select(*docs.columns)
    return once.unionByName(again.dropDuplicates(["doc_id", "text"]))


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of fifty words or more that occur more than once; documents left without words go."""
    text = fresh_name(docs.columns, "kept_text")
    others = [name for name in docs.columns if name != "text"]
    cut = without_repeats(docs, others, text, WORDS)
    cut = cut.where(F.col(text).rlike(r"[^\x20\x09-\x0D]"))
    columns = {"text": F.col(text), "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return cut.select(*[columns.get(name, F.col(f"`{name}`")).alias(name) for name in docs.columns])


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item, also a slightly changed one."""
    key = F.xxhash64("doc_id", "text")  # tells rows apart that share an id or have none
    matches = benchmark_matches(docs.select(key.alias("doc_id"), "text"), load_table(spark, folder, "benchmark", False))
    found = materialize(matches.select(F.col("doc_id").alias("matched")).distinct(), "contaminated-documents")
    return docs.join(found, key == F.col("matched"), "left_anti")


def token_encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the remaining documents, the text they decode to, and SHA-256 digests of both.

    ``ids`` holds little-endian unsigned 32-bit integers, ``decoded`` the text's UTF-8 bytes.
    """
    encoded = encoded_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), ("doc_id", "source", "lang"))
    return encoded.withColumns({f"{name}_sha256": F.sha2(name, 256) for name in ("ids", "decoded")})


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", benchmark_decontamination),
    ("token encoding", token_encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
