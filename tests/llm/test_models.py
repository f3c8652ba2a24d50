"""The trained scorers on held-out rows, and the whole pipeline on odd rows."""

import math
import re
import zlib
from collections import Counter
from pathlib import Path

import corpus_pipeline
import numpy as np

from tessera.llm.byte_bpe import parse_ranks
from tessera.llm.language_model import fit_contexts, log_normalisers, scored_texts, train_log_bilinear
from tessera.llm.queries import tokenizer_file
from tessera.llm.rule_ensemble import scored_documents
from tests.llm.samples import DOCUMENTS, ODD_TEXTS, documents, made_up_words


def test_baseline_is_exact_and_the_model_beats_it(spark):
    texts = [*ODD_TEXTS, *(" ".join(w + (" blue" if k % 2 else " red") for w in made_up_words(60, k, 300)) for k in range(120))]
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    held = [zlib.crc32(str(k).encode()) % 5 == 1 for k in range(1, len(texts) + 1)]
    counts = Counter(w for own, out in zip(tokens, held, strict=True) if not out for w in own)
    total = sum(counts.values())
    rows = {r.doc_id: r for r in scored_texts(documents(spark, texts).select("doc_id", "text")).collect()}
    for k, own in enumerate(tokens, 1):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (rows[k].held_out, rows[k].n_tokens, rows[k].train_tokens) == (held[k - 1], len(own), total)
        assert rows[k].n_known == sum(w in counts for w in own) and math.isclose(rows[k].base_score, base, rel_tol=1e-9)
    unseen = [r for r in rows.values() if r.held_out and r.n_tokens > 50]
    assert unseen and sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_class_probabilities_are_normalised():
    counts = np.random.default_rng(1).poisson(3, (20, 20)).astype(float)
    vectors = train_log_bilinear(counts)
    scores = vectors.left @ vectors.right.T + vectors.bias - log_normalisers(vectors.left, vectors)[:, None]
    assert np.allclose(np.exp(scores).sum(1), 1, atol=1e-5)


def test_context_vectors_are_the_best_ones():
    """No small change of a fitted vector raises its objective, computed pair by pair."""
    rng = np.random.default_rng(2)
    vectors = train_log_bilinear(rng.poisson(2, (15, 15)).astype(float), size=4)
    counts, start = rng.poisson([[0.2], [3], [40]], (3, 15)).astype(float), vectors.left[:3].astype(float)
    fitted = fit_contexts(counts, start, vectors, noise=10, steps=30, hold=2.0)

    def objective(row, left):
        total = -sum((a - b) ** 2 for a, b in zip(left, start[row], strict=True))
        for k, n in enumerate(counts[row]):
            drawn = 10 * float(vectors.share[k])
            odds = math.exp(float(left @ vectors.right[k]) + float(vectors.bias[k])) / drawn
            total += n * math.log(odds / (1 + odds)) - drawn * counts[row].sum() * math.log(1 + odds)
        return total

    for row in range(3):
        best = objective(row, fitted[row])
        assert all(objective(row, fitted[row] + change) < best for change in 0.01 * np.vstack([np.eye(4), -np.eye(4)]))


def test_the_word_before_a_rare_word_matters(spark):
    """Two context words with one ending, both too rare for a class of their own, predict different classes."""
    common = [w + "x" for w in made_up_words(600, 5, 10**6)]  # 600 words that are more frequent than the rest
    around = " ".join(common[:2])  # the same neighbours on both sides, so that only the pair itself differs
    texts = [" ".join([*common, *common, around, "obbat sunny", around, "dorrat cloud", around]) for _ in range(60)]
    texts += [f"{around} {pair} {around}" for pair in ("obbat sunny", "dorrat sunny", "obbat cloud", "dorrat cloud")]
    rows = {r.doc_id: r.score for r in scored_texts(documents(spark, texts).select("doc_id", "text")).collect()}
    n = len(texts) - 3
    assert rows[n] > rows[n + 1] + 0.1 and rows[n + 3] > rows[n + 2] + 0.1


def test_rules_tell_noise_from_prose(spark):
    good = [" ".join(made_up_words(80, k)) for k in range(150)]
    texts = [t if k % 3 else t.replace(" ", "### ") for k, t in enumerate(good)] + ODD_TEXTS
    labels = spark.createDataFrame([(k + 1, int(k % 3 > 0)) for k in range(150)] + [(1, None), (None, 1)], "doc_id bigint, quality int")
    rows = scored_documents(documents(spark, texts), labels).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    held = [r.predicted == int((r.doc_id - 1) % 3 > 0) for r in rows if r.held_out and r.doc_id <= 150]
    assert held and sum(held) >= 0.95 * len(held)
    assert {r.score for r in scored_documents(documents(spark, ["x"]), labels.limit(0)).collect()} == {0.5}


def test_pipeline_stages(spark, tmp_path):
    item = " ".join(made_up_words(40, 77, 10**6))
    clean = [" ".join(made_up_words(150, k, 10**6)) for k in range(12)]
    texts = [*clean, clean[0], clean[1] + " more", clean[2][:300] + " " + item + " " + clean[3][:300], *ODD_TEXTS]
    docs = documents(spark, texts).unionByName(spark.createDataFrame([(1, clean[0], "en", "made-up", 5)], DOCUMENTS))
    docs.selectExpr("*", "1 as n_words", "2 as failures").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1, 13))
    vocabulary = {rank: token for token, rank in parse_ranks(Path(tokenizer_file("byte_bpe_50k.tiktoken")).read_bytes()).items()}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.source, r.lang, r.n_tokens) == ("made-up", "en", len(ids))
        assert b"".join(vocabulary[i] for i in ids) == r.decoded == clean[r.doc_id - 1].encode()


def test_pipeline_cuts_shared_passages_of_short_words(spark, tmp_path):
    """A made-up passage of 51 short words, far below 400 bytes, that two documents share."""
    passage = " ".join(f"{a}{b}" for a in "abc" for b in "defghijklmnopqrst")
    own = [" ".join(made_up_words(150, k, 10**6)) for k in range(4)]
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]}\n{passage}", own[3]]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = {r.doc_id: r.decoded.decode() for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert left == {1: f"{own[0]} {own[1]}", 2: own[2] + "\n", 3: own[3]}


def test_pipeline_of_an_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "an item")], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_near_copies_are_told_apart_by_id_and_text(spark):
    first, other, third = (" ".join(made_up_words(80, k, 10**6)) for k in (1, 2, 3))
    rows = [(1, first), (5, first + " more"), (5, other), (7, third), (7, third + " more"), (8, other), (8, other), (None, first)]
    docs = spark.createDataFrame([(k, text, "en", "made-up", len(text)) for k, text in rows], DOCUMENTS)
    kept = [(r.doc_id, r.text.removesuffix(" more")) for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, first), (5, other), (7, third), (None, first)], key=str)
