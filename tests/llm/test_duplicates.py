"""Similarity join, passage removal and decontamination against brute force on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm import repeated_passages
from tessera.llm.decontamination import benchmark_matches
from tessera.llm.similar_sets import linked_documents
from tessera.llm.suffix_order import sort_suffixes
from tests.llm.samples import DOCUMENTS, ODD_TEXTS, documents, made_up_words


def near_copies(seed, n):
    """A base text and ``n`` copies with one to twelve replaced words."""
    rng, base = random.Random(seed), made_up_words(90, seed)
    texts = [" ".join(base)]
    for _ in range(n):
        copy = list(base)
        for _ in range(rng.randrange(1, 12)):
            copy[rng.randrange(len(copy))] = "changed" + str(rng.randrange(999))
        texts.append(" ".join(copy))
    return texts


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_links_and_components_equal_brute_force(spark):
    texts = [*ODD_TEXTS, "a b c d", "A  b c D", *near_copies(1, 25), *near_copies(2, 8), near_copies(1, 0)[0].upper()]
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    links = Counter()
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                label = [min(label[i], label[j]) if k in (label[i], label[j]) else k for k in label]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in linked_documents(documents(spark, texts)).collect()}
    assert got == {i + 1: (len(s), label[i] + 1, links[i]) for i, s in enumerate(sets)}


def test_join_of_rows_without_or_with_repeated_ids(spark):
    text = " ".join(made_up_words(30))
    rows = [(None, text, "", "", 0), (7, text, "", "", 0), (7, text, "", "", 0), (7, "something else", "", "", 0)]
    got = sorted((r.n_shingles, r.component_id, r.n_links) for r in linked_documents(spark.createDataFrame(rows, DOCUMENTS)).collect())
    assert got == [(1, 7, 0), (26, 7, 2), (26, 7, 2), (26, 7, 2)]
    assert linked_documents(documents(spark, [])).count() == 0


@pytest.mark.parametrize("crowded", [4096, 2])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    passage = " ".join(made_up_words(120, 9))[:520]
    lead = [" ".join(made_up_words(40, 100 + k)) for k in range(6)]
    texts = [*ODD_TEXTS, *(a + passage + a[::-1] for a in lead), lead[0] + "é" * 450, lead[1] + "é" * 450, lead[2] * 5, passage[:399]]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    rows = {r.doc_id: r for r in repeated_passages.removal_digests(documents(spark, texts)).collect()}
    for doc_id, d in enumerate(data, 1):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 399):
            if seen[d[i:i + 400]] > 1:
                gone[i:i + 400] = True
        runs = int(np.sum(gone & ~np.concatenate([[False], gone[:-1]])))
        assert (rows[doc_id].n_bytes, rows[doc_id].n_removed, rows[doc_id].n_spans) == (len(d), gone.sum(), runs), texts[doc_id - 1]


def test_removed_words_equal_brute_force(spark):
    short = " ".join("w" + "ab"[k % 3 == 0] + str(k % 17) for k in range(51))
    lead = [" ".join(made_up_words(40, 100 + k)) for k in range(9)]
    texts = [*ODD_TEXTS, *(f"{a}\n{short.upper() if k % 2 else short}  {a[::-1]}" for k, a in enumerate(lead)),
             " ".join(short.split()[:49]), "a  b\t" * 60, lead[0] + " " + " ".join(lead[1].split()[:30]), short]
    split = [re.findall(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", t or "") for t in texts]
    plain = [[w.strip(" \t\n").lower() for w in own] for own in split]
    seen = Counter(tuple(own[i:i + 50]) for own in plain for i in range(len(own) - 49))
    table = documents(spark, texts)
    rows = {r.doc_id: r.kept for r in repeated_passages.without_repeats(table, ["doc_id"], "kept", repeated_passages.WORDS).collect()}
    for doc_id, (text, own, words) in enumerate(zip(texts, plain, split, strict=True), 1):
        gone = {i + k for i in range(len(own) - 49) if seen[tuple(own[i:i + 50])] > 1 for k in range(50)}
        blank = (text or "")[:len(text or "") - len("".join(words))]
        assert rows[doc_id] == blank + "".join(w for i, w in enumerate(words) if i not in gone), text


def test_suffix_order():
    data = np.frombuffer(b"abcab" * 60 + b"abcac" * 30 + b"abcab" * 20, np.uint8)
    starts = np.arange(len(data) - 47)
    order, _ = sort_suffixes(data, starts, 48)
    blob = data.tobytes()
    assert [blob[i:i + 48] for i in starts[order]] == sorted(blob[i:i + 48] for i in starts)


def test_benchmark_items_are_found_with_edits(spark):
    rng = random.Random(4)
    items = [made_up_words(rng.randrange(14, 60), 500 + k, 100000) for k in range(60)] + [["Short", "one"]]
    texts = []
    for words in items[:-1]:
        words = list(words)
        for _ in range(len(words) // 10):
            words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join([*made_up_words(rng.randrange(200), rng.random()), *words, *made_up_words(30, rng.random())]).upper())
    clean = [" ".join(made_up_words(300, 900 + k)) for k in range(40)]
    benchmark = spark.createDataFrame([*((k, " ".join(w)) for k, w in enumerate(items)), (99, None), (98, "")], "item_id bigint, text string")
    docs = documents(spark, [*texts, *clean, "just a short, one.", *ODD_TEXTS])
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(docs, benchmark).collect()}
    planted = {(k + 1, k) for k in range(60)}
    assert len(found & planted) >= 0.9 * len(planted)
    assert found - planted == {(101, 60)}
    assert benchmark_matches(docs, benchmark.limit(0)).count() == benchmark_matches(documents(spark, []), benchmark).count() == 0


def test_no_item_is_missed_at_the_full_edit_distance(spark):
    rng, items, texts = random.Random(8), [], []
    for size in [*range(1, 60)] * 4:
        item = made_up_words(size, 3000 + len(items), 10**6)
        words = list(item)
        for place in sorted(rng.sample(range(size), size // 5), reverse=True):
            words[place:place + 1] = rng.choice([["edited"], [], [words[place], "added"]])
        texts.append(" ".join([*made_up_words(rng.randrange(40), rng.random()), *words, *made_up_words(20, rng.random())]))
        items.append((len(items) + 1, " ".join(item)))
    matches = benchmark_matches(documents(spark, texts), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    found = {r.item_id for r in matches if r.doc_id == r.item_id}
    assert [len(text.split()) for k, text in items if k not in found] == []
    assert all(r.distance <= len(items[r.item_id - 1][1].split()) // 5 for r in matches)
