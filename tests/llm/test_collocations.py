"""Phrase mining against a plain version in exact integers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import collocations as module
from tessera.llm.bytetext import pieces
from tessera.llm.collocations import collocations
from tests.llm.samples import DOCUMENTS, ODD_TEXTS, documents, made_up_words


def mine(rows, min_count, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        n = sum(c for phrase, c in f.items() if len(phrase) == 1)
        found = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= min_count}
        kept = []
        for phrase, a in found.items():
            k = len(phrase)
            if any(len(q) > k and 100 * b >= 80 * a and phrase in [q[i:i + k] for i in range(len(q) - k + 1)] for q, b in found.items()):
                continue
            score, cut = min((2000000 * a // (f[phrase[:c]] + f[phrase[c:]]), c) for c in range(1, k))
            kept.append((-score, -a, " ".join(phrase).encode(), f[phrase[:cut]], f[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return out


@pytest.mark.parametrize("bits", [1 << 26, 1 << 15])
def test_phrases_equal_a_plain_version(spark, monkeypatch, bits):
    monkeypatch.setattr(module, "FILTER_BITS", bits)  # a small bitmap has many false hits
    monkeypatch.setattr(module, "SPLIT_PREFIXES", 5)
    rng = random.Random(5)
    rows = []
    for k in range(250):
        words = made_up_words(rng.randrange(60), k, 25)
        for _ in range(rng.randrange(4)):
            words.insert(rng.randrange(len(words) + 1), rng.choice(["New York City Hall", "é  à\tÉ", "no no no no", "one, two", "single"]))
        text = "".join(word + rng.choice([" ", " ", " ", "  ", ". ", "\t", "\n", ";"]) for word in words)
        rows.append((rng.choice(["en", "fr", None, "und"]), text))
    rows += [("en", text) for text in ODD_TEXTS] + rows[:20]
    table = spark.createDataFrame([(1, text, lang, "made-up", 0) for lang, text in rows], DOCUMENTS)
    got = collocations(table.withColumnRenamed("n_chars", "phrase"), 6, 70).collect()
    want = mine(rows, 6, 70)
    assert {tuple(r) for r in got} == want
    assert len(got) == len(want) > 100


def test_words_that_are_names_of_languages(spark):
    rows = [("de", "wie fr heute"), ("fr", "plus de temps")] * 7
    table = spark.createDataFrame([(1, text, lang, "made-up", 0) for lang, text in rows], DOCUMENTS).coalesce(1)
    assert {tuple(r) for r in collocations(table, 6, 70).collect()} == mine(rows, 6, 70)


def test_empty_table_has_no_phrases(spark):
    assert collocations(documents(spark, [])).count() == 0


def test_next_words_of_a_prefix_travel_as_one_string():
    texts = next(pieces(pa.array(["a b a c", "A b. a"])))
    stripes = module.slice_stripes(texts, np.zeros(2, int), np.zeros(1, np.uint64), 2, 1 << 10,
                                   module.Shorter(np.full(1 << 7, 255, np.uint8), np.zeros(0, np.int32)))
    sent = {prefix: dict(zip(words.split("\n"), counts)) for prefix, words, counts in zip(*(column.to_pylist() for column in (stripes[1], stripes[3], stripes[4])))}
    assert sent == {"a": {"b": 2, "c": 1}, "b": {"a": 1}}
