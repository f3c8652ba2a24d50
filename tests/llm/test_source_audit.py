"""The source audit against a plain version in exact integers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import source_audit
from tessera.llm.source_audit import sort_terms, source_divergence
from tests.llm.samples import DOCUMENTS, ODD_TEXTS, documents, made_up_words

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def audit(rows, min_docs, top):
    """The same audit with dictionaries: one tuple per result row."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = [re.sub("[A-Z]+", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = set()
    for lang in {key[0] for key in counts}:
        kept = sorted(term for term, n in docs[lang].items() if n >= min_docs)
        own = {s: {t: counts[lang, s][t] for t in kept} for (name, s) in counts if name == lang}
        whole = {t: sum(c[t] for c in own.values()) for t in kept}

        def share(count, term):
            return 1 + 10**9 * (count[term] + 2) // (sum(count.values()) + 2 * len(kept))

        def distance(p, q):
            return (p - q) ** 2 // (p + q)

        for source, count in own.items():
            pairs = [(-sum(distance(share(count, t), share(own[o], t)) for t in kept), o.encode()) for o in own if o != source]
            terms = [(-distance(share(count, t), share(whole, t)), t.encode()) for t in kept
                     if count[t] and share(count, t) > share(whole, t)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("tile", [256, 2])
def test_audit_equals_a_plain_version(spark, monkeypatch, tile):
    monkeypatch.setattr(source_audit, "TILE_SOURCES", tile)
    monkeypatch.setattr(source_audit, "BLOCK_COUNTS", 40)
    rng = random.Random(3)
    texts = [" ".join(made_up_words(rng.randrange(120), k, 60)).title() + " Éa É, averyveryverylongterm" + "x" * (k % 3) for k in range(150)]
    rows = [(rng.choice(["en", "fr", None, ""]), rng.choice(["a", "b", "é", "a\0", None]), text) for text in [*texts, *texts[:9], *ODD_TEXTS]]
    rows += [("quiet", "a", ""), ("quiet", "b", None), ("quiet", "c", "too rare to keep")]
    table = spark.createDataFrame([(1, text, lang, source, 0) for lang, source, text in rows], DOCUMENTS)
    got = source_divergence(table.withColumnsRenamed({"n_chars": "term"}), 4, 5).collect()
    assert {tuple(r) for r in got} == audit(rows, 4, 5)
    assert len(got) == len(audit(rows, 4, 5))


def test_empty_table_has_no_rows(spark):
    assert source_divergence(documents(spark, [])).count() == 0


def test_terms_are_ordered_by_their_bytes():
    rng = random.Random(1)
    terms = ["".join(rng.choices("ab", k=rng.randrange(1, 30))) for _ in range(300)] + ["a" * 8, "a" * 8, "a" * 16, "a" * 17]
    ends = np.cumsum([len(t) for t in terms])
    starts = ends - [len(t) for t in terms]
    order, runs = sort_terms(np.frombuffer("".join(terms).encode(), np.uint8), starts, ends)
    assert [terms[i] for i in order] == sorted(terms)
    assert runs.max() + 1 == len(set(terms))
