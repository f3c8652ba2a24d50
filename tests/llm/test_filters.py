"""Quality rules and page address verdicts against plain versions."""

import re
from collections import Counter

from tessera.llm.quality_rules import ablation, judged_documents, passes, rule_ledger
from tessera.llm.url_reputation import host_reputation, judged_pages
from tests.llm.samples import ODD_TEXTS, documents, made_up_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_and_verdicts(spark):
    clean = " ".join(made_up_words(120, 5)) + "."
    texts = [*ODD_TEXTS, clean, clean.upper().replace(" ", "!! "), "a | b\n" * 60, (clean[:40] + "\n") * 30]
    rows = {r.doc_id: r for r in judged_documents(documents(spark, texts)).collect()}
    for doc_id, text in enumerate(texts, 1):
        row = rows[doc_id]
        n, chars, symbols, lines, repeats = plain_measures(text or "")
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (n, chars, symbols, lines, repeats)
        assert row.base_failed == (n < 50 or 100 * repeats > 50 * n)
    kept = [rows[k].kept for k in range(len(ODD_TEXTS) + 1, len(texts) + 1)]
    assert kept == [True, False, False, False]


def test_ablation_counts(spark):
    ledger = rule_ledger(documents(spark, [*ODD_TEXTS, " ".join(made_up_words(80))]), ["doc_id"]).cache()
    total = {r.rule: (r.n_failed, r.n_only) for r in ablation(ledger, "base-1").collect()}
    masks = [r.failures for r in ledger.collect()]
    assert total == {"few_words": (sum(m & 1 for m in masks), sum(m & 3 == 1 for m in masks)),
                     "repeated_phrases": (sum(m >> 1 & 1 for m in masks), sum(m & 3 == 2 for m in masks))}
    assert ledger.where(passes("base-1")).count() == 1


def test_page_rules(spark):
    cases = [("http://A.Example.ORG/es/1", "a.example.org", "/es/1", "example.org/es/", "block"),
             ("https://example.org/en/12?x=/es/", "example.org", "/en/12", "example.org/en/1", "block"),
             ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
             ("x://b.com/fr/#a", "b.com", "/fr/", "com/fr/", "allow"), ("x://b.com/de/", "b.com", "/de/", "com/de/", "block"),
             ("http://c.org", "c.org", "", None, "allow"), ("no address", "", "", None, "allow"), (None, "", "", None, "allow"),
             ("a://b://c/d", "b:", "//c/d", None, "allow")]
    pages = spark.createDataFrame([(k, c[0], "share") for k, c in enumerate(cases)], "page_id long, url string, share string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged_pages(pages).collect()}
    assert got == {k: c[1:] for k, c in enumerate(cases)}
    assert judged_pages(pages.limit(0)).count() == 0


def test_reputation_shrinks_small_samples(spark):
    rows = ([("bad.x.net", True)] * 60 + [("new.x.net", None)] + [("once.y.net", True)] + [("good.y.net", False)] * 200)
    found = host_reputation(spark.createDataFrame(rows, "host string, blocked boolean")).collect()
    share = {r.host: r.share for r in found}
    low = {r.host: r.share - 1.645 * r.share_deviation for r in found}
    assert share["bad.x.net"] > share["new.x.net"] > share["once.y.net"] > share["good.y.net"]
    assert low["bad.x.net"] > 0.5 > low["once.y.net"]  # one bad page does not condemn a host
    assert share["good.y.net"] < 0.05
