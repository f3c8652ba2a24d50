"""Quality rules as a ledger of bits: every rule is evaluated once, policies are applied later.

``rule_ledger`` stores one bit per failed rule beside the measurements the rules read. A policy is
a named, versioned set of rules; applying one, comparing two or asking what a rule alone removes
needs only bitwise operations on the stored ledger, never the texts again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import with_text_columns
from tessera.llm.measures import MEASURES, measure


class Rule(NamedTuple):
    """A named test over the measures; ``fails`` is SQL that is true for a bad text."""

    name: str
    fails: str


# A rule's position is its bit: append new rules, never reorder, so stored ledgers stay readable.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "10 * n_dup_lines > 4 * n_lines"),
    Rule("upper_case", "10 * n_upper > 6 * (n_upper + n_lower)"),
    Rule("exclamations", "4 * n_marks > n_words"),
    Rule("short_words", "word_chars < 2 * n_words"),
    Rule("long_words", "word_chars > 14 * n_words"),
    Rule("few_distinct_words", "n_words >= 200 and n_words > 50 * n_distinct_words"),
    Rule("digits", "2 * n_digits > word_chars"),
)

BASE_RULES = ("few_words", "repeated_phrases")

POLICIES = {
    "base-1": BASE_RULES,
    "prose-1": tuple(rule.name for rule in RULES),
}


def policy_mask(policy: str, rules: Sequence[Rule] = RULES) -> int:
    """The bits of the rules that ``policy`` enforces."""
    names = [rule.name for rule in rules]
    return sum(1 << names.index(name) for name in POLICIES[policy])


def rule_ledger(docs: DataFrame, keep: Sequence[str], text: str = "text",
                rules: Sequence[Rule] = RULES) -> DataFrame:
    """Columns ``keep``, the measures of each text and ``failures``, one bit per failed rule.

    A null text counts as an empty one: all measures are zero and it fails ``few_words``.
    """
    measured = with_text_columns(docs, text, keep, MEASURES, lambda: measure)
    bits = [F.when(F.expr(rule.fails), F.lit(1 << bit)).otherwise(F.lit(0)).cast("bigint")
            for bit, rule in enumerate(rules)]
    return measured.withColumn("failures", reduce(Column.bitwiseOR, bits))


def passes(policy: str, failures: str = "failures") -> Column:
    """Whether a ledger row breaks none of the policy's rules."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts that only it removes.

    Equal failure masks are counted together first, so at most one row per distinct mask is left.
    """
    mask = policy_mask(policy, rules)
    counted = (ledger.select(F.col("failures").bitwiseAND(F.lit(mask)).alias("failures"))
               .groupBy("failures").agg(F.count(F.lit(1)).alias("n")))
    enforced = F.array(*[F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << bit).cast("bigint").alias("bit"))
                         for bit, rule in enumerate(rules) if mask >> bit & 1])
    each = counted.select("failures", "n", F.inline(enforced))
    failed = F.col("failures").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(failed, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("failures") == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_only"))


def judged_documents(docs: DataFrame, policy: str = "prose-1") -> DataFrame:
    """Per document: its measures, whether the base rules fail, and whether ``policy`` keeps it."""
    ledger = rule_ledger(docs, ["doc_id"])
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base-1")).alias("base_failed"),
        (passes("base-1") & passes(policy)).alias("kept"),
        "failures", F.lit(policy).alias("policy"))
