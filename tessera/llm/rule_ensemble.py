"""A quality classifier made of readable rules.

Shallow trees are grown on a bounded sample of labelled texts; every path from a root to a node
becomes a conjunctive rule over the text measures. A lasso logistic regression keeps the few rules
that matter. The result compiles into one Spark column expression, so scoring needs no model files
or Python, and a reader can see why a text scored as it did.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import with_text_columns
from tessera.llm.measures import MEASURES, measure
from tessera.session import materialize

# Labelled rows that a model is fitted on at most: those with the smallest hashes of their id.
SAMPLE_ROWS = 20_000

# Statistics of a text, as SQL over its measures. Sizes and ids are deliberately absent.
STATISTICS = {
    "n_words": "least(n_words, 1000)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_phrases": "n_repeat_words / greatest(n_words, 1)",
    "upper_case": "n_upper / greatest(n_upper + n_lower, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "exclamations": "n_marks / greatest(n_words, 1)",
    "sentence_ends": "n_stops / greatest(n_words, 1)",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
    "words_per_line": "least(n_words / greatest(n_lines, 1), 1000)",
}


class RuleModel(NamedTuple):
    """Conditions with their weights in the log odds of label 1."""

    intercept: float
    rules: tuple[tuple[str, float], ...]

    def score(self) -> Column:
        """Probability of label 1, over columns named like ``STATISTICS``."""
        terms = [F.when(F.expr(condition), F.lit(weight)).otherwise(F.lit(0.0)) for condition, weight in self.rules]
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(self.intercept))))


def tree_rules(description: str, names: list[str]) -> list[str]:
    """The condition of every node below a root, from the text form of a tree ensemble."""
    rules, path = [], []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.eE]+)\)", line)
        if found:
            depth = len(found[1])
            path = [(d, condition) for d, condition in path if d < depth]
            path.append((depth, f"{names[int(found[2])]} {found[3]} {float(found[4])!r}D"))
            rules.append(" and ".join(condition for _, condition in path))
        elif "Tree" in line:
            path = []
    return sorted(set(rules))


def fit_rules(labelled: DataFrame, label: str, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Fit on rows holding ``STATISTICS`` columns and a 0/1 ``label``.

    With no rows, or one class only, the model has no rules and gives the smoothed share of label 1.
    """
    names = list(STATISTICS)
    total, ones = labelled.agg(F.count(label), F.coalesce(F.sum(label), F.lit(0))).first()
    if not 0 < ones < total:
        share = (ones + 1) / (total + 2)
        return RuleModel(float(_log_odds(share)), ())
    rows = labelled.select(F.col(label).cast("double").alias("label"), *names,
                           array_to_vector(F.array(*[F.col(n).cast("double") for n in names])).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11, minInstancesPerNode=5,
                                    featureSubsetStrategy="onethird").fit(rows)
    conditions = tree_rules(forest.toDebugString, names)
    if not conditions:
        return RuleModel(float(_log_odds((ones + 1) / (total + 2))), ())
    binary = array_to_vector(F.array(*[F.expr(c).cast("double") for c in conditions]))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False)
    fitted = lasso.fit(materialize(rows.select("label", binary.alias("features")), "rule-matrix"))
    weights = fitted.coefficients.toArray().tolist()
    return RuleModel(float(fitted.intercept), tuple((c, w) for c, w in zip(conditions, weights, strict=True) if w))


def _log_odds(share: float) -> float:
    from math import log

    return log(share / (1 - share))


def scored_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` and the statistics of every text.

    Documents whose ``crc32(doc_id) mod 4`` is 2 are held out: their labels are never learned from.
    Labels that are null, or differ for one ``doc_id``, are left out. An empty or null text has
    statistics of zero and gets a score like any other.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    measured = with_text_columns(docs, "text", ["doc_id"], MEASURES, lambda: measure)
    statistics = materialize(measured.select(
        "doc_id", held_out.alias("held_out"),
        *[F.expr(sql).cast("double").alias(name) for name, sql in STATISTICS.items()]), "text-statistics")
    known = (labels.where("quality is not null").groupBy("doc_id")
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
             .where("quality = other").drop("other"))
    sample = (statistics.where(~F.col("held_out")).join(known, "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    model = fit_rules(materialize(sample.coalesce(1), "labelled-sample"), "quality")
    scored = statistics.withColumn("score", model.score())
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"),
                         *STATISTICS)
