"""Judging page addresses: curated rules first, learned host reputation for the rest.

Pages that a rule judges are the labelled outcomes. Each host's share of blocked pages is shrunk
towards its registered domain, the domain's towards its suffix and the suffix's towards all pages,
through beta priors whose strength is estimated from how much the groups at each level differ.
A host is blocked only when the lower bound of its posterior share exceeds a threshold, so a few
bad pages do not condemn a host. Everything is DataFrame expressions; counts are combined before
each shuffle, so a host with most of the pages costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://`` or for null."""
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.split(url, "://", 2)[1]), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), _UPPER, _UPPER.lower())
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of its name and verdict; null if none does."""
    fits = [F.when(((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
                   F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")))
            for rule in sorted(rules, key=lambda rule: -len(rule.name))]
    return F.coalesce(*fits)


def _strength(share: Column, n: Column, mean: Column) -> Column:
    """Prior strength (pseudo-pages) by moments: the less the groups' shares vary, the stronger."""
    spread = F.sum(n * (share - mean) * (share - mean)) / F.sum(n)
    expected = F.sum(n * mean * (1 - mean)) / F.sum(n)
    return F.least(F.greatest(expected / F.greatest(spread, F.lit(1e-9)) - 1, F.lit(1.0)), F.lit(1e4))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of blocked pages per host from ``host, blocked`` rows (null: unlabelled).

    Returns ``host, n_labelled, share, share_deviation``. Every host gets a row; one without
    labelled pages has the expectation of its domain.
    """
    hosts = outcomes.groupBy("host").agg(F.count("blocked").alias("n"),
                                         F.coalesce(F.sum(F.col("blocked").cast("int")), F.lit(0)).alias("bad"))
    hosts = hosts.select("*", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1).alias("domain"),
                         F.regexp_extract("host", r"([^.]*)$", 1).alias("suffix"))
    hosts = materialize(hosts, "host-outcomes")  # one small row per host, read at every level below
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    # One row: totals of all pages, with half a page of either outcome so that no share is 0 or 1.
    top = suffixes.agg(((F.coalesce(F.sum("bad"), F.lit(0)) + 0.5) / (F.coalesce(F.sum("n"), F.lit(0)) + 1.0)).alias("mean"))

    def shrink(level: DataFrame, parents: DataFrame, on: list[str]) -> DataFrame:
        """Posterior mean and total weight of each group, given its parent's mean."""
        joined = level.join(parents, on) if on else level.crossJoin(F.broadcast(parents))
        rated = joined.where("n > 0")
        strength = rated.agg(F.coalesce(_strength(F.col("bad") / F.col("n"), F.col("n"), F.col("mean")),
                                        F.lit(10.0)).alias("strength"))
        weight = F.col("n") + F.col("strength")
        return (joined.crossJoin(F.broadcast(strength))
                .withColumn("posterior", (F.col("bad") + F.col("strength") * F.col("mean")) / weight)
                .withColumn("weight", weight).drop("mean", "strength"))

    by_suffix = shrink(suffixes, top, []).select("suffix", F.col("posterior").alias("mean"))
    by_domain = shrink(domains, by_suffix, ["suffix"]).select("suffix", "domain", F.col("posterior").alias("mean"))
    rated = shrink(hosts, by_domain, ["suffix", "domain"])
    deviation = F.sqrt(F.col("posterior") * (1 - F.col("posterior")) / (F.col("weight") + 1))
    return rated.select("host", F.col("n").alias("n_labelled"), F.col("posterior").alias("share"),
                        deviation.alias("share_deviation"))


def judged_pages(pages: DataFrame, rules: Sequence[UrlRule] = RULES, threshold: float = 0.5,
                 deviations: float = 1.645) -> DataFrame:
    """``page_id, host, path, rule, verdict`` and the host's posterior for every page.

    The rule's verdict holds where a rule fits. Other pages are blocked when their host's posterior
    share of blocked pages exceeds ``threshold`` by ``deviations`` standard deviations. Pages whose
    host is empty are judged like any other host.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = parts.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    reputation = host_reputation(judged.select("host", (F.col("fit.verdict") == "block").alias("blocked")))
    bad = F.col("share") - deviations * F.col("share_deviation") > threshold
    return judged.join(reputation, "host", "left").select(
        "page_id", "host", "path", F.col("fit.name").alias("rule"),
        F.coalesce("fit.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"),
        "share", "share_deviation", "n_labelled")
