"""Citation topic jobs: major topics, frequencies, co-occurrence graph, components and sketches.

Topics are exact strings. A record's pairs are generated inside the row (its own topic list),
so pair work grows with the square of one record's list, never with a group of rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.operators.communities import modularity, modularity_communities
from tessera.operators.relational import ranked_counts, top_k
from tessera.session import materialize
from tessera.sources.records import citation_topics
from tessera.sources.tables import load_table

LOG = logging.getLogger(__name__)


def major_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Major-topic descriptor names per record (records without one drop)."""
    return citation_topics(load_table(spark, folder, "citations_xml"))


def _occurrences(spark: SparkSession, folder: str) -> DataFrame:
    return major_topics(spark, folder).select(F.explode("topics").alias("topic"))


def distinct_topic_count(spark: SparkSession, folder: str) -> int:
    return _occurrences(spark, folder).select(F.count_distinct("topic")).first()[0]


def topic_frequencies(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent topics by occurrence (ties by topic). Logs how many topics there are."""
    counts = _occurrences(spark, folder).groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    LOG.info("%d distinct topics", distinct_topic_count(spark, folder))
    return top_k(counts, [F.col("n").desc(), F.col("topic").asc()], n).select("pos", "topic", "n")


def topic_pairs(records: DataFrame) -> DataFrame:
    """Every unordered pair of a record's distinct topics, smaller first: ``topic_a, topic_b``."""
    topics = F.array_sort(F.array_distinct("topics"))
    n = F.size(topics)
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.transform(F.slice(topics, i + 1, F.greatest(n - i, F.lit(0))),
                              lambda b: F.struct(F.element_at(topics, i).alias("topic_a"), b.alias("topic_b")))))
    return records.select(F.explode(F.when(n >= 2, pairs).otherwise(F.array())).alias("p")).select("p.*")


def topic_cooccurrence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records listing both topics of each unordered pair."""
    return topic_pairs(major_topics(spark, folder)).groupBy("topic_a", "topic_b").agg(F.count(F.lit(1)).alias("n"))


def topic_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-squared (without continuity correction) of each topic pair over all records.

    ``topic_a, topic_b, n, n_a, n_b, expected, chi_squared``; a topic counts once per record, and
    the statistic is null when either topic is in every record.
    """
    records = materialize(major_topics(spark, folder).select(F.array_distinct("topics").alias("topics")), "record-topics")
    total = F.lit(records.count()).cast("double")
    sizes = records.select(F.explode("topics").alias("topic")).groupBy("topic").agg(F.count(F.lit(1)).alias("size"))
    pairs = (topic_pairs(records).groupBy("topic_a", "topic_b").agg(F.count(F.lit(1)).alias("n"))
             .join(sizes.select(F.col("topic").alias("topic_a"), F.col("size").alias("n_a")), "topic_a")
             .join(sizes.select(F.col("topic").alias("topic_b"), F.col("size").alias("n_b")), "topic_b"))
    product = F.col("n_a").cast("double") * F.col("n_b")
    others = (total - F.col("n_a")) * (total - F.col("n_b"))
    chi = F.when(others > 0, total * F.pow(F.col("n") * total - product, F.lit(2.0)) / (product * others))
    return pairs.select("topic_a", "topic_b", "n", "n_a", "n_b", (product / total).alias("expected"), chi.alias("chi_squared"))


def total_pair_occurrences(spark: SparkSession, folder: str) -> int:
    return topic_cooccurrence_counts(spark, folder).agg(F.sum("n")).first()[0] or 0


def _distinct_topics(spark: SparkSession, folder: str) -> DataFrame:
    return _occurrences(spark, folder).select(F.col("topic").alias("id")).distinct()


def topic_cooccurrence_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted pair edges plus one row per topic that never pairs (null partner)."""
    counts = topic_cooccurrence_counts(spark, folder)
    edges = counts.select("topic_a", "topic_b", F.col("n").alias("weight"))
    paired = counts.select(F.col("topic_a").alias("id")).union(counts.select(F.col("topic_b").alias("id")))
    lonely = _distinct_topics(spark, folder).join(paired, "id", "left_anti")
    return edges.unionByName(lonely.select(F.col("id").alias("topic_a"), F.lit(None).cast("string").alias("topic_b"),
                                           F.lit(None).cast("bigint").alias("weight")))


def _components(spark: SparkSession, folder: str, min_count: int) -> DataFrame:
    counts = topic_cooccurrence_counts(spark, folder).where(F.col("n") >= min_count)
    edges = counts.select(F.col("topic_a").alias("src"), F.col("topic_b").alias("dst"))
    return G.connected_components(_distinct_topics(spark, folder), edges)


def topic_components(spark: SparkSession, folder: str, min_count: int = 1) -> DataFrame:
    """Each topic's component, labelled by its smallest topic; unpaired topics stand alone."""
    return _components(spark, folder, min_count).select(F.col("id").alias("topic"), "component")


def topic_component_sizes(spark: SparkSession, folder: str, min_count: int = 1) -> DataFrame:
    """Topics per component, largest first (ties by component), singletons included."""
    comps = _components(spark, folder, min_count)
    return ranked_counts(comps, "component").select("pos", "component", "n")


def topic_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Topics grouped so that they share records more often than chance: ``topic, community``.

    Communities maximize modularity on the co-occurrence graph and are named by their smallest
    topic; topics that never pair are alone. The modularity reached is logged.
    """
    counts = materialize(topic_cooccurrence_counts(spark, folder), "topic-pairs")
    edges = counts.select(F.col("topic_a").alias("src"), F.col("topic_b").alias("dst"), F.col("n").alias("weight"))
    found = materialize(modularity_communities(_distinct_topics(spark, folder), edges), "topic-communities")
    LOG.info("modularity %s", modularity(edges, found))
    return found.select(F.col("id").alias("topic"), "community")


def topic_id_collision_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether 64-bit ids hashed from topic names (xxHash64) are as many as the names."""
    topics = _distinct_topics(spark, folder)
    return topics.agg(F.count(F.lit(1)).alias("n_values"),
                      F.count_distinct(F.xxhash64("id")).alias("n_ids")).withColumn(
        "ok", F.col("n_values") == F.col("n_ids"))


def approx_distinct_topics(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct major topics."""
    return _occurrences(spark, folder).agg(F.approx_count_distinct("topic", rsd).alias("n_estimate"))


def citation_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A unique 64-bit id per record (not contiguous), fixed once the ids are computed.

    ``monotonically_increasing_id`` is unique but depends on partitioning, so the result is
    written once to the checkpoint folder: every later read sees the same ids.
    """
    records = load_table(spark, folder, "citations_xml").select("byte_pos")
    return materialize(records.withColumn("row_id", F.monotonically_increasing_id()), "citation-row-ids")


# The same results stated in SQL for DuckDB over the raw tables (views named after the tables); the tests compare them.
TOPIC_FREQUENCIES_SQL = r"""
WITH t AS (
  SELECT replace(replace(replace(replace(replace(unnest(regexp_extract_all(xml,
           '<DescriptorName[^>]*MajorTopicYN="Y"[^>]*>([^<]*)</DescriptorName>', 1)),
           '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS topic
  FROM citations_xml)
SELECT CAST(row_number() OVER (ORDER BY n DESC, topic) AS INTEGER) AS pos, topic, n
FROM (SELECT topic, count(*) AS n FROM t GROUP BY topic)
ORDER BY n DESC, topic LIMIT 10
"""

_DESCRIPTOR_SQL = r"""
list_transform(regexp_extract_all(xml, '<DescriptorName\b[^>]*\bMajorTopicYN="Y"[^>]*>([^<]*)</DescriptorName>', 1),
               lambda t: replace(replace(replace(replace(replace(t, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'),
                                         '&apos;', ''''), '&amp;', '&'))
"""

MAJOR_TOPICS_SQL = f"""
SELECT byte_pos, pmid, topics
FROM (SELECT byte_pos, TRY_CAST(regexp_extract(xml, '<PMID[^>]*>\\s*([0-9]+)\\s*</PMID>', 1) AS BIGINT) AS pmid,
             {_DESCRIPTOR_SQL} AS topics FROM citations_xml)
WHERE len(topics) > 0
"""

TOPIC_COOCCURRENCE_COUNTS_SQL = f"""
WITH r AS (SELECT byte_pos, list_sort(list_distinct(topics)) AS t FROM ({MAJOR_TOPICS_SQL})),
     e AS (SELECT byte_pos, unnest(t) AS topic, unnest(range(len(t))) AS i FROM r)
SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS n
FROM e a JOIN e b ON a.byte_pos = b.byte_pos AND a.i < b.i
GROUP BY a.topic, b.topic
"""

TOPIC_COOCCURRENCE_GRAPH_SQL = f"""
WITH c AS ({TOPIC_COOCCURRENCE_COUNTS_SQL}),
     t AS (SELECT DISTINCT unnest(topics) AS topic FROM ({MAJOR_TOPICS_SQL}))
SELECT topic_a, topic_b, n AS weight FROM c
UNION ALL
SELECT topic, NULL, NULL FROM t
WHERE topic NOT IN (SELECT topic_a FROM c UNION SELECT topic_b FROM c)
"""


def topic_pair_total(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the total number of topic-pair occurrences over all records."""
    return topic_cooccurrence_counts(spark, folder).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_pairs"))


TOPIC_PAIR_TOTAL_SQL = f"""
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS n_pairs FROM ({TOPIC_COOCCURRENCE_COUNTS_SQL})
"""

TOPIC_COMPONENTS_SQL = f"""
WITH RECURSIVE
  t AS (SELECT DISTINCT unnest(topics) AS topic FROM ({MAJOR_TOPICS_SQL})),
  p AS (SELECT topic_a, topic_b FROM ({TOPIC_COOCCURRENCE_COUNTS_SQL})),
  e AS (SELECT topic_a AS a, topic_b AS b FROM p UNION ALL SELECT topic_b, topic_a FROM p),
  cc(node, comp) USING KEY (node) AS (
    SELECT topic, topic FROM t
    UNION
    (SELECT e.b AS node, min(c.comp) AS comp
     FROM cc c JOIN e ON c.node = e.a JOIN recurring.cc r ON r.node = e.b
     GROUP BY e.b, r.comp
     HAVING min(c.comp) < r.comp))
SELECT node AS topic, comp AS component FROM cc
"""

TOPIC_COMPONENT_SIZES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, component) AS INTEGER) AS pos, component, n
FROM (SELECT component, count(*) AS n FROM ({TOPIC_COMPONENTS_SQL}) GROUP BY component)
"""

TOPIC_ASSOCIATIONS_SQL = f"""
WITH r AS (SELECT byte_pos, list_distinct(topics) AS t FROM ({MAJOR_TOPICS_SQL})),
     s AS (SELECT topic, count(*) AS size FROM (SELECT unnest(t) AS topic FROM r) GROUP BY topic),
     c AS (SELECT CAST(count(*) AS DOUBLE) AS total FROM r)
SELECT topic_a, topic_b, n, a.size AS n_a, b.size AS n_b, a.size * b.size / total AS expected,
       CASE WHEN a.size < total AND b.size < total THEN total * pow(n * total - a.size * b.size, 2)
            / (a.size * b.size * (total - a.size) * (total - b.size)) END AS chi_squared
FROM ({TOPIC_COOCCURRENCE_COUNTS_SQL}) JOIN s a ON a.topic = topic_a JOIN s b ON b.topic = topic_b, c
"""
