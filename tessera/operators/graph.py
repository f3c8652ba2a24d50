"""Graph jobs on edge tables: degrees, PageRank, connected components and property graphs.

Graphs are two DataFrames (vertices and edges) keyed by natural ids (page titles, topic
names). The iterative jobs run one join and one aggregation per round, keep the edge table
partitioned once by its join key, and cut lineage with reliable checkpoints every few rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


class ConvergenceError(RuntimeError):
    """An iterative job reached its round limit before settling."""


def edge_multiplicities(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct directed edges with the number of link rows giving each: ``src, dst, n``."""
    return links.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(F.count(F.lit(1)).alias("n"))


def edge_vertices(edges: DataFrame) -> DataFrame:
    """Every endpoint of an edge table: ``id``."""
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def in_degrees(edges: DataFrame) -> DataFrame:
    """Incoming edge count per vertex (repeats count; vertices without in-edges have no row)."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.sum("n").alias("in_degree"))


def _cut(df: DataFrame, name: str = "graph-round") -> DataFrame:
    return materialize(df, name)


def pagerank(edges: DataFrame, reset: float = 0.15, tol: float = 1e-4, max_iter: int = 500,
             partitions: int | None = None, rounds_per_check: int = 4, max_block: int = 8) -> DataFrame:
    """Unnormalized PageRank: ``id, rank``.

    ``edges`` holds ``src, dst, n`` (``n`` parallel edges). Every vertex starts at ``reset`` and
    each round sets ``r(v) = reset + (1 - reset) · Σ r(u) · n(u, v) / outdeg(u)``; rank reaching
    a vertex without out-edges is lost. Rounds stop once all changes of the last
    round together stay within ``tol · reset / (1 - reset)``: each round shrinks their sum by
    ``1 - reset`` at least, so every rank is then within ``tol`` of the fixed point. The largest
    single change would not do, as many small ones can still flow together in one vertex.
    The first checks come every ``rounds_per_check`` rounds; later ones are spaced by the rounds
    the observed per-round shrink of the change predicts are still needed (at most
    ``max_block``). Extra rounds only move closer to the fixed point.

    Only vertices with in-edges carry a rank row; all others stay at ``reset``. The weighted
    edge table is hash-partitioned and sorted by ``src`` once and cached, and ranks come out of the
    aggregation hash-partitioned by vertex with the same partition count, so each round has a
    single shuffle: the contributions, summed map-side, moving to their target vertex. A merge
    join keeps it so; a broadcast would collect all ranks on the driver in every round.
    """
    spark = edges.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    outdeg = edges.groupBy("src").agg(F.sum("n").alias("outdeg"))
    weighted = (edges.join(outdeg, "src")
                .select("src", "dst", (F.col("n") / F.col("outdeg")).alias("w"))
                .repartition(parts, "src").sortWithinPartitions("src").persist())
    base = F.lit(reset)
    stop_at = tol * reset / (1.0 - reset)

    def step(ranks: DataFrame) -> DataFrame:
        contribs = (weighted.join(ranks.withColumnRenamed("id", "src").hint("merge"), "src", "left")
                    .groupBy("dst").agg(F.sum(F.coalesce("rank", base) * F.col("w")).alias("s")))
        return contribs.select(F.col("dst").alias("id"), (base + F.lit(1.0 - reset) * F.col("s")).alias("rank"))

    ranks = spark.createDataFrame([], "id string, rank double")
    ranks = ranks.select(F.col("id").cast(edges.schema["src"].dataType), "rank")
    done, block, last_delta = 0, rounds_per_check, None
    try:
        while done < max_iter:
            for _ in range(block - 1):
                ranks = step(ranks)
            last = step(ranks)
            done += block
            paired = (last.join(ranks.withColumnRenamed("rank", "old"), "id", "full")
                      .select("id", F.coalesce("rank", base).alias("rank"), F.coalesce("old", base).alias("old")))
            paired = _cut(paired)
            delta = paired.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
            ranks = paired.select("id", "rank")
            if delta is None or delta <= stop_at:
                vertices = edge_vertices(edges)
                return (vertices.join(ranks, "id", "left")
                        .select("id", F.coalesce("rank", base).alias("rank")))
            block = _next_block(last_delta, delta, block, stop_at, rounds_per_check, max_block)
            last_delta = delta
        raise ConvergenceError(f"PageRank did not settle within {max_iter} rounds")
    finally:
        weighted.unpersist()


def _next_block(previous: float | None, delta: float, block: int, target: float, default: int,
                most: int) -> int:
    """Rounds until the next convergence check, from the change's shrink per round so far."""
    if previous is None or previous <= 0 or delta <= 0 or delta >= previous:
        return default
    per_round = (delta / previous) ** (1.0 / block)
    if per_round >= 1.0:
        return default
    needed = math.ceil(math.log(target / delta) / math.log(per_round))
    return max(1, min(most, needed))


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")),
                    F.sum(F.hash("lo", "hi").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200,
                         checkpoint_every: int = 2) -> DataFrame:
    """Components of an undirected graph, labelled by their smallest member: ``id, component``.

    ``vertices`` has ``id``; ``edges`` has ``src, dst`` (direction and self-links ignored). This is
    the alternating large-star / small-star scheme of Kiveris et al. (2014): every edge is kept as
    ``(hi, lo)`` with ``hi > lo``, each star step is one aggregation and one join, and the edge set
    shrinks to one star per component whose centre is the smallest id. Rounds grow with the log
    of the component size, not with its diameter. Skewed centres are split by AQE's skew join.
    """
    e = (edges.where(F.col("src") != F.col("dst"))
         .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
         .distinct())
    e = _cut(e)
    before, kept = _fingerprint(e), []
    for round_no in range(1, max_rounds + 1):
        # Large star: attach every larger neighbour of a node to the node's smallest neighbour.
        mins = e.groupBy("hi").agg(F.min("lo").alias("m"))
        large = (e.join(mins.withColumnRenamed("hi", "lo"), "lo", "left")
                 .select("hi", F.coalesce("m", "lo").alias("lo")).distinct())
        # Small star: attach a node and its smaller neighbours to the smallest of them.
        mins2 = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(mins2, "hi")
                 .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .where(F.col("hi") != F.col("lo"))
                 .union(mins2.select("hi", F.col("m").alias("lo")))
                 .distinct())
        if round_no % checkpoint_every == 0:
            e = _cut(small)
            while kept:  # written rounds no longer need the cached ones before them
                kept.pop().unpersist()
        else:
            e = small.persist()
            kept.append(e)
        after = _fingerprint(e)
        if after == before:
            if kept:
                e = _cut(e)
                while kept:
                    kept.pop().unpersist()
            labels = e.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
            return (vertices.select("id").distinct().join(labels, "id", "left")
                    .select("id", F.coalesce("component", "id").alias("component")))
        before = after
    raise ConvergenceError(f"connected components did not settle within {max_rounds} rounds")


def component_sizes(components: DataFrame) -> DataFrame:
    """Members per component: ``component, n``."""
    return components.groupBy("component").agg(F.count(F.lit(1)).alias("n"))


def property_graph(vertices: DataFrame, edges: DataFrame, default: dict) -> DataFrame:
    """Vertices of a property graph, with ``default`` attributes for endpoints without a row.

    ``vertices`` has ``id`` and attribute columns; ``edges`` has ``src, dst``. Duplicate vertex
    rows collapse to one (the smallest attribute values), and every edge endpoint gets a row.
    """
    attrs = [c for c in vertices.columns if c != "id"]
    known = vertices.groupBy("id").agg(*[F.min(c).alias(c) for c in attrs])
    ends = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id")))
    ids = known.select("id").union(ends).distinct()
    joined = ids.join(known, "id", "left")
    return joined.select("id", *[F.coalesce(F.col(c), F.lit(default.get(c))).alias(c) for c in attrs])
