"""Communities of a weighted undirected graph by distributed modularity optimization.

Modularity is the share of edge weight inside communities minus the share expected by chance:
the sum over communities of ``w / W - (d / 2W)^2``. Vertices move to neighbours' communities while
that raises it; communities then become the vertices of a smaller graph, and so on (the Louvain
scheme). All vertices are judged at once, which needs care, as moves disturb each other:

* In each round, a community either gives vertices away or takes some in, whichever gains more at
  best, so no two swap.
* Vertices that join or leave a community together gain less than each alone, by a term that depends
  on their summed weights only. A vertex moves if its gain exceeds that whole term. Where a crowd
  blocks itself, the vertex with the largest gain goes first.

So every round raises modularity, and needs group sums and joins only, however large a community is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import ConvergenceError
from tessera.session import materialize


def modularity(edges: DataFrame, communities: DataFrame) -> float | None:
    """Modularity of ``communities`` (``id, community``) on ``edges`` (``src, dst, weight``).

    Each undirected edge is listed once; self-links count as inside. Null without any weight.
    """
    ends = communities.select(F.col("id").alias("src"), F.col("community").alias("a"))
    other = communities.select(F.col("id").alias("dst"), F.col("community").alias("b"))
    joined = edges.join(ends, "src").join(other, "dst").select("a", "b", F.col("weight").cast("double").alias("weight"))
    sides = joined.select(F.inline(F.array(*[
        F.struct(F.col(side).alias("community"), "weight", F.when(F.col("a") == F.col("b"), F.col("weight")).otherwise(0.0).alias("inside"))
        for side in "ab"])))
    sums = sides.groupBy("community").agg(F.sum("weight").alias("d"), (F.sum("inside") / 2).alias("w"))
    row = sums.agg(F.sum("d").alias("d"), F.sum("w").alias("w"), F.sum(F.col("d") * F.col("d")).alias("squares")).first()
    return 2 * row["w"] / row["d"] - row["squares"] / row["d"] ** 2 if row["d"] else None


def _best_moves(edges: DataFrame, state: DataFrame, total: float, least: float) -> DataFrame:
    """``id, k, community, move (gain, id), target``: each vertex's best move, if it gains over ``least``."""
    near = (edges.join(state.select(F.col("id").alias("dst"), F.col("community").alias("target")), "dst")
            .groupBy(F.col("src").alias("id"), "target").agg(F.sum("weight").alias("w")))
    sizes = state.groupBy("community").agg(F.sum("k").alias("d"))
    own = near.select("id", F.col("target").alias("community"), F.col("w").alias("w_own"))
    moves = (near.join(state.join(sizes, "community").join(own, ["id", "community"], "left"), "id").where("target != community")
             .join(sizes.select(F.col("community").alias("target"), F.col("d").alias("d_target")), "target"))
    gain = ((F.col("w") - F.coalesce("w_own", F.lit(0.0))) / total
            - F.col("k") * (F.col("d_target") - F.col("d") + F.col("k")) / (2 * total * total))
    best = F.max(F.struct(gain.alias("gain"), "target")).alias("best")
    return (moves.groupBy("id", "k", "community").agg(best).where(F.col("best.gain") > least)
            .select("id", "k", "community", F.struct("best.gain", "id").alias("move"), "best.target"))


def _accepted(wanted: DataFrame, total: float) -> DataFrame:
    """``id, target`` of the moves that raise modularity even when all of them happen.

    The move with the largest gain of all is always among them.
    """
    gives = wanted.groupBy("community").agg(F.max("move").alias("gives"))
    takes = wanted.groupBy(F.col("target").alias("community")).agg(F.max("move").alias("takes"))
    roles = gives.join(takes, "community", "full").select(
        "community", F.coalesce(F.col("gives") > F.col("takes"), F.col("takes").isNull()).alias("giver"))
    allowed = (wanted.join(roles.where("giver").select("community"), "community")
               .join(roles.where("not giver").select(F.col("community").alias("target")), "target"))
    arrive = allowed.groupBy("target").agg(F.sum("k").alias("k_in"), F.max("move").alias("first_in"))
    leave = allowed.groupBy("community").agg(F.sum("k").alias("k_out"), F.max("move").alias("first_out"))
    crowd = F.col("k") * (F.col("k_in") + F.col("k_out") - 2 * F.col("k")) / (2 * total * total)
    return (allowed.join(arrive, "target").join(leave, "community")
            .where((F.col("move.gain") > crowd) | (F.col("move") == F.col("first_in")) & (F.col("move") == F.col("first_out")))
            .select("id", "target"))


def _settle(edges: DataFrame, state: DataFrame, total: float, least: float, enough: float, max_rounds: int) -> DataFrame:
    """Move vertices until no move gains more than ``least``, or all that are left no more than ``enough``."""
    for _ in range(max_rounds):
        wanted = materialize(_best_moves(edges, state, total, least), "wanted-moves")
        if (wanted.agg(F.sum("move.gain")).first()[0] or 0.0) <= enough:
            return state
        state = materialize(state.join(_accepted(wanted, total), "id", "left")
                            .select("id", "k", F.coalesce("target", "community").alias("community")), "communities")
    raise ConvergenceError(f"communities did not settle within {max_rounds} rounds")


def modularity_communities(vertices: DataFrame, edges: DataFrame, least_gain: float = 5e-4,
                           max_rounds: int = 500) -> DataFrame:
    """Assign each vertex a community, named by its smallest member: ``id, community``.

    ``vertices`` has ``id``; ``edges`` has ``src, dst, weight`` with positive weights and each
    undirected edge once. In the result no single vertex can raise modularity by more than
    ``least_gain`` by moving to a neighbour's community. Vertices without edges are alone, and
    communities never reach across components.
    """
    plain = edges.where("src != dst").select("src", "dst", F.col("weight").cast("double").alias("weight"))
    both = plain.unionByName(plain.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    base = materialize(both.groupBy("src", "dst").agg(F.sum("weight").alias("weight")), "community-edges")
    degrees = materialize(base.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("k")), "vertex-weights")
    total = (degrees.agg(F.sum("k")).first()[0] or 0.0) / 2
    alone = F.col("id").alias("community")
    level_edges, state = base, degrees.select("id", "k", alone)
    found, n = state.select("id", "community"), state.count()
    while n:
        state = _settle(level_edges, state, total, least_gain, 10 * least_gain, max_rounds)
        groups = state.groupBy("community").agg(F.sum("k").alias("k"))
        step = state.select(F.col("id").alias("community"), F.col("community").alias("into"))
        found = materialize(found.join(step, "community").select("id", F.col("into").alias("community")), "vertex-communities")
        before, n = n, groups.count()
        if n == before:
            break
        # Communities are the next vertices; what lies inside them no longer matters for moves.
        names = state.select(F.col("id").alias("src"), F.col("community").alias("a"))
        level_edges = materialize(
            level_edges.join(names, "src").join(names.select(F.col("src").alias("dst"), F.col("a").alias("b")), "dst")
            .where("a != b").groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.sum("weight").alias("weight")), "community-edges")
        state = materialize(groups.select(F.col("community").alias("id"), "k", F.col("community")), "communities")
    if total:
        found = _settle(base, degrees.join(found, "id"), total, least_gain, 0.0, max_rounds)
    names = found.groupBy("community").agg(F.min("id").alias("name"))
    named = found.join(names, "community").select("id", "name")
    return (vertices.select("id").distinct().join(named, "id", "left")
            .select("id", F.coalesce("name", "id").alias("community")))
