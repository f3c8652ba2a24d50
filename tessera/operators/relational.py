"""Relational building blocks: ranking, indexing, frequency tables and guarded broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

# Rows a lookup table may hold before we stop hinting a broadcast and let the planner shuffle.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the table is returned
    unhinted, so the join falls back to a shuffle join chosen by the planner (and AQE).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def top_k(df: DataFrame, order: Sequence[Column], k: int, pos_col: str = "pos") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: each partition keeps its own best
    ``k`` rows, so only ``k`` rows per partition move. The window then numbers at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The best ``n`` rows of every group, numbered from 1.

    ``row_number() <= n`` lets Spark insert a partial WindowGroupLimit before the shuffle, so a
    hot group sends at most ``n`` rows per map task rather than all of its rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= n))


def dense_index(df: DataFrame, order: Sequence[str | Column], idx_col: str = "idx",
                partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` without funnelling them through one task.

    Rows are range-partitioned and sorted on ``order`` and tagged with their partition and
    local position; the tagged rows are written once to the checkpoint folder, so the counts
    and the rows come from the same copy. Each partition counts its rows, a tiny table of
    per-partition offsets is broadcast back, and every row adds its local position to its
    partition's offset. ``order`` should be a total order (unique keys).
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (df.repartitionByRange(n_parts, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()))
    ranged = materialize(ranged, "dense-index")
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_part", "_offset")
    local = F.col("_local") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(idx_col, F.col("_offset") + local)
            .drop("_part", "_local", "_offset"))


def value_counts(df: DataFrame, col: str, count_col: str = "n") -> DataFrame:
    """Frequency table of one column (partial aggregation happens map-side)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))


def ranked_counts(df: DataFrame, col: str, count_col: str = "n", pos_col: str = "pos") -> DataFrame:
    """Frequency table numbered by count descending, then value ascending, from 1."""
    counts = value_counts(df, col, count_col)
    indexed = dense_index(counts, [F.col(count_col).desc(), F.col(col).asc()], "_idx")
    return indexed.select((F.col("_idx") + 1).cast("int").alias(pos_col), col, count_col)



def right_size(df: DataFrame, cells: int, cells_per_partition: int) -> DataFrame:
    """Coalesce a table that iterative jobs will scan many times to about one partition per
    ``cells_per_partition`` units of work (no shuffle; never adds partitions).

    Iterative solvers (Lanczos steps, k-means rounds) pay a task per partition on every pass;
    small inputs spread over many partitions spend their time on scheduling, while large inputs
    keep one partition per slice of work.
    """
    wanted = max(1, -(-int(cells) // int(cells_per_partition)))
    return df.coalesce(wanted) if wanted < df.rdd.getNumPartitions() else df


def bound_partitions(df: DataFrame, cells: int, cells_per_partition: int) -> DataFrame:
    """Deal a table that iterative jobs will scan many times over more partitions if its own hold more
    than about ``cells_per_partition`` units of work each (one shuffle; never takes partitions away).

    A large table in few compressed files comes in few partitions, and every pass then reads a large
    part of it in one task.
    """
    wanted = -(-int(cells) // int(cells_per_partition))
    return df.repartition(wanted) if wanted > df.rdd.getNumPartitions() else df


def few_partitions(df: DataFrame) -> DataFrame:
    """Coalesce a training table to at most two partitions per core (no shuffle).

    A tree's root gathers the statistics of every partition in one task. Over thousands of hashed
    words these take megabytes a partition, so partitions must not grow with the table.
    """
    most = 2 * df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(most) if most < df.rdd.getNumPartitions() else df


def semi_join_top(df: DataFrame, ranked: DataFrame, key: str, by: Column, n: int = 10) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among the ``n`` best keys of ``ranked`` by ``by``.

    The top keys (at most ``n`` rows) are broadcast into a left-semi join, which replaces a
    literal ``IN`` list built on the driver.
    """
    top = ranked.orderBy(by.desc(), F.col(key).asc()).limit(n).select(key)
    return df.join(F.broadcast(top), key, "left_semi")


def concat_by_key(df: DataFrame, key: Sequence[str], col: str, order: str, sep: str = "\n",
                  out: str = "text") -> DataFrame:
    """Join each key's texts with ``sep`` in ``order``: ``*key, n, <out>``."""
    grouped = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"),
                                   F.array_sort(F.collect_list(F.struct(order, col))).alias("_parts"))
    return grouped.select(*key, "n", F.array_join(F.col(f"_parts.{col}"), sep).alias(out))


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int = 11) -> DataFrame:
    """Keep each row when the seeded md5 fraction of its key is below ``fraction``.

    The choice depends only on the key and seed, so it is the same however the table is
    partitioned, and a larger fraction keeps a superset.
    """
    from tessera.functions.columns import unit_fraction

    return df.where(unit_fraction(seed, key) < F.lit(fraction))
