"""Loading the raw input tables (one Parquet file or folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a table that arrives in fewer partitions than the cluster has cores.

    A large input already comes in many splits and is left alone (no shuffle). A table stored
    as one small file (one row group) would otherwise be parsed by a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def load_table(spark: SparkSession, folder: str, name: str, spread_rows: bool = True) -> DataFrame:
    """Read table ``name`` from ``folder``; Catalyst prunes columns and pushes filters into the scan."""
    df = spark.read.parquet(table_path(folder, name))
    return spread(df) if spread_rows else df
