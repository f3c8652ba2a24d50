"""Session helpers: building a session, the shared checkpoint folder and scratch folders.

Jobs that cut lineage, stage data or keep stream state write below the folder named by
``spark.checkpoint.dir``. On a cluster that setting points at shared storage; only when it is
unset (local runs and tests) do we create a private folder for it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "tessera",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured the way the library expects: AQE on, UTC, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, creating a private one only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tessera-ckpt-")
        spark.conf.set(_CHECKPOINT_KEY, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path below the checkpoint folder for one run's output."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "tessera", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint folder and read it back.

    With ``partition_by``, rows of each value of that column lie in a folder of their own, so a
    filter on it reads nothing else.

    This cuts the lineage like a reliable checkpoint, survives lost executors (the data is on
    shared storage), and computes the plan only once.
    """
    path = scratch_path(df.sparkSession, name)
    if partition_by:
        df.repartition(partition_by).write.partitionBy(partition_by).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
