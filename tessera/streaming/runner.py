"""Running streams: file sources, Parquet and keyed sinks, checkpoints and restarts.

Sinks are idempotent per micro-batch, so a batch replayed after a failure or restart replaces
its own output instead of adding to it:

* append sinks write each batch to ``batch_id=<n>/`` (overwritten on replay);
* keyed sinks log each batch's updated rows the same way, and the table is the latest row per
  key across batches.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.relational import dense_index

LINE_SCHEMA = "seq bigint, ts timestamp, port int, line string"


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                schema: str = LINE_SCHEMA) -> DataFrame:
    """Parquet files of received lines at ``path`` (a folder or a glob) as a stream; new files are new input."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines received on a socket, with arrival time and port: ``ts, port, line``.

    Sockets give no arrival number and no replay. ``number_arrivals`` puts such lines into files that
    other jobs can read as a stream, with a number each.
    """
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return raw.select(F.current_timestamp().alias("ts"), F.lit(port).alias("port"), F.col("value").alias("line"))


def _is_written(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def _arrival_writer(sink: str, log: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target, following = (os.path.join(folder, f"batch_id={batch_id}") for folder in (sink, log))
        if _is_written(spark, following):  # a replay after the batch was done: its numbers stand
            return
        first = spark.read.parquet(os.path.join(log, f"batch_id={batch_id - 1}")).first()["following"] if batch_id else 0
        if not _is_written(spark, target):
            numbered = dense_index(batch.select("ts", "port", "line"), ["ts"], "seq")
            numbered.select((F.col("seq") + first).alias("seq"), "ts", "port", "line").write.mode("overwrite").parquet(target)
        last = spark.read.schema(LINE_SCHEMA).parquet(target).agg(F.max("seq")).first()[0]
        spark.createDataFrame([(first if last is None else last + 1,)], "following bigint").write.mode("overwrite").parquet(following)
    return write


def number_arrivals(stream: DataFrame, sink: str, checkpoint: str, log: str, until_stopped: bool = False) -> StreamingQuery:
    """Start to number the lines of ``stream`` (``ts, port, line``) and write them to ``sink``.

    Numbers go from 0 without gaps: each micro-batch continues where the one before it ended, in
    order of ``ts`` within the batch. ``log`` keeps the next number after every batch. A batch that
    was written is never numbered again, so stopping and resuming with the same three folders neither
    loses, repeats nor renumbers a line, as long as the source can replay the batch it was stopped in.
    A socket cannot; only lines already in ``sink`` are safe then. Rows delivered twice are two lines.

    ``read_arrivals`` streams the numbered lines on. The query ends when all available input is
    numbered; with ``until_stopped`` it goes on, as a live socket needs.
    """
    trigger = {"processingTime": "1 second"} if until_stopped else {"availableNow": True}
    return (stream.writeStream.foreachBatch(_arrival_writer(sink, log))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def read_arrivals(spark: SparkSession, sink: str) -> DataFrame:
    """Numbered lines as the stream that the parsing and window jobs take: ``seq, ts, port, line``."""
    return line_stream(spark, os.path.join(sink, "batch_id=*"))


def _batch_writer(sink: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}"))
    return write


def run_append(stream: DataFrame, sink: str, checkpoint: str, name: str | None = None) -> None:
    """Process everything available, appending each micro-batch's rows under ``sink``."""
    query = (stream.writeStream.foreachBatch(_batch_writer(sink)).outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        query = query.queryName(name)
    query.start().awaitTermination()


def run_update(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Process everything available, logging each batch's updated aggregate rows under ``sink``."""
    (stream.writeStream.foreachBatch(_batch_writer(sink)).outputMode("update")
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def _read_sink(spark: SparkSession, sink: str) -> DataFrame | None:
    try:
        return spark.read.parquet(sink)
    except AnalysisException:
        return None


def read_appended(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """All rows appended to ``sink`` (empty table with ``schema`` when nothing was written)."""
    log = _read_sink(spark, sink)
    if log is None:
        return spark.createDataFrame([], schema)
    return log.drop("batch_id")


def read_latest(spark: SparkSession, sink: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The last logged row of every key: the table a keyed sink represents."""
    log = _read_sink(spark, sink)
    if log is None:
        return spark.createDataFrame([], schema)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


def run_update_with_restart(make_stream: Callable[[], DataFrame], sink: str, checkpoint: str,
                            poll_seconds: float = 0.2, timeout_seconds: float = 600.0) -> int:
    """Run a keyed stream, stop it after its first micro-batch, then resume from the checkpoint.

    The second run starts from the offsets and state kept in ``checkpoint``; a batch that was cut
    short is replayed and overwrites its own log entry. Returns the batches of the first run.
    """
    first = (make_stream().writeStream.foreachBatch(_batch_writer(sink)).outputMode("update")
             .option("checkpointLocation", checkpoint).trigger(processingTime="0 seconds").start())
    deadline = time.time() + timeout_seconds
    try:
        while time.time() < deadline:
            done = [p for p in first.recentProgress if p.get("numInputRows", 0) > 0]
            if done or not first.isActive:
                break
            time.sleep(poll_seconds)
    finally:
        first.stop()
    first_batches = len([p for p in first.recentProgress if p.get("numInputRows", 0) > 0])
    run_update(make_stream(), sink, checkpoint)
    return first_batches
