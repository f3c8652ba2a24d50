"""Socket-line stream jobs, run as Structured Streaming queries over a folder of line files.

Each job reads the received-lines table as a file stream, processes everything available
(``availableNow``) with its progress in a checkpoint folder, writes an idempotent sink and
returns the sink read back as a table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path
from tessera.sources.tables import table_path
from tessera.streaming import ops
from tessera.streaming import runner as RN

# A glob that matches only the table itself, so a single file and a folder of part files both stream.
TABLE_GLOB = "stream_lines.parque[t]"
WINDOW = "3 seconds"
SLIDE = "1 second"
ARRIVAL_SLICES = 6
# Jobs that promise a complete result keep all windows open: any watermark could drop a late row.
# The unbounded job trades completeness for bounded state: rows later than this are dropped.
LATE_WATERMARK = "1 minute"


def _run_append(spark: SparkSession, folder: str, build, schema: str, name: str, glob: str = TABLE_GLOB) -> DataFrame:
    sink = scratch_path(spark, f"{name}-sink")
    RN.run_append(build(RN.line_stream(spark, os.path.join(folder, glob))), sink, scratch_path(spark, f"{name}-checkpoint"))
    return RN.read_appended(spark, sink, schema)


def stream_scaled_values(spark: SparkSession, folder: str) -> DataFrame:
    """Integer lines of port 7777 with their value times eight."""
    return _run_append(spark, folder, ops.scaled_values, "seq bigint, line string, scaled bigint", "scaled")


def stream_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Space-separated tokens of port 7777 lines."""
    return _run_append(spark, folder, ops.tokens, "seq bigint, pos int, token string", "tokens")


def stream_union_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Integer tokens of port 7777 and integer lines of port 9999, times eight."""
    return _run_append(spark, folder, ops.union_scaled, "port int, seq bigint, n int, scaled bigint", "union")


def stream_valid_ints(spark: SparkSession, folder: str) -> DataFrame:
    """Port 7777 lines that are whole 32-bit integers."""
    return _run_append(spark, folder, ops.valid_ints, "seq bigint, ts timestamp, n int", "valid")


def stream_sink_folder(spark: SparkSession, folder: str, sink: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Append each micro-batch's integer lines to a Parquet folder and read the folder back.

    Run it again with the same ``sink`` and ``checkpoint`` and no batch is written twice.
    """
    sink = sink or scratch_path(spark, "int-lines")
    checkpoint = checkpoint or scratch_path(spark, "int-lines-checkpoint")
    RN.run_append(ops.valid_ints(RN.line_stream(spark, os.path.join(folder, TABLE_GLOB))), sink, checkpoint)
    return RN.read_appended(spark, sink, "seq bigint, ts timestamp, n int")


FOLD_SCHEMA = "window_start timestamp, window_end timestamp, n_values bigint, result bigint"
SUM_SCHEMA = "window_start timestamp, window_end timestamp, n_values bigint, total bigint"


def _run_keyed(spark: SparkSession, stream: DataFrame, schema: str, name: str) -> DataFrame:
    sink = scratch_path(spark, f"{name}-sink")
    RN.run_update(stream, sink, scratch_path(spark, f"{name}-checkpoint"))
    return RN.read_latest(spark, sink, ["window_start"], schema)


def stream_window_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Even-adds, odd-replaces fold over sliding 3-second windows of port 7777 integers."""
    values = ops.valid_ints(RN.line_stream(spark, os.path.join(folder, TABLE_GLOB)))
    return _run_keyed(spark, ops.window_fold(values, WINDOW, SLIDE), FOLD_SCHEMA, "fold")


def stream_window_sum(spark: SparkSession, folder: str) -> DataFrame:
    """64-bit sum over sliding 3-second windows of port 7777 integers."""
    values = ops.valid_ints(RN.line_stream(spark, os.path.join(folder, TABLE_GLOB)))
    return _run_keyed(spark, ops.window_sum(values, WINDOW, SLIDE), SUM_SCHEMA, "sum")


def arrival_files(spark: SparkSession, folder: str, slices: int = ARRIVAL_SLICES) -> tuple[str, int]:
    """Lay the received lines out as files in order of arrival; returns the folder and files per slice.

    A file stream takes files by age, so each slice of arrival numbers is written after the one
    before it, by as many tasks as the session has cores.
    """
    rows = spark.read.parquet(table_path(folder, "stream_lines"))
    low, high = rows.agg(F.min("seq"), F.max("seq")).first()
    low, high = low or 0, high or 0
    width, files = (high - low) // slices + 1, spark.sparkContext.defaultParallelism
    target = scratch_path(spark, "stream-arrivals")
    for k in range(slices):
        part = rows.where((F.col("seq") >= low + k * width) & (F.col("seq") < low + (k + 1) * width))
        part.repartition(files).write.mode("append").parquet(target)
    return target, files


def stream_event_time_windows(spark: SparkSession, folder: str, watermark: str = LATE_WATERMARK) -> DataFrame:
    """The windowed fold for an unbounded stream: append mode behind a watermark.

    Lines come in several micro-batches, in order of arrival. Each window is emitted once, when the
    watermark passes its end; rows that arrive later than that are dropped, and windows still open
    at the end of the input are not emitted.
    """
    source, files = arrival_files(spark, folder)
    values = ops.valid_ints(RN.line_stream(spark, source, files))
    folded = ops.window_fold(values, WINDOW, SLIDE, watermark)
    sink = scratch_path(spark, "event-time-sink")
    RN.run_append(folded, sink, scratch_path(spark, "event-time-checkpoint"))
    return RN.read_appended(spark, sink, FOLD_SCHEMA)


def checkpointed_window_fold(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> tuple[DataFrame, int]:
    """The windowed fold run as a checkpointed stream that is stopped and resumed.

    ``source`` is a folder of line files; each micro-batch takes ``max_files_per_trigger`` of
    them. Returns the sink table and the number of batches before the restart.
    """
    sink = scratch_path(spark, "fold-restart-sink")
    checkpoint = scratch_path(spark, "fold-restart-checkpoint")

    def make():
        values = ops.valid_ints(RN.line_stream(spark, source, max_files_per_trigger))
        return ops.window_fold(values, WINDOW, SLIDE)
    first = RN.run_update_with_restart(make, sink, checkpoint)
    return RN.read_latest(spark, sink, ["window_start"], FOLD_SCHEMA), first


def stream_checkpoint_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The windowed fold over several micro-batches, stopped after one and resumed from its checkpoint."""
    return checkpointed_window_fold(spark, *arrival_files(spark, folder))[0]


# The same results stated in SQL for DuckDB over the raw tables (views named after the tables); the tests compare them.
STREAM_VALID_INTS_SQL = """
SELECT seq, ts, CAST(v AS INTEGER) AS n
FROM (SELECT seq, ts, TRY_CAST(line AS BIGINT) AS v FROM stream_lines
      WHERE port = 7777 AND regexp_matches(line, '^[+-]?[0-9]+$'))
WHERE v BETWEEN -2147483648 AND 2147483647
"""

STREAM_SCALED_VALUES_SQL = """
SELECT seq, line, CAST(v AS BIGINT) * 8 AS scaled
FROM (SELECT seq, line, TRY_CAST(line AS BIGINT) AS v FROM stream_lines
      WHERE port = 7777 AND regexp_matches(line, '^[+-]?[0-9]+$'))
WHERE v BETWEEN -2147483648 AND 2147483647
"""

_WINDOWED_VALUES_SQL = f"""
SELECT date_trunc('second', ts) - k * INTERVAL 1 SECOND AS window_start, ts, seq, n
FROM ({STREAM_VALID_INTS_SQL}), (SELECT unnest([0, 1, 2]) AS k)
"""

STREAM_WINDOW_SUM_SQL = f"""
SELECT window_start, window_start + INTERVAL 3 SECOND AS window_end, count(*) AS n_values,
       sum(CAST(n AS BIGINT)) AS total
FROM ({_WINDOWED_VALUES_SQL}) GROUP BY window_start
"""

STREAM_WINDOW_FOLD_SQL = f"""
SELECT window_start, window_start + INTERVAL 3 SECOND AS window_end, count(*) AS n_values,
       list_reduce(list(CAST(n AS BIGINT) ORDER BY ts, seq),
                   lambda acc, x: CASE WHEN x % 2 = 0 THEN acc + x ELSE x END) AS result
FROM ({_WINDOWED_VALUES_SQL}) GROUP BY window_start
"""

STREAM_TOKENS_SQL = """
SELECT seq, CAST(pos AS INTEGER) AS pos, token
FROM (SELECT seq, unnest(f) AS token, unnest(range(len(f))) AS pos
      FROM (SELECT seq, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM stream_lines
            WHERE port = 7777 AND regexp_replace(line, ' +$', '') <> ''))
"""

STREAM_UNION_SCALED_SQL = f"""
SELECT port, seq, CAST(v AS INTEGER) AS n, v * 8 AS scaled
FROM (SELECT 7777 AS port, seq, token AS item FROM ({STREAM_TOKENS_SQL})
      UNION ALL SELECT port, seq, line AS item FROM stream_lines WHERE port = 9999) i,
     LATERAL (SELECT CASE WHEN regexp_matches(item, '^[+-]?[0-9]+$') THEN TRY_CAST(item AS BIGINT) END AS v)
WHERE v BETWEEN -2147483648 AND 2147483647
"""
