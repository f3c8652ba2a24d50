"""Transformations of socket-line streams; each works on a batch or a streaming DataFrame.

Input rows are ``seq bigint, ts timestamp, port int, line string``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import int32_or_null, split_fields

TOKEN_PORT = 7777
LINE_PORT = 9999
SCALE = 8


def valid_ints(lines: DataFrame, port: int = TOKEN_PORT) -> DataFrame:
    """Rows whose whole line is a 32-bit integer (sign and ASCII digits only): ``seq, ts, n``."""
    n = int32_or_null(F.col("line"))
    return (lines.where(F.col("port") == port).select("seq", "ts", n.alias("n"))
            .where(F.col("n").isNotNull()))


def scaled_values(lines: DataFrame, port: int = TOKEN_PORT, factor: int = SCALE) -> DataFrame:
    """Integer lines with their value times ``factor`` as a 64-bit integer: ``seq, line, scaled``."""
    n = int32_or_null(F.col("line"))
    return (lines.where(F.col("port") == port).select("seq", "line", n.alias("n"))
            .where(F.col("n").isNotNull())
            .select("seq", "line", (F.col("n").cast("bigint") * factor).alias("scaled")))


def tokens(lines: DataFrame, port: int = TOKEN_PORT) -> DataFrame:
    """Tokens split at each single space (trailing empty tokens drop): ``seq, pos, token``."""
    return (lines.where(F.col("port") == port)
            .select("seq", F.posexplode(split_fields(F.col("line"), " ")).alias("pos", "token"))
            .select("seq", F.col("pos").cast("int").alias("pos"), "token"))


def union_scaled(lines: DataFrame, token_port: int = TOKEN_PORT, line_port: int = LINE_PORT,
                 factor: int = SCALE) -> DataFrame:
    """Tokens of one port unioned with whole lines of the other; integers scaled by ``factor``."""
    toks = tokens(lines, token_port).select(F.lit(token_port).alias("port"), "seq", F.col("token").alias("item"))
    whole = lines.where(F.col("port") == line_port).select("port", "seq", F.col("line").alias("item"))
    items = toks.unionByName(whole)
    n = int32_or_null(F.col("item"))
    return (items.select("port", "seq", n.alias("n")).where(F.col("n").isNotNull())
            .select("port", "seq", "n", (F.col("n").cast("bigint") * factor).alias("scaled")))


def _even_adds_odd_replaces() -> F.Column:
    """Fold of ``(ts, seq)``-sorted values: an even value adds to the total, an odd one replaces it."""
    return F.expr(
        "aggregate(array_sort(collect_list(struct(ts, seq, n))), cast(null as bigint), "
        "(acc, x) -> case when acc is null or x.n % 2 <> 0 then cast(x.n as bigint) "
        "else acc + x.n end)")


def window_fold(values: DataFrame, length: str = "3 seconds", slide: str = "1 second",
                watermark: str | None = None) -> DataFrame:
    """Sliding-window fold: ``window_start, window_end, n_values, result``.

    The fold depends on order, so each window sorts its own values by ``(ts, seq)``; state per
    window holds that window's values only. With a watermark, old windows leave the state store.
    """
    src = values.withWatermark("ts", watermark) if watermark else values
    agg = src.groupBy(F.window("ts", length, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("n_values"), _even_adds_odd_replaces().alias("result"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "n_values", "result")


def window_sum(values: DataFrame, length: str = "3 seconds", slide: str = "1 second",
               watermark: str | None = None) -> DataFrame:
    """Sliding-window 64-bit sum: ``window_start, window_end, n_values, total``."""
    src = values.withWatermark("ts", watermark) if watermark else values
    agg = src.groupBy(F.window("ts", length, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("n_values"), F.sum(F.col("n").cast("bigint")).alias("total"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "n_values", "total")
